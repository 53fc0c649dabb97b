"""Full rebuilds of the deduplicated, enriched event table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.products import clean_and_enrich, enrich
from tillroll.operators.repeats import drop_repeats
from tillroll.plans.loading import load_event_files
from tillroll.plans.maintenance import list_monthly_tables, read_tables
from tillroll.sources.delivery import CsvDialect, read_catalog
from tillroll.sources.names import CATALOG_FILE, CATALOG_TABLE, EVENTS_TABLE
from tillroll.sources.warehouse import Warehouse


def build_warehouse(
    warehouse: Warehouse,
    events_folder: str,
    catalog_folder: str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Build one deduplicated event table, enriched with category and brand, from the delivered CSV files.

    Returns the load status of each event file. A rejected file leaves its table unchanged, and an invalid catalog
    fails the job before any table is modified. A valid file overwrites its table, so the job is idempotent.
    Monthly tables from earlier deliveries are retained and included in the result.

    The union, deduplication and enrichment run as one query, so the combined events are written only once.
    """
    catalog = read_catalog(
        warehouse.spark, catalog_folder, CATALOG_FILE, dialect.newline
    )
    report = load_event_files(warehouse, events_folder, "replace", dialect)
    warehouse.write(CATALOG_TABLE, catalog, "replace")

    source_versions = list_monthly_tables(warehouse)
    warehouse.recover(EVENTS_TABLE)
    warehouse.replace(
        EVENTS_TABLE,
        clean_and_enrich(read_tables(warehouse, source_versions), catalog),
        {"months": source_versions},
    )
    return report


def build_in_stages(
    warehouse: Warehouse, table: str = EVENTS_TABLE, catalog: str = CATALOG_TABLE
) -> list[str]:
    """Union, deduplicate and enrich the monthly tables, resuming after the last completed stage.

    Each stage atomically replaces ``table`` and records its completion, so no stage is applied twice. This costs
    one write per stage and suits builds that are too long to restart. Output fully staged by an interrupted run is
    published without being recomputed. A change to a monthly table triggers a full rebuild, and a catalog change
    reruns the enrichment. Returns the stages completed by this run.
    """
    warehouse.recover(table, keep_staged=True)
    source_versions = list_monthly_tables(warehouse, table)
    catalog_version = warehouse.version(catalog)
    stages = {
        "combine": lambda: read_tables(warehouse, source_versions),
        "clean": lambda: drop_repeats(warehouse.read(table)),
        "enrich": lambda: enrich(warehouse.read(table), warehouse.read(catalog)),
    }
    metadata = warehouse.notes(table)
    completed = (
        metadata.get("stages", []) if metadata.get("months") == source_versions else []
    )
    if metadata.get("catalog") != catalog_version:
        completed = [stage for stage in completed if stage != "enrich"]
    remaining = [stage for stage in stages if stage not in completed]
    for stage in remaining:
        completed = [*completed, stage]
        metadata = {
            "months": source_versions,
            "catalog": catalog_version,
            "stages": completed,
        }
        warehouse.replace(table, stages[stage](), metadata, reuse=True)
    warehouse.discard(table)
    return remaining
