"""Dry runs of the warehouse jobs on a snapshot.

Each query sets up a scratch warehouse from the snapshot, runs the production job against it and returns the output.
The snapshot's files are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.shop import sum_money
from tillroll.operators.joins import join_on, union_all
from tillroll.operators.products import clean_and_enrich
from tillroll.plans import build, export, loading, maintenance, merging, restating
from tillroll.plans.drills import run_until_crash
from tillroll.runtime import checkpoint, scratch_folder, unique_name
from tillroll.sources.database import Database
from tillroll.sources.names import CATALOG_TABLE, EVENTS_TABLE
from tillroll.sources.snapshot import (
    PENDING_TABLES,
    RESENT_MONTH,
    RESENT_TABLE,
    Snapshot,
)
from tillroll.sources.warehouse import (
    BATCH_COLUMN,
    WRITE_MODES,
    TableExistsError,
    Warehouse,
)


def consolidate_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consolidate the pending monthly tables and return the resulting event table."""
    warehouse = _warehouse_without_events(Snapshot(spark, sf_dir))
    maintenance.consolidate(warehouse)
    return warehouse.read(EVENTS_TABLE)


def remove_repeated_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event table after deduplicating events repeated within one second."""
    warehouse = _warehouse(Snapshot(spark, sf_dir))
    maintenance.clean_table(warehouse)
    return warehouse.read(EVENTS_TABLE)


def enrich_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event table enriched with category and brand."""
    warehouse = _warehouse(Snapshot(spark, sf_dir))
    maintenance.enrich_table(warehouse)
    return warehouse.read(EVENTS_TABLE)


def append_months_to_enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the unenriched pending months to an enriched event table and return the result."""
    warehouse = _warehouse(Snapshot(spark, sf_dir))
    maintenance.enrich_table(warehouse)
    maintenance.consolidate(warehouse)
    return warehouse.read(EVENTS_TABLE)


def monthly_warehouse_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a cleaned, enriched event table with the pending months and return the result."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = _warehouse_without_events(snapshot)
    warehouse.write(EVENTS_TABLE, clean_and_enrich(snapshot.events, snapshot.catalog))
    maintenance.add_months(warehouse)
    return warehouse.read(EVENTS_TABLE)


def refresh_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an enriched event table after extending the catalog and refreshing the product attributes."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = _warehouse(snapshot)
    maintenance.enrich_table(warehouse)
    loading.extend_catalog(warehouse, snapshot.additions)
    maintenance.enrich_table(warehouse)
    return warehouse.read(EVENTS_TABLE)


def resume_warehouse_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crash a build of the pending months before its last step, resume it and return the event table."""
    warehouse = _warehouse_without_events(Snapshot(spark, sf_dir))
    run_until_crash(build.build_in_stages, warehouse, publications=2)
    build.build_in_stages(Warehouse.open(spark, warehouse.database))
    return warehouse.read(EVENTS_TABLE)


def restate_resent_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the event log and the first pending month, restate the resent month and return the event table."""
    snapshot = Snapshot(spark, sf_dir)
    monthly_log = restating.MonthlyLog(_warehouse_without_events(snapshot))
    monthly_log.start(snapshot.events.union(snapshot.read(PENDING_TABLES[0])))
    monthly_log.restate(RESENT_MONTH, snapshot.read(RESENT_TABLE))
    return monthly_log.warehouse.read(monthly_log.table).drop(restating.MONTH)


def purge_crawler_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event log after deleting all crawler events."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(
        EVENTS_TABLE, Snapshot(spark, sf_dir).path("shop_events"), schemas.EVENT_LOG
    )
    maintenance.purge_users(warehouse, maintenance.crawlers)
    return warehouse.read(EVENTS_TABLE)


def merge_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the pending months into the cleaned event log and return the resulting inserts and deletes."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    merging.merge_events(warehouse, EVENTS_TABLE, snapshot.events, "history")
    merging.merge_events(
        warehouse,
        EVENTS_TABLE,
        snapshot.new_months,
        "pending months",
        change_log="changes",
    )
    return warehouse.read("changes").drop(BATCH_COLUMN)


def upsert_best_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best record for each product after upserting the catalog additions."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    merging.upsert_best_products(warehouse, "products", snapshot.catalog)
    merging.upsert_best_products(warehouse, "products", snapshot.additions)
    return warehouse.read("products")


def refile_events_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the pending months to the history and return the totals for each month partition."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    merging.append_by_month(warehouse, "history", snapshot.events)
    old_counts = checkpoint(
        warehouse.read("history")
        .groupBy(merging.EVENT_MONTH)
        .agg(F.count("*").alias("old_rows"))
    )
    merging.append_by_month(warehouse, "history", snapshot.new_months)
    new_totals = merging.month_totals(warehouse.read("history"))
    added_rows = F.col("row_count") - F.coalesce("old_rows", F.lit(0))
    return join_on(
        new_totals, old_counts, [merging.EVENT_MONTH], "left", nulls_match=True
    ).select(
        merging.EVENT_MONTH, "row_count", added_rows.alias("added_rows"), "price_total"
    )


def table_write_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the outcome of each write mode when writing a second month to an existing one-month table."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    first_month, second_month = (snapshot.read(table) for table in PENDING_TABLES[:2])

    def run_write_mode(mode: str) -> DataFrame:
        table, refused = f"events_{mode}", False
        warehouse.write(table, first_month)
        try:
            warehouse.write(table, second_month, mode)
        except TableExistsError:
            refused = True
        totals = warehouse.read(table).agg(
            F.count("*").alias("row_count"), sum_money().alias("price_total")
        )
        return totals.select(
            F.lit(mode).alias("mode"), F.lit(refused).alias("refused"), "*"
        )

    return union_all(run_write_mode(mode) for mode in WRITE_MODES)


def export_enriched_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the enriched event log in pages and return the page manifest."""
    snapshot = Snapshot(spark, sf_dir)
    folder = scratch_folder(spark, "pages")
    export.export_pages(snapshot.log, snapshot.catalog, folder)
    return export.page_manifest(export.read_pages(spark, folder))


def export_warehouse_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the cleaned, enriched event log to CSV and read the records back."""
    snapshot = Snapshot(spark, sf_dir)
    folder = scratch_folder(spark, "export")
    export.export_csv(clean_and_enrich(snapshot.events, snapshot.catalog), folder)
    return export.read_exported_records(spark, folder)


def database_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the first pending month to a new table in the session's configured database and read it back."""
    database = Database.from_session(spark)
    table = unique_name("events")
    database.write(table, Snapshot(spark, sf_dir).read(PENDING_TABLES[0]))
    return database.read(spark, table, schemas.EVENTS)


def salvage_event_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the typed events parsed from all valid raw lines, including those in malformed files."""
    warehouse = Warehouse.scratch(spark)
    loading.load_with_quarantine(
        warehouse, Snapshot(spark, sf_dir).lines, "salvaged", "quarantine"
    )
    return warehouse.read("salvaged")


def _warehouse_without_events(snapshot: Snapshot) -> Warehouse:
    warehouse = Warehouse.scratch(snapshot.spark)
    warehouse.attach(CATALOG_TABLE, snapshot.path("product_catalog"), schemas.CATALOG)
    for table in PENDING_TABLES:
        warehouse.attach(table, snapshot.path(table), schemas.EVENTS)
    return warehouse


def _warehouse(snapshot: Snapshot) -> Warehouse:
    warehouse = _warehouse_without_events(snapshot)
    warehouse.attach(EVENTS_TABLE, snapshot.path("shop_events"), schemas.EVENTS)
    return warehouse
