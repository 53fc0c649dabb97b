"""Maintenance jobs for the combined event table. Each leaves the existing table intact on failure."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.shop import CART, PURCHASE, is_event_type
from tillroll.operators.joins import lookup, union_all
from tillroll.operators.products import clean_and_enrich, enrich
from tillroll.operators.repeats import drop_repeats
from tillroll.runtime import create_small_frame
from tillroll.sources.names import CATALOG_TABLE, EVENTS_TABLE, is_monthly_table
from tillroll.sources.warehouse import Warehouse

CRAWLER_EVENTS = 100


class NeedsRebuild(RuntimeError):
    """An incremental load could lose or duplicate rows; the combined table must be rebuilt from the monthly tables."""


def list_monthly_tables(
    warehouse: Warehouse, target: str = EVENTS_TABLE
) -> dict[str, str | None]:
    """Map each monthly table or view to its version, excluding ``target`` so it is never its own source."""
    warehouse.recover_all(lambda name: is_monthly_table(name) and name != target)
    table_names = (
        name for name in warehouse.names() if is_monthly_table(name) and name != target
    )
    return {name: warehouse.version(name) for name in table_names}


def read_tables(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Union the six event columns of the given tables. Returns an empty DataFrame if there are no tables."""
    dfs = [warehouse.read(name).select(*schemas.EVENT_COLUMNS) for name in table_names]
    return union_all(dfs or [create_small_frame(warehouse.spark, [], schemas.EVENTS)])


def consolidate(
    warehouse: Warehouse, table: str = EVENTS_TABLE, overwrite: bool = False
) -> list[str]:
    """Append all monthly tables to ``table`` in one write, creating it if needed. Returns their names.

    Not idempotent unless ``overwrite`` is set: a rerun appends the same rows again. If the table is already
    enriched, the new rows get null attributes.
    """
    warehouse.recover(table)
    source_versions = list_monthly_tables(warehouse, table)
    events = read_tables(warehouse, source_versions)
    if overwrite or not warehouse.exists(table):
        warehouse.replace(table, events, {"months": source_versions})
    else:
        loaded_versions = warehouse.notes(table).get("months", {})
        # An append cannot update the metadata atomically, so mark it as in doubt until the append completes.
        warehouse.set_notes(table, {"months": loaded_versions, "in_doubt": True})
        warehouse.append(table, events)
        warehouse.set_notes(table, {"months": loaded_versions | source_versions})
    return list(source_versions)


def clean_table(warehouse: Warehouse, table: str = EVENTS_TABLE) -> None:
    """Remove duplicate events that occur within one second of the previous event with the same key."""
    _rewrite_table(warehouse, table, drop_repeats)


def enrich_table(
    warehouse: Warehouse, table: str = EVENTS_TABLE, catalog: str = CATALOG_TABLE
) -> None:
    """Add or refresh the product category and brand on every event. The catalog is not modified."""
    _rewrite_table(
        warehouse, table, lambda events: enrich(events, warehouse.read(catalog))
    )


def add_months(
    warehouse: Warehouse, table: str = EVENTS_TABLE, catalog: str = CATALOG_TABLE
) -> list[str]:
    """Load new monthly tables into a fully built event table. Returns their names.

    Existing and new rows are deduplicated together and re-enriched in a single write. New rows cannot be
    matched against duplicates dropped by earlier runs; use ``merging.merge_events`` to retain that state.
    """
    warehouse.recover(table)
    metadata = warehouse.notes(table)
    loaded_versions = metadata.get("months", {})
    source_versions = list_monthly_tables(warehouse, table)
    if metadata.get("in_doubt"):
        raise NeedsRebuild(
            f"A consolidation into {table} was stopped, so it is unknown which months it holds."
        )
    if changed_tables := [
        name
        for name, version in source_versions.items()
        if loaded_versions.get(name) and loaded_versions[name] != version
    ]:
        raise NeedsRebuild(
            f"{table} holds an earlier state of {', '.join(changed_tables)}."
        )
    new_tables = [
        name
        for name, version in source_versions.items()
        if version and not loaded_versions.get(name)
    ]
    updated_df = clean_and_enrich(
        read_tables(warehouse, [table, *new_tables]), warehouse.read(catalog)
    )
    warehouse.replace(
        table, updated_df, {**metadata, "months": loaded_versions | source_versions}
    )
    return new_tables


def crawlers(events: DataFrame, min_events: int = CRAWLER_EVENTS) -> DataFrame:
    """Return users with at least ``min_events`` events and no cart or purchase events."""
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type(CART, PURCHASE)).alias("choices"),
        )
        .filter((F.col("events") >= min_events) & (F.col("choices") == 0))
        .select("user_id")
    )


def purge_users(
    warehouse: Warehouse,
    select_users: Callable[[DataFrame], DataFrame] = crawlers,
    table: str = EVENTS_TABLE,
) -> None:
    """Delete all events for the users returned by ``select_users``. Events with a null ``user_id`` are retained."""
    _rewrite_table(
        warehouse,
        table,
        lambda events: lookup(events, select_users(events), ["user_id"], "anti"),
    )


def _rewrite_table(
    warehouse: Warehouse, table: str, transform: Callable[[DataFrame], DataFrame]
) -> None:
    warehouse.recover(table)
    warehouse.replace(table, transform(warehouse.read(table)), warehouse.notes(table))
