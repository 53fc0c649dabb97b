"""Incrementally merge new and late-arriving rows into existing tables without reprocessing the raw history."""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import sum_money
from tillroll.functions.times import epoch_day, shift_timestamp, utc_date, utc_month
from tillroll.operators.joins import union_all
from tillroll.operators.products import best_records, merge_best_records
from tillroll.operators.repeats import REPEAT_GAP, as_bursts, merge_bursts
from tillroll.runtime import checkpoint
from tillroll.schemas import EVENT_COLUMNS
from tillroll.sources.warehouse import (
    TableMetadata,
    Warehouse,
    rebalance_for_write,
    repartition_by_row_count,
)

# Tables of runs are partitioned by each run's UTC end date, stored as a string.
END_DAY = "end_day"
EVENT_MONTH = "event_month"


def end_day(time_col: str) -> Column:
    return utc_date(time_col).cast("string").alias(END_DAY)


def find_affected_days(
    runs: DataFrame, start_col: str, end_col: str, events: DataFrame, gap: timedelta
) -> list[str]:
    """Return the partitions of ``runs`` that the new ``events`` fall into or whose runs they could extend.

    Both ``collect()`` calls return at most one row per calendar day.
    """
    timed_events = events.filter(F.col("event_time").isNotNull())
    day_to_partition = dict(
        timed_events.select(epoch_day("event_time"), end_day("event_time"))
        .distinct()
        .collect()
    )
    if not day_to_partition:
        return []
    days = sorted(day_to_partition)
    min_end_date = F.date_from_unix_date(F.lit(days[0] - gap.days - 1))
    partition_bounds = (
        runs.filter(F.col(END_DAY).try_cast("date") >= min_end_date)
        .groupBy(END_DAY)
        .agg(
            epoch_day(shift_timestamp(F.min(start_col), -gap)),
            epoch_day(shift_timestamp(F.max(end_col), gap)),
        )
        .collect()
    )
    overlapping = {
        name
        for name, first, last in partition_bounds
        if bisect_left(days, first) < bisect_right(days, last)
    }
    return sorted(overlapping.union(day_to_partition.values()))


@dataclass(frozen=True)
class EventMerge:
    """The partitions of a deduplicated table affected by a delivery, with their rows before and after the merge.

    The table stores bursts: the six columns of each retained event, plus ``repeated_until`` for later merges.
    """

    days: list[str]
    before: DataFrame
    after: DataFrame
    # Union of the existing and incoming bursts, which gives an upper bound on each partition's size.
    unmerged: DataFrame

    @classmethod
    def plan(cls, warehouse: Warehouse, table: str, events: DataFrame) -> EventMerge:
        """Plan the merge of raw ``events`` into ``table``."""
        incoming_df = as_bursts(events)
        days, before = [], incoming_df.limit(0)
        if warehouse.exists(table):
            existing_df = warehouse.read(table)
            if existing_df.columns != [*incoming_df.columns, END_DAY]:
                raise ValueError(
                    f"Events can only be merged into a table as merging left it, which {table} is not."
                )
            days = find_affected_days(
                existing_df, "event_time", "repeated_until", events, REPEAT_GAP
            )
            before = existing_df.filter(F.col(END_DAY).isin(days)).drop(END_DAY)
        # Events with a null timestamp never change, so each delivery writes them to its own immutable partition.
        partition = F.coalesce(
            end_day("repeated_until"), F.lit(f"untimed-{uuid.uuid4().hex}")
        )
        bursts = before.unionByName(incoming_df)
        after = merge_bursts(bursts).withColumn(END_DAY, partition)
        return cls(days, before, after, bursts.withColumn(END_DAY, partition))

    def changes(self) -> DataFrame:
        """Return the events that the merge inserts and deletes, with the operation in the ``change`` column."""
        has_timestamp = F.col("event_time").isNotNull()
        deltas = union_all(
            df.filter(has_timestamp).select(*EVENT_COLUMNS, F.lit(sign).alias("sign"))
            for df, sign in ((self.before, -1), (self.after, 1))
        )
        # Timestamped events are unique in a deduplicated table, so the net change is -1, 0 or 1.
        net_changes = (
            deltas.groupBy(*EVENT_COLUMNS)
            .agg(F.sum("sign").alias("sign"))
            .filter(F.col("sign") != 0)
        )
        untimed_inserts = self.after.filter(~has_timestamp).select(
            *EVENT_COLUMNS, F.lit(1).alias("sign")
        )
        change_type = (
            F.when(F.col("sign") > 0, "insert").otherwise("delete").alias("change")
        )
        return net_changes.unionByName(untimed_inserts).select(
            change_type, *EVENT_COLUMNS
        )

    def apply(self, warehouse: Warehouse, table: str, metadata: TableMetadata) -> None:
        repartitioned_df = repartition_by_row_count(self.after, END_DAY, self.unmerged)
        warehouse.replace_partitions(
            table, repartitioned_df, END_DAY, self.days, metadata
        )


def merge_events(
    warehouse: Warehouse,
    table: str,
    events: DataFrame,
    delivery_id: str,
    change_log: str | None = None,
) -> bool:
    """Merge raw ``events`` into a deduplicated table, with the same result as deduplicating the full history.

    A late-arriving event may replace a retained event, bridge two bursts, or duplicate an already dropped event. Only
    affected daily partitions are rewritten. The first merge creates the table. If ``change_log`` names a table, inserts
    and deletes are recorded there. Returns False without making changes if ``delivery_id`` was already merged.
    """
    warehouse.recover(table)
    metadata = warehouse.notes(table)
    merged_deliveries = metadata.get("deliveries", [])
    if delivery_id in merged_deliveries:
        return False
    merge = EventMerge.plan(warehouse, table, events)
    if change_log:
        merge = replace(merge, after=checkpoint(merge.after))
        warehouse.put_batch(change_log, merge.changes(), len(merged_deliveries))
    merge.apply(
        warehouse, table, {**metadata, "deliveries": [*merged_deliveries, delivery_id]}
    )
    return True


def upsert_best_products(warehouse: Warehouse, table: str, records: DataFrame) -> None:
    """Upsert catalog ``records`` into a table with the best record per product, creating it if needed.

    An existing record is replaced only by a strictly more complete one. The ``action`` column records the
    outcome of the latest merge for each product: ``inserted``, ``replaced`` or ``kept``.
    """
    warehouse.recover(table)
    incoming_df = best_records(records)
    existing_df = (
        warehouse.read(table) if warehouse.exists(table) else incoming_df.limit(0)
    )
    warehouse.replace(table, merge_best_records(existing_df, incoming_df).drop("old"))


def append_by_month(warehouse: Warehouse, table: str, events: DataFrame) -> None:
    """Append ``events`` to a table partitioned by UTC month, with a separate partition for null timestamps.

    Rows are partitioned by event time, regardless of which delivery they came in. Existing files are never rewritten.
    """
    events_with_month = events.select(
        *EVENT_COLUMNS, utc_month("event_time").alias(EVENT_MONTH)
    )
    warehouse.create(table, events_with_month.schema, EVENT_MONTH)
    warehouse.append(table, rebalance_for_write(events_with_month, EVENT_MONTH))


def month_totals(events: DataFrame) -> DataFrame:
    """Return the row count and price total per month for a table written by ``append_by_month``."""
    return events.groupBy(EVENT_MONTH).agg(
        F.count("*").alias("row_count"), sum_money().alias("price_total")
    )
