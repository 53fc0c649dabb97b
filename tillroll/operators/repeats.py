"""Deduplicate events that a client sent more than once.

The deduplication key is user, session, event type and product, with null-safe equality; price is ignored.
An event is a duplicate (repeat) if it occurs at most one second after the previous event with the same key, even
if that event is also a duplicate. Such a chain is a burst, and only its first event is kept, ordered by time
and then price. Events with a null timestamp are never duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import nulls_last
from tillroll.functions.times import (
    to_micros,
    micros_between,
    period_index,
    period_indices_between,
)
from tillroll.operators.joins import lookup
from tillroll.operators.ordered import with_ordered_scans, previous
from tillroll.operators.runs import first_of_runs, merge_spans
from tillroll.schemas import EVENT_COLUMNS, SESSION_KEY

REPEAT_KEY = ("user_id", "user_session", "event_type", "product_id")
REPEAT_GAP = timedelta(seconds=1)
# A burst row holds the retained event and the timestamp of its last duplicate.
BURST_COLUMNS = (*EVENT_COLUMNS, "repeated_until")


def drop_repeats(
    events: DataFrame,
    keys: Sequence[str] = REPEAT_KEY,
    time: str = "event_time",
    gap: timedelta = REPEAT_GAP,
    tie_break: Sequence[str] = ("price",),
    timed_only: bool = False,
) -> DataFrame:
    """Deduplicate events, keeping the entire first row of each burst and all rows with a null timestamp.

    Timestamp ties are broken by ``tie_break`` (nulls last) and then by the remaining columns, so the result
    is independent of load order and partitioning. Rows with a null timestamp bypass the shuffle through a
    second scan; set ``timed_only`` to drop them and skip that scan.
    """
    other_columns = [
        name for name in events.columns if name not in {*keys, time, *tie_break}
    ]
    first_events = first_of_runs(
        events, keys, time, gap, F.struct(time, *nulls_last(*tie_break), *other_columns)
    )
    deduped = first_events.select(
        *(
            name if name in keys else F.col("first")[name].alias(name)
            for name in events.columns
        )
    )
    return (
        deduped
        if timed_only
        else deduped.unionByName(events.filter(F.col(time).isNull()))
    )


def as_bursts(events: DataFrame) -> DataFrame:
    """Convert each raw event to a single-event burst."""
    return events.select(*EVENT_COLUMNS, F.col("event_time").alias("repeated_until"))


def merge_bursts(bursts: DataFrame, gap: timedelta = REPEAT_GAP) -> DataFrame:
    """Merge bursts that overlap or are at most ``gap`` apart, for incremental deduplication.

    Retained events alone are not enough state: given events at 0 and 1 seconds, one at 2 duplicates the dropped event.
    The burst's end time is the only extra state needed, as an event joins a burst exactly when it is within the gap.
    """
    has_timestamp = F.col("event_time").isNotNull()
    spans = bursts.filter(has_timestamp).select(
        *REPEAT_KEY,
        F.col("event_time").alias("start_time"),
        F.col("repeated_until").alias("end_time"),
        F.struct("event_time", *nulls_last("price")).alias("kept"),
    )
    merged = merge_spans(spans, REPEAT_KEY, gap, {"kept": F.min}, spread_by=SESSION_KEY)
    flattened = merged.select(
        *REPEAT_KEY, "kept.*", F.col("end_time").alias("repeated_until")
    )
    return flattened.select(*BURST_COLUMNS).unionByName(bursts.filter(~has_timestamp))


def with_gaps(event_log: DataFrame, gap: timedelta = REPEAT_GAP) -> DataFrame:
    """Add ``previous_time``, ``gap_us`` and ``is_repeat`` to an event log with a ``seq`` column."""
    # Null timestamps sort first, so those events neither receive nor supply a previous time.
    order_by = ["event_time", *nulls_last("price"), "seq"]
    return (
        with_ordered_scans(
            event_log, REPEAT_KEY, order_by, previous_time=previous(F.col("event_time"))
        )
        .withColumn("gap_us", micros_between("previous_time", "event_time"))
        .withColumn(
            "is_repeat", F.coalesce(F.col("gap_us") <= to_micros(gap), F.lit(False))
        )
    )


def burst_events(event_log: DataFrame, gap: timedelta = REPEAT_GAP) -> DataFrame:
    """Return the events in bursts of two or more. Requires a ``seq`` column.

    Each event is annotated with its burst's ``start_time``, ``end_time`` and ``row_count``, and the
    ``kept_seq`` and ``kept_price`` of the burst's retained event.
    """
    timed_events = event_log.filter(F.col("event_time").isNotNull())
    spans = timed_events.select(
        *REPEAT_KEY,
        F.col("event_time").alias("start_time"),
        F.col("event_time").alias("end_time"),
        F.struct("event_time", *nulls_last("price"), "seq").alias("kept"),
        F.lit(1).alias("row_count"),
    )
    bursts = merge_spans(
        spans,
        REPEAT_KEY,
        gap,
        {"kept": F.min, "row_count": F.sum},
        having=F.col("row_count") > 1,
    )
    # Bursts with the same key never share a time bucket one gap wide, so the range join becomes an equi-join.
    burst_buckets = bursts.select(
        *REPEAT_KEY,
        F.explode(period_indices_between("start_time", "end_time", gap)).alias("_slot"),
        "start_time",
        "end_time",
        "row_count",
        F.col("kept.seq").alias("kept_seq"),
        F.col("kept.price").alias("kept_price"),
    )
    bucketed_events = timed_events.withColumn("_slot", period_index("event_time", gap))
    return lookup(
        bucketed_events,
        burst_buckets,
        [*REPEAT_KEY, "_slot"],
        "inner",
        nulls_match=True,
    ).drop("_slot")
