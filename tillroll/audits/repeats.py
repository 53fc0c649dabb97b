"""Audits of what deduplication drops and why, for tracing clients that send duplicate events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import micros_between
from tillroll.operators.ordered import with_blocks
from tillroll.operators.repeats import REPEAT_KEY, burst_events, with_gaps
from tillroll.runtime import checkpoint

CANDIDATE_GAPS_MS = (0, 500, 1_000, 2_000, 5_000, 60_000)


def find_dropped_events(event_log: DataFrame) -> DataFrame:
    """Map each event dropped by deduplication to the event retained in its place."""
    return (
        burst_events(event_log)
        .filter(F.col("seq") != F.col("kept_seq"))
        .select(
            "seq",
            "kept_seq",
            micros_between("start_time", "event_time").alias("delay_us"),
            (~F.col("price").eqNullSafe(F.col("kept_price"))).alias("price_differs"),
        )
    )


def summarize_bursts(event_log: DataFrame) -> DataFrame:
    """Return one row per burst of two or more events, listing the ``seq`` of all its members.

    For large bursts, the list is built per block in parallel and the partial strings are then concatenated.
    """
    members = checkpoint(burst_events(event_log))
    summaries = members.groupBy(
        "kept_seq", *REPEAT_KEY, "start_time", "end_time", "row_count"
    ).agg(F.count_distinct("price").alias("distinct_prices"))
    member_lists = (
        with_blocks(members.select("kept_seq", "seq"), ["kept_seq"], ["seq"], "block")
        .groupBy("kept_seq", "block")
        .agg(_join_with_commas(F.sort_array(F.collect_list("seq"))).alias("piece"))
        .groupBy("kept_seq")
        .agg(
            _join_with_commas(
                F.sort_array(F.collect_list(F.struct("block", "piece")))["piece"]
            ).alias("member_seqs")
        )
    )
    return summaries.join(member_lists, "kept_seq").drop("kept_seq")


def compute_gap_sensitivity(
    event_log: DataFrame, gaps_ms: Sequence[int] = CANDIDATE_GAPS_MS
) -> DataFrame:
    """Count the events deduplication would drop and keep per event type and gap threshold, in a single pass."""
    dropped_counts = (
        F.struct(
            F.lit(gap_ms).alias("gap_ms"),
            F.count_if(F.col("gap_us") <= gap_ms * 1_000).alias("dropped_rows"),
        )
        for gap_ms in gaps_ms
    )
    return (
        with_gaps(event_log)
        .groupBy("event_type")
        .agg(F.count("*").alias("rows"), F.array(*dropped_counts).alias("dropped"))
        .select("event_type", "rows", F.inline("dropped"))
        .select(
            "event_type",
            "gap_ms",
            "dropped_rows",
            (F.col("rows") - F.col("dropped_rows")).alias("kept_rows"),
        )
    )


def _join_with_commas(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")
