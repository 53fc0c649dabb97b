"""Sessionize rows into runs: maximal sequences per key in which consecutive rows are at most a gap apart.

Spark's session windows find these runs and pre-aggregate rows with equal timestamps before the shuffle, but
they send all rows for a key to one task. To handle skew, time is first split into blocks, and rows near the
end of a block are replicated to the next, so a hot key is distributed over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import (
    to_micros,
    micros_between,
    period_index,
    period_indices_between,
    shift_timestamp,
)
from tillroll.operators.joins import split_hot_keys
from tillroll.runtime import checkpoint

# About one row in this many is close enough to the end of its block to be replicated to the next.
_GAPS_PER_BLOCK = 60

Measures = Mapping[str, Callable[[str], Column]]


def first_of_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    row_struct: Column,
) -> DataFrame:
    """Return one row per run with its keys and ``first``, the minimum of ``row_struct``.

    The first field of ``row_struct`` must be ``time_col``. A row exactly ``gap`` after the previous one
    continues the run. Rows with a null timestamp are excluded. Requires a single shuffle.
    """
    block_length = _block_length(gap)
    return (
        df.filter(F.col(time_col).isNotNull())
        .withColumn(
            "_block",
            F.explode(
                period_indices_between(
                    time_col, shift_timestamp(time_col, gap), block_length
                )
            ),
        )
        .groupBy(
            *keys,
            "_block",
            F.session_window(time_col, f"{to_micros(gap)} microseconds"),
        )
        .agg(F.min(row_struct).alias("first"))
        # A run that starts with a row replicated from the previous block is a continuation, so drop it.
        .filter(period_index(F.col("first")[time_col], block_length) == F.col("_block"))
        .select(*keys, "first")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures,
    having: Column | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's spans (``start_time`` to ``end_time``) that overlap or are at most ``gap`` apart.

    ``measures`` maps each additional column to its aggregate function, such as ``F.sum`` or ``F.min``.
    The result has the same columns as the input, so stored runs can be merged incrementally with new rows.
    ``having`` filters the result and is applied early to avoid checkpointing runs already known to fail it.

    Pre-aggregating before the shuffle sorts each task's entire input, which is only worthwhile for hot keys. Other
    keys are sorted after the shuffle, in partitions of about ``spark.tillroll.sortRows`` rows. They are partitioned by
    ``spread_by`` (default: all keys), as co-located rows compress better in both the shuffle and any output table.
    """
    _check_gap(gap)
    spread_by = spread_by or keys
    predicate = F.lit(True) if having is None else having
    hot_spans, other_spans = split_hot_keys(spans, spread_by)
    merged = _merge_by_session_window(other_spans, keys, gap, measures).filter(
        predicate
    )
    return (
        merged
        if hot_spans is None
        else merged.unionByName(
            _merge_in_blocks(hot_spans, keys, gap, measures, predicate)
        )
    )


def _merge_in_blocks(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    measures: Measures,
    predicate: Column,
) -> DataFrame:
    block_length = _block_length(gap)
    window_end = shift_timestamp("end_time", gap)
    start_block = period_index("start_time", block_length)
    replicated = spans.withColumn(
        "_block",
        F.explode(period_indices_between("start_time", window_end, block_length)),
    ).withColumns(
        {name: F.when(F.col("_block") == start_block, F.col(name)) for name in measures}
    )
    within_block = start_block == period_index(window_end, block_length)
    block_runs = checkpoint(
        _merge_by_session_window(replicated, [*keys, "_block"], gap, measures)
        .drop("_block")
        .filter(predicate | ~within_block)
    )
    # At most two runs per key and block cross a block boundary, so few remain to be merged by key alone.
    return block_runs.filter(within_block).unionByName(
        _merge_by_session_window(
            block_runs.filter(~within_block), keys, gap, measures
        ).filter(predicate)
    )


def _merge_by_session_window(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    window_seconds = (micros_between("start_time", "end_time") + to_micros(gap)).cast(
        "decimal(18,0)"
    ) / 1_000_000
    return (
        spans.groupBy(
            *keys, F.session_window("start_time", F.make_interval(secs=window_seconds))
        )
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
        )
        .drop("session_window")
    )


def _block_length(gap: timedelta) -> timedelta:
    _check_gap(gap)
    return gap * _GAPS_PER_BLOCK


def _check_gap(gap: timedelta) -> None:
    if gap <= timedelta(0):
        raise ValueError(f"The gap must be positive, not {gap}.")
