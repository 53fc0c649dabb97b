"""Window functions for groups too large for one task, up to an entire table.

A standard window sorts each group in a single task, which adaptive execution cannot split. ``with_ordered_scans``
samples rows as range boundaries to split each group into blocks in proportion to its size: a crawler's session
may span thousands of blocks, while a typical session is not split. The window runs within each block, and the
contribution of the other blocks comes from a small table of block summaries. Rows are shuffled once, and the
result is identical to that of a standard window regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on
from tillroll.runtime import (
    MAX_BLOCKS,
    SAMPLE_ONE_IN,
    SKEW_TABLE_BYTES,
    MeasuredFrame,
    evaluate_once,
    checkpoint_and_measure,
)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into three steps for block-wise evaluation."""

    value: Column
    # Applied to the rows within a block, and again to the group's block summaries.
    window: Callable[[Column, WindowSpec], Column]
    # Aggregates a block to a single value, given each row's value and sort position.
    summary: Callable[[Column, Column], Column]
    # Merges the block-local result with the carry from the other blocks.
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> Scan:
    """Build a lag scan: the previous row's value, or null for a group's first row."""
    return _offset_scan(value, F.lag, F.max_by)


def following(value: Column) -> Scan:
    """Build a lead scan: the next row's value, or null for a group's last row."""
    return _offset_scan(value, F.lead, F.min_by)


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum over all preceding rows, or 0 if there are none."""
    return _cumulative_scan(
        value,
        F.sum,
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


def rows_before() -> Scan:
    """Build a scan for the number of preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum over all preceding rows, or null if there are none."""
    return _cumulative_scan(value, F.max, F.greatest)


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum over all preceding rows, or null if there are none."""
    return _cumulative_scan(value, F.min, F.least)


def group_total(value: Column) -> Scan:
    """Build a scan for the sum over the entire group."""
    return Scan(
        value,
        window=lambda column, spec: F.sum(column).over(
            spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summary=lambda column, _position: F.sum(column),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def _offset_scan(value: Column, offset_fn: Callable, summary_fn: Callable) -> Scan:
    # Wrap the value in a struct to distinguish a null in the adjacent row from no adjacent row in this block.
    return Scan(
        F.struct(value.alias("value")),
        window=lambda column, spec: offset_fn(column).over(spec),
        summary=summary_fn,
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _cumulative_scan(value: Column, agg_fn: Callable, combine_fn: Callable) -> Scan:
    return Scan(
        value,
        window=lambda column, spec: agg_fn(column).over(
            spec.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda column, _position: agg_fn(column),
        combine=combine_fn,
    )


def with_ordered_scans(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Null keys compare equal, and empty ``keys`` treats all rows as one group. Rows that tie on ``order_by``
    share a block, so it should be unique or nearly unique within a group. ``df`` is read three times and
    shuffled once: checkpoint it first unless it is a plain table scan.
    """
    blocked = _assign_blocks(df, keys, order_by)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    local_results = blocked.select(
        *df.columns,
        "_block",
        *(
            scan.window(scan.value, block_window).alias(f"_near_{name}")
            for name, scan in scans.items()
        ),
    )
    cross_block_results = checkpoint_and_measure(
        _scan_across_blocks(blocked.filter("_is_cut"), keys, scans)
    )
    return join_on(
        local_results,
        cross_block_results.join_side,
        [*keys, "_block"],
        "left",
        nulls_match=True,
    ).select(
        *df.columns,
        *(
            scan.combine(F.col(f"_near_{name}"), F.col(f"_far_{name}")).alias(name)
            for name, scan in scans.items()
        ),
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Prepend a one-based row number ordered by ``order_by``, either globally or within each group of ``keys``."""
    indexed = with_ordered_scans(df, keys, order_by, _earlier=rows_before())
    return indexed.select((F.col("_earlier") + 1).alias(output_col), *df.columns)


def with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a block id, non-decreasing along ``order_by``, that splits large groups into task-sized ranges."""
    return _assign_blocks(df, keys, order_by).select(
        *df.columns, F.col("_block").alias(output_col)
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``_position`` (sort key), ``_is_cut`` (group is split) and ``_block`` (count of boundaries up to the row)."""
    df = df.withColumn("_position", F.struct(*order_by))
    # Hash collisions are harmless: the colliding groups just share boundaries.
    hash_cols = [F.xxhash64(*keys).alias("_group")] if keys else []
    boundaries = _sample_boundaries(df.select(*hash_cols, "_position"))
    output_cols = [*df.columns, "_is_cut"]
    sorted_boundaries = F.sort_array(F.collect_list("_position")).alias("_cuts")
    if keys:
        group_boundaries = F.broadcast(
            boundaries.frame.groupBy("_group").agg(sorted_boundaries)
        )
        df = join_on(df.select("*", *hash_cols), group_boundaries, ["_group"], "left")
    else:
        df = df.withColumn("_cuts", boundaries.frame.agg(sorted_boundaries).scalar())
    df = df.withColumn("_is_cut", F.isnotnull("_cuts") if keys else F.lit(True))

    # Unroll the binary search so that it stays in whole-stage codegen.
    block_id = F.col("_block")
    df = df.withColumn("_block", F.lit(0))
    for bit in reversed(range(max(boundaries.rows, 1).bit_length())):
        candidate_id = block_id + 2**bit
        reached_boundary = F.get("_cuts", candidate_id - 1) <= F.col("_position")
        df = df.withColumn(
            "_block", F.when(reached_boundary, candidate_id).otherwise(block_id)
        )
    # Prevent the optimiser from inlining these steps via a join key, which would triple the expression size per step.
    return evaluate_once(df, output_cols, block_id)


def _sample_boundaries(positions: DataFrame) -> MeasuredFrame:
    """Sample one in ``spark.tillroll.sampleOneIn`` positions, downsampled to fit ``maxBlocks`` and ``skewTableBytes``."""
    spark = positions.sparkSession
    max_rows = MAX_BLOCKS.of(spark)
    max_bytes = SKEW_TABLE_BYTES.of(spark)
    # Rebalance to avoid writing one small checkpoint file per task of a large scan.
    boundaries = checkpoint_and_measure(
        positions.sample(fraction=1 / SAMPLE_ONE_IN.of(spark), seed=0).hint("rebalance")
    )
    seeds = count(1)
    while boundaries.rows > max_rows or boundaries.size > max_bytes:
        fraction = 0.9 * min(max_rows / boundaries.rows, max_bytes / boundaries.size)
        boundaries = checkpoint_and_measure(
            boundaries.frame.sample(fraction=fraction, seed=next(seeds))
        )
    return boundaries


def _scan_across_blocks(
    blocked: DataFrame, keys: Sequence[str], scans: Mapping[str, Scan]
) -> DataFrame:
    """Evaluate each scan over the group's block summaries, returning one row per block."""
    summaries = blocked.groupBy(*keys, "_block").agg(
        *(
            scan.summary(scan.value, F.col("_position")).alias(f"_summary_{name}")
            for name, scan in scans.items()
        )
    )
    # There is one row per block, so this window is small even if all rows belong to a single group.
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    return summaries.select(
        *keys,
        "_block",
        *(
            scan.window(F.col(f"_summary_{name}"), summary_window).alias(f"_far_{name}")
            for name, scan in scans.items()
        ),
    )
