"""Date spines and exact order statistics that avoid collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordered import group_total, with_ordered_scans, sum_before
from tillroll.runtime import checkpoint


def ranked_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct non-null value.

    ``rows`` is the value's frequency, ``rows_below`` counts rows with a smaller value, and
    ``group_rows`` counts all rows in the group with a non-null value.
    """
    counts = checkpoint(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("rows"))
    )
    rows = F.col("rows")
    return with_ordered_scans(
        counts,
        keys,
        [value_col],
        rows_below=sum_before(rows),
        group_rows=group_total(rows),
    )


def contains_position(position: Column) -> Column:
    """Check whether a ``ranked_values`` row covers the zero-based ``position`` in ascending order."""
    return (F.col("rows_below") <= position) & (
        position < F.col("rows_below") + F.col("rows")
    )


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Build an aggregate over ``ranked_values`` that computes a quantile using linear interpolation."""
    position = (F.col("group_rows") - 1) * quantile
    lower = F.max(F.when(contains_position(F.floor(position)), F.col(value_col)))
    upper = F.max(F.when(contains_position(F.ceil(position)), F.col(value_col)))
    return lower.cast("double") + (upper - lower).cast("double") * F.max(
        position - F.floor(position)
    )


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Generate one row per date from the minimum to the maximum of ``date_col``, inclusive."""
    bounds = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    return bounds.select(F.explode(F.sequence("first", "last")).alias(date_col))
