"""Skew-resistant many-to-one joins and union helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime import (
    BROADCAST_BYTES,
    HOT_KEYS,
    SAMPLE_ONE_IN,
    SKEW_TABLE_BYTES,
    MeasuredFrame,
    checkpoint,
    fits_broadcast,
    checkpoint_and_measure,
    row_bytes,
    sort_partition_count,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, preserving the column order of ``left``. Set ``nulls_match`` for a null-safe join."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with at most one row per key, using a left, inner, semi or anti join.

    The dimension is materialised once and measured. If it fits in ``spark.tillroll.broadcastBytes``, it is
    broadcast and the facts are not shuffled. Otherwise only its hot-key rows are broadcast, and the
    remaining, evenly distributed facts use a shuffle join. Unlike salting, this also keeps exact
    duplicate rows distributed, and partitioning is deterministic across task retries.

    Hot keys are estimated from a sample. If the facts are expensive to compute, pass a cheaper DataFrame
    with a similar key distribution as ``skew_from`` to sample instead.
    """
    measured_dim = (
        dimension
        if isinstance(dimension, MeasuredFrame)
        else checkpoint_and_measure(dimension)
    )
    if measured_dim.is_small:
        return join_on(facts, F.broadcast(measured_dim.frame), keys, how, nulls_match)
    split = _HotKeySplit.of(facts, keys, facts if skew_from is None else skew_from)
    return split.join(measured_dim.frame, how, nulls_match)


def lookup_by_popularity(
    facts: DataFrame,
    dimension: MeasuredFrame,
    keys: Sequence[str],
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a left ``lookup`` that minimises shuffling of a wide fact table.

    If the dimension exceeds ``spark.tillroll.broadcastBytes``, its most referenced rows are broadcast up to that
    limit, and only facts with rarer keys use a shuffle join. This requires counting the keys of ``facts`` or
    ``skew_from``. Unshuffled facts also keep their row order, which preserves their compression ratio on disk.
    """
    spark = facts.sparkSession
    if dimension.is_small or not fits_broadcast(spark, 1):
        return lookup(facts, dimension, keys, skew_from=skew_from)
    key_counts = (
        (facts if skew_from is None else skew_from)
        .groupBy(*keys)
        .agg(F.count("*").alias("_uses"))
    )
    # Null or unmatched keys can also be frequent, so keep them with null dimension attributes.
    dim_with_counts = checkpoint(join_on(key_counts, dimension.join_side, keys, "left"))
    # n fact rows have fewer than sqrt(2n) distinct key frequencies, so this unpartitioned window is small.
    cumulative_bytes = F.sum(F.sum(row_bytes(dimension.frame.schema))).over(
        Window.orderBy(F.desc("_uses"))
    )
    frequency_tiers = dim_with_counts.groupBy("_uses").agg(
        cumulative_bytes.alias("_bytes")
    )
    (min_frequency,) = (
        frequency_tiers.filter(F.col("_bytes") <= BROADCAST_BYTES.of(spark))
        .agg(F.min("_uses"))
        .first()
    )
    if min_frequency is None:
        return lookup(facts, dimension, keys, skew_from=skew_from)
    hot_dim = F.broadcast(
        dim_with_counts.filter(F.col("_uses") >= min_frequency).drop("_uses")
    )
    cold_facts, cold_dim = (
        join_on(side, hot_dim, keys, "anti", True) for side in (facts, dimension.frame)
    )
    cold_joined = join_on(cold_facts, cold_dim.hint("merge"), keys, "left")
    return join_on(facts, hot_dim, keys, "inner", nulls_match=True).unionByName(
        cold_joined
    )


def lookup_after(
    transform: Callable[[DataFrame], DataFrame],
    facts: DataFrame,
    dimension: MeasuredFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Perform a left ``lookup`` on ``transform(facts)``, where the transform's grouping columns include ``keys``.

    If a shuffle join is needed, the transform and the join share a single shuffle of the facts.
    """
    if dimension.is_small:
        return lookup(transform(facts), dimension, keys)
    split = _HotKeySplit.of(facts, keys, facts)
    transformed = replace(
        split,
        hot=transform(split.hot),
        others=transform(split.others.repartition(*keys)),
    )
    return transformed.join(dimension.frame, "left")


@contextmanager
def repeated_lookup(
    facts: DataFrame, keys: Sequence[str], times: int = 1
) -> Iterator[Callable[[MeasuredFrame], DataFrame]]:
    """Yield a left ``lookup`` function that joins the same checkpointed ``facts`` to a new dimension per iteration.

    Every broadcast goes through the driver, so all ``times`` dimensions share one
    ``spark.tillroll.broadcastBytes`` budget. If it is exceeded, the facts are shuffled once and cached until
    the ``with`` block exits.
    """
    split: _HotKeySplit | None = None

    def join_dimension(dimension: MeasuredFrame) -> DataFrame:
        nonlocal split
        if fits_broadcast(facts.sparkSession, times * dimension.size):
            return lookup(facts, dimension, keys)
        if split is None:
            split = _HotKeySplit.of(facts, keys, facts)
            cold_facts = split.others.repartition(*keys).sortWithinPartitions(*keys)
            split = replace(split, hot=split.hot.persist(), others=cold_facts.persist())
        return split.join(dimension.frame, "left")

    try:
        yield join_dimension
    finally:
        if split is not None:
            split.hot.unpersist()
            split.others.unpersist()


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame]:
    """Return the hot-key rows (None if sampling finds no hot keys) and the remaining rows, repartitioned by key.

    The same sample determines the partition count, so that one task can sort each partition. The session's shuffle
    partition count does not scale with the data, and adaptive execution cannot split a partition of a grouping.
    """
    spark = df.sparkSession
    # Rebalance to avoid writing one small checkpoint file per task of a large scan.
    key_sample = checkpoint_and_measure(_sample_keys(df, keys).hint("rebalance"))
    split = _HotKeySplit.by_sample(df, key_sample.frame)
    num_partitions = sort_partition_count(
        spark, key_sample.rows * SAMPLE_ONE_IN.of(spark)
    )
    cold_rows = (
        split.others.repartition(num_partitions, *keys)
        if num_partitions
        else split.others.repartition(*keys)
    )
    return split.hot if split.busiest.rows else None, cold_rows


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).sample(
        fraction=1 / SAMPLE_ONE_IN.of(df.sparkSession), seed=0
    )


@dataclass(frozen=True)
class _HotKeySplit:
    """A fact table split into rows with hot keys (listed in ``busiest``) and all other rows.

    There are at most ``spark.tillroll.hotKeys`` hot keys. Broadcasts of the keys and of their dimension rows are each
    capped at ``spark.tillroll.skewTableBytes``; any remaining skew is left to adaptive execution.
    """

    busiest: MeasuredFrame
    hot: DataFrame
    others: DataFrame

    @classmethod
    def of(
        cls, facts: DataFrame, keys: Sequence[str], skew_from: DataFrame
    ) -> _HotKeySplit:
        return cls.by_sample(facts, _sample_keys(skew_from, keys))

    @classmethod
    def by_sample(cls, facts: DataFrame, key_sample: DataFrame) -> _HotKeySplit:
        spark = facts.sparkSession
        keys = key_sample.columns
        key_counts = (
            key_sample.groupBy(*keys)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > 1)
        )
        cumulative_bytes = F.sum(row_bytes(key_sample.schema)).over(
            Window.orderBy(F.desc("_rows"), *keys)
        )
        top_keys = (
            key_counts.orderBy(F.desc("_rows"))
            .limit(HOT_KEYS.of(spark))
            .withColumn("_bytes", cumulative_bytes)
        )
        # Checkpoint so that both sides of the split use the same set of hot keys.
        hot_keys = checkpoint_and_measure(
            top_keys.filter(F.col("_bytes") <= SKEW_TABLE_BYTES.of(spark)).select(*keys)
        )
        if not hot_keys.rows:
            return cls(hot_keys, facts.limit(0), facts)
        broadcast_keys = F.broadcast(hot_keys.frame)
        return cls(
            hot_keys,
            *(
                join_on(facts, broadcast_keys, keys, how, nulls_match=True)
                for how in ("semi", "anti")
            ),
        )

    def join(
        self, dimension: DataFrame, how: str, nulls_match: bool = False
    ) -> DataFrame:
        keys = self.busiest.frame.columns
        cold_joined = join_on(
            self.others, dimension.hint("merge"), keys, how, nulls_match
        )
        if not self.busiest.rows:
            return cold_joined
        hot_dim = checkpoint_and_measure(
            join_on(
                dimension, F.broadcast(self.busiest.frame), keys, "semi", nulls_match
            )
        )
        strategy = (
            "broadcast"
            if hot_dim.size <= SKEW_TABLE_BYTES.of(dimension.sparkSession)
            else "merge"
        )
        return join_on(
            self.hot, hot_dim.frame.hint(strategy), keys, how, nulls_match
        ).unionByName(cold_joined)
