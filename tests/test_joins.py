"""Test that lookups match plain joins, broadcast only small tables, and avoid shuffling hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    get_final_plan,
    get_max_task_share,
    collect_rows,
    settings,
)
from tillroll.operators.joins import lookup, lookup_by_popularity, repeated_lookup
from tillroll.runtime import (
    BROADCAST_BYTES,
    SKEW_TABLE_BYTES,
    checkpoint,
    checkpoint_and_measure,
    create_small_frame,
)

FACTS = [("x", key) for key in [1] * 30 + [None] * 30 + [9] * 30 + [2, 2, 3, 8]]
DIMENSION = [(1, "one"), (2, "two"), (3, None), (4, "unused"), (None, "nobody")]


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, any_scale, how, nulls_match):
    fact_df = create_small_frame(spark, FACTS, "tag string, key int")
    dim_df = create_small_frame(spark, DIMENSION, "key int, name string")
    join_condition = (
        fact_df.key.eqNullSafe(dim_df.key) if nulls_match else fact_df.key == dim_df.key
    )
    expected_df = fact_df.join(dim_df, join_condition, how).drop(dim_df.key)
    assert_rows(
        lookup(fact_df, dim_df, ["key"], how, nulls_match), collect_rows(expected_df)
    )


@pytest.mark.parametrize(
    ("budget", "counted"),
    [(0, FACTS), (1, FACTS), (200, FACTS), (250, FACTS), (200, FACTS[-3:]), (200, [])],
)
def test_lookup_by_popularity_matches_left_join_for_any_hot_keys(
    spark, budget, counted
):
    fact_df, skew_source_df = (
        create_small_frame(spark, rows, "tag string, key int")
        for rows in (FACTS, counted)
    )
    dimension = checkpoint_and_measure(
        create_small_frame(spark, DIMENSION, "key int, name string")
    )
    name_by_key = {key: name for key, name in DIMENSION if key is not None}
    with settings(spark, {BROADCAST_BYTES.key: str(budget)}):
        assert not dimension.is_small
        joined_df = lookup_by_popularity(fact_df, dimension, ["key"], skew_source_df)
        assert_rows(joined_df, [(tag, key, name_by_key.get(key)) for tag, key in FACTS])


@pytest.mark.parametrize(("text_bytes", "shuffled"), [(10, False), (10_000, True)])
def test_broadcast_depends_on_byte_size_not_row_count(spark, text_bytes, shuffled):
    dim_df = spark.range(20).select(
        "id", F.struct(F.repeat(F.lit("x"), text_bytes).alias("text")).alias("nested")
    )
    with settings(spark, {BROADCAST_BYTES.key: "100000"}):
        assert (
            "SortMergeJoin" in get_final_plan(lookup(spark.range(100), dim_df, ["id"]))
        ) == shuffled


@pytest.mark.parametrize(
    ("key_bytes", "value_bytes", "broadcasts"),
    [(1, 1, 3), (1, 5_000, 2), (5_000, 1, 0)],
)
def test_hot_key_broadcasts_respect_size_limit(
    spark, key_bytes, value_bytes, broadcasts
):
    fact_df = create_small_frame(
        spark, [("k" * key_bytes,)] * 100 + [("rare",)], "key string"
    )
    dim_df = create_small_frame(
        spark, [("k" * key_bytes, "v" * value_bytes)], "key string, value string"
    )
    with settings(spark, {**LARGE_SCALE_CONF, SKEW_TABLE_BYTES.key: "1000"}):
        joined_df = lookup(fact_df, dim_df, ["key"])
        assert get_final_plan(joined_df).count("BroadcastHashJoin") == broadcasts
        assert_rows(joined_df, collect_rows(dim_df) * 100 + [("rare", None)])


def test_skewed_join_key_does_not_overload_one_task(spark):
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    fact_df = spark.range(30_000, numPartitions=8).withColumn("id", skewed_key)
    with settings(spark, LARGE_SCALE_CONF):
        assert get_max_task_share(lookup(fact_df, spark.range(30_000), ["id"])) < 0.15


def test_repeated_lookup_shuffles_fact_table_once(spark):
    fact_df = checkpoint(spark.range(1_000).select((F.col("id") % 100).alias("id")))
    with settings(spark, LARGE_SCALE_CONF), repeated_lookup(
        fact_df, ["id"]
    ) as join_dimension:
        for step in range(2):
            joined_df = join_dimension(
                checkpoint_and_measure(spark.range(100).withColumn("step", F.lit(step)))
            )
            assert_rows(joined_df, [(n % 100, step) for n in range(1_000)])
        # Only the dimension side of the join requires a shuffle.
        assert get_final_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
