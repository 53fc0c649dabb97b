"""Tests that block-wise windows match native window functions regardless of block boundaries."""

from __future__ import annotations

import random
import time
from datetime import date

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    get_final_plan,
    get_max_task_share,
    collect_rows,
    settings,
)
from tillroll.operators import ordered
from tillroll.operators.distributions import (
    date_spine,
    interpolated_quantile,
    ranked_values,
)
from tillroll.runtime import (
    MAX_BLOCKS,
    SAMPLE_ONE_IN,
    SKEW_TABLE_BYTES,
    create_small_frame,
)


@pytest.fixture
def frame(spark):
    choice = random.Random(1).choice
    keys = [choice(["hot", "hot", "hot", "", None, f"rare{n}"]) for n in range(200)]
    rows = [
        (key, choice([0, 1, None]), n**3 - 500, choice([-2, 5, 9, None, None]))
        for n, key in enumerate(keys)
    ]
    return create_small_frame(
        spark, rows, "key string, major int, minor long, value int"
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize(
    ("one_in", "max_blocks"), [(1, 1_000), (1, 7), (4, 1_000), (1_000_000, 1_000)]
)
def test_ordered_scans_match_native_window_functions(
    spark, frame, keys, one_in, max_blocks
):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("major", "minor")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "previous": (ordered.previous(value), F.lag(value).over(window)),
        "following": (ordered.following(value), F.lead(value).over(window)),
        "sum": (
            ordered.sum_before(value),
            F.zeroifnull(F.sum(value).over(preceding_window)),
        ),
        "rows": (ordered.rows_before(), F.count("*").over(preceding_window)),
        "max": (ordered.max_before(value), F.max(value).over(preceding_window)),
        "min": (ordered.min_before(value), F.min(value).over(preceding_window)),
        "total": (
            ordered.group_total(value),
            F.sum(value).over(Window.partitionBy(*keys)),
        ),
    }
    scans = {name: scan for name, (scan, _) in cases.items()}
    with settings(
        spark, {SAMPLE_ONE_IN.key: str(one_in), MAX_BLOCKS.key: str(max_blocks)}
    ):
        result = ordered.with_ordered_scans(frame, keys, ["major", "minor"], **scans)
    assert_rows(
        result,
        collect_rows(
            frame.withColumns(
                {name: native_expr for name, (_, native_expr) in cases.items()}
            )
        ),
    )


def test_rows_are_numbered_without_gaps(spark, any_scale):
    seqs = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]
    numbered_df = ordered.number_rows(
        create_small_frame(spark, [(seq,) for seq in reversed(seqs)], "seq long"),
        ["seq"],
        "n",
    )
    assert_rows(numbered_df, enumerate(seqs, start=1))


def test_block_count_is_bounded(spark):
    with settings(spark, {SAMPLE_ONE_IN.key: "1", MAX_BLOCKS.key: "50"}):
        blocks_df = ordered.with_blocks(spark.range(10_000), [], ["id"], "block")
    assert 20 < blocks_df.select("block").distinct().count() <= 51


def test_block_boundaries_respect_byte_limit(spark):
    df = spark.range(2_000).withColumn("text", F.repeat(F.lit("x"), 2_000))
    with settings(spark, {SAMPLE_ONE_IN.key: "1", SKEW_TABLE_BYTES.key: "100000"}):
        blocks_df = ordered.with_blocks(df, [], ["id", "text"], "block")
    assert 20 < blocks_df.select("block").distinct().count() <= 50


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_max_block_count_plans_quickly_without_nested_loop_join(spark, keys):
    df = spark.range(MAX_BLOCKS.default).withColumn("key", F.col("id") % 3)
    with settings(spark, {SAMPLE_ONE_IN.key: "1"}):
        numbered_df = ordered.number_rows(df, ["id"], "n", keys)
    start_time = time.monotonic()
    numbered_df.explain()
    assert time.monotonic() - start_time < 5
    assert "NestedLoop" not in get_final_plan(numbered_df)
    native_row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    assert_rows(numbered_df, collect_rows(df.select(native_row_number.alias("n"), "*")))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_skewed_group_is_distributed_across_tasks(spark, keys):
    df = spark.range(60_000).withColumn(
        "key", F.when(F.col("id") > 50_000, F.col("id"))
    )
    with settings(spark, {SAMPLE_ONE_IN.key: "100"}):
        assert get_max_task_share(ordered.number_rows(df, ["id"], "n", keys)) < 0.2


@pytest.mark.parametrize("fraction", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_quantiles_match_numpy(spark, any_scale, fraction):
    groups = {"one": [4], "ties": [1, 1, 1, 8, 8, -3], None: list(range(0, 99, 7))}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranked_df = ranked_values(
        create_small_frame(spark, rows, "key string, value int"), ["key"], "value"
    )
    result = dict(
        collect_rows(
            ranked_df.groupBy("key").agg(interpolated_quantile("value", fraction))
        )
    )
    assert result == pytest.approx(
        {key: np.quantile(values, fraction) for key, values in groups.items()}
    )


def test_date_spine_fills_missing_dates(spark):
    dates_df = create_small_frame(
        spark, [(date(2024, 3, 1),), (None,), (date(2024, 2, 28),)], "day date"
    )
    assert_rows(
        date_spine(dates_df, "day"),
        [(date(2024, 2, 28),), (date(2024, 2, 29),), (date(2024, 3, 1),)],
    )
