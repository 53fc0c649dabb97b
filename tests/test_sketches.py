"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import make_catalog_df, collect_rows, snapshot_folder, fetch_sql_rows
from tillroll.analytics import queries, sketches
from tillroll.operators.joins import union_all
from tillroll.operators.sql import DAY, enriched


@pytest.fixture(params=["sf0.1", "odd_snapshot", "empty_snapshot"])
def folder(request):
    return (
        snapshot_folder(request.param)
        if request.param == "sf0.1"
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_users(spark, folder):
    exact = fetch_sql_rows(
        f"""
        SELECT level, period, count(*), count(DISTINCT user_id)
        FROM (
            SELECT user_id, unnest(['day', 'month', 'all']) AS level,
                   unnest([strftime({DAY}, '%Y-%m-%d'), strftime({DAY}, '%Y-%m'), 'all']) AS period
            FROM shop_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
        )
        GROUP BY ALL ORDER BY ALL
        """,
        folder,
    )
    estimated = sorted(collect_rows(queries.approx_distinct_users(spark, folder)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.03
    )


def test_approx_price_quantiles(spark, folder):
    sql = f"SELECT category_id, list(price) FROM {enriched('shop_events')} WHERE price IS NOT NULL GROUP BY 1"
    prices_by_category = dict(fetch_sql_rows(sql, folder))
    estimated = collect_rows(queries.approx_price_quantiles(spark, folder))
    assert (
        len(estimated)
        == len({row[:2] for row in estimated})
        == len(sketches.PERCENTILES) * len(prices_by_category)
    )
    for category, percentile, row_count, estimate in estimated:
        assert row_count == len(prices_by_category[category])
        assert estimate in prices_by_category[category]
        assert (
            100 * sum(price < estimate for price in prices_by_category[category])
            <= (percentile + 0.5) * row_count
        )
        assert (
            100 * sum(price <= estimate for price in prices_by_category[category])
            >= (percentile - 0.5) * row_count
        )


def check_heavy_products(estimated, counts):
    total = sum(counts.values())
    assert {row[0] for row in estimated} >= {
        product for product, count in counts.items() if count >= 0.002 * total
    }
    for product, estimate, total_rows in estimated:
        assert total_rows == total
        assert counts[product] >= 0.001 * total
        assert abs(estimate - counts[product]) <= 0.001 * total


def test_heavy_hitter_products(spark, folder):
    counts = fetch_sql_rows(
        "SELECT product_id, count(*) FROM shop_events WHERE product_id IS NOT NULL GROUP BY 1",
        folder,
    )
    check_heavy_products(
        collect_rows(queries.approx_heavy_products(spark, folder)), dict(counts)
    )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = F.col("id")
    product_id = (
        F.when(row_id % 500 == 0, -1)
        .when(row_id % 1_001 == 1, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
        .cast("int")
    )
    events_df = spark.range(600_000, numPartitions=7).select(
        product_id.alias("product_id")
    )
    estimated = collect_rows(sketches.find_heavy_hitter_products(events_df))
    assert {row[0] for row in estimated} == {-1, -3}
    check_heavy_products(
        estimated, dict(collect_rows(events_df.groupBy("product_id").count()))
    )


def check_overlaps(estimated, users_by_department):
    audiences = {
        department: set(user_ids)
        for department, user_ids in users_by_department.items()
    }
    assert sorted(row[:2] for row in estimated) == list(
        combinations(sorted(audiences), 2)
    )
    for left, right, estimated_union, estimated_intersection in estimated:
        exact_union = len(audiences[left] | audiences[right])
        assert 0 <= estimated_intersection <= estimated_union
        assert abs(estimated_union - exact_union) <= 0.04 * exact_union
        assert (
            abs(estimated_intersection - len(audiences[left] & audiences[right]))
            <= 0.04 * exact_union
        )


def test_approx_audience_overlap(spark, folder):
    audiences = fetch_sql_rows(
        f"""
        SELECT split_part(category_code, '.', 1) AS department, list(DISTINCT user_id) FROM {enriched("shop_events")}
        WHERE department <> '' AND user_id IS NOT NULL GROUP BY 1
        """,
        folder,
    )
    check_overlaps(
        collect_rows(queries.approx_audience_overlap(spark, folder)), dict(audiences)
    )


def test_audience_overlap_when_cardinality_far_exceeds_sketch_size(spark):
    audiences = {
        "a": range(400_000),
        "b": range(300_000, 500_000),
        "c": range(900_000, 900_010),
    }
    catalog_df = make_catalog_df(
        spark,
        [(ord(department), None, f"{department}.x", None) for department in audiences],
    )
    events_df = union_all(
        spark.range(user_ids.start, user_ids.stop)
        .toDF("user_id")
        .withColumn("product_id", F.lit(ord(department)))
        for department, user_ids in audiences.items()
    )
    check_overlaps(
        collect_rows(sketches.estimate_audience_overlap(events_df, catalog_df)),
        audiences,
    )
