"""Approximate aggregations using mergeable sketches: each task shuffles a fixed-size summary instead of its rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.shop import all_not_null, department
from tillroll.functions.times import utc_date
from tillroll.operators.joins import union_all
from tillroll.operators.products import enrich
from tillroll.runtime import checkpoint

# 2^15 registers give a standard error of about 0.6% in 16 KB.
HLL_BITS = 15
PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of an estimated percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build an exact ``events`` count and a HyperLogLog sketch of ``users`` per UTC day, for known users only."""
    return (
        events.filter(all_not_null("user_id", "event_time"))
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", HLL_BITS).alias("users"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, per month and overall using only ``build_daily_user_sketches`` output."""
    day = F.col("event_date").cast("string")
    periods = {"day": day, "month": F.substring_index(day, "-", 2), "all": F.lit("all")}
    return (
        union_all(
            sketches.withColumns({"level": F.lit(level), "period": period})
            for level, period in periods.items()
        )
        .groupBy("level", "period")
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"),
        )
    )


def estimate_price_percentiles(
    events: DataFrame, catalog: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate price percentiles for each category. Every estimate is a price that occurs in the category."""
    cents = (F.col("price") * 100).cast("long")
    estimates = F.percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    return (
        enrich(events.filter(all_not_null("price")), catalog, ["category_id"])
        .groupBy("category_id")
        .agg(
            F.count("*").alias("priced_rows"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("cents"),
        )
        .select(
            "category_id",
            "priced_rows",
            F.explode("cents").alias("percentile", "cents"),
        )
        .select(
            "category_id",
            "percentile",
            "priced_rows",
            (F.col("cents").cast("decimal(10,0)") / 100)
            .cast("decimal(8,2)")
            .alias("price_estimate"),
        )
    )


def find_heavy_hitter_products(
    events: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate row counts for all products with at least ``min_share`` of events, and none with under half of that."""
    # A frequent-items sketch with m counters has an error below 3.5/m of the rows, which here is below min_share / 5.
    max_items_tracked = math.ceil(20 / min_share)
    k = math.ceil(2 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        events.filter(all_not_null("product_id"))
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("product_id", "rows_estimate"), "total_rows")
        .filter(F.col("rows_estimate") >= 0.75 * min_share * F.col("total_rows"))
    )


def estimate_audience_overlap(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of users for each pair of departments.

    Joins per-department sketches rather than user rows, and derives the intersection by inclusion-exclusion.
    """
    department_sketches = checkpoint(
        enrich(
            events.filter(all_not_null("user_id", "product_id")),
            catalog,
            ["category_code"],
        )
        .select(department().alias("department"), "user_id")
        .filter(all_not_null("department"))
        .groupBy("department")
        .agg(F.hll_sketch_agg("user_id", HLL_BITS).alias("users"))
        # An unpartitioned window is safe here because there is only one row per department.
        .withColumn("place", F.row_number().over(Window.orderBy("department")))
    )
    left = department_sketches.toDF("department_a", "users_a", "place")
    right = (
        department_sketches.toDF("department_b", "users_b", "own_place")
        .filter(F.col("own_place") > 1)
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("own_place") - 1)))
    )
    union_size = F.hll_sketch_estimate(F.hll_union("users_a", "users_b"))
    intersection_size = (
        F.hll_sketch_estimate("users_a") + F.hll_sketch_estimate("users_b") - union_size
    )
    return left.join(right, "place").select(
        "department_a",
        "department_b",
        union_size.alias("either_estimate"),
        F.greatest(F.lit(0), F.least(intersection_size, union_size)).alias(
            "both_estimate"
        ),
    )
