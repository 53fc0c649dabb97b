"""Data quality checks for the combined event log: column profiles, lateness, anomalies and reconciliation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import all_not_null, sum_money
from tillroll.functions.times import to_micros, micros_between, utc_date, utc_month
from tillroll.operators.distributions import (
    date_spine,
    contains_position,
    ranked_values,
)
from tillroll.operators.joins import lookup, union_all
from tillroll.operators.ordered import max_before, with_ordered_scans
from tillroll.operators.products import best_records
from tillroll.operators.repeats import drop_repeats
from tillroll.runtime import checkpoint, checkpoint_and_measure

LATENESS_THRESHOLDS = {
    "minute": timedelta(minutes=1),
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
}
OUTLIER_FACTOR = 3
VOLUME_FACTOR = 1.5
BASELINE_WEEK_OFFSETS = (-3, -2, -1, 1, 2, 3)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and number of singleton values.

    Each column is scanned and aggregated separately, which adds up to one full scan in a columnar format.
    """
    return union_all(_profile_column(df, name) for name in df.columns)


def compute_daily_lateness(event_log: DataFrame) -> DataFrame:
    """Summarize lateness per UTC day, measuring each event against the latest event time loaded before it."""
    timestamped = event_log.filter(F.col("event_time").isNotNull()).select(
        "seq", "event_time"
    )
    lateness = F.greatest(micros_between("event_time", "newest"), F.lit(0))
    return (
        with_ordered_scans(
            timestamped, [], ["seq"], newest=max_before(F.col("event_time"))
        )
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("events"),
            *(
                F.count_if(lateness > to_micros(threshold)).alias(f"late_over_{name}")
                for name, threshold in LATENESS_THRESHOLDS.items()
            ),
            F.max(lateness).alias("max_lateness_us"),
        )
    )


def find_volume_anomalies(
    events: DataFrame, factor: float = VOLUME_FACTOR
) -> DataFrame:
    """Find UTC days whose event count is over ``factor`` times above or below that weekday's count in nearby weeks.

    ``low`` suggests an outage or a missing file; ``high`` suggests a promotion, a crawler or a duplicate load. A day
    must deviate from both the preceding and following weeks, so a lasting level shift is not flagged. The date spine
    spans the first to the last day that is not low, so a row with a bad timestamp does not extend it.
    """
    event_date = F.col("event_date")
    volume = F.zeroifnull("events")
    by_date = events.filter(F.isnotnull("event_time")).groupBy(
        utc_date("event_time").alias("event_date")
    )
    daily_counts = checkpoint(by_date.agg(F.count("*").alias("events")))
    is_low = volume * factor < F.col("least")
    is_high = volume > factor * F.col("most")

    active_dates = date_spine(
        daily_counts.join(_compute_baseline_volumes(daily_counts), "event_date").filter(
            ~is_low
        ),
        "event_date",
    )
    calendar = checkpoint(
        active_dates.withColumn("running", F.lit(True)).join(
            daily_counts, "event_date", "full"
        )
    )
    return (
        calendar.join(
            _compute_baseline_volumes(calendar.filter(F.col("running") & (volume > 0))),
            "event_date",
        )
        .filter(is_low | is_high)
        .select(
            event_date,
            volume.alias("events"),
            F.when(is_low, F.col("least"))
            .otherwise(F.col("most"))
            .alias("usual_events"),
            F.when(is_low, "low").otherwise("high").alias("verdict"),
        )
    )


def _compute_baseline_volumes(daily_counts: DataFrame) -> DataFrame:
    """Compute each day's baseline from two same-weekday medians: the preceding weeks and the following weeks.

    ``least`` is the smaller median and ``most`` the larger. Each median requires at least two days with events.
    """
    week_offset = F.col("weeks")
    return (
        daily_counts.withColumn("weeks", F.explode(F.lit(list(BASELINE_WEEK_OFFSETS))))
        .groupBy(
            F.date_add("event_date", 7 * week_offset).alias("event_date"),
            week_offset > 0,
        )
        .agg(F.when(F.count("*") >= 2, F.median("events")).alias("usual"))
        .groupBy("event_date")
        .agg(F.min("usual").alias("least"), F.max("usual").alias("most"))
    )


def find_price_outliers(
    event_log: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Find events whose price is not positive, or is over ``factor`` times above or below the product's median.

    ``usual_price`` is the lower median of the product's positive prices.
    """
    price = F.col("price")
    median_price = F.col("usual_price")
    priced_events = event_log.filter(all_not_null("product_id", "price")).select(
        "seq", "product_id", "price"
    )
    medians = (
        ranked_values(priced_events.filter(price > 0), ["product_id"], "price")
        .filter(contains_position(F.floor((F.col("group_rows") - 1) / 2)))
        .select("product_id", price.alias("usual_price"))
    )
    reason = (
        F.when(price <= 0, "not_positive")
        .when(price > factor * median_price, "high")
        .when(median_price > factor * price, "low")
    )
    return (
        lookup(priced_events, medians, ["product_id"])
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )


def reconcile_monthly_totals(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report row counts and price totals before and after deduplication, plus enrichment coverage, per UTC month.

    Events are pre-aggregated by month and product before the catalogue join to avoid skew from hot keys.
    """
    month = utc_month("event_time").alias("event_month")
    is_time_null = F.isnull("event_time")
    kept_rows = F.col("kept_rows")
    # Events with a null timestamp are never dropped, so the raw scan counts them as both raw and kept.
    raw = events.select(
        month,
        "price",
        F.when(is_time_null, F.col("product_id")),
        F.lit(True),
        is_time_null,
    )
    deduplicated = drop_repeats(events, timed_only=True).select(
        month, "price", "product_id", F.lit(False), F.lit(True)
    )
    by_product = (
        raw.union(deduplicated)
        .toDF("event_month", "price", "product_id", "raw", "kept")
        .groupBy("event_month", "product_id")
        .agg(
            *(F.count_if(stage).alias(f"{stage}_rows") for stage in ("raw", "kept")),
            *(
                F.sum(F.when(F.col(stage), F.col("price"))).alias(f"{stage}_total")
                for stage in ("raw", "kept")
            ),
        )
    )
    # Every product with a record has a score, even if all its attributes are null.
    coverage_cols = {
        "matched_rows": "score",
        "categorized_rows": "category_code",
        "branded_rows": "brand",
    }
    flags = (F.isnotnull(column).alias(name) for name, column in coverage_cols.items())
    products = checkpoint_and_measure(
        best_records(catalog).select("product_id", *flags)
    )
    return (
        by_product.join(products.join_side, "product_id", "left")
        .groupBy("event_month")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum(F.col("raw_rows") - kept_rows).alias("dropped_rows"),
            F.sum(kept_rows).alias("kept_rows"),
            *(
                F.sum(F.when(F.col(name), kept_rows).otherwise(0)).alias(name)
                for name in coverage_cols
            ),
            *(sum_money(name).alias(name) for name in ("raw_total", "kept_total")),
        )
    )


def _profile_column(df: DataFrame, name: str) -> DataFrame:
    value_counts = df.groupBy(F.col(name).alias("value")).agg(
        F.count("*").alias("rows")
    )
    row_count = F.col("rows")
    is_not_null = F.col("value").isNotNull()
    return value_counts.agg(
        F.lit(name).alias("column_name"),
        F.zeroifnull(F.sum(row_count)).alias("row_count"),
        F.zeroifnull(F.sum(F.when(~is_not_null, row_count))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.zeroifnull(F.max(F.when(is_not_null, row_count))).alias("top_count"),
        F.count_if(is_not_null & (row_count == 1)).alias("single_count"),
    )
