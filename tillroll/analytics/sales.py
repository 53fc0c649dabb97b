"""Revenue and price reports. All take raw events; the purchase reports deduplicate their input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.shop import (
    MONEY_TYPE,
    PURCHASE,
    all_not_null,
    is_event_type,
    sum_money,
    safe_divide,
)
from tillroll.functions.times import utc_date, utc_month
from tillroll.operators.distributions import (
    date_spine,
    interpolated_quantile,
    ranked_values,
)
from tillroll.operators.ordered import (
    following,
    group_total,
    with_ordered_scans,
    previous,
    rows_before,
)
from tillroll.operators.products import best_records, clean_and_enrich
from tillroll.operators.repeats import drop_repeats
from tillroll.runtime import checkpoint, stored
from tillroll.schemas import EVENT_COLUMNS

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def get_deduplicated_purchases(
    events: DataFrame, timed_only: bool = False
) -> DataFrame:
    """Return deduplicated purchases. Duplicates share an event type, so other events are dropped before the shuffle."""
    return drop_repeats(
        events.filter(is_event_type(PURCHASE)).select(*EVENT_COLUMNS),
        timed_only=timed_only,
    )


def daily_revenue(events: DataFrame) -> DataFrame:
    """Compute purchases, buyers, revenue and rolling 7-day revenue per UTC day, including days without purchases."""
    daily_totals = checkpoint(
        get_deduplicated_purchases(events, timed_only=True)
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(*_build_metric_columns("purchases", "buyers", "revenue"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    window_7d = Window.orderBy("event_date").rowsBetween(-6, Window.currentRow)
    return (
        date_spine(daily_totals, "event_date")
        .join(daily_totals, "event_date", "left")
        .fillna(0)
        .withColumn("revenue_per_buyer", safe_divide(F.col("revenue"), F.col("buyers")))
        .withColumn("revenue_7d", F.sum("revenue").over(window_7d).cast(MONEY_TYPE))
    )


def compute_category_rollup(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up purchases, buyers and revenue to each level of the dotted category code. Depth 0 is uncategorized."""
    code = F.nullif(F.col("category_code"), F.lit(""))
    depths = F.when(code.isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(1), F.size(F.split(code, r"\.")))
    )
    return (
        clean_and_enrich(
            events.filter(is_event_type(PURCHASE)), catalog, ["category_code"]
        )
        .withColumn("depth", F.explode(depths))
        .groupBy(
            F.call_function("substring_index", code, F.lit("."), F.col("depth")).alias(
                "category_path"
            ),
            "depth",
        )
        .agg(*_build_metric_columns("purchases", "buyers", "revenue"))
    )


def compute_brand_shares(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute revenue, revenue share and change from the previous calendar month per brand and UTC month."""
    brand_totals = (
        clean_and_enrich(
            events.filter(is_event_type(PURCHASE)), catalog, ["brand"], timed_only=True
        )
        .groupBy(utc_month("event_time").alias("event_month"), "brand")
        .agg(*_build_metric_columns("purchases", "revenue"))
    )
    revenue = F.col("revenue")
    brand_window = Window.partitionBy("brand").orderBy("event_month")
    is_consecutive = F.lag("event_month").over(brand_window) == F.add_months(
        "event_month", -1
    )
    return brand_totals.select(
        "*",
        safe_divide(
            revenue, F.sum(revenue).over(Window.partitionBy("event_month"))
        ).alias("share"),
        F.when(is_consecutive, revenue - F.lag(revenue).over(brand_window))
        .cast(MONEY_TYPE)
        .alias("revenue_change"),
    )


def get_top_products(
    events: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, breaking ties by lowest product id."""
    product_sales = (
        get_deduplicated_purchases(events)
        .groupBy("product_id")
        .agg(*_build_metric_columns("purchases", "revenue"))
    )
    # Spark also applies the row_number limit before the shuffle, so large categories do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy("category_id").orderBy(F.desc("revenue"), "product_id")
    )
    return (
        product_sales.join(
            best_records(catalog).filter(all_not_null("category_id")), "product_id"
        )
        .select(
            "category_id",
            rank.alias("place"),
            "product_id",
            "brand",
            "purchases",
            "revenue",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_price_quartiles(events: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and exact quartiles of purchase prices per UTC month."""
    purchases = get_deduplicated_purchases(events, timed_only=True).withColumn(
        "event_month", utc_month("event_time")
    )
    return (
        ranked_values(purchases, ["event_month"], "price")
        .groupBy("event_month")
        .agg(
            F.sum("rows").alias("purchases"),
            F.min("price").alias("min_price"),
            *(
                interpolated_quantile("price", fraction).alias(name)
                for name, fraction in QUARTILES.items()
            ),
            F.max("price").alias("max_price"),
            safe_divide(F.sum(F.col("price") * F.col("rows")), F.sum("rows")).alias(
                "mean_price"
            ),
        )
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from events, using the lowest positive price per product and timestamp."""
    price = F.col("price")
    observations = stored(
        events.filter(all_not_null("product_id", "event_time") & (price > 0))
        .groupBy("product_id", "event_time")
        .agg(F.min(price).alias("price"))
    )
    indexed_observations = with_ordered_scans(
        observations,
        ["product_id"],
        ["event_time"],
        old_price=previous(price),
        place=rows_before(),
        instants=group_total(F.lit(1)),
    )
    changes = checkpoint(
        indexed_observations.filter(~price.eqNullSafe(F.col("old_price")))
    )
    periods = with_ordered_scans(
        changes,
        ["product_id"],
        ["event_time"],
        next=following(F.struct("event_time", "place")),
    )
    return periods.select(
        "product_id",
        F.col("event_time").alias("valid_from"),
        F.col("next.event_time").alias("valid_to"),
        "price",
        (F.coalesce("next.place", "instants") - F.col("place")).alias("observations"),
    )


def _build_metric_columns(*names: str) -> list[Column]:
    metrics = {
        "purchases": F.count("*"),
        "buyers": F.count_distinct("user_id"),
        "revenue": sum_money(),
    }
    return [metrics[name].alias(name) for name in names]
