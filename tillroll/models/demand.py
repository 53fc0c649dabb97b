"""Daily purchase forecasts per department."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.shop import PURCHASE, all_not_null, department, is_event_type
from tillroll.functions.times import utc_date
from tillroll.operators.products import clean_and_enrich
from tillroll.runtime import checkpoint

# Fraction of days clipped at each tail, so that promotions and misdated purchases do not distort the means.
WINSOR_FRACTION = 0.1


def forecast_demand(events: DataFrame, catalog: DataFrame, cutoff: date) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` purchases per department from ``cutoff`` to the end of that month.

    The forecast is the shop-wide weekday baseline times the department's share of purchases, both estimated from
    all days before the cutoff. Pooling weekly seasonality keeps it stable for low-volume departments.
    """
    event_date = F.col("event_date")
    daily_sales = checkpoint(
        clean_and_enrich(
            events.filter(is_event_type(PURCHASE)),
            catalog,
            ["category_code"],
            timed_only=True,
        )
        .select(
            department().alias("department"), utc_date("event_time").alias("event_date")
        )
        .filter(all_not_null("department"))
        .groupBy("department", "event_date")
        .agg(F.count("*").alias("actual"))
    )
    history = daily_sales.filter(event_date < F.lit(cutoff))
    department_shares = (
        history.groupBy("department")
        .agg(F.sum("actual").alias("sold"))
        .select(
            "department",
            (F.col("sold") / history.agg(F.sum("actual")).scalar()).alias("share"),
        )
    )
    return (
        department_shares.withColumn(
            "event_date",
            F.explode(F.sequence(F.lit(cutoff), F.last_day(F.lit(cutoff)))),
        )
        .withColumn("weekday", F.weekday(event_date))
        .join(_weekday_baselines(history), "weekday")
        .join(daily_sales, ["department", "event_date"], "left")
        .select(
            "department",
            "event_date",
            F.zeroifnull("actual").alias("actual"),
            (F.col("share") * F.col("level")).alias("forecast"),
        )
    )


def _weekday_baselines(history: DataFrame) -> DataFrame:
    """Estimate shop-wide baseline purchases for each weekday. Unseen weekdays fall back to the overall baseline.

    The baseline is the winsorised mean of purchases on days with sales, divided by the winsorised mean gap between
    those days. This accounts for zero-sales days, while a years-long gap to a misdated purchase is a single outlier.
    """
    # The window is unpartitioned, but its input has only one row per day.
    previous_date = F.lag("event_date").over(Window.orderBy("event_date"))
    daily_totals = checkpoint(
        history.groupBy("event_date")
        .agg(F.sum("actual").alias("sold"))
        .withColumn(
            "wait", F.coalesce(F.datediff("event_date", previous_date), F.lit(1))
        )
    )
    means = daily_totals.groupBy(F.weekday("event_date").alias("weekday")).agg(
        _winsorised_mean("sold").alias("sold")
    )
    overall_mean, mean_gap = (
        daily_totals.agg(_winsorised_mean(name)).scalar() for name in ("sold", "wait")
    )
    weekdays = history.sparkSession.range(7, numPartitions=1).toDF("weekday")
    return weekdays.join(means, "weekday", "left").select(
        "weekday", (F.coalesce("sold", overall_mean) / mean_gap).alias("level")
    )


def _winsorised_mean(value_col: str) -> Column:
    """Build an aggregate for the winsorised mean of one value per day. For two values, it returns the lower."""
    values = F.sort_array(F.collect_list(value_col))
    num_days = F.count("*")
    tail_count = F.ceil(num_days * WINSOR_FRACTION)
    median_index = F.floor((num_days - 1) / 2)
    bound_indices = F.least(tail_count, median_index), F.greatest(
        num_days - 1 - tail_count, median_index
    )
    lower, upper = (F.get(values, index.cast("int")) for index in bound_indices)
    total = F.aggregate(
        values,
        F.lit(0.0),
        lambda acc, value: acc + F.least(F.greatest(value, lower), upper),
    )
    return F.try_divide(total, num_days)
