"""User analytics: active users, RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.analytics.sales import get_deduplicated_purchases
from tillroll.functions.shop import (
    PURCHASE,
    all_not_null,
    is_event_type,
    sum_money,
    safe_divide,
)
from tillroll.functions.times import utc_date, utc_month
from tillroll.operators.distributions import date_spine, ranked_values
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup
from tillroll.runtime import checkpoint
from tillroll.schemas import SESSION_KEY

ACTIVITY_WINDOW_DAYS = (1, 7, 30)
SCORE_LEVELS = 5


def count_active_users(events: DataFrame) -> DataFrame:
    """Compute exact counts of new users and rolling 1-, 7- and 30-day active users for every UTC day.

    For each date, a user is attributed only to their most recent active day, which makes the counts additive.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    activity_intervals = checkpoint(
        events.filter(all_not_null("user_id", "event_time"))
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
        .select(
            "day",
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"),
                F.lit(max_window_days),
            ).alias("days_as_latest"),
            F.lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "days_as_latest")
        .agg(F.count("*").alias("users"), F.count_if("is_new").alias("new_users"))
    )
    age = F.col("age")
    counts = (
        activity_intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days_as_latest") - 1))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            *(
                F.sum(F.when(age < days, F.col("users"))).alias(f"users_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            F.sum(F.when(age == 0, F.col("new_users"))).alias("new_users"),
        )
    )
    return (
        date_spine(activity_intervals, "day")
        .join(counts, "day", "left")
        .fillna(0)
        .withColumnRenamed("day", "event_date")
    )


def compute_rfm_metrics(events: DataFrame) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``orders`` (distinct purchase timestamps) and ``spend``.

    Recency is relative to the latest purchase date across all buyers.
    """
    buyers = checkpoint(
        get_deduplicated_purchases(
            events.filter(all_not_null("user_id")), timed_only=True
        )
        .groupBy("user_id")
        .agg(
            utc_date(F.max("event_time")).alias("last_day"),
            F.count_distinct("event_time").alias("orders"),
            sum_money().alias("spend"),
        )
    )
    as_of_date = buyers.agg(F.max("last_day")).scalar()
    return buyers.select(
        "user_id",
        F.datediff(as_of_date, "last_day").alias("recency_days"),
        "orders",
        "spend",
    )


def compute_rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend, by the fraction of buyers ranked strictly lower."""
    buyers = compute_rfm_metrics(events)
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "spend_score": F.col("spend"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    score = 1 + F.call_function(
        "div", SCORE_LEVELS * F.col("rows_below"), F.col("group_rows")
    )
    # Collects at most five rows per metric: the minimum value for each score.
    thresholds = (
        ranked_values(unpivoted, ["measure"], "merit")
        .groupBy("measure", score)
        .agg(F.min("merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        candidates = (
            F.when(metrics[name] >= cutoff, level)
            for metric, level, cutoff in thresholds
            if metric == name
        )
        return F.array_max(F.array(F.lit(1), *candidates))

    return buyers.withColumns({name: build_score_column(name) for name in metrics})


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute buyer retention for each first-purchase cohort, in its first and every subsequent UTC month."""
    cohort_activity = checkpoint(
        events.filter(is_event_type(PURCHASE) & all_not_null("user_id", "event_time"))
        .select("user_id", utc_month("event_time").alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_buyers"))
    )
    cohorts = cohort_activity.filter(F.col("month") == F.col("cohort_month")).select(
        "cohort_month",
        F.col("active_buyers").alias("cohort_size"),
        F.months_between(cohort_activity.agg(F.max("month")).scalar(), "cohort_month")
        .cast("int")
        .alias("age"),
    )
    return (
        cohorts.withColumn("months_since", F.explode(F.sequence(F.lit(0), "age")))
        .withColumn("month", F.add_months("cohort_month", "months_since"))
        .join(cohort_activity, ["cohort_month", "month"], "left")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            F.zeroifnull("active_buyers").alias("active_buyers"),
        )
        .withColumn(
            "retention", safe_divide(F.col("active_buyers"), F.col("cohort_size"))
        )
    )


def group_linked_users(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared session ids. The group id is the group's minimum user id."""
    user_sessions = checkpoint(
        events.filter(all_not_null("user_id")).select(*SESSION_KEY).distinct()
    )
    # Linking each user in a shared session to its minimum user id connects them all with one edge per user.
    shared_sessions = (
        user_sessions.filter(all_not_null("user_session"))
        .groupBy("user_session")
        .agg(F.min("user_id").alias("a"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = lookup(user_sessions, shared_sessions, ["user_session"], "inner").select(
        "a", F.col("user_id").alias("b")
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    non_root_counts = components.groupBy("group_id").agg(
        F.count("*").alias("followers")
    )
    user_groups = (
        user_sessions.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    return lookup(
        user_groups, non_root_counts, ["group_id"], skew_from=components
    ).select("user_id", "group_id", (F.zeroifnull("followers") + 1).alias("group_size"))
