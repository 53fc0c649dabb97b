"""Predict the probability that a product added to the cart is purchased in the same session."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.shop import (
    CART,
    PURCHASE,
    all_not_null,
    is_event_type,
    nulls_last,
)
from tillroll.functions.times import utc_date, utc_midnight
from tillroll.operators.joins import lookup, union_all
from tillroll.runtime import checkpoint, checkpoint_and_measure
from tillroll.schemas import JOURNEY_KEY

# Smoothing pseudo-count for each entity column, which shrinks short cart histories towards the base conversion rate.
PRIOR_CARTS = {"user_id": 6, "product_id": 20}


def cart_purchase_probabilities(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the outcome and purchase probability for each product first carted in a session on or after ``cutoff``.

    A logistic regression is trained on carts before the cut-off, using the outcomes known at that time.
    Its features are the cart price and the user's and product's conversion rates on earlier days, so
    events after a cart cannot leak into its prediction.
    """
    cutoff_time = utc_midnight(cutoff)
    carts = checkpoint(_carts(events, cutoff_time))
    enriched_df = carts.withColumn("day", utc_date("cart_time"))
    for entity_col in PRIOR_CARTS:
        enriched_df = lookup(
            enriched_df, _prior_cart_history(carts, entity_col), [entity_col, "day"]
        )

    is_train = F.col("cart_time") < cutoff_time
    label = F.col("label")
    measured = checkpoint_and_measure(
        enriched_df,
        carts=F.count_if(is_train),
        bought=F.count_if(is_train & (label == 1)),
    )
    n_train_carts = measured.totals["carts"]
    n_train_purchases = measured.totals["bought"]
    base_rate = (n_train_purchases + 1) / (n_train_carts + 2)
    features_df = measured.frame.withColumn("features", _build_features(base_rate))

    if 0 < n_train_purchases < n_train_carts:
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
            features_df.filter(is_train)
        )
        scored_df = model.transform(features_df.filter(~is_train))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        scored_df = features_df.filter(~is_train)
        probability = F.lit(base_rate)
    return scored_df.select(
        *JOURNEY_KEY, "cart_time", "purchased", probability.alias("probability")
    )


def _carts(events: DataFrame, cutoff_time: Column) -> DataFrame:
    """Return one row per user, session and product with a cart event. ``label`` is the outcome as of ``cutoff_time``."""
    event_time = F.col("event_time")
    cart_time = F.col("cart.event_time")
    purchase_time = F.when(is_event_type(PURCHASE), event_time)
    return (
        events.filter(
            all_not_null(*JOURNEY_KEY, "event_time") & is_event_type(CART, PURCHASE)
        )
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.min(
                F.when(is_event_type(CART), F.struct(event_time, *nulls_last("price")))
            ).alias("cart"),
            F.min(purchase_time).alias("first_purchase"),
            F.max(purchase_time).alias("last_purchase"),
            F.max(F.when(event_time < cutoff_time, purchase_time)).alias(
                "last_known_purchase"
            ),
        )
        .filter(F.isnotnull("cart"))
        .select(
            *JOURNEY_KEY,
            cart_time.alias("cart_time"),
            "cart.price",
            "first_purchase",
            F.coalesce(F.col("last_purchase") >= cart_time, F.lit(False)).alias(
                "purchased"
            ),
            F.when(F.col("last_known_purchase") >= cart_time, 1.0)
            .otherwise(0.0)
            .alias("label"),
        )
    )


def _prior_cart_history(carts: DataFrame, entity_col: str) -> DataFrame:
    """For each entity and active day, count its carts and converted carts over all earlier days."""
    conversion_time = F.greatest("cart_time", "first_purchase")
    activity = union_all(
        [
            carts.select(
                entity_col,
                utc_date("cart_time").alias("day"),
                F.lit(False).alias("bought"),
            ),
            carts.filter(all_not_null("first_purchase")).select(
                entity_col,
                utc_date(conversion_time).alias("day"),
                F.lit(True).alias("bought"),
            ),
        ]
    )
    # Pre-aggregate to one row per day so that window partitions stay small, even for hot keys.
    prior_days = (
        Window.partitionBy(entity_col)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = activity.groupBy(entity_col, "day").agg(
        F.count_if(~F.col("bought")).alias("carts"),
        F.count_if("bought").alias("purchases"),
    )
    totals = (
        F.zeroifnull(F.sum(name).over(prior_days)).alias(f"{entity_col}_{name}")
        for name in ("carts", "purchases")
    )
    return daily_counts.select(entity_col, "day", *totals)


def _build_features(base_rate: float) -> Column:
    def log_odds(entity_col: str) -> Column:
        purchases = F.col(f"{entity_col}_purchases")
        carts = F.col(f"{entity_col}_carts")
        prior = PRIOR_CARTS[entity_col]
        return F.log(
            (purchases + prior * base_rate)
            / (carts - purchases + prior * (1 - base_rate))
        )

    log_price = F.log1p(F.greatest(F.col("price").cast("double"), F.lit(0.0)))
    return array_to_vector(
        F.array(*map(log_odds, PRIOR_CARTS), log_price, (log_price == 0).cast("double"))
    )
