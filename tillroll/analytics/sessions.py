"""Session analytics: summaries, event transitions, conversion funnels and cart activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.shop import (
    CART,
    PURCHASE,
    REMOVE_FROM_CART,
    VIEW,
    all_not_null,
    is_event_type,
    sum_money,
    safe_divide,
)
from tillroll.functions.times import utc_month
from tillroll.operators.joins import lookup
from tillroll.operators.ordered import (
    following,
    max_before,
    with_ordered_scans,
    previous,
)
from tillroll.operators.products import best_records, enrich
from tillroll.operators.repeats import REPEAT_KEY, drop_repeats
from tillroll.runtime import stored
from tillroll.schemas import EVENT_COLUMNS, JOURNEY_KEY, SESSION_KEY

# This order breaks ties between events with the same timestamp.
FUNNEL_STEPS = (VIEW, CART, REMOVE_FROM_CART, PURCHASE)


def compute_event_type_mix(events: DataFrame) -> DataFrame:
    """Compute the event count, distinct users and share of each event type per UTC month, after deduplication."""
    return (
        drop_repeats(events.select(*REPEAT_KEY, "event_time"), tie_break=())
        .groupBy(utc_month("event_time").alias("event_month"), "event_type")
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .withColumn(
            "share",
            safe_divide(
                F.col("events"), F.sum("events").over(Window.partitionBy("event_month"))
            ),
        )
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return the time range, counts and revenue of deduplicated events per user session, including anonymous ones."""
    return (
        drop_repeats(events.filter(all_not_null("user_session")).select(*EVENT_COLUMNS))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count("*").alias("events"),
            F.count_if(is_event_type(VIEW)).alias("views"),
            F.count_if(is_event_type(CART)).alias("carts"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
            F.count_distinct("product_id").alias("products"),
            sum_money(F.when(is_event_type(PURCHASE), F.col("price"))).alias("revenue"),
        )
    )


def get_buying_session_events(events: DataFrame) -> DataFrame:
    """Return all raw events from sessions in which a known user made a purchase."""
    buying_sessions = (
        events.filter(is_event_type(PURCHASE) & all_not_null(*SESSION_KEY))
        .select(*SESSION_KEY)
        .distinct()
    )
    return lookup(events, buying_sessions, SESSION_KEY, "semi")


def transitions(events: DataFrame) -> DataFrame:
    """Compute transition frequencies between deduplicated session events, including ``start`` and ``end`` states."""
    funnel_events = events.filter(
        all_not_null(*SESSION_KEY) & is_event_type(*FUNNEL_STEPS)
    ).select(*REPEAT_KEY, "event_time")
    deduplicated = stored(drop_repeats(funnel_events, tie_break=(), timed_only=True))
    step = F.col("event_type")
    order_by = [
        "event_time",
        F.array_position(F.lit(list(FUNNEL_STEPS)), step),
        "product_id",
    ]
    with_lag_lead = with_ordered_scans(
        deduplicated,
        SESSION_KEY,
        order_by,
        before=previous(step),
        after=following(step),
    )
    in_edge = F.struct(
        F.coalesce("before", F.lit("start")).alias("from_type"), step.alias("to_type")
    )
    end_edge = F.struct(step.alias("from_type"), F.lit("end").alias("to_type"))
    return (
        with_lag_lead.select(
            F.inline(
                F.when(F.isnull("after"), F.array(in_edge, end_edge)).otherwise(
                    F.array(in_edge)
                )
            )
        )
        .groupBy("from_type", "to_type")
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability",
            F.col("transitions")
            / F.sum("transitions").over(Window.partitionBy("from_type")),
        )
    )


def compute_purchase_funnel(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the session-product pairs per category that were viewed, then added to the cart, then purchased."""
    funnel_events = events.filter(
        all_not_null(*JOURNEY_KEY, "event_time") & is_event_type(VIEW, CART, PURCHASE)
    )
    first_view = F.col("first_view")
    last_purchase = F.col("last_purchase")
    journeys = stored(
        funnel_events.groupBy(*JOURNEY_KEY)
        .agg(
            F.min(_event_time_if_type(VIEW)).alias("first_view"),
            F.max(_event_time_if_type(CART)).alias("last_cart"),
            F.max(_event_time_if_type(PURCHASE)).alias("last_purchase"),
        )
        .filter(first_view.isNotNull())
    )
    view_cart_counts = journeys.groupBy("product_id").agg(
        F.count("*").alias("viewed"),
        F.count_if(F.col("last_cart") >= first_view).alias("carted"),
    )
    # The three steps happened in order if and only if a cart event lies between the first view and the last purchase.
    purchase_counts = (
        lookup(
            funnel_events.filter(is_event_type(CART)),
            journeys.filter(last_purchase >= first_view),
            JOURNEY_KEY,
            "inner",
        )
        .filter(F.col("event_time").between(first_view, last_purchase))
        .groupBy("product_id")
        .agg(F.count_distinct(*SESSION_KEY).alias("purchased"))
    )
    return (
        view_cart_counts.join(purchase_counts, "product_id", "left")
        .join(
            best_records(catalog).select("product_id", "category_id"),
            "product_id",
            "left",
        )
        .groupBy("category_id")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("viewed", "carted", "purchased")
            )
        )
        .withColumn("conversion", safe_divide(F.col("purchased"), F.col("viewed")))
    )


def find_abandoned_carts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return products still in the cart at the end of a session, flagging those the user purchased later."""
    funnel_events = events.filter(
        all_not_null(*JOURNEY_KEY, "event_time")
        & is_event_type(CART, REMOVE_FROM_CART, PURCHASE)
    )
    abandoned_items = (
        funnel_events.groupBy(*JOURNEY_KEY)
        .agg(
            F.max(_build_cart_struct()).alias("cart"),
            F.max(_event_time_if_type(REMOVE_FROM_CART, PURCHASE)).alias("emptied"),
        )
        .filter(
            F.isnotnull("cart")
            & (F.isnull("emptied") | (F.col("emptied") < F.col("cart.time")))
        )
        .select(
            *JOURNEY_KEY,
            F.col("cart.time").alias("cart_time"),
            F.col("cart.price").alias("price"),
        )
    )
    # Any later purchase must be in another session; otherwise the item would not count as abandoned.
    join_keys = ["user_id", "product_id"]
    last_purchases = (
        funnel_events.filter(is_event_type(PURCHASE))
        .groupBy(*join_keys)
        .agg(F.max("event_time").alias("last_purchase"))
    )
    with_last_purchase = lookup(
        abandoned_items, last_purchases, join_keys, skew_from=funnel_events
    )
    return (
        enrich(with_last_purchase, catalog, ["brand"], skew_from=funnel_events)
        .withColumn(
            "bought_later",
            F.coalesce(F.col("last_purchase") > F.col("cart_time"), F.lit(False)),
        )
        .drop("last_purchase")
    )


def match_purchases_to_carts(events: DataFrame) -> DataFrame:
    """Match each purchase to the buyer's latest cart event for that product at or before it, in any session.

    This as-of join needs no physical join: it sorts carts and purchases together and forward-fills the latest cart.
    """
    partition_keys = ["user_id", "product_id"]
    funnel_events = events.filter(
        all_not_null(*partition_keys) & is_event_type(CART, PURCHASE)
    )
    deduplicated = stored(
        drop_repeats(funnel_events.select(*EVENT_COLUMNS), timed_only=True)
    )
    order_by = ["event_time", is_event_type(PURCHASE), "user_session"]
    return (
        with_ordered_scans(
            deduplicated,
            partition_keys,
            order_by,
            cart=max_before(_build_cart_struct()),
        )
        .filter(is_event_type(PURCHASE))
        .select(
            *JOURNEY_KEY,
            F.col("event_time").alias("purchase_time"),
            F.col("price").alias("purchase_price"),
            F.col("cart.time").alias("cart_time"),
            F.col("cart.price").alias("cart_price"),
            (F.col("price") - F.col("cart.price")).alias("price_change"),
        )
    )


def _event_time_if_type(*event_types: str) -> Column:
    return F.when(is_event_type(*event_types), F.col("event_time"))


def _build_cart_struct() -> Column:
    """Build a struct whose maximum is the latest cart event, with ties broken by lowest non-null price."""
    cart = F.struct(
        F.col("event_time").alias("time"), (-F.col("price")).alias("cheapness"), "price"
    )
    return F.when(is_event_type(CART), cart)
