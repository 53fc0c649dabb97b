"""Entry points that run the business reports against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics import affinity, sales, sessions, shoppers, sketches
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.warehouse import Warehouse


def daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchases, buyers and revenue per day, with rolling 7-day revenue."""
    return sales.daily_revenue(Snapshot(spark, sf_dir).events)


def category_revenue_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up purchase metrics to every level of the category hierarchy."""
    snapshot = Snapshot(spark, sf_dir)
    return sales.compute_category_rollup(snapshot.events, snapshot.catalog)


def brand_monthly_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each brand's monthly revenue, revenue share and month-over-month change."""
    snapshot = Snapshot(spark, sf_dir)
    return sales.compute_brand_shares(snapshot.events, snapshot.catalog)


def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    snapshot = Snapshot(spark, sf_dir)
    return sales.get_top_products(snapshot.events, snapshot.catalog)


def purchase_price_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact purchase price quartiles and summary statistics per month."""
    return sales.compute_price_quartiles(Snapshot(spark, sf_dir).events)


def price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's prices with their validity intervals."""
    return sales.build_price_history(Snapshot(spark, sf_dir).events)


def event_type_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of each event type per month."""
    return sessions.compute_event_type_mix(Snapshot(spark, sf_dir).events)


def session_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary metrics for each shopping session."""
    return sessions.summarize_sessions(Snapshot(spark, sf_dir).events)


def buying_session_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all events from sessions that contain a purchase."""
    return sessions.get_buying_session_events(Snapshot(spark, sf_dir).log)


def event_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return transition counts and probabilities between event types within a session."""
    return sessions.transitions(Snapshot(spark, sf_dir).events)


def purchase_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the view-cart-purchase conversion funnel for each category."""
    snapshot = Snapshot(spark, sf_dir)
    return sessions.compute_purchase_funnel(snapshot.events, snapshot.catalog)


def abandoned_carts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the products left in a cart at the end of a session."""
    snapshot = Snapshot(spark, sf_dir)
    return sessions.find_abandoned_carts(snapshot.events, snapshot.catalog)


def purchase_cart_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each purchase to the latest preceding cart event for the same user and product."""
    return sessions.match_purchases_to_carts(Snapshot(spark, sf_dir).events)


def rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rolling daily, weekly and monthly active user counts for every day."""
    return shoppers.count_active_users(Snapshot(spark, sf_dir).events)


def buyer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores."""
    return shoppers.compute_rfm_scores(Snapshot(spark, sf_dir).events)


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return retention by first-purchase month, covering both the event log and the pending months."""
    return shoppers.compute_cohort_retention(Snapshot(spark, sf_dir).all_events)


def linked_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return groups of user ids connected by shared sessions."""
    return shoppers.group_linked_users(Snapshot(spark, sf_dir).events)


def products_bought_together(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of products purchased in the same session."""
    return affinity.find_copurchased_pairs(Snapshot(spark, sf_dir).events)


def frequent_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent itemsets of two or more products purchased together."""
    return affinity.find_frequent_itemsets(Snapshot(spark, sf_dir).events)


def product_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each viewed product's PageRank in the graph of view transitions."""
    return affinity.compute_product_pagerank(Snapshot(spark, sf_dir).events)


def approx_distinct_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users per day, per month and overall from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    warehouse.write(
        "daily_users",
        sketches.build_daily_user_sketches(Snapshot(spark, sf_dir).events),
    )
    return sketches.estimate_distinct_users(warehouse.read("daily_users"))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate price percentiles for each category."""
    snapshot = Snapshot(spark, sf_dir)
    return sketches.estimate_price_percentiles(snapshot.events, snapshot.catalog)


def approx_heavy_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the heavy-hitter products in the event log, with estimated event counts."""
    return sketches.find_heavy_hitter_products(Snapshot(spark, sf_dir).events)


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of departments."""
    snapshot = Snapshot(spark, sf_dir)
    return sketches.estimate_audience_overlap(snapshot.events, snapshot.catalog)
