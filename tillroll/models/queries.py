"""Queries that train and apply the models on a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import conversion, demand, departments, recommendations, segments
from tillroll.sources.snapshot import Snapshot

# The last month of the event log is held out so that predictions can be compared with actual outcomes.
HOLDOUT_START = date(2025, 2, 1)


def buyer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return segments.buyer_segments(Snapshot(spark, sf_dir).events)


def cart_purchase_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the purchase probability of each cart in the holdout month."""
    return conversion.cart_purchase_probabilities(
        Snapshot(spark, sf_dir).events, HOLDOUT_START
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten new products per user, as of the start of the holdout month."""
    return recommendations.recommend_products(
        Snapshot(spark, sf_dir).events, HOLDOUT_START
    )


def infer_missing_departments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict missing product departments and add the department from later records for comparison."""
    snapshot = Snapshot(spark, sf_dir)
    return departments.with_later_departments(
        departments.infer_departments(snapshot.catalog), snapshot.additions
    )


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual daily purchases per department for the holdout month."""
    snapshot = Snapshot(spark, sf_dir)
    return demand.forecast_demand(snapshot.events, snapshot.catalog, HOLDOUT_START)
