"""Queries that replay a snapshot table through a streaming job into a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.merging import END_DAY
from tillroll.schemas import ENRICHED_COLUMNS, EVENT_COLUMNS
from tillroll.sources.names import EVENTS_TABLE
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.warehouse import BATCH_COLUMN, Warehouse
from tillroll.streaming.behaviour import CartConversions, UserVisits
from tillroll.streaming.events import (
    CleanAndEnrich,
    EnrichEvents,
    LoadEvents,
    RemoveRepeats,
)
from tillroll.streaming.replay import replay
from tillroll.streaming.summaries import PARTITION_COLUMN, BestProducts, SlidingActivity


def stream_load_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse a stream of raw lines into typed events."""
    job = LoadEvents(Warehouse.scratch(spark), EVENTS_TABLE)
    return replay(Snapshot(spark, sf_dir).lines, job).drop(BATCH_COLUMN)


def stream_remove_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate an event stream using a one-second threshold."""
    job = RemoveRepeats(Warehouse.scratch(spark), EVENTS_TABLE)
    return replay(Snapshot(spark, sf_dir).log, job).select(*EVENT_COLUMNS)


def stream_enrich_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich an event stream with category and brand."""
    snapshot = Snapshot(spark, sf_dir)
    job = EnrichEvents(Warehouse.scratch(spark), EVENTS_TABLE, snapshot.catalog)
    return replay(snapshot.log, job).drop(BATCH_COLUMN)


def stream_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and enrich an event stream, dropping events that arrive more than a day late."""
    snapshot = Snapshot(spark, sf_dir)
    job = CleanAndEnrich(Warehouse.scratch(spark), EVENTS_TABLE, snapshot.catalog)
    return replay(snapshot.log, job).select(*ENRICHED_COLUMNS)


def stream_best_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the most complete record for each product from a stream of catalogue records."""
    job = BestProducts(Warehouse.scratch(spark), "products")
    return replay(Snapshot(spark, sf_dir).catalog, job).drop(PARTITION_COLUMN)


def stream_sliding_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate an event stream by event type over one-hour windows that slide every 15 minutes."""
    job = SlidingActivity(Warehouse.scratch(spark), "activity")
    return replay(Snapshot(spark, sf_dir).log, job).drop(PARTITION_COLUMN)


def stream_user_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize an event stream into visits per user."""
    job = UserVisits(Warehouse.scratch(spark), "visits")
    return replay(Snapshot(spark, sf_dir).log, job).drop(END_DAY)


def stream_cart_conversions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find cart events in a stream that are followed by a purchase within an hour."""
    job = CartConversions(Warehouse.scratch(spark), "conversions")
    return replay(Snapshot(spark, sf_dir).log, job).drop(BATCH_COLUMN)
