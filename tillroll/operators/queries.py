"""Queries that run the core operators on a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ordered import number_rows
from tillroll.operators.products import best_records, clean_and_enrich
from tillroll.operators.repeats import with_gaps
from tillroll.sources.snapshot import Snapshot


def analysis_ready_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return deduplicated events enriched with category and brand, without writing a table."""
    snapshot = Snapshot(spark, sf_dir)
    return clean_and_enrich(snapshot.events, snapshot.catalog)


def best_product_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most complete catalogue record for each product."""
    return best_records(Snapshot(spark, sf_dir).catalog).drop("records")


def number_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the event log with a consecutive ``row_id`` in load order."""
    return number_rows(Snapshot(spark, sf_dir).log, ["seq"], "row_id")


def event_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event's time since the previous matching event and whether it counts as a duplicate."""
    return with_gaps(Snapshot(spark, sf_dir).log).select(
        "seq", "previous_time", "gap_us", "is_repeat"
    )
