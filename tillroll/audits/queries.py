"""Audit queries that run on a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.audits import catalog, deliveries, events, repeats
from tillroll.sources.snapshot import CATALOG_DELIVERIES, Snapshot


def validate_event_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which event files would load, and the first invalid line in each."""
    snapshot = Snapshot(spark, sf_dir)
    return deliveries.validate_event_files(snapshot.files, snapshot.lines)


def event_line_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all validation errors in the raw event lines."""
    return deliveries.find_event_line_errors(Snapshot(spark, sf_dir).lines)


def catalog_line_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all validation errors in the raw catalogue and its later update."""
    snapshot = Snapshot(spark, sf_dir)
    return deliveries.find_catalog_line_errors(
        {table: snapshot.read(table) for table in CATALOG_DELIVERIES}
    )


def normalize_session_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session ID in canonical form, with its number of raw format variants."""
    return deliveries.count_session_id_variants(Snapshot(spark, sf_dir).lines)


def monthly_table_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which pending tables will be consolidated, with exact duplicate and out-of-month row counts."""
    return deliveries.audit_monthly_tables(Snapshot(spark, sf_dir).pending)


def redelivered_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows of each pending table that already exist in the event log."""
    snapshot = Snapshot(spark, sf_dir)
    return deliveries.count_redelivered_rows(snapshot.events, snapshot.pending)


def event_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and skew of each event column."""
    return events.profile_columns(Snapshot(spark, sf_dir).events)


def late_event_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize late-arriving events per day."""
    return events.compute_daily_lateness(Snapshot(spark, sf_dir).log)


def unusual_event_volumes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days with anomalous volume across the event log and pending monthly tables."""
    return events.find_volume_anomalies(Snapshot(spark, sf_dir).all_events)


def price_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find events whose price is not positive or is far from the product's median."""
    return events.find_price_outliers(Snapshot(spark, sf_dir).log)


def warehouse_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile monthly row counts and price totals between the raw and the deduplicated, enriched log."""
    snapshot = Snapshot(spark, sf_dir)
    return events.reconcile_monthly_totals(snapshot.events, snapshot.catalog)


def dropped_event_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each event dropped by deduplication to the event retained in its place."""
    return repeats.find_dropped_events(Snapshot(spark, sf_dir).log)


def event_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each burst of duplicate events with its members."""
    return repeats.summarize_bursts(Snapshot(spark, sf_dir).log)


def repeat_gap_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the events that deduplication would drop under alternatives to the one-second gap threshold."""
    return repeats.compute_gap_sensitivity(Snapshot(spark, sf_dir).log)


def catalog_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize missing catalogue attributes before and after deduplicating by product."""
    return catalog.summarize_completeness(Snapshot(spark, sf_dir).catalog)


def catalog_record_trail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace how each product's best record changed in load order."""
    return catalog.trace_best_record_history(Snapshot(spark, sf_dir).catalog)


def catalog_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find attributes where keeping one record per product hides a conflict or loses a value."""
    return catalog.find_attribute_conflicts(Snapshot(spark, sf_dir).catalog)


def unknown_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products that are in the event log but not in the catalogue."""
    snapshot = Snapshot(spark, sf_dir)
    return catalog.find_unknown_products(snapshot.events, snapshot.catalog)


def idle_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find catalogue products with no events in the log or the pending monthly tables."""
    snapshot = Snapshot(spark, sf_dir)
    return catalog.find_idle_products(snapshot.all_events, snapshot.catalog)


def join_fanout_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products that would cause fan-out if the raw catalogue were joined to the event log."""
    snapshot = Snapshot(spark, sf_dir)
    return catalog.compute_join_fanout(snapshot.events, snapshot.catalog)


def catalog_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report what would change if the event log were re-enriched with the newer catalogue records."""
    snapshot = Snapshot(spark, sf_dir)
    return catalog.compute_change_impact(
        snapshot.events, snapshot.catalog, snapshot.additions
    )
