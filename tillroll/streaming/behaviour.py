"""Streaming jobs for user behaviour: visit sessionization and cart-to-purchase conversions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import CART, PURCHASE, all_not_null, is_event_type
from tillroll.functions.times import (
    epoch_day,
    to_micros,
    micros_between,
    period_index,
    period_indices_between,
    shift_timestamp,
)
from tillroll.operators.pairs import tiled_join
from tillroll.operators.runs import merge_spans
from tillroll.plans.merging import END_DAY, find_affected_days, end_day
from tillroll.runtime import checkpoint
from tillroll.sources.warehouse import TableMetadata, rebalance_for_write
from tillroll.streaming.job import MergeJob

_USER_PRODUCT_KEY = ("user_id", "product_id")
_EVENT_DEDUP_KEY = (*_USER_PRODUCT_KEY, "event_type", "event_time")


@dataclass
class UserVisits(MergeJob):
    """Sessionize each user's events into visits with gaps of at most ``pause``, ignoring ``user_session``.

    The stored visits are the only state. A late event can extend a visit or merge two, and only the affected
    day partitions are rewritten.
    """

    pause: timedelta = timedelta(minutes=30)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("user_id", "event_time")).select(
            "user_id", "event_time", "event_type"
        )

    def merge(self, batch: DataFrame, metadata: TableMetadata) -> None:
        # Events in one ``pause``-sized time bucket always share a visit, so pre-aggregate to reduce skew from crawlers.
        spans = (
            batch.groupBy(
                "user_id", period_index("event_time", self.pause).alias("period")
            )
            .agg(
                F.min("event_time").alias("start_time"),
                F.max("event_time").alias("end_time"),
                F.count("*").alias("events"),
                (F.count_if(is_event_type(PURCHASE)) > 0).alias("has_purchase"),
            )
            .drop("period")
        )
        affected_days = []
        if self.warehouse.exists(self.table):
            existing_visits = self.warehouse.read(self.table)
            affected_days = find_affected_days(
                existing_visits, "start_time", "end_time", batch, self.pause
            )
            spans = (
                existing_visits.filter(F.col(END_DAY).isin(affected_days))
                .drop(END_DAY)
                .unionByName(spans)
            )
        visits = merge_spans(
            spans, ["user_id"], self.pause, {"events": F.sum, "has_purchase": F.bool_or}
        )
        output_df = rebalance_for_write(
            visits.select("*", end_day("end_time")), END_DAY
        )
        self.warehouse.replace_partitions(
            self.table, output_df, END_DAY, affected_days, metadata
        )


@dataclass
class CartConversions(MergeJob):
    """Append cart-purchase pairs for the same user and product where the purchase follows within ``patience``.

    Deduplicated carts and purchases are stored in ``<table>_history``, partitioned by day. Each batch reads only
    nearby days and appends the pairs with at least one new event, so either side may arrive arbitrarily late.
    """

    patience: timedelta = timedelta(hours=1)

    @property
    def state_table(self) -> str:
        return f"{self.table}_history"

    def transform(self, stream: DataFrame) -> DataFrame:
        filtered_df = stream.filter(
            all_not_null(*_EVENT_DEDUP_KEY) & is_event_type(CART, PURCHASE)
        )
        return filtered_df.select(
            *_EVENT_DEDUP_KEY, epoch_day("event_time").alias("day")
        )

    def merge(self, batch: DataFrame, metadata: TableMetadata) -> None:
        day = F.col("day")
        window_days = self.patience.days + 1
        batch_days = [row.day for row in batch.select(day).distinct().collect()]
        days_to_read = sorted(
            {
                batch_day + offset
                for batch_day in batch_days
                for offset in range(-window_days, window_days + 1)
            }
        )
        self.warehouse.create(self.state_table, batch.schema, "day")
        history = self.warehouse.read(self.state_table).filter(day.isin(days_to_read))

        new_events = checkpoint(
            batch.distinct().join(history, list(_EVENT_DEDUP_KEY), "anti")
        )
        conversions = self._pairs(
            new_events, new_events.unionByName(history)
        ).unionByName(self._pairs(history, new_events))
        self.warehouse.put_batch(self.table, conversions, metadata["batch"])
        updated_history = rebalance_for_write(
            new_events.unionByName(history.filter(day.isin(batch_days))), "day"
        )
        self.warehouse.replace_partitions(
            self.state_table, updated_history, "day", batch_days, metadata
        )

    def _pairs(self, cart_source: DataFrame, purchase_source: DataFrame) -> DataFrame:
        """Range-join carts to purchases on ``patience``-sized time buckets, splitting hot keys by time and tile."""
        periods = period_indices_between(
            "event_time", shift_timestamp("event_time", self.patience), self.patience
        )
        carts = cart_source.filter(is_event_type(CART)).select(
            *_USER_PRODUCT_KEY,
            F.explode(periods).alias("period"),
            F.col("event_time").alias("cart_time"),
        )
        purchases = purchase_source.filter(is_event_type(PURCHASE)).select(
            *_USER_PRODUCT_KEY,
            period_index("event_time", self.patience).alias("period"),
            F.col("event_time").alias("purchase_time"),
        )
        return (
            tiled_join(carts, purchases, [*_USER_PRODUCT_KEY, "period"])
            .withColumn("wait_us", micros_between("cart_time", "purchase_time"))
            .filter(F.col("wait_us").between(0, to_micros(self.patience)))
            .drop("period")
        )
