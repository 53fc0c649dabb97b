"""Streaming aggregations. Aggregates are held in Spark's state store, and updated rows are upserted into a table."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import sum_money
from tillroll.functions.times import utc_month
from tillroll.operators.products import best_records
from tillroll.runtime import checkpoint
from tillroll.sources.warehouse import TableMetadata
from tillroll.streaming.job import MergeJob

PARTITION_COLUMN = "part"

_PRODUCTS_PER_PARTITION = 2**20


class UpsertJob(MergeJob):
    """Upserts a streaming aggregation by ``keys``, which must also determine the partition column ``part``."""

    output_mode = "update"
    keys: ClassVar[tuple[str, ...]]

    def merge(self, batch_df: DataFrame, metadata: TableMetadata) -> None:
        merged_df, partitions = batch_df, []
        if self.warehouse.exists(self.table):
            partitions = [
                partition
                for (partition,) in batch_df.select(PARTITION_COLUMN)
                .distinct()
                .collect()
            ]
            old_df = self.warehouse.read(self.table).filter(
                F.col(PARTITION_COLUMN).isin(partitions)
            )
            union_df = old_df.withColumn("is_new", F.lit(False)).unionByName(
                batch_df.withColumn("is_new", F.lit(True))
            )
            latest_row = F.max_by(F.struct(*batch_df.columns), "is_new")
            merged_df = (
                union_df.groupBy(*self.keys)
                .agg(latest_row.alias("row"))
                .select("row.*")
            )
        self.warehouse.replace_partitions(
            self.table, merged_df, PARTITION_COLUMN, partitions, metadata
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits aggregation state as it computes a batch, so even replayed batches must be fully materialized.
        super().write_batch(checkpoint(batch_df), batch_id)


class BestProducts(UpsertJob):
    """Maintains each product's most complete record and record count from a stream of catalogue records."""

    keys = ("product_id",)

    def transform(self, stream: DataFrame) -> DataFrame:
        products_df = best_records(stream).withColumnRenamed("records", "records_seen")
        return products_df.withColumn(
            PARTITION_COLUMN, F.floor(F.col("product_id") / _PRODUCTS_PER_PARTITION)
        )


class SlidingActivity(UpsertJob):
    """Maintains event counts and price totals per event type in one-hour windows sliding every 15 minutes (UTC).

    No watermark is set, so late events are always counted. State grows by 96 rows per event type per day.
    """

    keys = ("window_start", "event_type")

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.groupBy(F.window("event_time", "1 hour", "15 minutes"), "event_type")
            .agg(F.count("*").alias("events"), sum_money().alias("price_total"))
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "event_type",
                "events",
                "price_total",
                utc_month("window.start").cast("string").alias(PARTITION_COLUMN),
            )
        )
