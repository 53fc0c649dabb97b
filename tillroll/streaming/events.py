"""Streaming jobs that load, deduplicate and enrich events."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.spellings import matches
from tillroll.functions.times import to_micros
from tillroll.operators.joins import lookup_by_popularity
from tillroll.operators.ordered import max_before, with_ordered_scans
from tillroll.operators.products import best_attributes
from tillroll.operators.repeats import (
    BURST_COLUMNS,
    REPEAT_GAP,
    as_bursts,
    merge_bursts,
)
from tillroll.plans.merging import EventMerge
from tillroll.runtime import MeasuredFrame, checkpoint_and_measure
from tillroll.schemas import EVENT_COLUMNS
from tillroll.sources.names import MONTHLY_FILE_PATTERN
from tillroll.sources.records import sorted_out_lines
from tillroll.sources.warehouse import TableMetadata
from tillroll.streaming.job import MergeJob, StreamJob

# Partition for events that a late row can still supersede. All other partitions are keyed by batch ID.
OPEN_PARTITION = -1


class LoadEvents(StreamJob):
    """Parse monthly files, appending valid events to ``table`` and invalid lines to ``<table>_quarantine``."""

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(matches(F.col("file_name"), MONTHLY_FILE_PATTERN))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        source_table = F.lower(F.substring_index("file_name", ".", 1)).alias(
            "source_table"
        )
        with sorted_out_lines(batch) as (valid_df, invalid_df):
            self.warehouse.put_batch(
                self.table,
                valid_df.select("seq", source_table, *EVENT_COLUMNS),
                batch_id,
            )
            self.warehouse.put_batch(f"{self.table}_quarantine", invalid_df, batch_id)


@dataclass
class EnrichEvents(StreamJob):
    """Append every event to ``table``, enriched with product attributes from ``catalog`` as of job start."""

    catalog: DataFrame

    @cached_property
    def _products(self) -> MeasuredFrame:
        return checkpoint_and_measure(best_attributes(self.catalog))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.warehouse.put_batch(
            self.table,
            lookup_by_popularity(batch, self._products, ["product_id"]),
            batch_id,
        )


class RemoveRepeats(MergeJob):
    """Incrementally deduplicate all events into ``table``, however late they arrive. See ``EventMerge``."""

    def merge(self, batch: DataFrame, metadata: TableMetadata) -> None:
        EventMerge.plan(self.warehouse, self.table, batch).apply(
            self.warehouse, self.table, metadata
        )


@dataclass
class CleanAndEnrich(MergeJob):
    """Deduplicate and enrich events into ``table`` with bounded state. Batches must arrive in ``seq`` order.

    An event more than ``allowed_lateness`` older than one with a lower ``seq`` is written to ``<table>_late`` and
    excluded from deduplication. A burst is final once no on-time event can extend it: it moves to the current
    batch's ``settled_in`` partition and is never read again. Only the open partition is rewritten.
    """

    catalog: DataFrame
    allowed_lateness: timedelta = timedelta(days=1)

    @cached_property
    def _products(self) -> MeasuredFrame:
        return checkpoint_and_measure(best_attributes(self.catalog))

    def merge(self, batch: DataFrame, metadata: TableMetadata) -> None:
        flagged_df, progress = self._mark_late(batch, metadata)
        self.warehouse.put_batch(
            f"{self.table}_late",
            flagged_df.filter("too_late").drop("too_late"),
            metadata["batch"],
        )

        bursts = as_bursts(flagged_df.filter(~F.col("too_late")))
        if self.warehouse.exists(self.table):
            open_bursts = self.warehouse.read(self.table).filter(
                F.col("settled_in") == OPEN_PARTITION
            )
            bursts = bursts.unionByName(open_bursts.select(*BURST_COLUMNS))
        open_until_us = F.unix_micros("repeated_until") + to_micros(
            REPEAT_GAP + self.allowed_lateness
        )
        partition_value = (
            F.when(open_until_us >= F.lit(progress["newest"]), OPEN_PARTITION)
            .otherwise(metadata["batch"])
            .cast("long")
        )
        enriched_df = lookup_by_popularity(
            merge_bursts(bursts), self._products, ["product_id"], skew_from=bursts
        )
        self.warehouse.replace_partitions(
            self.table,
            enriched_df.withColumn("settled_in", partition_value),
            "settled_in",
            [OPEN_PARTITION],
            {**metadata, **progress},
        )

    def _mark_late(
        self, batch: DataFrame, previous_progress: TableMetadata
    ) -> tuple[DataFrame, TableMetadata]:
        """Return the batch with a ``too_late`` flag, and the maximum event time and ``seq`` seen so far."""
        event_time_us = F.unix_micros("event_time")
        previous_max_time_us, last_seq = (
            F.lit(previous_progress.get(name)).cast("long")
            for name in ("newest", "last_seq")
        )
        lateness_us = (
            F.greatest("newest_in_batch", previous_max_time_us) - event_time_us
        )
        flagged = checkpoint_and_measure(
            with_ordered_scans(
                batch, [], ["seq"], newest_in_batch=max_before(event_time_us)
            ).select(
                *batch.columns,
                F.coalesce(
                    lateness_us > to_micros(self.allowed_lateness), F.lit(False)
                ).alias("too_late"),
            ),
            newest=F.greatest(F.max(event_time_us), previous_max_time_us),
            last_seq=F.greatest(F.max("seq"), last_seq),
            out_of_order=F.count_if(F.col("seq") <= last_seq),
        )
        if flagged.totals["out_of_order"]:
            raise ValueError(
                f"Events must arrive in seq order, but some are not above {previous_progress['last_seq']}."
            )
        return flagged.frame, {
            name: flagged.totals[name] for name in ("newest", "last_seq")
        }
