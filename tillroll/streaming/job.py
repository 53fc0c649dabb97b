"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.warehouse import TableMetadata, Warehouse


@dataclass
class StreamJob(ABC):
    """Base class for jobs that incrementally update ``table`` from a stream in micro-batches.

    On restart, Spark may replay the last batch with the same rows and batch ID. For exactly-once results,
    ``write_batch`` must be idempotent, even if the batch was only partially written.
    """

    warehouse: Warehouse
    table: str

    output_mode: ClassVar[str] = "append"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job or resume from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            # Store the checkpoint in the warehouse, since its batch IDs are only valid for these tables.
            .option(
                "checkpointLocation", f"{self.warehouse.location}/_streams/{self.table}"
            )
            .foreachBatch(self.write_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.warehouse.read(self.table)


class MergeJob(StreamJob):
    """Merges batches into a state table, tracking the last batch ID in its metadata to skip replayed batches.

    Files from replaced partitions are deleted one batch later, provided the current run wrote them.
    """

    @property
    def state_table(self) -> str:
        return self.table

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.recover(self.state_table)
        metadata = self.warehouse.notes(self.state_table)
        if batch_id > metadata.get("batch", -1):
            self.warehouse.release_replaced_partitions(self.state_table)
            self.merge(batch_df, {**metadata, "batch": batch_id})

    @abstractmethod
    def merge(self, batch_df: DataFrame, metadata: TableMetadata) -> None:
        """Merge a new batch. The state table must be updated last, in the same commit as ``metadata``."""
