"""Shuffle large numbers of small records to numbered shards as compressed columnar packets instead of rows.

A task emits at most ``fan_out`` packets per block of records, which keeps them large enough to compress well. With more
shards than that, the shuffle runs in stages: packets are routed to a range of shards and then repartitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillroll.llm.arrays import group_indices_by_value
from tillroll.llm.tasks import Batches, Columns, map_batches

_PACKET_SCHEMA = "address long, content binary"
_RECORDS_PER_BATCH = 500_000

Combiner = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class ShardExchange:
    """Routes records by their ``shard`` column. Columns in ``runs`` vary little between rows and are delta-encoded."""

    shards: int
    runs: tuple[str, ...] = ()
    fan_out: int = 256

    def send(
        self,
        df: DataFrame,
        emit_records: Callable[[Batches], Iterator[pa.Table]],
        combine: Combiner | None = None,
    ) -> DataFrame:
        """Apply ``emit_records`` to each partition and return the output as packets, each addressed to one shard.

        ``combine`` optionally pre-aggregates records between shuffle stages.
        """
        span = 1
        while span * self.fan_out < self.shards:
            span *= self.fan_out
        packets = map_batches(
            df, partial(self._deal, emit_records, span), _PACKET_SCHEMA
        )
        while span > 1:
            span //= self.fan_out
            packets = map_batches(
                rebalance_by_address(packets),
                partial(self._deal, partial(_combine_packets, combine), span),
                _PACKET_SCHEMA,
            )
        return packets

    def _deal(
        self,
        emit_records: Callable[[Batches], Iterator[pa.Table]],
        span: int,
        batches: Batches,
    ) -> Iterator[Columns]:
        for table in emit_records(batches):
            addresses = (table["shard"].to_numpy() // span).astype(
                np.min_scalar_type(self.shards)
            )
            # Combine chunks first: take() on a multi-chunk table would copy the whole table for every address.
            contiguous_table, indices_by_address = table.combine_chunks(), dict(
                group_indices_by_value(addresses)
            )
            yield list(indices_by_address), [
                self._pack(contiguous_table.take(indices))
                for indices in indices_by_address.values()
            ]

    def _pack(self, table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        delta_columns = ["shard", *self.runs]
        pq.write_table(
            table,
            sink,
            compression="lz4",
            use_dictionary=False,
            column_encoding={
                name: (
                    "DELTA_BINARY_PACKED"
                    if name in delta_columns
                    else "BYTE_STREAM_SPLIT"
                )
                for name in table.column_names
            },
            write_statistics=False,
            store_schema=False,
        )
        return sink.getvalue().to_pybytes()


def repartition_by_address(packets: DataFrame) -> DataFrame:
    """Repartition and sort so that all packets for an address are contiguous within one partition."""
    return packets.repartition("address").sortWithinPartitions("address")


def rebalance_by_address(packets: DataFrame) -> DataFrame:
    """Like ``repartition_by_address``, but let AQE split a skewed address across multiple tasks."""
    return packets.hint("rebalance", "address").sortWithinPartitions("address")


def unpack_packets(batches: Batches) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(address, table)`` pairs, merging consecutive packets for an address into tables of bounded size."""
    current_address = None
    buffer = []
    buffered_rows = 0
    for batch in batches:
        for address, content in zip(batch["address"].to_pylist(), batch["content"]):
            if buffer and (
                address != current_address or buffered_rows >= _RECORDS_PER_BATCH
            ):
                yield current_address, pa.concat_tables(buffer).combine_chunks()
                buffer, buffered_rows = [], 0
            buffer.append(pq.ParquetFile(content.as_buffer()).read(use_threads=False))
            current_address = address
            buffered_rows = buffered_rows + len(buffer[-1])
    if buffer:
        yield current_address, pa.concat_tables(buffer).combine_chunks()


def _combine_packets(combine: Combiner | None, batches: Batches) -> Iterator[pa.Table]:
    for _, table in unpack_packets(batches):
        yield combine(table) if combine else table
