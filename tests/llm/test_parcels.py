"""Tests that the shard exchange routes every record to its shard, with cost scaling by records rather than shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillroll.llm.parcels import ShardExchange, unpack_packets


def test_chunked_table_is_not_copied_per_shard():
    def measure_allocated_bytes(num_shards):
        values = np.arange(400_000)
        records = pa.table({"shard": values % num_shards, "value": values})
        chunked_table = pa.concat_tables([records[:1_000], records[1_000:]])
        pool = pa.default_memory_pool()
        baseline_bytes = pool.total_bytes_allocated()
        (packets,) = ShardExchange(num_shards)._deal(iter, 1, [chunked_table])
        allocated_bytes = pool.total_bytes_allocated() - baseline_bytes
        received = dict(
            unpack_packets([pa.record_batch(list(packets), ["address", "content"])])
        )
        assert list(received) == list(range(num_shards))
        assert all(
            np.array_equal(table["value"], values[shard::num_shards])
            for shard, table in received.items()
        )
        return allocated_bytes

    assert measure_allocated_bytes(100) < 2 * measure_allocated_bytes(4)


def test_nulls_and_extreme_values_round_trip():
    int64s = pa.array([2**63 - 1, -(2**63), None, 0, 2**63 - 1])
    int32s = pa.array([0, 2**31 - 1, -(2**31), 2**31 - 1, None], pa.int32())
    records = pa.table(
        {
            "shard": [1] * 5,
            "wide": int64s,
            "narrow": int32s,
            "none": pa.nulls(5, "int64"),
            "rest": int64s,
        }
    )
    (packets,) = ShardExchange(2, ("wide", "narrow", "none"))._deal(iter, 1, [records])
    assert dict(
        unpack_packets([pa.record_batch(list(packets), ["address", "content"])])
    ) == {1: records}
