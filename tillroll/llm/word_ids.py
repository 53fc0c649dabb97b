"""Unique ids and counts for the words in a corpus, stored in memory-mapped files that tasks write and read."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.arrays import find_sorted, offsets, group_indices_by_value
from tillroll.llm.parcels import ShardExchange, repartition_by_address, unpack_packets
from tillroll.llm.storage import ArrayStore, freeing_shuffles
from tillroll.llm.tasks import Batches, Columns, map_batches


@dataclass(frozen=True)
class Vocabulary:
    """A hash-sharded vocabulary. A word's id is its index within its shard plus the shard's offset in ``starts``."""

    files: ArrayStore
    starts: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, parts: int, fan_out: int) -> Vocabulary:
        """Write the distinct hashes in ``word``, each with its ``count``, across ``parts`` shards."""
        spark = word_counts.sparkSession
        sizes = np.zeros(parts, np.int64)
        files = ArrayStore.make(spark, "word-ids")
        packets = repartition_by_address(
            ShardExchange(parts, fan_out=fan_out).send(
                word_counts, partial(_assign_shards, parts)
            )
        )
        with freeing_shuffles(spark):
            for shard_id, size in map_batches(
                packets, partial(_write_words, files), "part long, size long"
            ).collect():
                sizes[shard_id] = size
        return cls(files, offsets(sizes))

    @property
    def distinct(self) -> int:
        return int(self.starts[-1])

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Look up word ids by hash. Out-of-vocabulary words get ids >= ``distinct``, spread out to avoid shard skew."""
        ids = self.distinct + hashes % (self.distinct + 1)
        for start, shard, query_indices in self._opened(
            hashes % (len(self.starts) - 1)
        ):
            query_indices = query_indices[np.argsort(hashes[query_indices])]
            positions = find_sorted(shard["hashes"], hashes[query_indices])
            ids[query_indices[positions >= 0]] = start + positions[positions >= 0]
        return ids.astype(np.int32 if self.distinct < 2**30 else np.int64)

    def counts(self, ids: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(ids), np.int64)
        for start, shard, query_indices in self._opened(
            np.searchsorted(self.starts, ids, side="right") - 1
        ):
            counts[query_indices] = shard["counts"][ids[query_indices] - start]
        return counts

    def _opened(
        self, parts: np.ndarray
    ) -> Iterator[tuple[int, dict[str, np.ndarray], np.ndarray]]:
        """Load each requested non-empty shard in turn, yielding its first id, its arrays and its indices in ``parts``."""
        sizes = np.diff(self.starts, append=self.distinct)
        for shard_id, query_indices in group_indices_by_value(
            parts.astype(np.min_scalar_type(len(sizes)))
        ):
            if sizes[shard_id]:
                yield self.starts[shard_id], self.files.load(
                    str(shard_id)
                ), query_indices


def _assign_shards(parts: int, batches: Batches) -> Iterator[pa.Table]:
    for batch in filter(len, batches):
        yield pa.table(
            {
                "shard": batch["word"].to_numpy() % parts,
                "word": batch["word"],
                "count": batch["count"],
            }
        )


def _write_words(files: ArrayStore, batches: Batches) -> Iterator[Columns]:
    for shard_id, packets in groupby(unpack_packets(batches), itemgetter(0)):
        words = pa.concat_tables(table for _, table in packets).sort_by("word")
        hashes = words["word"].to_numpy()
        counts = words["count"].to_numpy()
        files.save(
            str(shard_id),
            {
                "hashes": hashes,
                "counts": counts.astype(np.min_scalar_type(counts.max())),
            },
        )
        yield [shard_id], [len(words)]
