"""Cross-document line deduplication using a sharded minimal perfect hash index.

A line's key is the line trimmed of ASCII whitespace and ASCII-lowercased. Spark counts the documents for each distinct
128-bit key hash. Hashes found in more than one document are partitioned into shards, where a minimal perfect hash
indexes three arrays: fingerprints, counts and the id of the document that retains the line. Any other line fails the
fingerprint check and gets a count of one, so the index uses about 21 bytes per repeated line and none for the rest.

If the index fits within ``spark.tillroll.broadcastBytes``, documents probe it without a shuffle. Otherwise the hashes
are shuffled by shard so that each task opens only a few shards, and only the line numbers to drop are joined back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import offsets, group_indices_by_value
from tillroll.llm.corpus import sanitize_text, pack_row
from tillroll.llm.storage import ArrayStore
from tillroll.llm.succinct import PerfectHash
from tillroll.llm.tasks import (
    Batches,
    Columns,
    schema_with_row,
    map_batches,
    map_groups,
    text_blocks,
)
from tillroll.operators.joins import lookup
from tillroll.runtime import fits_broadcast, checkpoint_and_measure

_NULL_ID = -(2**63)


class _LineKeys(NamedTuple):
    """Hashed keys of the lines in a block that meet the minimum length: their flattened line indices (``places``),
    source row indices (``rows``) and the two 64-bit halves of each hash.
    """

    places: np.ndarray
    rows: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, lines: pa.ListArray, min_chars: int) -> _LineKeys:
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
        indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest, keys.take(indices).cast(pa.binary()).to_pylist()
            )
        )
        hash_halves = np.frombuffer(digests, np.int64)
        return cls(
            indices,
            pc.list_parent_indices(lines).to_numpy()[indices],
            hash_halves[::2],
            hash_halves[1::2],
        )


@dataclass(frozen=True)
class LineIndex:
    """Index of line keys of at least ``min_chars`` code points found in multiple documents. ``size`` is in bytes."""

    files: ArrayStore
    shards: int
    size: int
    min_chars: int

    @classmethod
    def build(
        cls, documents: DataFrame, min_chars: int = 20, shard_lines: int = 100_000
    ) -> LineIndex:
        duplicates = checkpoint_and_measure(
            _hash_line_keys(_prepare_documents(documents), min_chars)
            .groupBy("high", "low")
            .agg(
                F.count_distinct("doc_id").alias("documents"),
                F.max("doc_id").alias("keeper"),
            )
            .filter(F.col("documents") > 1)
        )
        num_shards = duplicates.rows // shard_lines + 1
        files = ArrayStore.make(documents.sparkSession, "line-index")
        # Add a null-key placeholder row per shard so that empty shards also get a file.
        sharded_df = duplicates.frame.withColumn(
            "shard", F.pmod("high", F.lit(num_shards))
        ).unionByName(
            documents.sparkSession.range(num_shards).toDF("shard"),
            allowMissingColumns=True,
        )
        (size_bytes,) = (
            map_groups(sharded_df, "shard", partial(_write_shard, files), "size long")
            .agg(F.sum("size"))
            .first()
        )
        return cls(files, num_shards, size_bytes, min_chars)

    def probe(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document count (1 if not indexed) and the largest document id for each key hash."""
        counts = np.ones(len(high), np.int64)
        max_doc_ids = np.zeros(len(high), np.int64)
        for shard, indices in group_indices_by_value(high % self.shards):
            arrays = self.files.load(str(shard))
            slots = PerfectHash(arrays["hash"]).numbers(
                high[indices].view(np.uint64), low[indices].view(np.uint64)
            )
            indices = indices[slots >= 0]
            slots = slots[slots >= 0]
            is_match = arrays["fingerprints"][slots] == low[indices]
            counts[indices[is_match]] = arrays["counts"][slots[is_match]]
            max_doc_ids[indices[is_match]] = arrays["keepers"][slots[is_match]]
        return counts, max_doc_ids


def dedup_lines(
    documents: DataFrame, min_documents: int = 3, index: LineIndex | None = None
) -> DataFrame:
    """Deduplicate lines and return ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text`` for each row.

    Text of any length is split on line feeds; null or empty text counts as one empty line. Lines whose key occurs in at
    least ``min_documents`` documents are dropped from all but the one with the largest ``doc_id``. Rows sharing an id
    count as one document, but each produces its own output row. Null ids sort first. Empty input produces no rows.
    """
    deduplicated_df = _remove_duplicate_lines(
        documents.select("doc_id", "text"), ["doc_id"], min_documents, index
    )
    return deduplicated_df.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_repeated_lines(
    documents: DataFrame, min_documents: int = 3, index: LineIndex | None = None
) -> DataFrame:
    """Deduplicate the lines of ``text`` as in ``dedup_lines``, preserving all rows and columns of ``documents``."""
    passthrough_columns = [name for name in documents.columns if name != "text"]
    deduplicated_df = _remove_duplicate_lines(
        documents, passthrough_columns, min_documents, index
    )
    return deduplicated_df.select(
        [
            F.col("row")[name].alias(name) if name in passthrough_columns else name
            for name in documents.columns
        ]
    )


def _prepare_documents(documents: DataFrame) -> DataFrame:
    """Normalize ids and text, and add a ``variant`` hash to distinguish different texts with the same id."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID)).alias("doc_id"),
        F.xxhash64("text").alias("variant"),
        sanitize_text(),
        pack_row(),
    )


def _hash_line_keys(rows: DataFrame, min_chars: int) -> DataFrame:
    def hash_keys(batches: Batches) -> Iterator[Columns]:
        for block in text_blocks(batches):
            lines = pc.split_pattern(block["text"], "\n")
            keys = _LineKeys.of(lines, min_chars)
            line_numbers = keys.places - lines.offsets.to_numpy()[keys.rows]
            yield block["doc_id"].take(keys.rows), block["variant"].take(
                keys.rows
            ), line_numbers, keys.high, keys.low

    return map_batches(
        rows.drop("row"),
        hash_keys,
        "doc_id long, variant long, line int, high long, low long",
    )


def _write_shard(files: ArrayStore, rows: pa.Table) -> Columns:
    keys = rows.drop_null()
    high, low, counts, max_doc_ids = (
        keys[name].to_numpy() for name in ("high", "low", "documents", "keeper")
    )
    perfect_hash = PerfectHash.of(high.view(np.uint64), low.view(np.uint64))
    order = np.argsort(perfect_hash.numbers(high.view(np.uint64), low.view(np.uint64)))
    arrays = {
        "hash": perfect_hash.arrays,
        "fingerprints": low[order],
        "counts": counts[order].astype(np.min_scalar_type(counts.max(initial=0))),
        "keepers": max_doc_ids[order],
    }
    return [[files.save(str(rows["shard"][0].as_py()), arrays)]]


def _remove_duplicate_lines(
    documents: DataFrame,
    passthrough_columns: list[str],
    min_documents: int,
    index: LineIndex | None,
) -> DataFrame:
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least two documents hold it.")
    index = index or LineIndex.build(documents)
    prepared_df = _prepare_documents(documents).withColumn(
        "row",
        F.struct(*(F.col("row")[name].alias(name) for name in passthrough_columns)),
    )
    probe_locally = fits_broadcast(documents.sparkSession, index.size)

    def should_drop(
        doc_ids: np.ndarray, high: np.ndarray, low: np.ndarray
    ) -> np.ndarray:
        counts, max_doc_ids = index.probe(high, low)
        return (counts >= min_documents) & (max_doc_ids != doc_ids)

    def probe_shards(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            drop_mask = should_drop(
                *(batch[name].to_numpy() for name in ("doc_id", "high", "low"))
            )
            yield batch.select(["doc_id", "variant", "line"]).filter(drop_mask).columns

    def find_drop_indices(block: pa.RecordBatch, lines: pa.ListArray) -> np.ndarray:
        if probe_locally:
            keys = _LineKeys.of(lines, index.min_chars)
            return keys.places[
                should_drop(block["doc_id"].to_numpy()[keys.rows], keys.high, keys.low)
            ]
        counts = pc.list_value_length(block["dropped"]).fill_null(0).to_numpy()
        return (
            np.repeat(lines.offsets.to_numpy()[:-1], counts)
            + block["dropped"].flatten().to_numpy()
        )

    def filter_lines(batches: Batches) -> Iterator[Columns]:
        for block in text_blocks(batches):
            lines = pc.split_pattern(block["text"], "\n")
            keep_mask = np.ones(len(lines.values), bool)
            keep_mask[find_drop_indices(block, lines)] = False
            retained_lines = pa.ListArray.from_arrays(
                offsets(keep_mask)[lines.offsets.to_numpy()],
                lines.values.filter(keep_mask),
            )
            num_lines = pc.list_value_length(lines)
            num_retained = pc.list_value_length(retained_lines)
            yield block["row"], num_lines, pc.subtract(
                num_lines, num_retained
            ), pc.binary_join(retained_lines, "\n")

    if not probe_locally:
        probes_df = _hash_line_keys(prepared_df, index.min_chars).withColumn(
            "shard", F.pmod("high", F.lit(index.shards))
        )
        # Any task can open any shard, so AQE can safely split partitions skewed by a very frequent line.
        rebalanced_df = probes_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        dropped_lines_df = map_batches(
            rebalanced_df, probe_shards, "doc_id long, variant long, line int"
        )
        dropped_by_doc_df = dropped_lines_df.groupBy("doc_id", "variant").agg(
            F.collect_set("line").alias("dropped")
        )
        prepared_df = lookup(prepared_df, dropped_by_doc_df, ["doc_id", "variant"])
    return map_batches(
        prepared_df,
        filter_lines,
        schema_with_row(prepared_df, "n_lines long, n_dropped long, text string"),
    )
