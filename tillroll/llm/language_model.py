"""Text scoring with a trigram language model stored as memory-mapped Elias-Fano tries.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each distinct word is counted by
its 64-bit hash and assigned a unique id, which tasks look up in shared storage.

Trigrams are sharded by their middle word, which co-locates the counts needed for smoothing. Training shuffles counts to
each shard to build its trie. Scoring shuffles the input trigrams the same way and returns only per-document sums, so a
task maps one shard at a time regardless of model size. To limit skew, a heavy hitter (a very frequent word) is salted
by the preceding word, which keeps each trigram context within one shard. Its bigram counts are aggregated across all
salt buckets into a separate trie that every bucket reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    find_sorted,
    mix64,
    offsets,
    group_indices_by_value,
    find_run_starts,
    argsort_rows,
    iter_chunk_slices,
    sum_by_key,
)
from tillroll.llm.corpus import doc_id
from tillroll.llm.ngram_trie import Trie
from tillroll.llm.parcels import (
    Combiner,
    ShardExchange,
    repartition_by_address,
    unpack_packets,
    rebalance_by_address,
)
from tillroll.llm.storage import ArrayStore, freeing_shuffles, workspace
from tillroll.llm.tasks import Batches, Columns, map_batches, split_words, text_blocks
from tillroll.llm.word_ids import Vocabulary

_BOUNDARY_ID = 0
_BLOCK_BYTES = 8 * 1024 * 1024
_SUMS_PER_BATCH = 500_000
# Maximum fraction of a shard that a single word may occupy.
_WORD_SHARE = 0.25
_TRIGRAM_COLUMNS = ("before", "word", "after")
_INTEGER_COLUMNS = ("doc_id", "n_tokens", "n_known")
_SUMS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, gain double"
)


@dataclass(frozen=True)
class _ModelMetadata:
    """Metadata broadcast to every task: the vocabulary (``words``) and the heavy-hitter ids (``heavy``).

    There are at most four heavy hitters per shard. The bigrams of heavy hitter ``n`` have address ``shards + n``.
    """

    tokens: int
    shard_tokens: int
    words: Vocabulary
    heavy: np.ndarray
    heavy_counts: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, shard_tokens: int, fan_out: int) -> _ModelMetadata:
        with workspace(texts.sparkSession, "word-counts") as scratch:
            partial_counts = map_batches(texts, _count_words, "word long, count long")
            counts = scratch.store(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            tokens, vocab_size = counts.agg(
                F.zeroifnull(F.sum("count")), F.count("*")
            ).first()
            words = Vocabulary.of(counts, vocab_size // shard_tokens + 1, fan_out)
            frequent_df = counts.filter(F.col("count") > _WORD_SHARE * shard_tokens)
            heavy_hitters = (
                map_batches(
                    frequent_df,
                    partial(_assign_word_ids, words),
                    "word long, count long",
                )
                .toArrow()
                .sort_by("word")
            )
        return cls(
            tokens,
            shard_tokens,
            words,
            heavy_hitters["word"].to_numpy(),
            heavy_hitters["count"].to_numpy(),
        )

    @property
    def shards(self) -> int:
        return self.tokens // self.shard_tokens + 1

    @property
    def total_weight(self) -> float:
        return self.tokens + 0.5 * (self.words.distinct + 1)

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / self.total_weight

    def heavy_numbers(self, word: np.ndarray) -> np.ndarray:
        """Return each word's index in ``heavy``, or -1 if absent. Consecutive duplicates share one lookup."""
        starts = find_run_starts(word)
        return np.repeat(
            find_sorted(self.heavy, word[starts]).astype(word.dtype),
            np.diff(starts, append=len(word)),
        )

    def shard_of(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        shard_ids = word % self.shards
        heavy_indices = self.heavy_numbers(word)
        is_heavy = heavy_indices >= 0
        salt_buckets = np.ceil(
            self.heavy_counts / (_WORD_SHARE * self.shard_tokens)
        ).astype(np.int64)
        shard_ids[is_heavy] += before[is_heavy] % salt_buckets[heavy_indices[is_heavy]]
        return shard_ids % self.shards


@dataclass(frozen=True)
class TrigramModel:
    files: ArrayStore
    filled_shards: frozenset[int]
    summary: Broadcast
    post: ShardExchange

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        discount: float = 1.0,
        shard_tokens: int = 1_000_000,
        fan_out: int = 256,
    ) -> TrigramModel:
        """Train on the full ``text`` of each row, treating null as empty, and write the tries to shared storage.

        ``discount`` is subtracted from every bigram and trigram count and redistributed to the next lower order. At 1,
        singleton n-grams are not stored, and a text's score gains little from being in the training set.
        """
        if not 0 < discount <= 1:
            raise ValueError("The discount must be above 0 and at most 1.")
        spark = documents.sparkSession
        texts = documents.select("text")
        summary = spark.sparkContext.broadcast(
            _ModelMetadata.of(texts, shard_tokens, fan_out)
        )
        files = ArrayStore.make(spark, "trigram-model")
        exchange = ShardExchange(
            summary.value.shards + len(summary.value.heavy), ("word",), fan_out
        )
        counts = repartition_by_address(
            exchange.send(texts, partial(_count_trigrams, summary), _sum_by_trigram)
        )
        with freeing_shuffles(spark):
            written_df = map_batches(
                counts, partial(_write_tries, files, summary, discount), "shard long"
            )
            filled_shards = frozenset(row.shard for row in written_df.collect())
        return cls(files, filled_shards, summary, exchange)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return token counts and log10 probabilities per ``doc_id``: ``n_tokens``, ``n_known`` (in-vocabulary tokens),
        the model's ``train_tokens``, ``base_score`` (unigram model with add-0.5 smoothing) and ``score`` (trigram model).

        Null or empty text consists of just the end token. Rows sharing an id, including null, are scored separately and
        summed. A model trained on no data scores every text as 0. Empty input produces no rows.
        """
        trigram_packets = self.post.send(
            documents.select(doc_id(), "text"), partial(_emit_trigrams, self.summary)
        )
        score_packets = replace(self.post, runs=_INTEGER_COLUMNS).send(
            rebalance_by_address(trigram_packets), self._answer, _sum_by_document
        )
        return map_batches(
            repartition_by_address(score_packets), _merge_partial_scores, _SUMS_SCHEMA
        ).select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(self.summary.value.tokens).cast("long").alias("train_tokens"),
            "base_score",
            (F.col("base_score") + F.col("gain")).alias("score"),
        )

    def _answer(self, batches: Batches) -> Iterator[pa.Table]:
        summary: _ModelMetadata = self.summary.value
        for shard, packets in groupby(unpack_packets(batches), itemgetter(0)):
            load_tries, sums = cache(self._tries), []
            for _, trigrams in packets:
                if sum(map(len, sums)) >= _SUMS_PER_BATCH:
                    yield pa.concat_tables(sums)
                    sums = []
                counts = summary.words.counts(trigrams["after"].to_numpy())
                gains = _context_gains(trigrams, counts, shard, load_tries, summary)
                for chunk in iter_chunk_slices(len(trigrams)):
                    sums.append(
                        _partial_scores(
                            trigrams["doc_id"][chunk],
                            counts[chunk],
                            gains[chunk],
                            summary,
                        )
                    )
            yield pa.concat_tables(sums)

    def _tries(self, shard: int) -> dict[str, Trie]:
        trie_arrays = self.files.load(str(shard)) if shard in self.filled_shards else {}
        return {name: Trie(arrays) for name, arrays in trie_arrays.items()}


def _context_gains(
    trigrams: pa.Table,
    counts: np.ndarray,
    shard: int,
    load_tries: Callable[[int], dict[str, Trie]],
    summary: _ModelMetadata,
) -> np.ndarray:
    """Return the log10 ratio of trigram to unigram probability for the last word of each trigram.

    ``counts`` holds the training counts of those words. Trigrams are processed in sorted order so that those with the
    same bigram or context share one lookup.
    """
    columns = [trigrams[name].to_numpy() for name in ("word", "before", "after")]
    gains = np.empty(len(trigrams))
    order = argsort_rows(*columns)
    for chunk in iter_chunk_slices(len(order)):
        word, before, after = (column[order[chunk]] for column in columns)
        unigram_probs = summary.unigram(counts[order[chunk]])
        smoothed_probs = _smooth_bigrams(
            word, after, unigram_probs, shard, load_tries, summary
        )
        if tries := load_tries(shard):
            smoothed_probs = tries["trigrams"].smooth(
                before, word, after, smoothed_probs
            )
        gains[order[chunk]] = np.log10(smoothed_probs / unigram_probs)
    return gains


def _smooth_bigrams(
    word: np.ndarray,
    after: np.ndarray,
    unigram_probs: np.ndarray,
    shard: int,
    load_tries: Callable[[int], dict[str, Trie]],
    summary: _ModelMetadata,
) -> np.ndarray:
    """Return the smoothed probability of each bigram. Duplicates share one lookup."""
    order = argsort_rows(word, after)
    starts = find_run_starts(word[order], after[order])
    word, after, probs = (
        column[order[starts]] for column in (word, after, unigram_probs)
    )
    for heavy_index, rows in group_indices_by_value(summary.heavy_numbers(word)):
        if tries := load_tries(
            shard if heavy_index < 0 else summary.shards + heavy_index
        ):
            probs[rows] = tries["bigrams"].smooth(
                np.zeros_like(rows), word[rows], after[rows], probs[rows]
            )
    smoothed_probs = np.empty_like(unigram_probs)
    smoothed_probs[order] = np.repeat(probs, np.diff(starts, append=len(order)))
    return smoothed_probs


def _partial_scores(
    doc_ids: pa.ChunkedArray,
    counts: np.ndarray,
    gains: np.ndarray,
    summary: _ModelMetadata,
) -> pa.Table:
    """Sum token scores per document and assign each document a shard for the final aggregation."""
    encoded_ids = doc_ids.combine_chunks().dictionary_encode(null_encoding="encode")
    sum_per_doc = partial(np.bincount, encoded_ids.indices.to_numpy())
    unique_ids = encoded_ids.dictionary.fill_null(0).to_numpy()
    return pa.table(
        {
            "shard": mix64(unique_ids.view(np.uint64)) % summary.shards,
            "doc_id": encoded_ids.dictionary,
            "n_tokens": sum_per_doc(),
            "n_known": sum_per_doc(counts > 0).astype(np.int64),
            "base_score": sum_per_doc(np.log10(summary.unigram(counts))),
            "gain": sum_per_doc(gains),
        }
    ).take(np.argsort(unique_ids))


def _merge_partial_scores(batches: Batches) -> Iterator[Columns]:
    for _, packets in groupby(unpack_packets(batches), itemgetter(0)):
        sums = _combine_incrementally((table for _, table in packets), _sum_by_document)
        yield _sum_by_document(sums).drop_columns("shard").columns


def _count_words(batches: Batches) -> Iterator[Columns]:
    for block in text_blocks(batches, _BLOCK_BYTES):
        words = split_words(block["text"])
        counts = np.bincount(words.codes, minlength=len(words.hashes))
        yield np.append(
            words.hashes.view(np.int64)[counts > 0], _BOUNDARY_ID
        ), np.append(counts[counts > 0], len(block))


def _assign_word_ids(words: Vocabulary, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield words.ids(batch["word"].to_numpy()).astype(np.int64), batch["count"]


def _sorted_trigrams(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the word ids and source row index of each token's trigram, sorted by middle word.

    Each text is left-padded with two boundary tokens.
    """
    words = split_words(texts)
    ids = vocabulary.ids(np.append(words.hashes.view(np.int64), _BOUNDARY_ID))
    boundary_id = ids[-1]
    tokens = np.insert(
        ids[words.codes], np.append(0, offsets(words.counts)), boundary_id
    )
    word, after = tokens[1:-1], tokens[2:]
    before = np.where(word == boundary_id, boundary_id, tokens[:-2])
    order = argsort_rows(word, before, after)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts + 1)
    return [column[order] for column in (before, word, after)], rows[order]


def _build_trigram_table(
    summary: _ModelMetadata,
    trigrams: list[np.ndarray],
    **extra_columns: np.ndarray | pa.Array,
) -> pa.Table:
    before, word, after = trigrams
    return pa.table(
        {
            "shard": summary.shard_of(before, word),
            "before": before,
            "word": word,
            "after": after,
            **extra_columns,
        }
    )


def _count_trigrams(summary: Broadcast, batches: Batches) -> Iterator[pa.Table]:
    for block in text_blocks(batches, _BLOCK_BYTES):
        trigrams, rows = _sorted_trigrams(block["text"], summary.value.words)
        starts = find_run_starts(*trigrams)
        counts = _build_trigram_table(
            summary.value,
            [ids[starts] for ids in trigrams],
            count=np.diff(starts, append=len(rows)),
        )
        yield pa.concat_tables([counts, _count_heavy_bigrams(summary.value, counts)])


def _count_heavy_bigrams(summary: _ModelMetadata, counts: pa.Table) -> pa.Table:
    """Aggregate heavy-hitter trigram ``counts`` into bigram counts by summing over the preceding word."""
    heavy_indices = summary.heavy_numbers(counts["word"].to_numpy())
    rows = np.flatnonzero(heavy_indices >= 0)
    columns = {name: counts[name].to_numpy()[rows] for name in counts.column_names}
    columns |= {
        "shard": summary.shards + heavy_indices[rows],
        "before": np.zeros_like(columns["before"]),
    }
    return _sum_by_trigram(pa.table(columns))


def _emit_trigrams(summary: Broadcast, batches: Batches) -> Iterator[pa.Table]:
    for block in text_blocks(batches, _BLOCK_BYTES):
        trigrams, rows = _sorted_trigrams(block["text"], summary.value.words)
        yield _build_trigram_table(
            summary.value, trigrams, doc_id=block["doc_id"].take(rows)
        )


def _sum_by_keys(table: pa.Table, keys: list[str]) -> pa.Table:
    value_columns = [name for name in table.column_names if name not in keys]
    aggregated = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return aggregated.rename_columns({f"{name}_sum": name for name in value_columns})


def _sum_by_trigram(counts: pa.Table) -> pa.Table:
    keys = [counts[name].to_numpy() for name in ("shard", "word", "before", "after")]
    (shard, word, before, after), count = sum_by_key(keys, counts["count"].to_numpy())
    return pa.table(
        {"shard": shard, "before": before, "word": word, "after": after, "count": count}
    )


def _sum_by_document(sums: pa.Table) -> pa.Table:
    return _sum_by_keys(sums, ["shard", "doc_id"]).sort_by("doc_id")


def _combine_incrementally(tables: Iterable[pa.Table], combine: Combiner) -> pa.Table:
    """Concatenate tables, applying ``combine`` whenever the buffer doubles so memory scales with the distinct keys."""
    buffer: list[pa.Table] = []
    for table in tables:
        if buffer and sum(map(len, buffer)) >= 2 * len(buffer[0]):
            buffer = [combine(pa.concat_tables(buffer))]
        buffer.append(table)
    return pa.concat_tables(buffer)


def _write_tries(
    files: ArrayStore, summary: Broadcast, discount: float, batches: Batches
) -> Iterator[Columns]:
    for shard, packets in groupby(unpack_packets(batches), itemgetter(0)):
        counts = _combine_incrementally(
            (table for _, table in packets), _sum_by_trigram
        )
        before, word, after, count = (
            counts[name].to_numpy() for name in (*_TRIGRAM_COLUMNS, "count")
        )
        tries = {
            "bigrams": Trie.encode(np.zeros_like(before), word, after, count, discount)
        }
        if shard < summary.value.shards:
            tries["trigrams"] = Trie.encode(before, word, after, count, discount)
        files.save(str(shard), tries)
        yield [[shard]]
