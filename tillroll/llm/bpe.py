"""Byte-level BPE using the ranks from a ``.tiktoken`` file, implemented with Spark's higher-order functions.

Tasks pre-tokenize blocks of texts and deduplicate the words within each block. ``aggregate`` applies the merges to a
word's bytes in rank order, looking up ranks in a literal map. Each text is then assembled from its words' token ids.

The words that occur in the most blocks are encoded once for the whole corpus and cached in a file that every task
memory-maps, capped at ``spark.tillroll.broadcastBytes``. Rare words are encoded within their block,
so texts are never shuffled.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import offsets
from tillroll.llm.corpus import doc_id, sanitize_text
from tillroll.llm.storage import ArrayStore, workspace
from tillroll.llm.tasks import Batches, Columns, map_batches, text_blocks
from tillroll.runtime import fits_broadcast

# The pre-tokenization pattern for this family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BLOCK_BYTES = 8 * 1024 * 1024
_BLOCK_SCHEMA = """
    known array<array<int>>, unknown array<array<long>>, texts array<struct<doc_id: long, words: array<int>>>
"""
# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

# The fold takes quadratic time, so longer words use an equivalent heap-based merge.
_MAX_FOLD_WORD_BYTES = 255
# The merge state packs one integer per token boundary, including both ends of the word. From high to low bits, the
# fields are merge rank, boundary position, left token id and right token id. The smallest value is merged next.
_ID_BITS, _PLACE_SHIFT, _RANK_SHIFT = 18, 36, 44
# Used both as the rank of a pair that cannot be merged and as the padding id at either end of a word.
_SENTINEL_ID = 2**_ID_BITS - 1
# Spark map lookups are linear scans, so the literal is bucketed into a prime number of small maps.
_RANK_BUCKETS = 32_749


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks. A token's rank is its id, and lower ranks merge first."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if (
            any(bytes([byte]) not in self.ranks for byte in range(256))
            or max(self.ranks.values()) >= _SENTINEL_ID
        ):
            raise ValueError(
                f"A vocabulary needs a token for every single byte, and ranks below {_SENTINEL_ID}."
            )

    @classmethod
    def read(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Vocabulary:
        """Read a file with one base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        fields = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2], strict=True)
            }
        )

    @cached_property
    def byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)])


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id`` and the token ``ids``, without special tokens.

    Ties in merge rank go to the leftmost pair. Null or empty text yields no tokens, and words may have any length.
    Rows are encoded independently, so null and duplicate document ids are preserved. Empty input returns no rows.
    """
    texts = documents.select(doc_id(), sanitize_text())
    rank_map = _build_rank_map(vocabulary)
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)
    word_cache = _cache_common_words(texts, broadcast_vocab, rank_map)
    ids_by_word = F.concat(
        "known",
        _let(
            rank_map,
            lambda ranks: F.transform("unknown", partial(_apply_merges, ranks)),
        ),
    )

    def assemble_ids(ids: Column, text: Column) -> Column:
        tokens = F.flatten(
            F.transform(text["words"], lambda word_index: ids[word_index])
        )
        return F.struct(text["doc_id"].alias("doc_id"), tokens.alias("ids"))

    blocks = map_batches(
        texts, partial(_build_word_blocks, broadcast_vocab, word_cache), _BLOCK_SCHEMA
    )
    return blocks.select(
        F.inline(
            _let(
                ids_by_word,
                lambda ids: F.transform("texts", partial(assemble_ids, ids)),
            )
        )
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array returns null; a null or unknown id decodes to U+FFFD."""
    tokens_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens_json = json.dumps(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
    )
    # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
    tokens = F.from_json(F.lit(tokens_json), "array<binary>").cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda rank: F.get(tokens, rank)), "", "\ufffd"
    ).cast("binary")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once by using the finish function of an empty ``aggregate``."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _build_rank_map(vocabulary: Vocabulary) -> Column:
    """Build a bucketed lookup from each mergeable pair of token ids to the merged token's rank."""
    ranks = vocabulary.ranks
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for token, rank in ranks.items():
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                pair = ranks[token[:split]] << _ID_BITS | ranks[token[split:]]
                buckets[pair % _RANK_BUCKETS][pair] = rank
    # The optimiser constant-folds this into a literal.
    return F.from_json(
        F.lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string, long>>"
    )


def _apply_merges(rank_map: Column, unranked: Column) -> Column:
    """Apply BPE merges to a word's unranked byte boundaries and return its token ids."""

    def add_rank(boundary: Column) -> Column:
        pair = boundary.bitwiseAND(2**_PLACE_SHIFT - 1)
        rank = F.coalesce(
            rank_map[pair % _RANK_BUCKETS][pair.cast("string")], F.lit(_SENTINEL_ID)
        )
        return F.shiftleft(rank, _RANK_SHIFT).bitwiseOR(boundary)

    def replace_pair(state: Column, position: Column, token: Column) -> Column:
        mask = 2**_RANK_SHIFT - 1
        left = state[position - 2].bitwiseAND(mask - _SENTINEL_ID).bitwiseOR(token)
        right = (
            state[position]
            .bitwiseAND(mask - (_SENTINEL_ID << _ID_BITS))
            .bitwiseOR(F.shiftleft(token, _ID_BITS))
        )
        prefix = F.slice(state, 1, position - 2)
        suffix = F.slice(state, position + 2, _MAX_FOLD_WORD_BYTES)
        return F.flatten(
            F.array(prefix, F.transform(F.array(left, right), add_rank), suffix)
        )

    def merge_at(state: Column, position: Column) -> Column:
        token = F.shiftright(F.element_at(state, position), _RANK_SHIFT)
        return F.when(position == 1, state).otherwise(
            _let(token, partial(replace_pair, state, position))
        )

    def merge_best(state: Column, _: Column) -> Column:
        return _let(
            F.array_position(state, F.array_min(state)).cast("int"),
            partial(merge_at, state),
        )

    def to_ids(state: Column) -> Column:
        return F.transform(
            F.slice(state, 1, F.size(state) - 1),
            lambda x: x.bitwiseAND(_SENTINEL_ID).cast("int"),
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), F.size(unranked) - 2),
        F.transform(unranked, add_rank),
        merge_best,
        to_ids,
    )


def _cache_common_words(
    texts: DataFrame, vocabulary: Broadcast, rank_map: Column
) -> ArrayStore:
    """Cache token ids for the words found in the most blocks, up to the broadcast limit assuming one id per byte."""

    def extract_words(batches: Batches) -> Iterator[Columns]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            yield [_pretokenize(block["text"])[0]]

    def add_merge_state(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["word"], _build_initial_merge_state(
                batch["word"], vocabulary.value
            )

    spark = texts.sparkSession
    length = F.octet_length("word")
    with workspace(spark, "words") as scratch:
        word_counts = (
            map_batches(texts, extract_words, "word string").groupBy("word").count()
        )
        candidates = scratch.store(
            word_counts.filter((F.col("count") > 1) & (length <= _MAX_FOLD_WORD_BYTES))
        )
        count_cutoff, total_bytes = 1, 0
        for count, size in sorted(
            candidates.groupBy("count").agg(F.sum(5 * length + 8)).collect(),
            reverse=True,
        ):
            if not fits_broadcast(spark, total_bytes := total_bytes + size):
                count_cutoff = count
                break
        common_words = candidates.filter(F.col("count") > count_cutoff).select("word")
        words = map_batches(
            common_words, add_merge_state, "word string, seams array<long>"
        )
        ids = _let(rank_map, lambda ranks: _apply_merges(ranks, F.col("seams")))
        encoded = scratch.store(words.select("word", ids.alias("ids")))
        files = ArrayStore.make(spark, "common-words")
        map_batches(
            encoded.coalesce(1), partial(_save_words, files), "size long"
        ).collect()
        return files


def _save_words(files: ArrayStore, batches: Batches) -> Iterator[Columns]:
    if non_empty := list(filter(len, batches)):
        words, ids = (
            column.combine_chunks()
            for column in pa.Table.from_batches(non_empty).columns
        )
        data, bounds = _get_bytes_and_offsets(words)
        arrays = {
            "bounds": bounds.astype(np.int32),
            "id_bounds": ids.offsets.to_numpy(),
            "ids": ids.values.to_numpy(),
        }
        yield [[files.save("words", {"bytes": data, **arrays})]]


def _load_words(files: ArrayStore) -> tuple[pa.Array, pa.ListArray]:
    if not files.holds("words"):
        return pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
    arrays = files.load("words")
    ids = pa.ListArray.from_arrays(arrays["id_bounds"], arrays["ids"])
    return (
        pa.StringArray.from_buffers(
            len(ids), pa.py_buffer(arrays["bounds"]), pa.py_buffer(arrays["bytes"])
        ),
        ids,
    )


def _build_word_blocks(
    vocabulary: Broadcast, common: ArrayStore, batches: Batches
) -> Iterator[Columns]:
    """Yield one row per block: ids of cached or long words, merge states of the rest, and texts as word indices."""
    common_words, common_ids = _load_words(common)
    for block in text_blocks(batches, _BLOCK_BYTES):
        words, by_text = _pretokenize(block["text"])
        common_indices = pc.index_in(common_words, words)
        is_long = pc.binary_length(words).to_numpy() > _MAX_FOLD_WORD_BYTES
        long_words = words.filter(is_long).cast(pa.binary()).to_pylist()
        long_ids = [
            _merge_long_word(word, vocabulary.value.ranks) for word in long_words
        ]
        known_ids = pa.concat_arrays(
            [
                common_ids.filter(common_indices.is_valid()),
                pa.array(long_ids, common_ids.type),
            ]
        )

        known = np.concatenate(
            [common_indices.drop_null().to_numpy(), np.flatnonzero(is_long)]
        )
        unknown = np.delete(np.arange(len(words)), known)
        word_indices = np.argsort(np.concatenate([known, unknown])).astype(np.int32)[
            by_text.values.to_numpy()
        ]
        text_fields = [
            block["doc_id"],
            pa.ListArray.from_arrays(by_text.offsets, word_indices),
        ]
        texts = pa.StructArray.from_arrays(text_fields, ["doc_id", "words"])
        columns = (
            known_ids,
            _build_initial_merge_state(words.take(unknown), vocabulary.value),
            texts,
        )
        yield [pa.ListArray.from_arrays([0, len(column)], column) for column in columns]


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Split texts into words. Return the distinct words and each text as a list of indices into them."""
    chunks, chunk_offsets = _split_into_chunks(texts)
    distinct = chunks.dictionary.cast(pa.string())
    stripped = pc.if_else(
        pc.starts_with(distinct, " "), pc.utf8_slice_codeunits(distinct, 1), distinct
    )
    is_word = pc.utf8_is_alpha(stripped).to_numpy(zero_copy_only=False)
    single_words = pa.ListArray.from_arrays(
        np.arange(is_word.sum() + 1), distinct.filter(is_word)
    )
    regex_matches = map(
        regex.compile(SPLIT_PATTERN).findall, distinct.filter(~is_word).to_pylist()
    )
    matches = pa.concat_arrays(
        [single_words, pa.array(regex_matches, single_words.type)]
    )
    matches = matches.take(
        np.where(is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word))
        - 1
    )
    words = matches.values.dictionary_encode()
    by_chunk = pa.ListArray.from_arrays(matches.offsets, words.indices).take(
        chunks.indices
    )
    return words.dictionary, pa.ListArray.from_arrays(
        by_chunk.offsets.take(chunk_offsets), by_chunk.values
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at guaranteed ``SPLIT_PATTERN`` boundaries. Return the chunks and each text's offset into them.

    A match always starts at a space not followed by whitespace, and at a full stop or comma after an ASCII letter.
    The regex then only needs to run on the distinct chunks that are not a single word.
    """
    data, bounds = _get_bytes_and_offsets(texts)
    is_split = data == ord(" ")
    is_split[:-1] &= ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)[data[1:]]
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_split[punct_indices] = np.isin(
        data[punct_indices - 1], list(string.ascii_letters.encode())
    )
    non_empty = bounds[1:] > bounds[:-1]
    is_split[bounds[1:][non_empty] - 1] = is_split[bounds[:-1][non_empty]] = False
    split_points = np.flatnonzero(is_split)
    splits_before = np.searchsorted(split_points, bounds)
    chunk_bounds = np.insert(split_points, splits_before, bounds)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_bounds) - 1, pa.py_buffer(chunk_bounds), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), splits_before + np.arange(len(bounds))


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their byte offsets."""
    bounds = offsets(pc.binary_length(texts).to_numpy())
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, bounds[-1]),
        bounds,
    )


def _build_initial_merge_state(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Build the initial merge state for each word, leaving the rank bits unset."""
    data, bounds = _get_bytes_and_offsets(words)
    left, right = (
        np.insert(vocabulary.byte_ids[data], ends, _SENTINEL_ID)
        for ends in (bounds[:-1], bounds[1:])
    )
    bounds = bounds + np.arange(len(bounds))
    positions = np.arange(len(left)) - np.repeat(bounds[:-1], np.diff(bounds))
    return pa.ListArray.from_arrays(
        bounds, positions << _PLACE_SHIFT | left << _ID_BITS | right
    )


def _merge_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(pos: int) -> None:
        if (
            pos in start_by_end
            and pos in end_by_start
            and (pair := word[start_by_end[pos] : end_by_start[pos]]) in ranks
        ):
            heapq.heappush(heap, (ranks[pair], start_by_end[pos], end_by_start[pos]))

    for pos in range(1, len(word)):
        push_candidate(pos)
    while heap:
        _, start, end = heapq.heappop(heap)
        if end_by_start.get(pos := end_by_start.get(start)) == end:
            del end_by_start[pos], start_by_end[pos]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
