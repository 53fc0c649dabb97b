"""Detect benchmark items that have leaked into documents, using an exact similarity join on weighted shingles.

1. Look up the shingle at each word position of a document in an inverted index of the items. The index omits an item's
   most common shingles, such as template text, as long as their total weight is below half the threshold. A document
   that reaches the threshold must match the other half in indexed shingles, which makes it a candidate.
2. Locate all of the item's shingles in the candidate and score every sliding window with a running sum.

Only built-in functions are used. As long as the index can be broadcast, only matches are shuffled.

``compute_window_fingerprints`` and ``match_within_hamming_radius`` provide an alternative SimHash search (Norouzi et
al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). ``find_benchmark_leaks`` does not use them because
no Hamming radius covers every match that reaches its threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import doc_id, exclude_documents
from tillroll.operators.joins import lookup, union_all
from tillroll.runtime import (
    BROADCAST_BYTES,
    MeasuredFrame,
    checkpoint,
    fits_broadcast,
    checkpoint_and_measure,
)

WINDOW_SIZES = (4, 8, 12, 16, 24, 32, 40, 48, 64)

_BLOCKS, _BLOCK_BITS = 4, 16
_DIGITS = 9
# Kana and Chinese characters are written without spaces, so each character counts as a word.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_WORD = rf"[\p{{L}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 3,
    threshold: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``similarity`` for every ``benchmark`` item found in a document.

    Words are lowercased runs of letters and digits, so formatting and punctuation are ignored. Similarity is the
    fraction of the item's shingles found in one sliding window of the document, weighted by inverse item frequency.
    The window is the item's length plus a quarter at each end, to allow for inserted words. The highest-scoring window
    is used, and every pair that reaches ``threshold`` is returned.

    Texts and items are never truncated. An item shorter than a shingle must match word for word. Null items, items
    without words and null texts match nothing. Rows with the same id, including null, are treated as one document or
    item with the maximum similarity across its texts. If either input is empty, the result is empty.
    """
    if not 1 <= shingle_words <= WINDOW_SIZES[0]:
        raise ValueError(f"Shingles take 1 to {WINDOW_SIZES[0]} words.")
    tokenized_items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    keyed_items = checkpoint(tokenized_items.withColumn("item", F.xxhash64("words")))
    items = checkpoint(keyed_items.select("item", "words").distinct())
    texts = documents.select(
        F.struct(doc_id(), F.xxhash64("text").alias("variant")).alias("document"),
        "text",
    )

    widths = sorted(
        items.agg(
            F.collect_set(F.least(F.size("words"), F.lit(shingle_words)))
        ).first()[0]
    ) or [1]
    weights = checkpoint(_shingle_weights(items, shingle_words))
    scores = _score_candidates(
        checkpoint(_find_candidates(texts, weights, widths, threshold)),
        texts,
        weights,
        widths,
    )
    return (
        scores.filter(F.col("similarity") >= threshold)
        .join(keyed_items.select("item", "item_id"), "item")
        .groupBy("document.doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def score_contamination(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``n_items`` and maximum ``similarity`` (0 if unmatched)."""
    leaks = find_benchmark_leaks(documents, benchmark, **options)
    doc_scores = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return lookup(
        documents.select(doc_id()), doc_scores, ["doc_id"], nulls_match=True
    ).select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        *(F.zeroifnull(name).alias(name) for name in ("n_items", "similarity")),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows whose ``doc_id`` is reported by ``find_benchmark_leaks``, preserving all columns."""
    return exclude_documents(
        documents, find_benchmark_leaks(documents, benchmark, **options)
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0).alias("words")


def _hash_feature(position: int) -> Column:
    """Return the word hash at ``position``. An odd hash marks a short word and is mixed with the previous hash.

    Short words are the most frequent, so as unigram features they would make all windows in a language look similar.
    """
    word_hash, prev_hash = (
        F.coalesce(F.get("words", index), F.lit(0))
        for index in (position, position - 1)
    )
    return word_hash.bitwiseXOR(
        F.shiftleft(prev_hash, 1).bitwiseAND(
            F.shiftright(F.shiftleft(word_hash, 63), 63)
        )
    )


def compute_window_fingerprints(
    texts: DataFrame, key: str, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Return ``key``, ``start``, ``size`` and SimHash ``fingerprint`` per window of the 64-bit hashes in ``words``.

    A bit is set if it is set in more than half of the window's features. The 64 counters are stored as bit planes,
    where plane n holds bit n of every counter, so adding a word takes only a few bitwise operations. Sizes must be
    multiples of four, and each window is computed incrementally from the counters of the next smaller one.
    """
    last_start = F.size("words") - min(sizes)
    starts = F.explode(
        F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    windows = texts.select(key, "words", starts.alias("start"))
    windows = windows.withColumn(
        "words", F.slice("words", F.col("start") + 1, max(sizes))
    )
    planes = [F.lit(0).cast("long")] * 2
    for size in range(4, max(sizes) + 1, 4):
        features = {f"word_{n}": _hash_feature(size - 4 + n) for n in range(4)}
        new_planes = _add_four_to_bit_planes(planes, *map(F.col, features))[
            : size.bit_length()
        ]
        counters = {f"plane_{n}": plane for n, plane in enumerate(new_planes)}
        windows = windows.withColumns(features).withColumns(counters).drop(*features)
        planes = list(map(F.col, counters))
        if size in sizes:
            fingerprint = F.when(
                F.size("words") >= size, _bit_counts_above(planes, size // 2)
            )
            # A single-row generator ends the generated Java method before it grows too large for the JVM to compile.
            windows = windows.withColumn(f"of_{size}", fingerprint).select(
                F.inline(F.array(F.struct("*")))
            )
    fingerprints = (
        F.struct(F.lit(size).alias("size"), F.col(f"of_{size}").alias("fingerprint"))
        for size in sizes
    )
    return windows.select(key, "start", F.inline(F.array(*fingerprints))).filter(
        F.isnotnull("fingerprint")
    )


def _add_four_to_bit_planes(
    planes: Sequence[Column], a: Column, b: Column, c: Column, d: Column
) -> list[Column]:
    ones, first_carry = _full_adder(planes[0], a, b)
    ones, second_carry = _full_adder(ones, c, d)
    twos, carry = _full_adder(planes[1], first_carry, second_carry)
    new_planes = [ones, twos]
    for plane in planes[2:]:
        new_planes.append(plane.bitwiseXOR(carry))
        carry = plane.bitwiseAND(carry)
    return [*new_planes, carry]


def _full_adder(a: Column, b: Column, c: Column) -> tuple[Column, Column]:
    partial_sum = b.bitwiseXOR(c)
    return a.bitwiseXOR(partial_sum), b.bitwiseAND(c).bitwiseOR(
        a.bitwiseAND(partial_sum)
    )


def _bit_counts_above(planes: Sequence[Column], limit: int) -> Column:
    mask = F.lit(0).cast("long")
    for bit, plane in enumerate(planes):
        mask = plane.bitwiseAND(mask) if limit >> bit & 1 else plane.bitwiseOR(mask)
    return mask


def _build_block_keys() -> Column:
    """Build one join key per block of ``fingerprint`` by packing the window size, block index and block bits."""
    return F.array(
        *(
            F.shiftright("fingerprint", block * _BLOCK_BITS)
            .bitwiseAND(2**_BLOCK_BITS - 1)
            .bitwiseOR(F.shiftleft(F.col("size") * _BLOCKS + block, _BLOCK_BITS))
            for block in range(_BLOCKS)
        )
    )


def match_within_hamming_radius(
    windows: DataFrame, reference: DataFrame, radius: int
) -> DataFrame:
    """Join ``windows`` to each ``reference`` fingerprint with the same window size and a Hamming distance of at most
    ``radius``, returned as ``match``. A pair appears once for every block it matches on.

    Windows are much larger than their source text, so an index too large to broadcast is split into partitions and
    the windows are recomputed for each. They are shuffled only if broadcasting is disabled.
    """
    bit_flips = (
        bits
        for count in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    )
    index = checkpoint_and_measure(
        reference.select("fingerprint", F.explode(_build_block_keys()).alias("block"))
        .withColumn(
            "flips",
            F.explode(F.lit([sum(1 << bit for bit in bits) for bits in bit_flips])),
        )
        .groupBy(F.col("block").bitwiseXOR(F.col("flips")).alias("block"))
        .agg(F.collect_set("fingerprint").alias("matches"))
    )
    probes = windows.withColumn("block", F.explode(_build_block_keys()))
    spark = windows.sparkSession

    def probe_index(partition: DataFrame | MeasuredFrame) -> DataFrame:
        return (
            lookup(probes, partition, ["block"], "inner")
            .select(*windows.columns, F.explode("matches").alias("match"))
            .filter(
                F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("match"))) <= radius
            )
        )

    if index.is_small or not fits_broadcast(spark, 1):
        return probe_index(index)
    num_partitions = math.ceil(1.2 * index.size / BROADCAST_BYTES.of(spark))
    partition_id = F.pmod(F.xxhash64("block"), F.lit(num_partitions))
    return union_all(
        checkpoint(probe_index(index.frame.filter(partition_id == i)))
        for i in range(num_partitions)
    )


def _hash_shingle(start: Column, width: int) -> Column:
    """Hash up to ``width`` consecutive elements of ``words``, beginning at ``start``."""
    return F.xxhash64(*(F.get("words", start + n) for n in range(width)))


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode each ``document`` into one ``shingle`` row per ``start`` position and width."""
    starts = F.explode(
        F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    )
    shingles = F.explode(
        F.array(*(_hash_shingle(F.col("start"), width) for width in widths))
    )
    positions = texts.select("document", _words()).withColumn("start", starts)
    return positions.select("document", "start", shingles.alias("shingle"))


def _shingle_weights(items: DataFrame, width: int) -> DataFrame:
    """Weight each ``shingle`` of an ``item`` by inverse item frequency. ``share`` is the weight normalised per item,
    and ``span`` is the number of shingle start positions in the item's sliding window.
    """
    count = F.greatest(F.size("words") - width + 1, F.lit(1))
    shingles = F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), count - 1), lambda start: _hash_shingle(start, width)
        )
    )
    span = count + 2 * F.shiftright(F.size("words"), 2)
    item_shingles = items.select(
        "item", span.alias("span"), F.explode(shingles).alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        F.log1p(items.count() / F.count("*")).alias("weight")
    )
    norm_weight = F.col("weight") / F.sum("weight").over(Window.partitionBy("item"))
    return lookup(item_shingles, weights, ["shingle"]).select(
        "item", "span", "shingle", norm_weight.alias("share")
    )


def _find_candidates(
    texts: DataFrame, weights: DataFrame, widths: Sequence[int], threshold: float
) -> DataFrame:
    """Return the ``document`` and ``item`` pairs whose similarity could reach ``threshold``."""
    half_threshold = threshold / 2 - 10**-_DIGITS
    index = (
        weights.withColumn(
            "so_far",
            F.sum("share").over(Window.partitionBy("item").orderBy("share", "shingle")),
        )
        .filter(F.col("so_far") >= half_threshold)
        .groupBy("shingle")
        .agg(F.collect_list(F.struct("item", "share")).alias("holders"))
    )
    matches = lookup(
        _explode_shingles(texts, widths), index, ["shingle"], "inner"
    ).select("document", F.inline("holders"))
    pair_weights = matches.groupBy("document", "item").agg(
        F.sum("share").alias("share")
    )
    return pair_weights.filter(F.col("share") >= half_threshold).drop("share")


def _score_candidates(
    candidates: DataFrame, texts: DataFrame, weights: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Compute each candidate pair's maximum ``similarity`` over all sliding windows."""
    pair_keys = ["document", "item"]
    start = F.col("start")
    weight = F.col("share")
    candidate_texts = lookup(
        texts, candidates.select("document").distinct(), ["document"], "inner"
    )
    # Deduplicate the matches so that duplicate input rows count only once.
    matches = lookup(
        _explode_shingles(candidate_texts, widths),
        weights.select("shingle").distinct(),
        ["shingle"],
        "inner",
    ).distinct()
    weighted_matches = matches.join(
        candidates.join(weights, "item").hint("merge"), ["document", "shingle"]
    )

    # A match counts only in windows that contain it and start after the previous match of the same shingle.
    prev_start = F.lag(start).over(
        Window.partitionBy(*pair_keys, "shingle").orderBy(start)
    )
    enter_event = F.struct(F.col("first").alias("stretch"), weight.alias("change"))
    exit_event = F.struct((start + 1).alias("stretch"), (-weight).alias("change"))
    return (
        weighted_matches.withColumn(
            "first", F.greatest(prev_start, start - F.col("span")) + 1
        )
        .select(*pair_keys, F.inline(F.array(enter_event, exit_event)))
        .withColumn(
            "held",
            F.sum("change").over(Window.partitionBy(*pair_keys).orderBy("stretch")),
        )
        .groupBy(pair_keys)
        .agg(F.round(F.max("held"), _DIGITS).alias("similarity"))
    )
