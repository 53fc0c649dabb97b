"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021. Tokens are 64-bit shingle hashes.

1. **Grouping.** Identical sets are deduplicated to one representative, which is compared with the most central document
   in each of its MinHash buckets. The verified matches form the groups. Each group is therefore already connected and
   needs no internal comparisons, whatever its size. Grouping is only an optimization: later steps find missed matches.
2. **Indexing.** A group's matrix row is the union of its members' tokens. A sample of the columns prunes most groups,
   as they have too many exclusive tokens to match another group. The remaining rows are stored with every column that
   a document may need to probe.
3. **Filtering.** A document probes with its rarest tokens, so widely shared passages are seldom read. Its overlap with
   any member of a group is bounded by its hits in the rare columns of that group's row plus its common tokens, and by
   the length of both suffixes from their first shared token (Xiao et al., "Efficient Similarity Joins for Near
   Duplicate Detection", 2008; Sandes et al., "Bitmap Filter", 2020).
4. **Verification.** A document is compared with a group's members only if the upper bound reaches the threshold.

Counts are partially aggregated before the shuffle. Joins either use ``lookup`` or run between materialized tables,
where adaptive query execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import mix64, offsets, sorted_unique
from tillroll.llm.corpus import doc_id, exclude_documents
from tillroll.llm.storage import Workspace, workspace
from tillroll.llm.tasks import Batches, Columns, map_batches, split_words, text_blocks
from tillroll.operators.graphs import connected_components
from tillroll.operators.joins import lookup
from tillroll.runtime import checkpoint

_BUCKETS, _HASHES_PER_BUCKET = 8, 4
# Tokens that occur in at most this many groups are cheap to look up and tighten the bounds.
_CHEAP_COLUMN = 4


def near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, the distinct shingle count ``n_shingles`` and ``component_id`` for each row of ``documents``.

    Texts are ASCII-lowercased and split on ASCII whitespace, without truncation. A shingle is ``width`` consecutive
    words; a shorter text forms a single shingle. Two documents match if the Jaccard similarity of their shingle sets
    is at least ``threshold``, and ``component_id`` is the smallest ID in each connected component of matches.

    Null texts and texts without words match nothing. Rows with the same ID share a component. Rows with a null ID are
    excluded from matching and get a null component. Empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    with workspace(documents.sparkSession, "near-duplicates") as work:
        join = _SimilarityJoin(
            documents.select(doc_id(), "text"),
            width,
            Fraction(threshold).limit_denominator(10**6),
            work,
        )
        return checkpoint(join.components())


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only rows whose ID is null or the smallest in their component, preserving all columns."""
    components = near_duplicates(documents, width, threshold)
    return exclude_documents(
        documents, components.filter(F.col("doc_id") != F.col("component_id"))
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    documents: DataFrame
    width: int
    threshold: Fraction
    work: Workspace

    def components(self) -> DataFrame:
        schema = "doc_id long, size long, digest binary, buckets array<long>"
        sketches = self.work.store(
            map_batches(self.documents, partial(_build_sketches, self.width), schema)
        )
        eligible = sketches.filter(F.isnotnull("doc_id") & (F.col("size") > 0))
        ids_by_digest = eligible.groupBy("digest").agg(
            F.min("doc_id").alias("b"), F.max("doc_id").alias("last")
        )
        labelled = self.work.store(
            lookup(
                eligible, ids_by_digest.filter(F.col("b") < F.col("last")), ["digest"]
            )
        )
        is_duplicate = F.coalesce(F.col("doc_id") != F.col("b"), F.lit(False))
        representatives = labelled.filter(~is_duplicate)
        duplicate_edges = labelled.filter(is_duplicate).select(
            F.col("doc_id").alias("a"), "b"
        )

        groups = connected_components(
            self._links_to_centres(representatives).union(duplicate_edges)
        ).toDF("doc_id", "group")
        group_id = F.coalesce("group", "doc_id").alias("group")
        assignments = self.work.store(
            lookup(sketches, groups, ["doc_id"]).select("doc_id", "size", group_id)
        )
        members = self.work.store(assignments.join(representatives, "doc_id", "semi"))

        merged_groups = connected_components(
            self._links_between(self._open_members(members))
        ).toDF("group", "root")
        return lookup(assignments, merged_groups, ["group"]).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "group").alias("component_id"),
        )

    def _links_to_centres(self, representatives: DataFrame) -> DataFrame:
        """Return verified edges to each bucket's centre, the document with the lowest fraction of exclusive tokens."""
        entries = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
        shared_buckets = (
            entries.groupBy("bucket")
            .count()
            .filter(F.col("count") > 1)
            .select("bucket")
        )
        candidates = self.work.store(
            lookup(entries, shared_buckets, ["bucket"], "semi")
        )
        sets = self.work.store(
            self._sets(
                candidates.select("doc_id", F.col("doc_id").alias("group")).distinct()
            )
        )
        scored = self.work.store(
            candidates.join(
                self._not_isolated(sets, sets).toDF("doc_id", "own"), "doc_id"
            )
        )
        centres = scored.groupBy("bucket").agg(
            F.min(F.struct("own", "doc_id"))["doc_id"].alias("b")
        )
        pairs = lookup(scored, centres, ["bucket"], "inner").select(
            F.col("doc_id").alias("a"), "b"
        )
        return self.work.store(
            self._verified(pairs.filter(F.col("a") != F.col("b")).distinct(), sets)
        )

    def _open_members(self, members: DataFrame) -> DataFrame:
        """Return the members of groups that cannot be pruned as isolated using a sample of the matrix columns.

        The sample is twice the fraction of tokens a match may lack, enough to prune a group if half its text is unique.
        """
        memberships = members.select("doc_id", "group").distinct()
        sampled_sets = self._sets(memberships, min(2 * float(1 - self.threshold), 1))
        return lookup(
            memberships,
            self.work.store(self._not_isolated(members, sampled_sets)),
            ["group"],
            "semi",
        )

    def _not_isolated(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the groups that may match another input group, with their fraction of exclusive tokens as ``own``.

        Exclusive tokens occur in every row of one group and in no other group, so no cross-group overlap contains them.
        """
        exclusive_counts = (
            sets.select("group", F.explode("tokens").alias("token"))
            .groupBy("token")
            .agg(
                F.min("group").alias("group"),
                F.max("group").alias("last"),
                F.count("*").alias("rows"),
            )
            .filter(F.col("group") == F.col("last"))
            .groupBy("group", "rows")
            .agg(F.count("*").alias("own"))
        )
        group_stats = members.groupBy("group").agg(
            F.count("*").alias("rows"), F.max("size").alias("largest")
        )
        n_exclusive = F.zeroifnull("own")
        max_size = F.col("largest")
        candidates = group_stats.join(
            exclusive_counts, ["group", "rows"], "left"
        ).filter(n_exclusive <= _max_missing_tokens(max_size, self.threshold))
        return candidates.select("group", (n_exclusive / max_size).alias("own"))

    def _links_between(self, members: DataFrame) -> DataFrame:
        """Return the pairs of groups connected by at least one matching document pair."""
        sets = self.work.store(
            self._sets(members).withColumn("query", F.monotonically_increasing_id())
        )
        group_stats = sets.groupBy("group").agg(
            F.count("*").alias("members"), F.min("size").alias("smallest")
        )
        rank_cols = F.monotonically_increasing_id().alias("rank"), (
            F.col("members") == 1
        ).alias("lone")
        ranked = lookup(
            sets,
            group_stats.orderBy("members", "smallest", "group").select(
                "group", *rank_cols
            ),
            ["group"],
        )
        entries = self.work.store(self._rare_entries(ranked))
        candidates = self.work.store(self._qualifying(entries))

        # One match is enough to merge two groups, so verify one member first. This usually avoids checking the rest.
        matches = self.work.store(
            self._verified(candidates.select("source", "target", "a", "b"), sets)
        )
        unmatched = self.work.store(
            candidates.filter(~F.col("lone")).join(
                matches, ["source", "target"], "anti"
            )
        )
        expanded_pairs = (
            unmatched.select(
                "source", "a", "size", "target", "row_size", F.inline("needed")
            )
            .join(_as_index_side(entries), ["target", "row_size", "token"])
            .filter(self._may_begin_link())
        )
        fallback_matches = self.work.store(
            self._verified(expanded_pairs.select(matches.columns).distinct(), sets)
        )
        return matches.union(fallback_matches).select("source", "target").toDF("a", "b")

    def _rare_entries(self, sets: DataFrame) -> DataFrame:
        """Return each set's prefix tokens: ``cheap`` ones, and those that could be the rarest shared token of a match.

        A token's suffix is the token itself plus the more frequent tokens in its set. ``tail`` is the suffix length,
        ``costly`` counts its non-cheap tokens, and each suffix token flips one bit of the ``parity`` bitmap. ``reach``
        is an upper bound on any overlap that requires the token.
        """
        entries = sets.select(
            "query", "rank", "size", F.explode("tokens").alias("token")
        )
        group_tokens = entries.drop("query").distinct()
        token_stats = group_tokens.groupBy("token").agg(
            F.count("*").alias("holders"),
            F.min("rank").alias("lowest"),
            F.max("rank").alias("highest"),
        )
        shared_tokens = self.work.store(
            token_stats.filter(F.col("lowest") < F.col("highest")).drop("lowest")
        ).hint("merge")

        frequency_window = Window.partitionBy("query").orderBy(
            F.desc("holders"), "token"
        )
        suffix_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        token_bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.col("token").bitwiseAND(63).cast("int"),
        )
        return (
            entries.join(shared_tokens, "token")
            .select(
                "query",
                "size",
                "token",
                "highest",
                (F.col("holders") <= _CHEAP_COLUMN).alias("cheap"),
                F.count("*").over(suffix_window).alias("tail"),
                F.count_if(F.col("holders") > _CHEAP_COLUMN)
                .over(suffix_window)
                .alias("costly"),
                F.bit_xor(token_bit).over(suffix_window).alias("parity"),
                F.count("*").over(full_window).alias("reach"),
            )
            .withColumn(
                "reach", F.when(F.col("cheap"), F.col("reach")).otherwise(F.col("tail"))
            )
            .filter(
                F.col("size") - F.col("reach")
                <= _max_missing_tokens(F.col("size"), self.threshold)
            )
            .join(sets.drop("size", "tokens"), "query")
        )

    def _qualifying(self, entries: DataFrame) -> DataFrame:
        """Pair each document ``a`` in group ``source`` with the candidate matrix rows that pass its overlap bounds.

        A matrix row is the union of the sets of size ``row_size`` in group ``target``, and ``b`` is one of those sets.
        Only sets that contain one of the ``needed`` tokens can match the document.

        A document probes only groups ranked above its own, by member count and then by set size. Members of the largest
        group therefore never probe, and a singleton group is probed only by documents of equal or smaller size, which
        allows fewer missing tokens.
        """
        min_parity = F.min("row_parity")
        matrix = self.work.store(
            _as_index_side(entries)
            .groupBy("token", "lone", "held_by", "target", "row_size")
            .agg(
                F.max_by("b", "row_tail").alias("b"),
                F.max("row_tail").alias("row_tail"),
                F.when(min_parity == F.max("row_parity"), min_parity).alias(
                    "row_parity"
                ),
            )
        )
        size = F.col("size")
        is_needed = self._may_begin_link()
        singleton_limit = _max_missing_tokens(
            size, 2 * self.threshold / (1 + self.threshold)
        )
        max_missing = F.when(F.col("lone"), singleton_limit).otherwise(
            _max_missing_tokens(size, self.threshold)
        )
        probes = (
            entries.filter(F.col("highest") > F.col("rank"))
            # From here on, ``lone`` indicates whether the target group is a singleton.
            .withColumn(
                "lone", F.explode(F.array_distinct(F.array(F.lit(False), "lone")))
            )
            .filter(size - F.col("reach") <= max_missing)
            .withColumnsRenamed({"group": "source", "doc_id": "a"})
        )
        return (
            probes.join(matrix, ["token", "lone"])
            .filter((F.col("held_by") > F.col("rank")) & (F.col("cheap") | is_needed))
            .groupBy("query", "source", "a", "size", "target", "row_size", "lone")
            .agg(
                (F.count_if("cheap") + F.max("costly")).alias("overlap"),
                F.max_by("b", "tail").alias("b"),
                F.collect_list(
                    F.when(is_needed, F.struct("token", "tail", "parity"))
                ).alias("needed"),
            )
            .filter(
                (F.size("needed") > 0)
                & self._similar(F.col("overlap"), size, F.col("row_size"))
            )
            .drop("query", "overlap")
        )

    def _may_begin_link(self) -> Column:
        """Check whether a token could be the rarest one a document shares with a matching set in a matrix row.

        If so, their overlap lies within both suffixes, and each differing parity bit implies a token found in only one.
        """
        suffix_len = F.col("tail")
        row_suffix_len = F.col("row_tail")
        hamming_distance = F.zeroifnull(
            F.bit_count(F.col("parity").bitwiseXOR(F.col("row_parity")))
        )
        max_overlap = F.least(
            suffix_len,
            row_suffix_len,
            F.shiftright(suffix_len + row_suffix_len - hamming_distance, 1),
        )
        return self._similar(max_overlap, F.col("size"), F.col("row_size"))

    def _sets(self, members: DataFrame, share: float = 1.0) -> DataFrame:
        """Return each member's full set ``size`` and its ``tokens`` in the lowest ``share`` of the hash range."""
        texts = lookup(self.documents, members, ["doc_id"], "inner")
        schema = "doc_id long, group long, size long, tokens array<long>"
        return map_batches(texts, partial(_emit_tokens, self.width, share), schema)

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Filter ``pairs`` to rows whose documents ``a`` and ``b`` meet the Jaccard threshold."""
        left, right = (
            sets.select("doc_id", "tokens").toDF(side, f"of_{side}").hint("merge")
            for side in "ab"
        )
        sizes = (
            F.size(tokens).cast("long")
            for tokens in (F.array_intersect("of_a", "of_b"), "of_a", "of_b")
        )
        return (
            pairs.join(left, "a")
            .join(right, "b")
            .filter(self._similar(*sizes))
            .select(pairs.columns)
        )

    def _similar(self, overlap: Column, size: Column, other_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator


def _as_index_side(entries: DataFrame) -> DataFrame:
    """Select and rename the entry columns for the index side of the join."""
    postings = entries.select(
        "token", "lone", "rank", "group", "doc_id", "size", "tail", "parity"
    )
    return postings.toDF(
        "token", "lone", "held_by", "target", "b", "row_size", "row_tail", "row_parity"
    )


def _max_missing_tokens(size: Column, min_ratio: Fraction) -> Column:
    """Return how many of a set's tokens an overlap can lack while still covering ``min_ratio`` of the set."""
    return F.call_function(
        "div",
        size * (min_ratio.denominator - min_ratio.numerator),
        F.lit(min_ratio.denominator),
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(texts)
    # Zero-pad each text so that one shorter than the shingle width still produces a single shingle.
    padded = np.insert(
        words.hashes[words.codes], np.repeat(offsets(words.counts)[1:], width), 0
    )
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        sorted_unique(shingles[start : start + count])
        for start, count in zip(offsets(words.counts + width), counts)
    ]


def _build_sketches(width: int, batches: Batches) -> Iterator[Columns]:
    multipliers = (
        mix64(np.arange(1, _BUCKETS * _HASHES_PER_BUCKET + 1, dtype=np.uint64)) | 1
    )
    for block in text_blocks(batches):
        sets = _shingle_sets(block["text"], width)
        sizes, tokens = np.array([len(tokens) for tokens in sets]), np.concatenate(sets)
        non_empty = np.flatnonzero(sizes)
        starts = offsets(sizes)[non_empty]
        buckets = np.zeros((len(sets), _BUCKETS), np.uint64)
        for hash_index, multiplier in enumerate(multipliers):
            bucket_index = (non_empty, hash_index % _BUCKETS)
            buckets[bucket_index] = mix64(
                buckets[bucket_index] + np.minimum.reduceat(tokens * multiplier, starts)
            )
        yield block["doc_id"], sizes, list(map(xxhash.xxh3_128_digest, sets)), list(
            buckets.view(np.int64)
        )


def _emit_tokens(width: int, share: float, batches: Batches) -> Iterator[Columns]:
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for block in text_blocks(batches):
        sets = _shingle_sets(block["text"], width)
        sampled_tokens = [tokens[tokens <= max_hash].view(np.int64) for tokens in sets]
        yield block["doc_id"], block["group"], [
            len(tokens) for tokens in sets
        ], sampled_tokens
