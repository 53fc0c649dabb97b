"""Tests that the token-group matrix yields the same connected components as an all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_values,
    split_words,
)
from tests.support import LARGE_SCALE_CONF, assert_rows, settings
from tillroll.llm import jaccard
from tillroll.runtime import create_small_frame


def brute_force(rows, width, threshold):
    def get_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(split_words(text))) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, set_a), (b, set_b) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        overlap = len(set_a & set_b)
        if Fraction(overlap, len(set_a) + len(set_b) - overlap) >= Fraction(
            str(threshold)
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def make_edge_case_rows():
    rng = random.Random(0)
    words = generate_text(900, 1).split()
    passage = generate_text(60, 2)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE ",
        "one two",
        "two one",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ]
    texts += [
        generate_text(20_000, 3),
        apply_random_edits(generate_text(20_000, 3), 100, 0),
    ]
    # A long transitive chain, pairs at and just below a threshold, clusters near it, and texts that share a passage.
    texts += [" ".join(words[start : start + 70]) for start in range(0, 200, 5)]
    for start, (longer, shorter) in zip(
        range(400, 900, 99), [(23, 20), (23, 19), (24, 20), (24, 19)]
    ):
        texts += [
            " ".join(words[start : start + longer]),
            " ".join(words[start : start + shorter]),
        ]
    texts += [
        apply_random_edits(
            generate_text(90 + 20 * (n % 5), 10 + n % 5), rng.randint(0, 4), n
        )
        for n in range(90)
    ]
    texts += [
        f"{passage} {generate_text(rng.randint(3, 25), 100 + n)}" for n in range(40)
    ]
    texts += [" ".join(rng.choices("xy", k=rng.randint(6, 30))) for _ in range(60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-7))
    return [
        *rows,
        *rows[:9],
        (None, "one"),
        (None, "one"),
        (500, "one"),
        (500, "one two"),
        (500, None),
    ]


def test_matches_brute_force(spark):
    assert_rows(
        jaccard.near_duplicates(
            make_documents_df(spark, make_edge_case_rows()), 4, 0.85
        ),
        brute_force(make_edge_case_rows(), 4, 0.85),
    )


def test_keeps_min_id_per_component_with_all_columns_without_broadcast(spark):
    rows = make_edge_case_rows()
    expected = [
        row
        for row, (doc_id, _, component_id) in zip(rows, brute_force(rows, 5, 0.8))
        if doc_id == component_id
    ]
    with settings(spark, LARGE_SCALE_CONF):
        assert_rows(
            jaccard.drop_near_duplicates(make_documents_df(spark, rows)),
            with_clashing_values(expected),
        )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (3, 0.5)])
def test_matrix_finds_all_edges_when_grouping_finds_none(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(
        jaccard._SimilarityJoin,
        "_links_to_centres",
        lambda *_: create_small_frame(spark, [], "a long, b long"),
    )
    components_df = jaccard.near_duplicates(
        make_documents_df(spark, make_edge_case_rows()), width, threshold
    )
    assert_rows(components_df, brute_force(make_edge_case_rows(), width, threshold))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each verification step that compares full shingle sets."""
    pair_counts = []
    original_verify = jaccard._SimilarityJoin._verified

    def count_and_verify(self, pairs, sets):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs, sets)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_verified", count_and_verify)
    return pair_counts


def test_large_clusters_and_shared_passages_need_few_comparisons(spark, compared):
    original = generate_text(150, 0)
    passage = generate_text(80, 1)
    near_duplicate_rows = [
        (n, apply_random_edits(original, 1, n)) for n in range(1_000)
    ]
    distinct_rows = [
        (n, f"{passage} {generate_text(12, n)}") for n in range(1_000, 2_000)
    ]
    components_df = jaccard.near_duplicates(
        make_documents_df(spark, near_duplicate_rows + distinct_rows)
    ).select("doc_id", "component_id")
    assert_rows(
        components_df,
        [(n, 0) for n, _ in near_duplicate_rows] + [(n, n) for n, _ in distinct_rows],
    )
    assert sum(compared) < 8 * 2_000


def test_variants_without_their_original_need_few_comparisons(spark, compared):
    # A variant with three edits is a near-duplicate of the original, but rarely of another such variant.
    rows = [
        (n, apply_random_edits(generate_text(150, 0), 3 + n % 2, n)) for n in range(600)
    ]
    assert_rows(
        jaccard.near_duplicates(make_documents_df(spark, rows)),
        brute_force(rows, 5, 0.8),
    )
    assert sum(compared) < 8 * len(rows)


def test_handles_empty_input(spark):
    assert_rows(jaccard.drop_near_duplicates(make_documents_df(spark, [])), [])
