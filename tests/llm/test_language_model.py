"""Tests that the trie-based trigram model produces the same scores as a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import make_documents_df, split_words
from tests.support import assert_rows, collect_rows
from tillroll.llm.language_model import TrigramModel

END_TOKEN = " "


def generate_markov_text(num_words, seed):
    """Generate text in which each word depends on the previous two."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(num_words):
        word_ids.append(
            (3 * word_ids[-2] + word_ids[-1] + rng.choice([1, 1, 1, 2, 7])) % 23
        )
    return " ".join(f"W{word_id}" for word_id in word_ids[2:])


def brute_force(training_rows, rows, discount):
    def get_trigrams(text):
        tokens = [END_TOKEN, END_TOKEN, *split_words(text), END_TOKEN]
        return zip(tokens, tokens[1:], tokens[2:])

    counts_by_context = defaultdict(Counter)
    for w1, w2, w3 in (
        trigram for _, text in training_rows for trigram in get_trigrams(text)
    ):
        for context in ((), (w2,), (w1, w2)):
            counts_by_context[context][w3] += 1
    unigram_counts = counts_by_context[()]
    totals = defaultdict(Counter)
    for doc_id, text in rows:
        for w1, w2, w3 in get_trigrams(text):
            base_prob = prob = (unigram_counts[w3] + 0.5) / (
                unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
            )
            for counts in filter(
                None, (counts_by_context[(w2,)], counts_by_context[w1, w2])
            ):
                prob = (
                    max(counts[w3] - discount, 0) + discount * len(counts) * prob
                ) / counts.total()
            totals[doc_id].update(tokens=1, known=int(unigram_counts[w3] > 0))
            totals[doc_id].update(base=math.log10(base_prob), score=math.log10(prob))
    return totals, unigram_counts.total()


TRAINING_DOCS = [
    *((n, generate_markov_text(n, n)) for n in range(90)),
    (None, None),
    (1, "É é\x1fx\ty"),
    (2, "hot " * 900),
]
UNSEEN_DOCS = [(100 + n, generate_markov_text(50, 100 + n)) for n in range(10)]
EDGE_CASE_DOCS = [
    (200, None),
    (201, ""),
    (202, "never seen W1"),
    (203, generate_markov_text(30_000, 0)),
    (None, "w1"),
    *[(204, "w2")] * 2,
]


@pytest.mark.parametrize(
    ("discount", "layout"), [(1.0, {}), (0.6, {"shard_tokens": 900, "fan_out": 2})]
)
def test_matches_brute_force(spark, discount, layout):
    rows = TRAINING_DOCS + UNSEEN_DOCS + EDGE_CASE_DOCS
    model = TrigramModel.fit(
        make_documents_df(spark, TRAINING_DOCS), discount, **layout
    )
    scored = collect_rows(model.score(make_documents_df(spark, rows)))
    expected, expected_training_tokens = brute_force(TRAINING_DOCS, rows, discount)
    assert Counter(row[0] for row in scored) == Counter(expected.keys())
    for doc_id, n_tokens, n_known, training_tokens, base_score, score in scored:
        assert (n_tokens, n_known, training_tokens) == (
            expected[doc_id]["tokens"],
            expected[doc_id]["known"],
            expected_training_tokens,
        )
        assert base_score == pytest.approx(expected[doc_id]["base"], rel=1e-10)
        assert score == pytest.approx(expected[doc_id]["score"], abs=0.008 * n_tokens)


def test_words_split_across_shards_keep_counts_and_benefit_from_context(spark):
    model = TrigramModel.fit(make_documents_df(spark, TRAINING_DOCS), shard_tokens=100)
    assert len(model.summary.value.heavy) > 20
    reordered_docs = [
        (-doc_id, " ".join(sorted(text.split()))) for doc_id, text in UNSEEN_DOCS
    ]
    rows = [*UNSEEN_DOCS, *reordered_docs, (0, "w1 hot w2 hot w3 hot")]
    scored = {
        row.doc_id: row for row in model.score(make_documents_df(spark, rows)).collect()
    }
    for doc_id, expected in brute_force(TRAINING_DOCS, rows, 1.0)[0].items():
        assert scored[doc_id].n_known == expected["known"]
        assert scored[doc_id].base_score == pytest.approx(expected["base"])
    for doc_id, _ in UNSEEN_DOCS:
        assert scored[doc_id].score > scored[doc_id].base_score > scored[-doc_id].score


def test_handles_empty_input(spark):
    model = TrigramModel.fit(make_documents_df(spark, []))
    assert_rows(model.score(make_documents_df(spark, [])), [])
    assert_rows(
        model.score(make_documents_df(spark, [(1, "a b")])), [(1, 3, 0, 0, 0.0, 0.0)]
    )


@pytest.mark.parametrize(
    ("discount", "shard_tokens"), [(1.0, 100), (0.6, 400), (1.0, 1_000_000)]
)
def test_scores_are_independent_of_sharding(spark, discount, shard_tokens):
    rows = [
        *TRAINING_DOCS,
        *UNSEEN_DOCS,
        (300, "w1 hot w2 hot w3 hot never hot seen w1"),
    ]
    model = TrigramModel.fit(
        make_documents_df(spark, TRAINING_DOCS), discount, shard_tokens
    )
    scores = dict(
        collect_rows(
            model.score(make_documents_df(spark, rows)).select("doc_id", "score")
        )
    )
    expected, _ = brute_force(TRAINING_DOCS, rows, discount)
    assert scores == pytest.approx(
        {doc_id: totals["score"] for doc_id, totals in expected.items()}, rel=1e-6
    )


def test_large_vocabulary_has_no_count_collisions(spark):
    training_rows = [
        (n, " ".join(f"a w{n}x{k} b " * 2 for k in range(1_000))) for n in range(20)
    ]
    rows = [training_rows[0], (20, " ".join(f"a unseen{k} b" for k in range(300)))]
    model = TrigramModel.fit(
        make_documents_df(spark, training_rows), shard_tokens=8_000
    )
    scores = dict(
        collect_rows(
            model.score(make_documents_df(spark, rows)).select("doc_id", "score")
        )
    )
    expected, _ = brute_force(training_rows, rows, 1.0)
    assert scores == pytest.approx(
        {doc_id: totals["score"] for doc_id, totals in expected.items()}, rel=1e-9
    )


def test_shard_scores_more_documents_than_fit_in_one_output_batch(spark):
    model = TrigramModel.fit(make_documents_df(spark, TRAINING_DOCS))
    documents_df = spark.range(1_200_000, numPartitions=8).selectExpr(
        "id % 600000 AS doc_id", "'w1' AS text"
    )
    scored_df = model.score(documents_df).selectExpr(
        "n_tokens", "round(score, 9) AS score"
    )
    expected = brute_force(TRAINING_DOCS, [(0, "w1")] * 2, 1.0)[0][0]
    assert collect_rows(scored_df.groupBy(*scored_df.columns).count()) == [
        (4, pytest.approx(expected["score"]), 600_000)
    ]
