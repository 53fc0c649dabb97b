"""Test lexicon matching and toxicity model training. The insults and their placeholder words are synthetic data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, generate_text, with_clashing_values
from tests.support import assert_rows, collect_rows
from tests.support import settings as spark_settings
from tillroll.llm.lexicon import Matcher, folded_words
from tillroll.llm.toxicity import THRESHOLD, ToxicityModel
from tillroll.runtime import create_small_frame


def make_labels_df(spark, rows):
    return create_small_frame(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOTS!!!",
        "1d10t5",
        "іdіоtѕ",
        "ｉｄｉｏｔｓ",
        "id\u200biots",
        "id!ots$$$",
        "𝐢𝐝𝐢𝐨𝐭𝐬",
    ],
)
def test_normalizes_obfuscated_words(disguised):
    assert folded_words(f"You,{disguised}") == ["you", "idiots"]


@settings(deadline=None)
@given(st.lists(st.sampled_from(["a", "ab", "abc", "b", "ba", "c"]), max_size=12))
def test_matcher_agrees_with_brute_force_search(words):
    terms = ["a", "ab*", "b a", "abc", "c b*"]
    exceptions = ["a c", "b ab*"]

    def find_spans(phrase):
        parts = phrase.removesuffix("*").split()
        for start in range(len(words) - len(parts) + 1):
            *leading, last = words[start : start + len(parts)]
            if leading == parts[:-1] and (
                last.startswith(parts[-1])
                if phrase.endswith("*")
                else last == parts[-1]
            ):
                yield start, start + len(parts)

    exception_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    assert Counter(Matcher(terms, exceptions).find(words)) == Counter(
        term_index
        for term_index, term in enumerate(terms)
        for start, end in find_spans(term)
        if not any(
            span_start <= start and end <= span_end
            for span_start, span_end in exception_spans
        )
    )


TOXIC_DOCS = [
    (1, "You m0r0n"),
    (1, "You m0r0n"),
    (None, "kill\n yourself"),
    (2, generate_text(40_000, 0) + " idiot" * 1_000),
]
NON_TOXIC_DOCS = [
    (3, None),
    (4, ""),
    (None, "an idiot-proof oxymoron"),
    (1, generate_text(3_000, 1) + " idiot"),
]


def test_seed_lexicon_normalizes_matches_by_length_and_skips_exceptions(spark):
    documents_df = make_documents_df(spark, TOXIC_DOCS + NON_TOXIC_DOCS)
    assert_rows(
        ToxicityModel().drop_toxic(documents_df), with_clashing_values(NON_TOXIC_DOCS)
    )
    scores = collect_rows(ToxicityModel().score(documents_df))
    assert len(scores) == 8 and all(
        0 < dict(scores)[3] == dict(scores)[4] <= score <= 1 for _, score in scores
    )


def test_learns_new_toxic_terms_and_detects_unseen_variants(spark):
    rng = random.Random(0)
    neutral_words = generate_text(3_000, 0).split()

    def make_text(is_toxic):
        words = rng.choices(neutral_words, k=rng.randint(40, 300))
        toxic_terms = [
            rng.choice(["vuzz", "qrax" + generate_text(1, rng.random())])
            for _ in range(2 + len(words) // 50)
        ]
        return " ".join(words + toxic_terms * is_toxic)

    documents_df = make_documents_df(
        spark, [(n, make_text(n % 8 == 0)) for n in range(600)]
    )
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9_999, 1),
    ]
    scores = collect_rows(
        ToxicityModel()
        .learn(documents_df, make_labels_df(spark, labels))
        .score(documents_df)
    )
    assert {doc_id for doc_id, score in scores if score >= THRESHOLD} == set(
        range(0, 600, 8)
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(3, 0), (4, None)]])
def test_training_is_noop_without_both_classes(spark, labels):
    documents_df = make_documents_df(spark, TOXIC_DOCS + NON_TOXIC_DOCS)
    assert (
        ToxicityModel().learn(documents_df, make_labels_df(spark, labels))
        == ToxicityModel()
    )


def test_handles_empty_training_texts_and_empty_scoring_input(spark):
    model = ToxicityModel().learn(
        make_documents_df(spark, [(1, None), (2, "")]),
        make_labels_df(spark, [(1, 1), (2, 0)]),
    )
    assert model.weights.keys() == ToxicityModel().weights.keys()
    assert_rows(model.score(make_documents_df(spark, [])), [])


def train_model(spark, toxic_texts):
    texts = [*toxic_texts, *(generate_text(2_000, seed, "abc") for seed in range(300))]
    labels_df = make_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    return ToxicityModel().learn(
        make_documents_df(spark, list(enumerate(texts))), labels_df
    )


def test_large_lexicon_retains_all_predictive_terms(spark):
    toxic_terms = ["".join(letters) for letters in product("qrstuvwxyz", repeat=4)][
        :5_200
    ]
    texts = [
        " ".join([*toxic_terms[offset::52], "ab" * variant])
        for offset in range(52)
        for variant in range(4)
    ]
    assert train_model(
        spark, texts
    ).weights.keys() - ToxicityModel().weights.keys() == set(toxic_terms)


def test_duplicate_training_texts_do_not_change_model(spark):
    texts = [f"vuzz {generate_text(30, seed, 'defghijk')}" for seed in range(8)]
    assert train_model(spark, texts + texts[:1] * 100) == train_model(spark, texts)


def test_oversized_lexicon_raises_instead_of_truncating(spark):
    with spark_settings(spark, {"spark.tillroll.lexiconBytes": "10"}), pytest.raises(
        ValueError, match="lexiconBytes"
    ):
        train_model(spark, ["vuzz", "vuzz qrax"])
