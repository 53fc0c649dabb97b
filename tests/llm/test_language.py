"""Tests that the string kernel matches its definition and the classifier distinguishes synthetic languages."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents_df
from tests.support import assert_rows, collect_rows
from tillroll.llm.language import LanguageClassifier, NgramVectors

# The first two languages use the same letters, so only letter order distinguishes them.
SYLLABLES = {
    "aa": ["ka", "ti", "mo", "ne"],
    "bb": ["ek", "ot", "im", "an"],
    "cc": ["да", "но", "ми", "ру"],
}


def generate_language_text(language, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["banana", "Bandana", "a", "", "日本語の日本", "an😀an"]
    ngram_sets = [
        {text.lower()[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)}
        for text in texts
    ]
    expected = [
        [len(a & b) / (math.sqrt(len(a) * len(b)) or 1) for b in ngram_sets]
        for a in ngram_sets
    ]
    vectors = NgramVectors.of(pa.array(texts), 3)
    np.testing.assert_allclose(vectors.kernel(vectors), expected, atol=1e-6)


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, generate_language_text(language, 5 + n % 40, n), language)
        for language in SYLLABLES
        for n in range(80)
    ]
    edge_case_rows = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_language_text("aa", 9, 0), None),
        *[rows[0]] * 300,
    ]
    training_df = make_documents_df(spark, rows + edge_case_rows, ", lang string")
    return LanguageClassifier.fit(training_df, examples_per_language=50, landmarks=24)


def test_unseen_texts_are_classified_correctly(spark, classifier):
    languages = list(SYLLABLES) * 40
    rows = [
        (n, generate_language_text(language, 4 + n, 1_000 + n))
        for n, language in enumerate(languages)
    ]
    predictions = sorted(
        collect_rows(classifier.predict(make_documents_df(spark, rows)))
    )
    assert classifier.languages == list(SYLLABLES)
    assert [language for _, language, _ in predictions] == languages
    assert all(0.6 < score <= 1 for _, _, score in predictions)


def test_handles_edge_case_texts(spark, classifier):
    digit_prefixed_text = "0 " * 100_000 + generate_language_text("cc", 30, 0)
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 😀", "und"),
        (digit_prefixed_text, "cc"),
        ("KATIMO", "aa"),
    ] * 2
    predictions_df = classifier.predict(
        make_documents_df(spark, [(None, text) for text, _ in cases])
    )
    actual_df = predictions_df.selectExpr("doc_id", "lang_pred", "score = 0")
    assert_rows(
        actual_df, [(None, language, language == "und") for _, language in cases]
    )
    assert_rows(
        classifier.predict(make_documents_df(spark, [(1, "ξ")])), [(1, "aa", 0.0)]
    )
    assert_rows(classifier.predict(make_documents_df(spark, [])), [])


def test_predicts_undetermined_without_training_data(spark):
    untrained = LanguageClassifier.fit(make_documents_df(spark, [], ", lang string"))
    assert_rows(
        untrained.predict(make_documents_df(spark, [(1, "kati")])), [(1, "und", 0.0)]
    )
