"""Tests that fingerprint-based deduplication finds precisely the exact duplicates and shuffles few unique texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_rows
from tillroll.llm.copies import find_exact_duplicates
from tillroll.llm.storage import Workspace


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


def make_edge_case_rows():
    long_text = generate_text(100_000, 0)
    texts = [
        None,
        "",
        " ",
        "a",
        "A",
        "a ",
        "é",
        "é",
        long_text,
        long_text,
        long_text + ".",
    ]
    texts += ["hot"] * 150 + [generate_text(5, seed % 230) for seed in range(300)]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, start=-9),
        (None, "hot"),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
        (900, "a"),
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"false_suspects": 2.0, "owner_rows": 20}],
    ids=["usual", "colliding"],
)
def test_matches_brute_force(spark, options):
    assert_rows(
        find_exact_duplicates(
            make_documents_df(spark, make_edge_case_rows()), **options
        ),
        brute_force(make_edge_case_rows()),
    )


def test_prunes_nearly_all_unique_texts_before_text_shuffle(spark, monkeypatch):
    stored_text_counts = []
    original_store = Workspace.store

    def store_and_count(self, df):
        stored_df = original_store(self, df)
        stored_text_counts.append(stored_df.filter("content IS NOT NULL").count())
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_count)
    find_exact_duplicates(
        make_documents_df(spark, [(n, str(n % 2_900)) for n in range(3_000)])
    )
    assert 200 <= stored_text_counts[0] < 220


def test_handles_empty_input(spark):
    assert_rows(find_exact_duplicates(make_documents_df(spark, [])), [])
