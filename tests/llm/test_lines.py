"""Tests that line deduplication with a perfect hash index drops the same lines as brute-force counting."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    ascii_lower,
    make_documents_df,
    generate_text,
    with_clashing_values,
)
from tests.support import assert_rows, get_final_plan
from tillroll.llm.lines import LineIndex, dedup_lines, drop_repeated_lines


def brute_force(rows, min_documents=3):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(
                -math.inf if doc_id is None else doc_id
            )
    keep_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if keep_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_edge_case_rows():
    rng = random.Random(0)
    common_lines = ["x" * 19, "x" * 20, "\t" + "X" * 20 + " \r", "\xa0" + "x" * 20]
    common_lines += ["é" * 19, "😀" * 20, "É" * 20, "é" * 20, ""]
    lines = common_lines * 9 + [generate_text(6, seed) for seed in range(150)]
    rows = [
        (n - 20, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(100)
    ]
    long_text = "\n".join([*lines, *(generate_text(8, seed) for seed in range(20_000))])
    two_doc_rows = [(200, "y" * 20 + "\n" + "y" * 20)] * 2 + [(201, "y" * 20)]
    return [
        *rows,
        *rows[:5],
        *two_doc_rows,
        (5, long_text),
        (None, "x" * 20),
        (None, None),
        (300, None),
        (301, ""),
    ]


@pytest.mark.parametrize("min_documents", [2, 3])
def test_matches_brute_force(spark, any_scale, min_documents):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    index = LineIndex.build(documents_df, shard_lines=3)
    assert index.shards > 20
    assert_rows(
        dedup_lines(documents_df, min_documents, index),
        brute_force(make_edge_case_rows(), min_documents),
    )


def test_preserves_other_columns_without_shuffling_text(spark):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    cleaned_df = drop_repeated_lines(documents_df)
    assert cleaned_df.columns == documents_df.columns
    assert_rows(
        cleaned_df,
        with_clashing_values(
            (doc_id, text) for doc_id, _, _, text in brute_force(make_edge_case_rows())
        ),
    )
    assert "Exchange" not in get_final_plan(cleaned_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "a line that no other document has")]]
)
def test_handles_empty_index(spark, any_scale, rows):
    assert_rows(dedup_lines(make_documents_df(spark, rows)), brute_force(rows))
