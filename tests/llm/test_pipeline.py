"""Test that each pipeline stage removes only the expected content. All data, including toxic text, is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_values,
)
from tests.snapshots import write_parquet
from tests.support import assert_rows
from tillroll.llm import bpe
from tillroll.runtime import stored

FOOTER = "Subscribe to our newsletter today"
ITEM = generate_text(30, 99)
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(folder, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            folder / f"{name}.parquet", tables.get(name, []), StructType.fromDDL(schema)
        )
    return str(folder)


def make_document_rows(texts):
    return [
        (doc_id, text, None, None, text and len(text) or 0) for doc_id, text in texts
    ]


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, tmp_path):
    clean_docs = [
        (1, generate_text(200, 1)),
        (2, generate_text(30_000, 2)),
        *[(3, generate_text(40, 3))] * 2,
        (None, generate_text(40, 4)),
        (4, ""),
    ]
    toxic_doc = (5, "you idiot, you moron")
    near_duplicate = (6, apply_random_edits(generate_text(200, 1), 1, 0))
    contaminated_doc = (7, f"{generate_text(50, 7)} {ITEM} {generate_text(50, 8)}")
    footer_docs = [(n, f"{generate_text(40, n)}\n{FOOTER}") for n in (10, 11, 12)]
    line_deduped_docs = [
        (10, generate_text(40, 10)),
        (11, generate_text(40, 11)),
        footer_docs[2],
        (13, ""),
    ]
    expected = {
        "toxicity": [
            *clean_docs,
            near_duplicate,
            contaminated_doc,
            *footer_docs,
            (13, None),
        ],
        "line_dedup": [
            *clean_docs,
            near_duplicate,
            contaminated_doc,
            *line_deduped_docs,
        ],
        "near_duplicates": [*clean_docs, contaminated_doc, *line_deduped_docs],
        "decontamination": [*clean_docs, *line_deduped_docs],
    }
    folder = write_corpus(
        tmp_path,
        labels=[(1, 1, 0), (5, 1, 1), (2, None, None)],
        benchmark=[(0, ITEM), (1, None)],
    )
    rows = make_document_rows([*expected["toxicity"], toxic_doc])
    documents_df = make_documents_df(
        spark, rows, ", lang string, source string, n_chars long"
    )
    for name, stage in corpus_pipeline.STAGES:
        documents_df = stored(stage(spark, documents_df, folder), str(tmp_path))
        if name in expected:
            assert_rows(
                documents_df, with_clashing_values(make_document_rows(expected[name]))
            )
    decoded_text = (
        bpe.decode(F.col("ids"), bpe.Vocabulary.read()).cast("string").alias("text")
    )
    assert_rows(
        documents_df.select("doc_id", decoded_text), expected["decontamination"]
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [([], []), ([(1, "Hello world"), (2, "hello  WORLD")], [(1, 2)])],
)
def test_pipeline_end_to_end(spark, tmp_path, texts, expected):
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert_rows(tokens_df.select("doc_id", "n_tokens"), expected)
