"""Test queries on a full corpus: exact queries against reference SQL, and trained models on held-out rows."""

from __future__ import annotations

import hashlib
import html
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.faults import losing_shuffle_files
from tests.support import (
    assert_matches_sql,
    assert_rows,
    snapshot_folder,
    fetch_sql_rows,
)
from tillroll.llm import bpe, queries, sql
from tillroll.llm.corpus import Corpus


@pytest.fixture(scope="module")
def folder():
    return snapshot_folder("sf0.01")


def test_rule_based_url_verdicts_match_sql(spark, folder):
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict")).alias("verdict")
    verdicts_df = queries.url_verdicts(spark, folder).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_matches_sql(verdicts_df, sql.RULED_URLS, folder)


@pytest.mark.parametrize(
    "query",
    [queries.repeated_lines, queries.near_duplicate_classes, queries.exact_copy_groups],
)
def test_query_matches_sql_despite_shuffle_file_loss(spark, query):
    folder = snapshot_folder("sf0.001")
    with losing_shuffle_files(spark) as injected_faults:
        assert_matches_sql(
            query(spark, folder), getattr(sql, query.__name__.upper()), folder
        )
    assert injected_faults


def test_main_texts_extracts_article_content(spark, folder):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
            ).split()
        )

    pages = fetch_sql_rows("SELECT page_id, url, html FROM pages", folder)
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(queries.main_texts(spark, folder), expected)


def test_tokens_match_tiktoken(spark, folder):
    ranks = bpe.Vocabulary.read().ranks
    encoding = tiktoken.Encoding(
        "expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text, digest in fetch_sql_rows(
        "SELECT doc_id, text, sha256(text) FROM documents", folder
    ):
        ids = encoding.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                digest,
            )
        )
    assert_rows(queries.token_round_trip(spark, folder), expected)


def test_flags_documents_quoting_benchmark_items_as_contaminated(spark, folder):
    flags_df = queries.benchmark_leaks(spark, folder).select("doc_id", "contaminated")
    assert_matches_sql(flags_df, sql.VERBATIM_LEAKS, folder)


def test_language_detection_accuracy_on_held_out_data(spark, folder):
    predictions_df = queries.predicted_languages(spark, folder).join(
        Corpus(spark, folder).documents, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.99
    )


def test_trigram_model_outperforms_unigram_baseline_on_held_out_data(spark, folder):
    scored_df = queries.text_likelihoods(spark, folder)
    assert_matches_sql(scored_df.drop("score"), sql.WORD_LIKELIHOODS, folder)
    assert (
        scored_df.filter("held_out").selectExpr("sum(score - base_score)").first()[0]
        > 0
    )


def test_toxicity_precision_and_recall_on_held_out_data(spark):
    folder = snapshot_folder("sf0.1")
    scored_df = (
        queries.toxicity_scores(spark, folder)
        .filter("held_out")
        .join(Corpus(spark, folder).labels, "doc_id")
    )
    true_positives, flagged_count, toxic_count = scored_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    # About 5% of the documents labeled toxic are junk text with no toxic terms left, which limits recall.
    assert true_positives > 0.95 * flagged_count and true_positives > 0.9 * toxic_count
