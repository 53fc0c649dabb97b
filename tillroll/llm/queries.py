"""Queries that run each operator on a whole corpus folder (see ``corpus.py``), with texts reduced to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe
from tillroll.llm.copies import find_exact_duplicates
from tillroll.llm.corpus import Corpus
from tillroll.llm.decontamination import score_contamination
from tillroll.llm.extraction import extract_main_text
from tillroll.llm.jaccard import near_duplicates
from tillroll.llm.language import LanguageClassifier
from tillroll.llm.language_model import TrigramModel
from tillroll.llm.lines import dedup_lines
from tillroll.llm.toxicity import THRESHOLD, ToxicityModel
from tillroll.llm.urls import Rule, classify_urls, extract_path
from tillroll.operators.joins import lookup

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to host reputation.

    The trailing number in a page's URL path is its document id. A page is marked ``bad`` if that document is labelled
    toxic or low quality.
    """
    corpus = Corpus(spark, folder)
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"/([0-9]+)(/|\.html?)?\z", 1
    ).try_cast("long")
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    labels_df = corpus.labels.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    pages_df = lookup(
        corpus.pages.select("page_id", "url", doc_id.alias("doc_id")),
        labels_df,
        ["doc_id"],
    )
    return classify_urls(pages_df, URL_RULES)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup."""
    return extract_main_text(Corpus(spark, folder).pages)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read()
    token_ids = F.col("ids")
    return bpe.encode(Corpus(spark, folder).documents, vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines found in three or more documents and return line counts and a digest of each remaining text."""
    deduplicated_df = dedup_lines(Corpus(spark, folder).documents)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicates(Corpus(spark, folder).documents, width=4, threshold=0.85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination."""
    corpus = Corpus(spark, folder)
    return score_contamination(corpus.documents, corpus.benchmark)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicates(Corpus(spark, folder).documents)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a classifier trained on three quarters of the documents."""
    documents = Corpus(spark, folder).documents
    held_out = _in_fold(2, of=4)
    predictions_df = LanguageClassifier.fit(documents.filter(~held_out)).predict(
        documents
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on four fifths of the documents."""
    documents = Corpus(spark, folder).documents
    held_out = _in_fold(1, of=5)
    scored_df = TrigramModel.fit(documents.filter(~held_out)).score(documents)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from two thirds of the labels."""
    corpus = Corpus(spark, folder)
    held_out = _in_fold(1, of=3)
    scored_df = (
        ToxicityModel()
        .learn(corpus.documents, corpus.labels.filter(~held_out))
        .score(corpus.documents)
    )
    prediction = (F.col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of ``doc_id``, so other tools can reproduce the split. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
