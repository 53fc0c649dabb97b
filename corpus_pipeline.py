"""Pipeline that turns raw documents into token ids for language model training.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory containing the labels
and benchmark. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe
from tillroll.llm.corpus import Corpus
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.jaccard import drop_near_duplicates
from tillroll.llm.lines import drop_repeated_lines
from tillroll.llm.toxicity import ToxicityModel
from tillroll.runtime import shared_folder, stored
from tillroll.sources.folders import ManagedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the labels. Null and empty texts are kept."""
    return ToxicityModel().learn(docs, Corpus(spark, sf_dir).labels).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines that appear in three or more documents, and recompute ``n_chars``.

    Each such line is kept only in the last document that contains it. No rows are dropped, even if all their lines
    are removed. Null text becomes an empty string.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a null id are not clustered and are kept. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts never match. Rows sharing an id are dropped together.
    """
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the BPE token ``ids``, the token count and the SHA-256 of the decoded text for each row.

    The hash matches that of the input text if the round trip is lossless. Null and empty texts produce no tokens.
    """
    vocabulary = bpe.Vocabulary.read()
    ids = F.col("ids")
    return bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": F.size(ids).cast("long"),
            "decoded_sha256": F.sha2(bpe.decode(ids, vocabulary), 256),
        }
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. An empty corpus produces an empty result.

    Each stage's output is materialized as Parquet in the shared folder, read back, and deleted once the next stage's
    output is fully written.
    """
    docs = Corpus(spark, sf_dir).documents
    previous_folder = None
    for name, stage in STAGES:
        folder = ManagedFolder.make(spark, shared_folder(spark), name)
        docs = stored(stage(spark, docs, sf_dir), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
