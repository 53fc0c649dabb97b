"""Readers for text corpus tables, and transformations shared by several operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.sources.folders import no_glob


@dataclass(frozen=True)
class Corpus:
    """A corpus directory with each table stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(no_glob(f"{self.folder}/{table}.parquet"))

    @property
    def documents(self) -> DataFrame:
        """The documents table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self.read("documents")

    @property
    def pages(self) -> DataFrame:
        """The web pages table, with columns ``page_id``, ``url`` and ``html``."""
        return self.read("pages")

    @property
    def labels(self) -> DataFrame:
        """The ``quality`` and ``toxic`` labels (each 0 or 1) for a subset of documents, by ``doc_id``."""
        return self.read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """The evaluation items that must be excluded from training, with columns ``item_id`` and ``text``."""
        return self.read("benchmark")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is not in ``excluded``, using a null-safe anti join."""
    rows = documents.select(doc_id(), pack_row())
    return lookup(
        rows, excluded.select("doc_id").distinct(), ["doc_id"], "anti", nulls_match=True
    ).select("row.*")
