"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.runtime import create_small_frame

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    "row",
    "size",
    "count",
    "group",
    "score",
    "ids",
    "words",
    "tokens",
    "variant",
    "toxic",
    "content",
    "n_lines",
    "dropped",
    "document",
    "host",
    "verdict",
    "item",
    "_right_doc_id",
    "a.b",
    "c `d`",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, ...) rows and append the ``CLASHING_NAMES`` columns."""
    return with_clashing_columns(
        create_small_frame(
            spark, rows, f"doc_id long, text string{extra_schema}"
        ).coalesce(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def with_clashing_values(rows: Iterable[tuple]) -> list[tuple]:
    """Append the clashing column values to each row to match the output of ``make_documents_df``."""
    return [(*row, *CLASHING_NAMES) for row in rows]


def generate_text(num_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(32)}"
    return " ".join(words)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
