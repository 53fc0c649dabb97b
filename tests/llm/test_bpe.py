"""Tests that byte-level BPE produces the same token ids as tiktoken and decodes back to the original text."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_rows, get_final_plan
from tillroll.llm import bpe
from tillroll.runtime import create_small_frame

TEXT_FRAGMENTS = [
    *"abst'  \n\t\r1é日😀.\x00\x1c\x85\xa0\u2003\u3000\u1680\u200b",
    "'ll",
    "'S",
    " the",
    "мир",
    " —",
    "<|endoftext|>",
]


def make_edge_case_texts():
    rng = random.Random(0)
    mixed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(1500)
    ]
    boundary_texts = [
        generate_text(99, size).replace(" ", "")[:size] for size in range(248, 254)
    ]
    long_texts = [
        "a" * 30_000,
        " " * 5_000 + "x",
        "日本" * 3_000,
        generate_text(3_000, 1).replace(" ", ""),
        generate_text(30_000, 2),
    ]
    return [None, "", "", " ", *mixed_texts, *boundary_texts, *long_texts, ""]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    vocabulary = bpe.Vocabulary.read(name)
    reference = tiktoken.Encoding(
        name,
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    rows = [*enumerate(make_edge_case_texts()), (None, "twice"), (None, "twice")]
    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary)
    assert_rows(
        encoded_df.select(
            "doc_id",
            F.col("ids").cast("string"),
            bpe.decode(F.col("ids"), vocabulary).alias("bytes"),
        ),
        [
            (doc_id, str(reference.encode_ordinary(text or "")), (text or "").encode())
            for doc_id, text in rows
        ],
    )


TINY_VOCABULARY = bpe.Vocabulary(
    {bytes([byte]): byte for byte in range(256)}
    | {b"aa": 256, b"ab": 257, b"aaab": 259}
)


def test_merges_by_lowest_rank_then_leftmost_without_shuffle(spark):
    encoded_df = bpe.encode(
        make_documents_df(spark, [(1, "aaa"), (2, "aab"), (3, "aaab")]), TINY_VOCABULARY
    )
    assert dict(encoded_df.collect()) == {1: [256, 97], 2: [256, 98], 3: [259]}
    assert "Exchange" not in get_final_plan(encoded_df)


def test_unknown_ids_decode_to_the_replacement_character(spark):
    ids_df = create_small_frame(
        spark, [([97, 258, -1, None, 999, 255],), ([],), (None,)], "ids array<int>"
    )
    decoded_df = ids_df.select(bpe.decode(F.col("ids"), TINY_VOCABULARY).alias("bytes"))
    assert_rows(decoded_df, [(b"a" + "�".encode() * 4 + b"\xff",), (b"",), (None,)])


def test_handles_empty_input_and_empty_texts(spark):
    assert_rows(bpe.encode(make_documents_df(spark, []), TINY_VOCABULARY), [])
    assert dict(
        bpe.encode(
            make_documents_df(spark, [(1, ""), (2, None)]), TINY_VOCABULARY
        ).collect()
    ) == {1: [], 2: []}


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
