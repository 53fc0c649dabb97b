"""Tests that leaked benchmark items are detected at any position in a document. All items are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import pytest

from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_values,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_rows, settings
from tillroll.llm import decontamination
from tillroll.runtime import BROADCAST_BYTES, create_small_frame


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        create_small_frame(spark, rows, "item_id long, text string")
    )


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def test_window_fingerprints_match_reference_simhash(spark):
    rng = random.Random(0)
    sizes = decontamination.WINDOW_SIZES
    rows = [
        (length, [to_signed_int64(rng.getrandbits(64)) for _ in range(length)])
        for length in (0, 3, 4, 21, 75)
    ]

    def simhash(words):
        features = [
            word ^ (prev_word << 1) * (word % 2)
            for prev_word, word in zip([0, *words], words)
        ]
        return to_signed_int64(
            sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(feature >> bit & 1 for feature in features) > len(words)
            )
        )

    assert_rows(
        decontamination.compute_window_fingerprints(
            create_small_frame(spark, rows, "key int, words array<long>"),
            "key",
            sizes,
            3,
        ),
        [
            (key, start, size, simhash(words[start : start + size]))
            for key, words in rows
            for size in sizes
            for start in range(0, len(words) - size + 1, 3)
        ],
    )


@pytest.mark.parametrize(
    ("radius", "conf"),
    [(0, {}), (3, {}), (7, {}), (7, {BROADCAST_BYTES.key: "12000"}), (11, {})],
)
def test_block_index_finds_exactly_the_pairs_within_hamming_radius(spark, radius, conf):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(5)]
    queries = [
        rng.choice(indexed) ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in range(700)
    ]
    windows_df, index_df = (
        create_small_frame(
            spark,
            [(size, to_signed_int64(bits)) for bits in values for size in sizes],
            "size int, fingerprint long",
        )
        for values, sizes in ((queries, (8, 12)), (indexed, (8,)))
    )
    expected = {
        (8, to_signed_int64(a), to_signed_int64(b))
        for a in queries
        for b in indexed
        if (a ^ b).bit_count() <= radius
    }
    with settings(spark, conf):
        assert (
            set(
                collect_rows(
                    decontamination.match_within_hamming_radius(
                        windows_df, index_df, radius
                    )
                )
            )
            == expected
        )


def test_detects_full_items_of_any_length_at_any_offset(spark):
    items = [
        (length, generate_text(length, length)) for length in [*range(7, 70), 3_000]
    ]
    rows = [
        (
            10 * item_id + offset,
            f"{generate_text(offset, 1000)} {text.upper().replace(' ', ', ')}\n{generate_text(offset % 2 * 9, 1001)}",
        )
        for item_id, text in items
        for offset in range(5)
    ]
    leaks_df = decontamination.find_benchmark_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows(leaks_df, [(doc_id, doc_id // 10, 1.0) for doc_id, _ in rows])


def test_detects_most_edited_copies_with_exact_similarity(spark):
    template = "answer the following question with one word"
    items = [(n, f"{template} {generate_text(40, n)}") for n in range(60)]
    rows = [
        (
            n,
            f"{generate_text(30 + n, 1000 + n)} {apply_random_edits(text, 1, n)} {generate_text(9, 2000)}",
        )
        for n, text in items
    ]

    def get_shingles(text):
        return set(zip(*(text.split()[offset:] for offset in range(3))))

    def sum_idf(shingles):
        return sum(
            math.log1p(
                len(items) / sum(shingle in get_shingles(text) for _, text in items)
            )
            for shingle in shingles
        )

    leaks = collect_rows(
        decontamination.find_benchmark_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    )
    assert len(leaks) >= 0.9 * len(rows)
    for doc_id, item_id, similarity in leaks:
        item_shingles = get_shingles(items[doc_id][1])
        assert item_id == doc_id
        assert similarity == pytest.approx(
            sum_idf(item_shingles & get_shingles(rows[doc_id][1]))
            / sum_idf(item_shingles)
        )


ITEM = generate_text(16, 0)
UNSPACED = "".join(map(chr, range(0x4E00, 0x4E10)))
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, ITEM),
    (None, UNSPACED),
    (3, None),
    (4, ""),
    (5, "too short to tell"),
]
CONTAMINATED_DOCS = [
    (1, ITEM),
    (1, ITEM),
    (None, f"{ITEM} {ITEM}"),
    (2, f"{generate_text(60_000, 1)} {ITEM}"),
    (3, f"見{UNSPACED}。"),
]
CONTAMINATED_DOCS += [(6, "too short to tell")]
CLEAN_DOCS = [
    (4, None),
    (5, ""),
    (9, "too short to say"),
    (7, " ".join(reversed(ITEM.split()))),
    (8, ITEM[:40]),
]


def test_scores_edge_case_rows(spark, any_scale):
    report_df = decontamination.score_contamination(
        make_documents_df(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    )
    expected_contaminated = [
        (doc_id, True, 1 if doc_id in (3, 6) else 2, 1.0)
        for doc_id, _ in CONTAMINATED_DOCS
    ]
    assert_rows(
        report_df,
        expected_contaminated + [(doc_id, False, 0, 0.0) for doc_id, _ in CLEAN_DOCS],
    )


@pytest.mark.parametrize(
    ("rows", "items", "kept"),
    [
        (CONTAMINATED_DOCS + CLEAN_DOCS, BENCHMARK_ITEMS, CLEAN_DOCS),
        (CLEAN_DOCS, [], CLEAN_DOCS),
        ([], BENCHMARK_ITEMS, []),
    ],
)
def test_keeps_clean_documents_with_all_columns(spark, rows, items, kept):
    documents_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    assert_rows(
        decontamination.drop_contaminated(documents_df, benchmark_df),
        with_clashing_values(kept),
    )


def brute_force(rows, items, threshold=0.6):
    def get_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    item_frequency = Counter(
        shingle for _, text in items for shingle in get_shingles(text.split())
    )
    for (doc_id, text), (item_id, item_text) in product(rows, items):
        words, item_words = text.split(), item_text.split()
        weights = {
            shingle: math.log1p(len(items) / item_frequency[shingle])
            for shingle in get_shingles(item_words)
        }
        windows = (
            words[start : start + len(item_words) + len(item_words) // 4 * 2]
            for start in range(len(words))
        )
        max_overlap = max(
            sum(weights[shingle] for shingle in get_shingles(window) & weights.keys())
            for window in windows
        )
        if (similarity := round(max_overlap / sum(weights.values()), 9)) >= threshold:
            yield (doc_id, item_id), similarity


def test_truncated_edited_and_split_copies_match_brute_force(spark, any_scale):
    items = [
        (n, f"{'answer with one word ' * (n % 2)}{generate_text(15 + 4 * n, n)}")
        for n in range(12)
    ]

    def generate_variants(text):
        words = text.split()
        head = " ".join(words[: len(words) // 2])
        tail = " ".join(words[len(words) // 2 :])
        yield from (
            " ".join(words[: len(words) * tenths // 10]) for tenths in (6, 7, 8)
        )
        yield from (
            apply_random_edits(text, num_edits, num_edits) for num_edits in range(1, 6)
        )
        yield from (
            f"{head} {generate_text(gap, 500)} {tail}" for gap in (3, 15, 30, 90)
        )
        yield from (
            f"{tail} {head}",
            f"{head} {head} {head}",
            f"{head} {generate_text(9, 501)} {text}",
        )

    variants = [variant for _, text in items for variant in generate_variants(text)]
    rows = [
        (n, f"{generate_text(n % 7, 1000 + n)} {variant} {generate_text(n % 3, 2000)}")
        for n, variant in enumerate(variants)
    ]
    leaks = collect_rows(
        decontamination.find_benchmark_leaks(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        )
    )
    expected = dict(brute_force(rows, items))
    assert len(leaks) == len(expected)
    assert {
        (doc_id, item_id): similarity for doc_id, item_id, similarity in leaks
    } == pytest.approx(expected)


def test_detects_short_items_at_any_offset(spark):
    items = [
        (length, generate_text(length, length, "qrstuvwxyz")) for length in range(1, 7)
    ]
    rows = [
        (
            10 * item_id + offset,
            f"{generate_text(offset, 1000)} {text} {generate_text(offset % 2, 1001)}",
        )
        for item_id, text in items
        for offset in range(5)
    ]
    noncontiguous_rows = [
        (-item_id, " and ".join(text.split())) for item_id, text in items[1:]
    ]
    leaks_df = decontamination.find_benchmark_leaks(
        make_documents_df(spark, rows + noncontiguous_rows),
        make_benchmark_df(spark, items),
    )
    assert_rows(leaks_df, [(doc_id, doc_id // 10, 1.0) for doc_id, _ in rows])
