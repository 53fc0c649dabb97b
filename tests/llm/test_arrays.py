"""Tests that sorting and aggregating by packed keys match the results of comparing full rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.arrays import argsort_rows, sum_by_key

NUMBER = (
    st.integers(0, 2)
    | st.integers(0, 2**63 - 1)
    | st.integers(0, 62).map(lambda bit: 1 << bit)
)
ROWS = st.lists(st.tuples(NUMBER, NUMBER, NUMBER))


def to_columns(rows):
    return np.array(rows, np.int64).reshape(-1, 3).T


@settings(deadline=None)
@given(ROWS)
def test_argsort_rows_is_stable_for_any_bit_width(rows):
    rows = rows * 2
    assert argsort_rows(*to_columns(rows)).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


def test_argsort_rows_is_stable_for_large_input():
    rng = np.random.default_rng(0)
    columns = rng.choice(rng.integers(0, 2**31, 40, np.int32), (3, 100_001))
    assert np.array_equal(argsort_rows(*columns), np.lexsort(columns[::-1]))


@settings(deadline=None)
@given(ROWS)
def test_values_are_summed_by_key(rows):
    rows, expected = rows * 2, Counter()
    for value, row in enumerate(rows):
        expected[row] += value
    keys, sums = sum_by_key(to_columns(rows), np.arange(len(rows)))
    assert list(zip(zip(*keys), sums)) == sorted(expected.items())
