"""Test that the succinct data structures are lossless and stay within their space bounds."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.storage import ArrayStore
from tillroll.llm.succinct import EliasFano, PerfectHash, golomb_decode, golomb_encode

NUMBERS = st.lists(st.integers(0, 20) | st.integers(0, 10**6) | st.integers(0, 2**62))


@settings(deadline=None)
@given(NUMBERS)
def test_golomb_coding_round_trip(numbers):
    assert golomb_decode(
        golomb_encode(np.array(sorted(numbers), np.int64)), len(numbers)
    ).tolist() == sorted(numbers)


@settings(deadline=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_indexing_and_search_match_sorted_array(numbers, extra_targets):
    values = np.array(sorted(numbers), np.int64)
    targets = np.array(numbers + extra_targets, np.int64)
    encoded = EliasFano.of(values)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert (
        encoded.successor(targets).tolist() == np.searchsorted(values, targets).tolist()
    )


def test_successor_search_on_clustered_values_has_bounded_reads():
    class ReadCountingEliasFano(EliasFano):
        reads = 0

        def _low(self, indices):
            self.reads += len(indices)
            return super()._low(indices)

    values = np.append(3 * np.arange(5_000), 2**40)
    targets = np.arange(15_000)
    encoded = ReadCountingEliasFano.of(values)
    assert (
        encoded.successor(targets).tolist() == np.searchsorted(values, targets).tolist()
    )
    assert encoded.reads <= 3 * len(targets)


def test_encodings_use_about_log2_mean_gap_plus_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 2**10, 10_000))
    assert 8 * len(golomb_encode(values)) / len(values) < 12
    assert (
        8
        * sum(array.nbytes for array in EliasFano.of(values).arrays.values())
        / len(values)
        < 12.2
    )


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_perfect_hash_maps_keys_to_contiguous_indices(count):
    # Many keys share the same high or low 64 bits.
    high, low = (half.astype(np.uint64) for half in np.divmod(np.arange(count), 70))
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.numbers(high, low)) == list(range(count))
    assert perfect_hash.numbers(
        np.array([2**63], np.uint64), np.array([5], np.uint64)
    )[0] < max(count, 0)
    assert (
        8 * sum(array.nbytes for array in perfect_hash.arrays.values())
        < 6 * count + 512
    )


def test_array_store_loads_nested_memory_mapped_arrays(spark, tmp_path):
    store = ArrayStore.make(spark, "arrays", str(tmp_path / "with space & 100%"))
    store.save("file", {"a": {"b": np.arange(3), "empty": np.zeros(0, np.uint8)}})
    arrays = store.load("file")["a"]
    assert (arrays["b"].tolist(), arrays["b"].flags.owndata, len(arrays["empty"])) == (
        [0, 1, 2],
        False,
        0,
    )
    assert store.holds("file") and not store.holds("other")
