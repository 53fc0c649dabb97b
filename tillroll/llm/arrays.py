"""Small helpers for NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_CHUNK_ROWS = 32_768


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    mask = is_run_start(columns[0])
    for column in columns[1:]:
        mask |= is_run_start(column)
    return np.flatnonzero(mask)


def iter_chunk_slices(num_rows: int) -> Iterator[slice]:
    """Yield row slices small enough for temporary arrays to fit in the CPU cache and reuse allocated memory."""
    return (
        slice(start, min(start + _CHUNK_ROWS, num_rows))
        for start in range(0, num_rows, _CHUNK_ROWS)
    )


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers in lexicographic order.

    NumPy's sort is several times faster than its argsort, so this uses an LSD radix sort that treats each row as one
    wide integer. Each pass sorts by as many bits as fit above the row index in a 64-bit key.
    """
    num_rows, order = len(columns[0]), None
    index_bits = num_rows.bit_length()
    *bit_offsets, width = offsets(
        [int(column.max(initial=1)).bit_length() for column in reversed(columns)]
    ).tolist()
    for shift in range(0, width, 64 - index_bits):
        keys = np.arange(num_rows, dtype=np.uint64)
        for chunk in iter_chunk_slices(num_rows):
            for column, bit_offset in zip(reversed(columns), bit_offsets):
                bits = column[chunk if order is None else order[chunk]].astype(
                    np.uint64
                )
                keys[chunk] |= (bits >> max(shift - bit_offset, 0)) << (
                    max(bit_offset - shift, 0) + index_bits
                )
        keys.sort()
        keys &= (1 << index_bits) - 1
        permutation = keys.view(np.int64)
        if order is not None:
            for chunk in iter_chunk_slices(num_rows):
                permutation[chunk] = order[permutation[chunk]]
        order = permutation
    return order


def sum_by_key(
    keys: Sequence[np.ndarray], values: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Group by the non-negative ``keys`` columns and return the distinct keys, in ascending order, with their sums."""
    order = argsort_rows(*keys)
    sorted_keys = [column[order] for column in keys]
    starts = find_run_starts(*sorted_keys)
    return [column[starts] for column in sorted_keys], np.add.reduceat(
        values[order], starts
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with its indices in ascending order."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(is_run_start(values[order]))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))
