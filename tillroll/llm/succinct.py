"""Succinct encodings for sorted integers and sets of hashes. All operations are vectorised."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np

from tillroll.llm.arrays import mix64, offsets

Arrays = Mapping[str, np.ndarray]

# A field is read with one unaligned 64-bit load, which may include up to seven bits of the previous field.
_MAX_FIELD_BITS = 56
# Number of binary search steps within the block selected by the skip index.
_HALVINGS = 2


def _pack_fields(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the lowest ``width`` bits of each value."""
    bits = np.unpackbits(
        values.astype("<u8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=width,
        bitorder="little",
    )
    return np.packbits(bits, bitorder="little")


def _pad_bytes(packed: np.ndarray) -> np.ndarray:
    return np.concatenate([packed, np.zeros(8, np.uint8)])


def _read_fields(padded: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    unaligned_words = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    bit_offsets = indices * width
    return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)


def _bit_vector(set_bits: np.ndarray, length: int) -> np.ndarray:
    bits = np.zeros(length, bool)
    bits[set_bits] = True
    return np.packbits(bits)


def _low_bit_width(values: np.ndarray) -> int:
    """Return the floor of log2 of the mean gap between sorted values, clamped to the supported field widths."""
    mean_gap = int(values[-1]) // len(values) if len(values) else 0
    return min(max(mean_gap.bit_length() - 1, 0), _MAX_FIELD_BITS)


def golomb_encode(values: np.ndarray) -> bytes:
    """Encode the gaps between sorted, non-negative values with Golomb-Rice coding (a power-of-two divisor).

    The first byte is log2 of the divisor, followed by all remainders and then all quotients in unary.
    """
    width = _low_bit_width(values)
    gaps = np.diff(values, prepend=0)
    ends = offsets((gaps >> width) + 1)
    return (
        bytes([width])
        + _pack_fields(gaps, width).tobytes()
        + _bit_vector(ends[1:] - 1, ends[-1]).tobytes()
    )


def golomb_decode(code: bytes, count: int) -> np.ndarray:
    width = code[0]
    payload = np.frombuffer(code, np.uint8, offset=1)
    remainders = _read_fields(_pad_bytes(payload), width, np.arange(count))
    quotients = (
        np.diff(
            np.flatnonzero(np.unpackbits(payload[(count * width + 7) // 8 :])),
            prepend=-1,
        )
        - 1
    )
    return np.cumsum((quotients << width) | remainders)


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(mean gap)`` bits per value, with random access.

    The low bits are read in place. The high bits are unary-coded, and their select index is built lazily. Searches
    start from evenly spaced skip values, so they take the same small number of reads even when values are clustered.
    """

    def __init__(self, arrays: Arrays) -> None:
        self.arrays = arrays
        self._count, self._width = arrays["shape"].tolist()

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        width = _low_bit_width(values)
        set_bits = (values >> width) + np.arange(len(values))
        high = _bit_vector(set_bits, set_bits.max(initial=0) + 2)
        return cls(
            {
                "shape": np.array([len(values), width]),
                "low": _pad_bytes(_pack_fields(values, width)),
                "high": high,
            }
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._high.take(indices) | self._low(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none."""
        indices = np.searchsorted(self._skip_values, targets) << _HALVINGS
        if not self._count:
            return indices
        for shift in reversed(range(_HALVINGS)):
            step = 1 << shift
            indices += step * (
                self[np.minimum(indices + (step - 1), self._count - 1)] < targets
            )
        return np.minimum(indices, self._count)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        return _read_fields(self.arrays["low"], self._width, indices)

    @cached_property
    def _high(self) -> np.ndarray:
        set_bits = np.flatnonzero(np.unpackbits(self.arrays["high"]).view(bool))
        return (set_bits - np.arange(self._count)) << self._width

    @cached_property
    def _skip_values(self) -> np.ndarray:
        """The last value of each full block."""
        block_size = 1 << _HALVINGS
        return self[np.arange(block_size - 1, self._count, block_size)]


class PerfectHash:
    """A minimal perfect hash from n distinct 128-bit keys to 0..n - 1, using a few bits per key and storing no keys.

    Each level is a bit vector marking the slots that exactly one key hashes to; colliding keys move on to the next
    level. A key's index is the rank of its bit (Limasset et al., "Fast and Scalable Minimal Perfect Hashing", 2017).
    """

    def __init__(self, arrays: Arrays) -> None:
        self.arrays = arrays

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        levels = []
        while len(high):
            size = -(-2 * len(high) // 64) * 64
            slots = cls._slots(high, low, len(levels), size)
            is_singleton = np.bincount(slots, minlength=size) == 1
            levels.append(is_singleton)
            high = high[~is_singleton[slots]]
            low = low[~is_singleton[slots]]
        words = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        sizes = np.array([len(level) for level in levels], np.int64)
        return cls(
            {
                "sizes": sizes,
                "words": words,
                "ranks": offsets(np.bitwise_count(words)).astype(np.uint32),
            }
        )

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(high), -1)
        pending = np.arange(len(high))
        bit_offset = 0
        for level, size in enumerate(self.arrays["sizes"].tolist()):
            bits = bit_offset + self._slots(high[pending], low[pending], level, size)
            words = self.arrays["words"][bits >> 6]
            mask = np.uint64(1) << (bits & 63).astype(np.uint64)
            found = (words & mask) > 0
            indices[pending[found]] = (
                self.arrays["ranks"][bits >> 6] + np.bitwise_count(words & (mask - 1))
            )[found]
            pending = pending[~found]
            bit_offset = bit_offset + size
        return indices

    @staticmethod
    def _slots(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(high + mix64(low + level)) % size).astype(np.int64)
