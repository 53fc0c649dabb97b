"""An Elias-Fano trie that stores the n-grams of a single order for one model shard.

Based on Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently", 2019. The root level holds words, the
second level the symbols that precede each word, and the third level the symbols that follow each such context. Counts
are stored exactly, so a probability does not depend on the other contents of the trie.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np

from tillroll.llm.arrays import (
    is_run_start,
    find_sorted,
    offsets,
    find_run_starts,
    sum_by_key,
)
from tillroll.llm.succinct import EliasFano


class TrieLevel:
    """One trie level, holding the child symbols of each node in the previous level.

    Pointers delimit each parent's range of children. A child is encoded as its symbol plus the last entry of the
    previous range, so the whole level forms one increasing sequence.
    """

    def __init__(self, arrays: Mapping[str, Any]) -> None:
        self._pointers = EliasFano(arrays["pointers"])
        self._entries = EliasFano(arrays["entries"])

    @staticmethod
    def encode(keys: np.ndarray, num_parents: int, num_symbols: int) -> dict[str, Any]:
        """Encode a level from sorted, distinct ``keys`` of the form ``parent_index * num_symbols + symbol``."""
        parents = keys // num_symbols
        shifted_symbols = keys % num_symbols + 1
        gaps = np.where(
            is_run_start(parents), shifted_symbols, np.diff(shifted_symbols, prepend=0)
        )
        return {
            "pointers": EliasFano.of(
                offsets(np.bincount(parents, minlength=num_parents))
            ).arrays,
            "entries": EliasFano.of(offsets(gaps)).arrays,
        }

    def find(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, symbol) pair, or -1 if there is no such child or the parent is -1."""
        children = np.full(len(parents), -1)
        valid_indices = np.flatnonzero(parents >= 0)
        starts = find_run_starts(parents[valid_indices])
        run_parents = parents[valid_indices[starts]]
        run_lengths = np.diff(starts, append=len(valid_indices))
        targets = (
            np.repeat(self._entries[self._pointers[run_parents]] + 1, run_lengths)
            + symbols[valid_indices]
        )
        positions = self._entries.successor(targets)
        matches = np.flatnonzero(
            positions <= np.repeat(self._pointers[run_parents + 1], run_lengths)
        )
        matches = matches[self._entries[positions[matches]] == targets[matches]]
        children[valid_indices[matches]] = positions[matches] - 1
        return children


class Trie:
    """Next-symbol counts for each context, where a context is a word and its preceding symbol."""

    def __init__(self, arrays: Mapping[str, Any]) -> None:
        self._words = arrays["words"]
        self._discount = arrays["discount"][0]
        self._contexts = TrieLevel(arrays["contexts"])
        self._followers = TrieLevel(arrays["followers"])
        self._totals, self._kinds, self._counts = (
            EliasFano(arrays[name]) for name in ("totals", "kinds", "counts")
        )

    @staticmethod
    def encode(
        before: np.ndarray,
        word: np.ndarray,
        after: np.ndarray,
        count: np.ndarray,
        discount: float,
    ) -> dict[str, Any]:
        """Aggregate and encode n-gram counts, along with each context's total count and number of distinct followers.

        N-grams whose count does not exceed the discount are pruned, since backoff alone gives the same probability.
        Contexts with no remaining n-grams are pruned as well.
        """
        num_symbols = int(max(before.max(), after.max())) + 1
        (word, before, after), counts = sum_by_key((word, before, after), count)
        words = word[is_run_start(word)]
        starts = find_run_starts(word, before)
        retained_ngrams = np.flatnonzero(counts > discount)
        num_followers = np.diff(starts, append=len(counts))
        parents = np.searchsorted(starts, retained_ngrams, side="right") - 1
        is_new_context = is_run_start(parents)
        retained_contexts = parents[is_new_context]
        first_ngrams = retained_ngrams[is_new_context]
        context_ids = np.cumsum(is_new_context) - 1
        context_keys = (
            np.searchsorted(words, word[first_ngrams]) * num_symbols
            + before[first_ngrams]
        )
        stats = {
            "totals": np.add.reduceat(counts, starts)[retained_contexts],
            "kinds": num_followers[retained_contexts],
            "counts": counts[retained_ngrams],
        }
        return {
            "words": words,
            "discount": np.array([discount], float),
            "contexts": TrieLevel.encode(context_keys, len(words), num_symbols),
            "followers": TrieLevel.encode(
                context_ids * num_symbols + after[retained_ngrams],
                len(retained_contexts),
                num_symbols,
            ),
            **{
                name: EliasFano.of(offsets(values.astype(np.int64))).arrays
                for name, values in stats.items()
            },
        }

    def smooth(
        self,
        before: np.ndarray,
        word: np.ndarray,
        after: np.ndarray,
        backoff_probs: np.ndarray,
    ) -> np.ndarray:
        """Return n-gram probabilities under absolute discounting, interpolated with the lower-order ``backoff_probs``.

        Consecutive n-grams with the same context share one lookup.
        """
        starts = find_run_starts(word, before)
        contexts = self._contexts.find(
            find_sorted(self._words, word[starts]), before[starts]
        )
        has_context = contexts >= 0
        run_lengths = np.diff(starts, append=len(word))
        context_hits = np.flatnonzero(np.repeat(has_context, run_lengths))
        contexts = contexts[has_context]
        run_lengths = run_lengths[has_context]
        smoothed_probs = backoff_probs.copy()
        run_ids = np.repeat(np.arange(len(contexts)), run_lengths)
        ngrams = self._followers.find(contexts[run_ids], after[context_hits])
        ngram_hits = np.flatnonzero(ngrams >= 0)
        mass = (
            self._discount
            * _deltas_at(self._kinds, contexts)[run_ids]
            * backoff_probs[context_hits]
        )
        mass[ngram_hits] += (
            _deltas_at(self._counts, ngrams[ngram_hits]) - self._discount
        )
        smoothed_probs[context_hits] = (
            mass / _deltas_at(self._totals, contexts)[run_ids]
        )
        return smoothed_probs


def _deltas_at(prefix_sums: EliasFano, indices: np.ndarray) -> np.ndarray:
    return prefix_sums[indices + 1] - prefix_sums[indices]
