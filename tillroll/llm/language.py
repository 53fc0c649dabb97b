"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share, and
divides by the geometric mean of their n-gram counts (Ionescu, Popescu and Cahill, "String Kernels for Native Language
Identification", 2016). The Nystroem approximation represents each text by its kernel values against a small set of
landmark texts, and a one-vs-rest ridge regression is fitted for each language.

Executors accumulate the normal equations over a bounded sample, so the driver only solves systems sized by the number
of landmarks. Prediction runs in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import find_sorted, sorted_unique
from tillroll.llm.corpus import doc_id, sanitize_text
from tillroll.llm.tasks import Batches, Columns, map_batches, text_blocks
from tillroll.operators.joins import lookup
from tillroll.runtime import checkpoint, checkpoint_and_measure

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_GRAM_BITS = 40
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_BYTES = 64 * 1024
_CHARS_PER_CHUNK = 128 * 1024
_MATRIX_CELLS = 4_000_000
# Texts up to this length are preferred as landmarks, which keeps the model small.
_HANDY_CHARS = 10_000
_TRAINING_TASKS = 16


@dataclass(frozen=True)
class NgramVectors:
    """L2-normalized n-gram presence vectors. The sorted hashes of text n are ``grams[bounds[n]:bounds[n + 1]]``."""

    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_ngram_len: int) -> NgramVectors:
        lowercased = pc.utf8_lower(texts).to_pylist()
        joined = "".join(lowercased)
        end_offsets = np.cumsum([len(text) for text in lowercased])
        text_prefixes = np.arange(len(lowercased) + 1, dtype=np.uint64) << _GRAM_BITS
        sorted_keys = np.zeros(0, np.uint64)
        for start in range(0, len(joined), _CHARS_PER_CHUNK):
            chunk = joined[start : start + _CHARS_PER_CHUNK + max_ngram_len]
            chars = (
                np.frombuffer(chunk.encode("utf-32-le"), np.uint32).astype(np.uint64)
                + 1
            )
            prefixes = np.repeat(
                text_prefixes[:-1],
                np.diff(np.clip(end_offsets - start, 0, len(chunk)), prepend=0),
            )
            hashes = np.zeros(len(chars) + 1, np.uint64)
            keys = [sorted_keys]
            for offset in range(max_ngram_len):
                hashes = (hashes[:-1] + chars[offset:]) * _HASH_MULTIPLIER
                in_same_text = prefixes[: len(hashes)] == prefixes[offset:]
                keys.append(
                    sorted_unique(
                        (prefixes[offset:] | hashes >> (64 - _GRAM_BITS))[in_same_text]
                    )
                )
            sorted_keys = sorted_unique(np.concatenate(keys))
        return cls(
            sorted_keys & (2**_GRAM_BITS - 1),
            np.searchsorted(sorted_keys, text_prefixes),
        )

    def matrices(self, vocabulary: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the vectors, restricted to the sorted ``vocabulary``, as dense matrices with a bounded row count."""
        batch_size = max(_MATRIX_CELLS // max(len(vocabulary), 1), 1)
        col_indices = find_sorted(vocabulary, self.grams)
        for start in range(0, len(self.bounds) - 1, batch_size):
            bounds = self.bounds[start : start + batch_size + 1]
            sizes = np.diff(bounds)
            cols = col_indices[bounds[0] : bounds[-1]]
            rows = np.repeat(np.arange(len(sizes)), sizes)[cols >= 0]
            matrix = np.zeros((len(sizes), len(vocabulary)), np.float32)
            matrix[rows, cols[cols >= 0]] = 1 / np.sqrt(sizes[rows])
            yield matrix

    def kernel(self, landmarks: NgramVectors) -> np.ndarray:
        vocabulary = np.intersect1d(
            sorted_unique(self.grams),
            sorted_unique(landmarks.grams),
            assume_unique=True,
        )
        tiles = [
            [left @ right.T for right in landmarks.matrices(vocabulary)]
            for left in self.matrices(vocabulary)
        ]
        return np.block(tiles).astype(np.float64)


@dataclass(frozen=True)
class LanguageClassifier:
    """Language classifier that scores a batch of texts with a single matrix multiplication.

    ``weights`` is the precomputed product of the landmarks' n-gram matrix and their coefficients.
    """

    languages: Sequence[str]
    longest_gram: int
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        examples_per_language: int = 1000,
        landmarks: int = 256,
        max_ngram_len: int = 4,
        reg_param: float = 0.01,
    ) -> LanguageClassifier:
        """Train on up to ``examples_per_language`` distinct, untruncated texts per ``lang``, sampled by hash.

        The ``landmarks`` are split evenly across languages. Rows with a null language or no letters are ignored.
        """
        valid_df = examples.select("lang", sanitize_text()).filter(
            F.isnotnull("lang") & F.col("text").rlike(_LETTER)
        )
        lang_counts = checkpoint_and_measure(
            valid_df.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
        )
        if lang_counts.rows > landmarks:
            raise ValueError(
                f"{lang_counts.rows} languages need at least as many landmarks."
            )
        if not lang_counts.rows:
            return cls(
                [UNDETERMINED],
                max_ngram_len,
                np.zeros(0, np.uint64),
                np.zeros((0, 1), np.float32),
            )
        languages = sorted(row.lang for row in lang_counts.frame.collect())

        # Prefilter to about twice the sample size to avoid shuffling the remaining texts.
        text_hash = F.xxhash64("text")
        lang_window = Window.partitionBy("lang")
        candidates_df = lookup(valid_df, lang_counts, ["lang"]).filter(
            F.pmod(text_hash, F.col("texts") + 1) < 2 * examples_per_language
        )
        ranked_df = candidates_df.distinct().withColumn(
            "place", F.row_number().over(lang_window.orderBy(text_hash, "text"))
        )
        sample_df = checkpoint(
            ranked_df.filter(F.col("place") <= examples_per_language)
        )
        landmark_rank = F.row_number().over(
            lang_window.orderBy(
                F.greatest(F.length("text"), F.lit(_HANDY_CHARS)), "place"
            )
        )
        landmarks_df = sample_df.withColumn("place", landmark_rank).filter(
            F.col("place") <= landmarks // len(languages)
        )
        basis = NgramVectors.of(
            pa.array(sorted(row.text for row in landmarks_df.collect())), max_ngram_len
        )

        gram_matrix, moments = _normal_equations(
            sample_df, languages, basis, max_ngram_len
        )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.kernel(basis))
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        solution = np.linalg.solve(
            whitening.T @ gram_matrix @ whitening
            + reg_param * np.eye(whitening.shape[1]),
            whitening.T @ moments,
        )

        vocabulary = sorted_unique(basis.grams)
        weights = np.zeros((len(vocabulary), len(languages)), np.float32)
        for landmark_ngrams, coefficients in zip(
            np.split(basis.grams, basis.bounds[1:-1]), whitening @ solution
        ):
            weights[find_sorted(vocabulary, landmark_ngrams)] += coefficients / np.sqrt(
                len(landmark_ngrams)
            )
        return cls(languages, max_ngram_len, vocabulary, weights)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``lang_pred`` and ``score``, the top output's fraction of all positive outputs.

        Texts are never truncated. Null texts and texts without letters get ``und`` with score 0, as do all texts if
        there was no usable training data. Ties go to the language that sorts first. Rows are scored independently, so
        null and duplicate IDs pass through unchanged. Empty input returns no rows.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(self)

        def classify_batches(batches: Batches) -> Iterator[Columns]:
            for batch in filter(len, batches):
                outputs = np.vstack(
                    [
                        model_bc.value._outputs(block)
                        for block in text_blocks([batch], _BLOCK_BYTES)
                    ]
                )
                positive_outputs = np.maximum(outputs, 0).astype(np.float64)
                scores = positive_outputs.max(axis=1) / np.maximum(
                    positive_outputs.sum(axis=1), 1e-12
                )
                has_letter = pc.match_substring_regex(batch["text"], _LETTER)
                labels = pa.array(model_bc.value.languages).take(outputs.argmax(axis=1))
                yield batch["doc_id"], pc.if_else(
                    has_letter, labels, UNDETERMINED
                ), pc.if_else(has_letter, scores, 0.0)

        texts_df = documents.select(doc_id(), sanitize_text())
        return map_batches(
            texts_df, classify_batches, "doc_id long, lang_pred string, score double"
        )

    def _outputs(self, block: pa.RecordBatch) -> np.ndarray:
        vectors = NgramVectors.of(block["text"], self.longest_gram)
        return np.vstack(
            [matrix @ self.weights for matrix in vectors.matrices(self.grams)]
        )


def _normal_equations(
    sample_df: DataFrame,
    languages: Sequence[str],
    landmarks: NgramVectors,
    max_ngram_len: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-by-landmark kernel matrix and Y holds one-hot language labels."""
    landmarks_bc = sample_df.sparkSession.sparkContext.broadcast(landmarks)
    n_landmarks = len(landmarks.bounds) - 1

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for block in text_blocks(batches, 16 * _BLOCK_BYTES):
            kernel = NgramVectors.of(block["text"], max_ngram_len).kernel(
                landmarks_bc.value
            )
            targets = np.eye(len(languages))[
                pc.index_in(block["lang"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield [[total.tobytes()]]

    partial_sums = map_batches(
        sample_df.select("lang", "text").repartition(_TRAINING_TASKS),
        sum_partition,
        "total binary",
    ).collect()
    total = sum(
        np.frombuffer(row.total).reshape(n_landmarks, -1) for row in partial_sums
    )
    return total[:, :n_landmarks], total[:, n_landmarks:]
