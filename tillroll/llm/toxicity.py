"""Toxicity scoring based on the weighted frequency of lexicon terms in a text.

The log odds of being toxic are a bias plus the weighted match counts per hundred words. The lexicon is seeded with a
few English insults and extended from labelled texts in any language: Spark counts every word and prefix in toxic and
non-toxic documents, and those significantly associated with toxicity become terms. Logistic regression then fits the
weights, which down-weights words that merely co-occur with toxic ones.

Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import offsets
from tillroll.llm.corpus import sanitize_text, pack_row
from tillroll.llm.lexicon import Matcher, folded_words
from tillroll.llm.storage import workspace
from tillroll.llm.tasks import (
    Batches,
    Columns,
    schema_with_row,
    map_batches,
    text_blocks,
)
from tillroll.operators.joins import lookup
from tillroll.runtime import IntSetting, checkpoint, checkpoint_and_measure

# Common English insults, and harmless phrases that contain abusive words.
SEED_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dickhead*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "motherfuck*",
    "piece of shit",
    "scumbag*",
    "shithead*",
    "slut*",
    "whore*",
)
EXCEPTIONS = (
    "bastard file",
    "bastard sword",
    "clown fish",
    "cretinism",
    "idiot proof",
    "idiot savant",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

THRESHOLD = 0.7
# Every task holds the whole lexicon in memory, so training fails if the new terms exceed this size.
LEXICON_BYTES = IntSetting("spark.tillroll.lexiconBytes", 64 * 1024 * 1024)

_SEED_WEIGHT, _SEED_BIAS = 4.0, -4.0
# Added to every word count so that a single match does not saturate the score of a very short text.
_SMOOTHING_WORDS = 25
# Lengths of the word prefixes considered as candidate terms.
_PREFIX_LENGTHS = range(4, 9)
# Minimum log-likelihood ratio for a term. In a large vocabulary, many words reach lower values by chance.
_MIN_EVIDENCE = 7.0
_WEIGHT_VARIANCE = 400.0
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon classifier with per-term ``weights``. Matches inside ``exceptions`` are ignored."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, _SEED_WEIGHT)
    )
    bias: float = _SEED_BIAS
    exceptions: Sequence[str] = EXCEPTIONS

    def learn(
        self, documents: DataFrame, labels: DataFrame, *, examples: int = 50_000
    ) -> ToxicityModel:
        """Return a model further trained on the documents that have ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Labelled texts are deduplicated. All significant terms in them are selected, and weights are fitted on a
        hash-based sample of at most ``examples`` texts. Raises ``ValueError`` if the terms exceed
        ``spark.tillroll.lexiconBytes``. Null labels and ids are ignored, and conflicting labels for an id or a text
        resolve to the maximum. The model is returned unchanged unless both classes are present.
        """
        doc_labels = (
            labels.filter(F.isnotnull("toxic"))
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic") > 0).alias("toxic"))
        )
        joined_df = lookup(
            documents.select("doc_id", sanitize_text()), doc_labels, ["doc_id"], "inner"
        )
        with workspace(documents.sparkSession, "labelled-texts") as scratch:
            labelled_df = scratch.store(
                joined_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
            )
            size = F.octet_length("text") + 1
            n_rows, base_rate = labelled_df.agg(
                F.count("*"), F.sum(size * F.col("toxic").cast("int")) / F.sum(size)
            ).first()
            if base_rate in (None, 0, 1):
                return self
            terms = list(
                dict.fromkeys(
                    [
                        *self.weights,
                        *_select_discriminative_terms(labelled_df, base_rate),
                    ]
                )
            )

            text_hash = F.xxhash64("text")
            sample_key = F.struct(
                F.pmod(text_hash, F.lit(n_rows)).alias("draw"),
                text_hash.alias("hash"),
                "toxic",
            )
            sampled_df = labelled_df.filter(sample_key["draw"] < examples).select(
                sample_key.alias("row"), "text"
            )
            sample = (
                _match_terms(sampled_df, terms, self.exceptions)
                .orderBy("row")
                .limit(examples)
                .toArrow()
                .flatten()
            )
        prior = np.array([*(self.weights.get(term, 0.0) for term in terms), self.bias])
        *weights, bias = _fit_weights(sample, prior).tolist()
        return ToxicityModel(
            {term: weight for term, weight in zip(terms, weights) if weight},
            bias,
            self.exceptions,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` between 0 and 1 for each row.

        Texts are never truncated. Null texts, empty texts and texts without a match get the minimum score. Rows are
        scored independently, so null and duplicate ids pass through unchanged. Empty input returns no rows.
        """
        return self._scored(
            documents.select(F.struct("doc_id").alias("row"), sanitize_text())
        ).select("row.*", "score")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return (
            self._scored(documents.select(pack_row(), sanitize_text()))
            .filter(F.col("score") < threshold)
            .select("row.*")
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))

        def score_batches(batches: Batches) -> Iterator[Columns]:
            for rows, term_ids, rates in _match_blocks(terms, self.exceptions, batches):
                weighted_rates = (
                    weights[term_ids.values.to_numpy()] * rates.values.to_numpy()
                )
                yield rows, _sigmoid(
                    self.bias
                    + np.bincount(
                        pc.list_parent_indices(term_ids), weighted_rates, len(rows)
                    )
                )

        return map_batches(df, score_batches, schema_with_row(df, "score double"))


def _match_terms(
    df: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> DataFrame:
    schema = schema_with_row(df, "terms array<int>, rates array<double>")
    return map_batches(
        df, lambda batches: _match_blocks(terms, exceptions, batches), schema
    )


def _match_blocks(
    terms: Sequence[str], exceptions: Sequence[str], batches: Batches
) -> Iterator[Columns]:
    """Yield each block's ``row`` column with the matched term ids and their smoothed frequencies per hundred words."""
    matcher = Matcher(terms, exceptions)
    for block in text_blocks(batches):
        matches, rates = [], []
        for words in map(folded_words, block["text"].to_pylist()):
            term_ids, counts = np.unique(
                np.array(matcher.find(words), np.int32), return_counts=True
            )
            matches.append(term_ids)
            rates.append(100 * counts / (len(words) + _SMOOTHING_WORDS))
        list_offsets = offsets([len(term_ids) for term_ids in matches])
        yield block["row"], *(
            pa.ListArray.from_arrays(list_offsets, np.concatenate(arrays))
            for arrays in (matches, rates)
        )


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Yield each block's distinct words with their toxic and total document frequencies."""
    for block in text_blocks(batches):
        vocabularies = (
            list(set(folded_words(text))) for text in block["text"].to_pylist()
        )
        word_lists = pa.array(vocabularies, pa.list_(pa.string()), size=len(block))
        words = word_lists.values.dictionary_encode()
        is_toxic = block["toxic"].take(pc.list_parent_indices(word_lists))
        yield words.dictionary, np.bincount(words.indices, is_toxic), np.bincount(
            words.indices
        )


def _select_discriminative_terms(labelled_df: DataFrame, base_rate: float) -> list[str]:
    """Select terms overrepresented in toxic documents relative to ``base_rate``, the toxic fraction of all text.

    The counts for a prefix are summed over all words that start with it.
    """
    word = F.col("word")
    n_toxic = F.sum("toxic")
    n_docs = F.sum("documents")
    llr = _log_likelihood_term(n_toxic, n_docs * base_rate) + _log_likelihood_term(
        n_docs - n_toxic, n_docs * (1 - base_rate)
    )
    candidates = (
        map_batches(
            labelled_df.select("text", "toxic"),
            _count_words,
            "word string, toxic long, documents long",
        )
        .groupBy(word)
        .agg(n_toxic.alias("toxic"), n_docs.alias("documents"))
        .withColumn("term", F.explode(F.array(word, *_prefix_terms(word))))
        .filter(F.isnotnull("term"))
        .groupBy("term")
        .agg(llr.alias("evidence"), (n_toxic / n_docs).alias("precision"))
        .filter(
            (F.col("evidence") >= _MIN_EVIDENCE)
            & (F.col("precision") >= (1 + base_rate) / 2)
        )
    )
    selected = checkpoint_and_measure(_drop_redundant_prefixes(checkpoint(candidates)))
    if selected.size > LEXICON_BYTES.of(labelled_df.sparkSession):
        raise ValueError(
            f"The {selected.rows} learnt terms take {selected.size} bytes. Raise {LEXICON_BYTES.key} to use them."
        )
    return sorted(selected.frame.toArrow()["term"].to_pylist())


def _prefix_terms(word: Column) -> list[Column]:
    return [
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in _PREFIX_LENGTHS
    ]


def _drop_redundant_prefixes(candidates: DataFrame) -> DataFrame:
    """Drop prefixes with no more evidence than a longer term they cover, e.g. ``path*`` given ``pathetic``."""
    longer_term_scores = (
        candidates.withColumn(
            "stem", F.explode(F.array(*_prefix_terms(F.replace("term", F.lit("*")))))
        )
        .filter(F.col("stem") != F.col("term"))
        .groupBy(F.col("stem").alias("term"))
        .agg(F.max("evidence").alias("rival"))
    )
    is_informative = F.isnull("rival") | (F.col("evidence") > F.col("rival"))
    return (
        candidates.join(longer_term_scores, "term", "left")
        .filter(is_informative)
        .select("term")
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)


def _fit_weights(sample: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior using projected Rprop (sign-based adaptive step sizes).

    The last entry is the bias. The others are constrained to be non-negative, since a match must never lower a score.
    """
    row_indices = pc.list_parent_indices(sample["terms"]).to_numpy()
    term_ids = pc.list_flatten(sample["terms"]).to_numpy()
    rates = pc.list_flatten(sample["rates"]).to_numpy()
    is_toxic = sample["row.toxic"].to_numpy()
    weights = prior.copy()
    step_sizes = np.full(len(prior), 0.1)
    prev_sign = np.zeros(len(prior))
    for _ in range(_TRAINING_STEPS):
        errors = (
            _sigmoid(
                weights[-1]
                + np.bincount(row_indices, weights[term_ids] * rates, len(sample))
            )
            - is_toxic
        )
        loss_grad = np.append(
            np.bincount(term_ids, errors[row_indices] * rates, len(prior) - 1),
            errors.sum(),
        )
        grad_sign = np.sign(loss_grad + (weights - prior) / _WEIGHT_VARIANCE)
        step_sizes = np.clip(
            step_sizes * np.where(grad_sign * prev_sign < 0, 0.5, 1.2), 1e-6, 0.5
        )
        weights = weights - step_sizes * grad_sign
        prev_sign = grad_sign
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
