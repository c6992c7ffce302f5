"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a latent vector. The log-odds of a text are the sum of its term weights
plus the pairwise inner products of its term vectors. This captures terms that are harmless on their
own but toxic together, such as an everyday word that doubles as an insult and the name of a group.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.training import Bags, SampleLimits, sample_labelled_texts
from tillhouse.llm.words import ASCII_NON_ALPHANUMERICS, hash_words, split_words

_HASH_BUCKETS = 1 << 22
_STEM_BYTES = (4, 5, 7)
_TEXTS_PER_BATCH = 256

# Term frequency saturation: one occurrence per this many words gives half the maximum value.
_HALF_STRENGTH_WORDS = 100

# Critical value of the G-test at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    The vocabulary has up to `telling_terms` terms associated with a label, plus the `common_terms`
    most frequent terms, which may matter only in interactions. `sparsity` is the L1 penalty on the
    weight of a term at the significance threshold, and `shrinkage` is the L2 penalty on the latent
    vectors. Both are relative to the summed loss.
    """

    sample: SampleLimits = SampleLimits()
    telling_terms: int = 8192
    common_terms: int = 512
    factors: int = 8
    steps: int = 800
    rate: float = 1.0
    sparsity: float = 1.0
    shrinkage: float = 1.0


def term_bags(texts: pa.Array) -> Bags:
    """Count hashed words and prefixes per text. Prefixes let inflected forms share features."""
    words = split_words(texts, ASCII_NON_ALPHANUMERICS)
    term_hashes = [hash_words(words.spellings)]
    term_hashes += [
        hash_words(pc.binary_slice(words.spellings, 0, size)) + size
        for size in _STEM_BYTES
    ]
    terms = np.concatenate(
        [(hashes % _HASH_BUCKETS)[words.codes] for hashes in term_hashes]
    )
    return Bags.tally(
        np.tile(offsets_to_row_indices(words.offsets), len(term_hashes)),
        terms,
        len(texts),
    )


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse (CSR) document-term matrix over the model's vocabulary, with values from 0 to 1."""

    columns: np.ndarray
    strengths: np.ndarray
    offsets: np.ndarray

    def dense(self, rows: np.ndarray, width: int) -> np.ndarray:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = concat_ranges(self.offsets[rows], sizes)
        matrix = np.zeros((len(rows), width), np.float32)
        matrix[
            offsets_to_row_indices(lengths_to_offsets(sizes)), self.columns[indices]
        ] = self.strengths[indices]
        return matrix


@dataclass(frozen=True)
class FactorizationMachine:
    """A bias plus a weight and latent vector per term. `TrainingConfig` limits the model size."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, training: TrainingConfig
    ) -> "FactorizationMachine":
        """Minimise the regularised logistic loss with proximal AdaGrad on random mini-batches."""
        rng, (terms, g_statistics) = np.random.default_rng(0), _select_terms(
            bags, labels, training
        )
        model = cls(
            terms,
            np.log([(labels.sum() + 0.5) / ((~labels).sum() + 1)], dtype=np.float32),
            np.zeros(len(terms), np.float32),
            rng.normal(0, 0.05, (len(terms), training.factors)).astype(np.float32),
        )
        if labels.all() or not labels.any():
            return model
        features = model._features(bags)
        l1_penalties = (
            training.sparsity * _G_TEST_CRITICAL_VALUE / np.maximum(g_statistics, 1)
        )
        optimizers = [
            _AdaGrad(model.bias, training.rate),
            _AdaGrad(model.weights, training.rate, l1=l1_penalties / len(labels)),
            _AdaGrad(
                model.vectors, training.rate / 10, l2=training.shrinkage / len(labels)
            ),
        ]
        for _ in range(training.steps):
            batch_indices = rng.integers(len(labels), size=_TEXTS_PER_BATCH)
            gradients = model._gradients(
                features.dense(batch_indices, len(terms)), labels[batch_indices]
            )
            for optimizer, gradient in zip(optimizers, gradients):
                optimizer.step(gradient)
        # Return a copy to drop the cached term mask, which is far larger than the model.
        return replace(model)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return each text's toxicity probability, independent of the other texts in the batch."""
        features = self._features(term_bags(texts))
        text_indices = offsets_to_row_indices(features.offsets)

        def weighted_sum(values: np.ndarray, power: int = 1) -> np.ndarray:
            contributions = values[features.columns] * features.strengths**power
            return np.bincount(text_indices, contributions, len(texts))

        interactions = sum(
            weighted_sum(factor) ** 2 for factor in self.vectors.T
        ) - weighted_sum(self._squares(), 2)
        damping = _pair_damping(weighted_sum(np.ones(len(self.terms)), 2))
        return pa.array(
            _logistic(self.bias + weighted_sum(self.weights) + interactions * damping),
            pa.float64(),
        )

    @cached_property
    def _is_known(self) -> np.ndarray:
        is_known = np.zeros(_HASH_BUCKETS, bool)
        is_known[self.terms] = True
        return is_known

    def _features(self, bags: Bags) -> _FeatureMatrix:
        known_indices = np.flatnonzero(self._is_known[bags.terms])
        offsets = known_indices.searchsorted(bags.offsets)
        counts = bags.counts[known_indices]
        word_counts = np.array([counts.sum() for _, counts in bags]) / (
            1 + len(_STEM_BYTES)
        )
        feature_values = counts / (
            counts + np.repeat(word_counts, np.diff(offsets)) / _HALF_STRENGTH_WORDS
        )
        return _FeatureMatrix(
            self.terms.searchsorted(bags.terms[known_indices]), feature_values, offsets
        )

    def _squares(self) -> np.ndarray:
        return (self.vectors**2).sum(axis=1)

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean loss for the bias, weights and vectors.

        Pairwise interactions are computed as the square of the sum minus the sum of the squares.
        """
        factor_sums = features @ self.vectors
        squared_features = features**2
        interactions = (factor_sums**2).sum(axis=1) - squared_features @ self._squares()
        damping = _pair_damping(squared_features.sum(axis=1))
        logits = self.bias + features @ self.weights + interactions * damping
        error = (_logistic(logits) - labels) / len(labels)
        scaled_error = 2 * error * damping
        vector_gradients = (
            features.T @ (scaled_error[:, None] * factor_sums)
            - (scaled_error @ squared_features)[:, None] * self.vectors
        )
        return [error.sum(), error @ features, vector_gradients]


class _AdaGrad:
    """In-place AdaGrad optimizer that applies L1 and L2 penalties with an exact proximal step."""

    def __init__(
        self,
        values: np.ndarray,
        learning_rate: float,
        l1: np.ndarray | float = 0,
        l2: float = 0,
    ):
        self._values = values
        self._rate = learning_rate
        self._l1 = l1
        self._l2 = l2
        self._squares = np.full_like(values, 1e-6)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += gradient**2
        step_size = self._rate / np.sqrt(self._squares)
        updated = self._values - step_size * gradient
        # The epsilon flushes decaying values to zero, avoiding slow subnormal arithmetic.
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * self._l1 - 1e-9, 0
        )
        self._values[:] = thresholded / (1 + step_size * self._l2)


def _pair_damping(squared_norm: np.ndarray) -> np.ndarray:
    """Return the scale factor for pairwise interactions.

    It corrects for counting each pair twice and damps interactions in long texts, where they would
    otherwise dominate the linear weights.
    """
    return 0.5 / np.sqrt(np.maximum(squared_norm, 1))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _select_terms(
    bags: Bags, labels: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top terms by G-test and by document frequency, along with their G statistics."""
    doc_freqs = np.zeros((2, _HASH_BUCKETS), np.int32)
    for (terms, _), label in zip(bags, labels):
        doc_freqs[int(label), terms] += 1
    terms = np.flatnonzero(doc_freqs[0] + doc_freqs[1] > 1)
    doc_freqs = doc_freqs[:, terms]
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    observed = np.stack([doc_freqs, class_sizes - doc_freqs])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / max(len(labels), 1)
    g_statistics = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
        axis=(0, 1)
    )
    discriminative = np.argsort(-g_statistics, kind="stable")[: training.telling_terms]
    common = np.argsort(-doc_freqs.sum(axis=0), kind="stable")[: training.common_terms]
    selected = np.union1d(
        discriminative[g_statistics[discriminative] > _G_TEST_CRITICAL_VALUE], common
    )
    return terms[selected], g_statistics[selected]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> FactorizationMachine:
    """Train a toxicity model on a sample from `sample_labelled_texts`.

    Unless the sample contains both classes, the model predicts the smoothed toxic rate for all texts.
    """
    sample = sample_labelled_texts(
        documents, labels, term_bags, training.sample, id_column, text_column
    )
    return FactorizationMachine.fit(*sample, training)


def score_toxicity(
    documents: DataFrame, model: FactorizationMachine, text_column: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, without a shuffle.

    Null and empty texts are scored from the bias alone. Identical texts get identical scores.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score = apply_text_udf(
        spark,
        text_column,
        lambda texts: broadcast_model.value.probabilities(texts),
        "double",
    )
    return documents.withColumn("score", score)
