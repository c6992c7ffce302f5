"""Score document quality with a k-nearest-neighbours (kNN) classifier in a latent semantic space.

Texts are TF-IDF vectors of hashed words and word shapes, projected onto the top singular vectors
of the labelled sample. The labelled vectors are broadcast, and every document is compared with all
of them using batched matrix multiplication; there is no approximate index.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    binary_array,
    flatten_binary,
    mix64,
    offsets_to_row_indices,
    run_offsets,
)
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.llm.training import Bags, SampleLimits, sample_labelled_texts
from tillhouse.llm.words import WHITESPACE, hash_words, split_words

_HASH_BUCKETS = 1 << 15
_POWER_ITERATIONS = 3
_TEXTS_PER_BATCH = 256

# Unit vectors are scaled by this and rounded. Their dot products are then integers below 2 ** 24,
# exact in float32 for any summation order, so a score never depends on how rows are batched.
_QUANTISATION_SCALE = 4000

_BYTE_TO_SHAPE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


def term_bags(texts: pa.Array) -> Bags:
    """Count hashed words and shapes (e.g. `Aa,`). Consecutive repeats get a separate shape hash."""
    words = split_words(texts, WHITESPACE, keep_case=True)
    row_indices = offsets_to_row_indices(words.offsets)
    is_repeat = np.ones(len(row_indices), np.uint64)
    is_repeat[run_offsets(words.codes, row_indices)[:-1]] = 0
    shapes = mix64(
        hash_words(_to_word_shapes(words.spellings))[words.codes] + is_repeat
    )
    terms = (
        np.concatenate([hash_words(words.spellings)[words.codes], shapes])
        % _HASH_BUCKETS
    )
    return Bags.tally(np.tile(row_indices, 2), terms, len(texts))


def _to_word_shapes(words: pa.Array) -> pa.Array:
    data, offsets = flatten_binary(words)
    char_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_SHAPE), np.uint8)
    runs = run_offsets(char_classes, offsets_to_row_indices(offsets))
    return binary_array(char_classes[runs[:-1]], runs.searchsorted(offsets))


@dataclass(frozen=True)
class LatentSpace:
    """Each hashed term's inverse document frequency (`rarity`) and latent coordinates (`basis`)."""

    rarity: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(cls, bags: Bags, dimensions: int) -> "LatentSpace":
        """Fit truncated SVD by randomised subspace iteration (Halko, Martinsson & Tropp, 2011)."""
        doc_freq = np.bincount(bags.terms, minlength=_HASH_BUCKETS)
        idf = (1 + np.log((1 + len(bags)) / (1 + doc_freq))).astype(np.float32)
        basis = np.random.default_rng(0).standard_normal(
            (_HASH_BUCKETS, dimensions + 8), np.float32
        )
        for _ in range(_POWER_ITERATIONS):
            product = np.zeros_like(basis)
            for terms, weights in _iter_tfidf_vectors(bags, idf):
                product[terms] += np.outer(weights, weights @ basis[terms])
            basis = np.linalg.svd(product, full_matrices=False).U
        return cls(idf, np.ascontiguousarray(basis[:, :dimensions]))

    def embed(self, bags: Bags) -> np.ndarray:
        """Embed each text as a rounded vector of norm `_QUANTISATION_SCALE` (zero if no words)."""
        vectors = np.zeros((len(bags), self.basis.shape[1]), np.float32)
        for vector, (terms, weights) in zip(
            vectors, _iter_tfidf_vectors(bags, self.rarity)
        ):
            vector[:] = weights @ self.basis.take(terms, axis=0)
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        return np.rint(vectors / norms * _QUANTISATION_SCALE)


def _iter_tfidf_vectors(
    bags: Bags, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for terms, counts in bags:
        weights = np.sqrt(counts, dtype=np.float32) * idf[terms]
        yield terms, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class KnnClassifier:
    """A latent space and its labelled vectors. Uses `4 * dimensions * (32768 + examples)` bytes."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def probabilities(self, texts: pa.Array) -> pa.Array:
        vectors = self.space.embed(term_bags(texts))
        scores = np.full(len(texts), (self.labels.sum() + 1) / (len(self.labels) + 2))
        scorable_rows = np.flatnonzero(vectors.any(axis=1) & (len(self.labels) > 0))
        for start in range(0, len(scorable_rows), _TEXTS_PER_BATCH):
            rows = scorable_rows[start : start + _TEXTS_PER_BATCH]
            positive, total = self._votes(vectors[rows])
            scores[rows] = np.divide(positive, total, out=scores[rows], where=total > 0)
        return pa.array(scores)

    def _votes(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum each text's cosine similarities to its label-1 neighbours and to all neighbours."""
        similarities = batch @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]], 1)
        rows, neighbour_ids = np.divmod(
            np.flatnonzero(similarities >= cutoff), len(self.labels)
        )
        weights = similarities[rows, neighbour_ids]
        positive = np.bincount(rows, weights * self.labels[neighbour_ids], len(batch))
        return positive, np.bincount(rows, weights, len(batch))


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    dimensions: int = 48,
    neighbours: int = 9,
    sample: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> KnnClassifier:
    """Fit the latent space and the kNN classifier on the output of `sample_labelled_texts`."""
    bags, targets = sample_labelled_texts(
        documents, labels, term_bags, sample, id_column, text_column
    )
    space = LatentSpace.fit(bags, dimensions)
    return KnnClassifier(space, space.embed(bags), targets, neighbours)


def score_quality(
    documents: DataFrame, model: KnnClassifier, text_column: str = "text"
) -> DataFrame:
    """Add `score`: the cosine-weighted fraction of the full text's neighbours that have label 1.

    Ties with the k-th neighbour are included, and examples with non-positive similarity excluded.
    Texts without neighbours, such as null or empty ones, get the sample's smoothed positive rate
    (0.5 if there are no labels). Identical texts get identical scores. No shuffle is needed.
    """
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score = apply_text_udf(
        spark, text_column, lambda texts: model_bc.value.probabilities(texts), "double"
    )
    return documents.withColumn("score", score)
