"""Hashed bag-of-words features and size-limited sampling of labelled texts to train classifiers."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from tillhouse.llm.arrays import list_array, struct_array, flatten_lists
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.scratch import materialize

_BAG_SCHEMA = "struct<terms: array<int>, counts: array<int>>"


def is_held_out(id_column: str, num_folds: int) -> Column:
    """Return whether a row belongs to the holdout fold, based only on a hash of its id."""
    return crc32(col(id_column).cast("string").cast("binary")) % num_folds == 0


@dataclass(frozen=True)
class Bags:
    """Bags of words for a batch of texts: each text's sorted, distinct hashed terms and counts."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def tally(
        cls, text_indices: np.ndarray, terms: np.ndarray, num_texts: int
    ) -> "Bags":
        """Count term occurrences per text, where `terms[i]` occurs in text `text_indices[i]`."""
        keys, counts = np.unique(
            text_indices << 32 | terms.astype(np.int64), return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(num_texts + 1) << 32)
        return cls(keys.astype(np.int32), counts.astype(np.int32), offsets)

    @classmethod
    def from_arrow(cls, bags: pa.Array) -> "Bags":
        terms, offsets = flatten_lists(bags.field("terms"))
        return cls(terms, flatten_lists(bags.field("counts"))[0], offsets)

    def to_arrow(self) -> pa.Array:
        return struct_array(
            terms=list_array(self.terms, self.offsets),
            counts=list_array(self.counts, self.offsets),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(self.offsets.tolist()):
            yield self.terms[start:end], self.counts[start:end]


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the in-memory training sample: number of examples and total number of terms."""

    examples: int = 10_000
    terms: int = 6_000_000


def sample_labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    feature_fn: Callable[[pa.Array], Bags],
    limits: SampleLimits,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[Bags, np.ndarray]:
    """Sample whole labelled texts by id hash, within `limits`, and return their bags and labels.

    `labels` must have the id column and `label` (0 or 1). Null ids and labels are ignored, and an id
    with both labels is treated as 1. The sample does not depend on row order or partitioning.
    """
    spark = documents.sparkSession
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sampled_labels = (
        labels.select(col(id_column).alias("id"), col("label").cast("int"))
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(limits.examples)
    )
    bag = apply_text_udf(
        spark, "text", lambda batch: feature_fn(batch).to_arrow(), _BAG_SCHEMA
    )
    examples = texts.join(broadcast(sampled_labels), "id").select(
        xxhash64("id", "text").alias("draw"), "label", "text"
    )
    examples = materialize(
        examples.distinct().select("draw", "label", bag.alias("bag"))
    )
    sizes = (
        examples.select("draw", F.size("bag.terms"))
        .orderBy("draw")
        .take(limits.examples)
    )
    selected_keys = spark.createDataFrame(
        pa.table({"draw": _select_within_budget(sizes, limits.terms)})
    )
    sample_df = (
        examples.join(broadcast(selected_keys), "draw")
        .orderBy("draw")
        .select("bag", "label")
    )
    bags, label_values = (
        column.combine_chunks() for column in sample_df.toArrow().columns
    )
    pa.default_memory_pool().release_unused()
    return Bags.from_arrow(bags), label_values.to_numpy() > 0


def _select_within_budget(sizes: list[tuple[int, int]], budget: int) -> np.ndarray:
    """Greedily select example keys in order, skipping examples that exceed the remaining budget."""
    selected_keys = []
    for key, size in sizes:
        if size <= budget:
            selected_keys.append(key)
            budget -= size
    return np.array(selected_keys, np.int64)
