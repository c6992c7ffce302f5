"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Texts are read once. Fingerprints are deduplicated before the search, so any number of exact
duplicates is processed as one row; `hamming` then links the distinct fingerprints.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    md5,
    min_by,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.hamming import BITS, find_spanning_edges
from tillhouse.llm.tasks import apply_text_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import null_safe_anti_join, lookup, null_safe_semi_join
from tillhouse.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_ROW_KEY = ["id", "text_hash"]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its cluster).

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Null and empty
    texts have fingerprint zero and are clustered normally. Duplicate rows are preserved. Rows with
    a null id are also clustered, but are ignored when choosing the component id. An empty input
    produces an empty result.
    """
    clustered_df = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    component_ids = materialize(
        clustered_df.groupBy("class")
        .agg(F.min("id").alias("smallest"), count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup(clustered_df, component_ids, ["class"]).select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("smallest", "id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster (see `cluster_near_duplicates`).

    Null ids sort last, and a content hash breaks ties between rows with the same id.
    """
    clustered_df = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    sort_key = struct(isnull("id").alias("unnamed"), *_ROW_KEY)
    representatives = materialize(
        clustered_df.groupBy("class")
        .agg(F.min(sort_key).alias("first"), count("*").alias("members"))
        .filter("members > 1")
    )
    duplicate_keys = materialize(
        lookup(clustered_df, representatives, ["class"], "inner")
        .groupBy(*_ROW_KEY)
        .agg(count_if(sort_key.eqNullSafe(col("first"))).alias("wins"))
        .filter("wins != 1")
    )
    keyed_df = documents.select(
        *_row_key(id_column, text_column), struct("*").alias("row")
    )
    # Duplicates grow with the corpus, so don't broadcast them. A hash join avoids sorting the texts.
    deduplicated_df = null_safe_anti_join(
        keyed_df, duplicate_keys.hint("shuffle_hash"), _ROW_KEY
    )
    if not (tied_keys := duplicate_keys.filter("wins > 1")).isEmpty():
        selected_row = min_by("row", md5(col("row").cast("string"))).alias("row")
        deduplicated_df = deduplicated_df.union(
            null_safe_semi_join(keyed_df, tied_keys, _ROW_KEY)
            .groupBy(*_ROW_KEY)
            .agg(selected_row)
        )
    return deduplicated_df.select("row.*")


def _row_key(id_column: str, text_column: str) -> list[Column]:
    return [col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's key, `fingerprint` and `class` (the root fingerprint of its component)."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprint_expr = apply_text_udf(
        documents.sparkSession, text_column, fingerprint_fn, "long"
    ).alias("fingerprint")
    fingerprints = materialize(
        documents.select(*_row_key(id_column, text_column), fingerprint_expr)
    )
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance)
    )
    joined_df = lookup(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    return materialize(
        joined_df.withColumn("class", coalesce("root", "fingerprint")).drop("root")
    )
