"""Exact top-k inner product search, with one KD-tree per shard of vectors.

Queries are grouped into blocks and searched against a growing number of shards in each round. Each
query's k-th best score so far is passed to the next round as a threshold. Shards use it to prune
from the root down and return only better candidates, so the number of rows to merge grows
logarithmically with the number of shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import fields
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import list_array, flatten_lists
from tillhouse.llm.kd_tree import NO_SCORE, KdTree, TopKSearch
from tillhouse.llm.tasks import prepare_session
from tillhouse.operators.joins import never_broadcast
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

_TREE_FIELDS = [field.name for field in fields(KdTree)]
_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_WAVE_GROWTH = 8


def quantise(vector: Column, scale: float) -> Column:
    """Return `floor(scale * x)` for each component, or null unless all components are finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16384,
    block_rows: int = 512,
    leaf_rows: int = 512,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Find the `k` vectors with the largest inner product for each query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Both inputs need an id column and an
    integer array column, such as the output of `quantise`. Ties are broken by the smaller id, and a
    query never matches its own id. If there are fewer than `k` candidates, all are returned.

    Rows with a null id, vector or component are ignored, and short vectors are zero-padded.
    Duplicate candidates are ranked separately; queries are deduplicated by id, keeping the smallest
    vector. Scores that overflow a long saturate. Empty inputs produce an empty result.
    """
    spark = vectors.sparkSession
    prepare_session(spark)
    vectors = materialize(_filter_valid_vectors(vectors, id_column, vector_column))
    queries = _filter_valid_vectors(queries, id_column, vector_column)
    queries = materialize(queries.groupBy("id").agg(F.min("vector").alias("vector")))
    num_vectors, max_length = vectors.agg(count("*"), F.max(size("vector"))).first()
    num_shards = ceil(num_vectors / shard_rows)
    num_blocks = max(ceil(queries.count() / block_rows), 1)
    width = max_length or 1

    trees = _build_trees(vectors, max(num_shards, 1), width, leaf_rows)
    top_k_df = spark.createDataFrame([], f"{_RESULT_SCHEMA}, rank int")
    shards_searched = 0
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    while shards_searched < num_shards:
        shard_offsets = range(
            shards_searched, min(_WAVE_GROWTH * shards_searched + 1, num_shards)
        )
        query_blocks = _build_query_blocks(
            queries, top_k_df.filter(col("rank") == k), num_blocks
        )
        assignments = _assign_blocks_to_shards(query_blocks, shard_offsets, num_shards)
        candidates = _join_with_trees(
            assignments, trees, num_blocks, num_shards
        ).mapInArrow(partial(_search_trees, width, k), _RESULT_SCHEMA)
        ranked_df = candidates.union(top_k_df.drop("rank")).withColumn(
            "rank", row_number().over(rank_window)
        )
        top_k_df = materialize(ranked_df.filter(col("rank") <= k))
        shards_searched = shard_offsets.stop
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<long>").alias("vector"),
    )
    return df.filter(col("id").isNotNull() & forall("vector", isnotnull))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `width`. Extra components would only be multiplied by zero."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _build_trees(
    vectors: DataFrame, num_shards: int, width: int, leaf_rows: int
) -> DataFrame:
    """Build one KD-tree row per shard. Sharding by row position avoids skew from duplicates."""

    def build_tree(shard_table: pa.Table) -> pa.Table:
        points = _to_matrix(shard_table["vector"].combine_chunks(), width)
        tree = KdTree.build(shard_table["id"].to_numpy(), points, leaf_rows)
        tree_columns = {
            name: list_array(array.ravel(), [0, array.size])
            for name, array in vars(tree).items()
        }
        return pa.table({"shard": shard_table["shard"][:1], **tree_columns})

    position_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    schema = ", ".join(
        ["shard long", *(f"{name} array<long>" for name in _TREE_FIELDS)]
    )
    sharded_df = vectors.withColumn("shard", pmod(position_hash, num_shards))
    return materialize(sharded_df.groupBy("shard").applyInArrow(build_tree, schema))


def _build_query_blocks(
    queries: DataFrame, kth_best: DataFrame, num_blocks: int
) -> DataFrame:
    queries_with_thresholds = queries.join(
        kth_best.withColumnRenamed("query_id", "id"), "id", "left"
    )
    query = struct(
        "id",
        "vector",
        coalesce("score", lit(NO_SCORE)).alias("floor_score"),
        coalesce("vec_id", lit(0)).alias("floor_id"),
    )
    block = pmod(xxhash64("id"), num_blocks).alias("block")
    return queries_with_thresholds.groupBy(block).agg(
        collect_list(query).alias("queries")
    )


def _assign_blocks_to_shards(
    query_blocks: DataFrame, shard_offsets: range, num_shards: int
) -> DataFrame:
    """Assign query blocks to shards, staggering the start so even the first round runs in parallel."""
    steps = explode(sequence(lit(shard_offsets.start), lit(shard_offsets.stop - 1)))
    shard = (col("block") + col("step")) % num_shards
    return query_blocks.withColumn("step", steps).select(
        "block", shard.alias("shard"), "queries"
    )


def _join_with_trees(
    assignments: DataFrame, trees: DataFrame, num_blocks: int, num_shards: int
) -> DataFrame:
    """Join query blocks to their trees, salting the key if there are fewer shards than partitions."""
    num_partitions = get_shuffle_partitions(trees.sparkSession)
    num_salts = min(ceil(num_partitions / num_shards), num_blocks)
    salted_trees = trees.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    assignments = assignments.withColumn("lane", (col("block") % num_salts).cast("int"))
    join_keys = ["shard", "lane"]
    return never_broadcast(assignments.repartition(num_partitions, *join_keys)).join(
        salted_trees, join_keys
    )


def _search_trees(
    width: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ids, *matrices, offsets = (
                batch[name][row].values.to_numpy() for name in _TREE_FIELDS
            )
            tree = KdTree(ids, *(flat.reshape(-1, width) for flat in matrices), offsets)
            query_ids, vectors, *thresholds = batch["queries"][row].values.flatten()
            thresholds = tuple(threshold.to_numpy() for threshold in thresholds)
            results = TopKSearch(
                tree, query_ids.to_numpy(), _to_matrix(vectors, width), thresholds, k
            ).run()
            yield pa.record_batch(list(results), ["query_id", "vec_id", "score"])
