"""Tests for KD-tree search against a brute-force reference."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tillhouse.llm.kd_tree import NO_SCORE, KdTree, TopKSearch
from tillhouse.llm.search import quantise, top_k


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def brute_force_top_k(queries, rows, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        dot_products = (
            (sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        )
        scores = sorted(
            (-max(min(score, 2**63 - 1), 1 - 2**63), i) for score, i in dot_products
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("k", "shard_rows"), [(7, 25), (400, 1000)])
def test_top_k_is_exact_with_ties_duplicates_and_edge_cases(
    spark, many_partitions, k, shard_rows
):
    rng = random.Random(k)
    rows = [(n - 5, [rng.randint(-3, 3) for _ in range(4)]) for n in range(180)]
    rows += [(200 + n, [3, 3, 3, 3]) for n in range(90)]
    rows += [
        (300, [0, 0, 0, 0]),
        (310, [2]),
        (320, []),
        (330, [2**62, -5, 1, 1]),
        rows[7],
    ]
    invalid_rows = [(340, None), (350, [1, None, 1, 1]), (None, [9, 9, 9, 9])]
    df = with_conflicting_columns(vectors(spark, rows + invalid_rows))
    result = top_k(
        df.filter("vec_id % 10 = 0"), df, k, shard_rows, block_rows=12, leaf_rows=4
    )
    queries = [row for row in rows if row[0] % 10 == 0]
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(queries, rows, k)


def test_bounds_and_propagated_score_threshold_prune_tree():
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 3))
    tree = KdTree.build(np.arange(4096), points, leaf_rows=16)
    assert set(np.diff(tree.leaf_offsets)) == {16}

    def count_scanned_leaves(threshold: int) -> int:
        search = TopKSearch(
            tree, np.array([-1]), points[:1], (np.array([threshold]), np.array([0])), 5
        )
        expected_scores = sorted(
            score for score in points @ points[0] if score > threshold
        )[::-1][:5]
        assert search.run()[2].tolist() == expected_scores
        return search.leaves_scanned

    max_score = (points @ points[0]).max()
    assert (
        0
        == count_scanned_leaves(10**9)
        < count_scanned_leaves(max_score - 1)
        <= count_scanned_leaves(NO_SCORE)
        < 16
    )


def test_quantise_rounds_down_and_rejects_non_finite_values(spark):
    embeddings = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None, []]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "v array<float>"
    )
    result = [row[0] for row in df.select(quantise(col("v"), 64)).collect()]
    assert result == [[32, -1], None, None, None, None, []]


def test_top_k_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(non_empty_df, empty_df, 3).collect()
        == top_k(empty_df, non_empty_df, 3).collect()
        == []
    )
