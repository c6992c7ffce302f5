"""A KD-tree for maximum inner product search over one shard of integer vectors.

A query's inner product with any point in a bounding box is at most that with the highest-scoring
corner. The search is best-first: it expands the node with the highest upper bound and stops when
all bounds are below the query's k-th score. Steps are vectorised with NumPy over a block of queries.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import run_offsets

# Sentinel for an empty slot. Real scores are clamped to [NO_SCORE + 1, _INT64_MAX].
NO_SCORE = np.iinfo(np.int64).min
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree in heap order: node `n` has the children `2 n + 1` and `2 n + 2`.

    Points are stored in leaf order, delimited by `leaf_offsets`. `lows` and `highs` define each
    node's minimum bounding box.
    """

    ids: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    leaf_offsets: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "KdTree":
        """Split every node at the median of its widest dimension until leaves are small enough."""
        order = np.arange(len(ids))
        offsets = [0, len(ids)]
        boxes = []
        while True:
            is_leaf_level = max(np.diff(offsets)) <= max(leaf_rows, 2)
            split_offsets = []
            for start, end in pairwise(offsets):
                node_points = points[order[start:end]]
                boxes.append((node_points.min(axis=0), node_points.max(axis=0)))
                if not is_leaf_level:
                    split_dim = (boxes[-1][1].astype(float) - boxes[-1][0]).argmax()
                    mid = (end - start) // 2
                    order[start:end] = order[start:end][
                        node_points[:, split_dim].argpartition(mid)
                    ]
                    split_offsets.append(start + mid)
            if is_leaf_level:
                lows, highs = np.swapaxes(boxes, 0, 1)
                return cls(ids[order], points[order], lows, highs, np.array(offsets))
            offsets = sorted(offsets + split_offsets)


class TopKSearch:
    """Find the top `k` points for each query in a block, excluding the query's own id.

    Only points that rank before the query's cutoff qualify. The cutoff is the k-th score and id
    found elsewhere, or `NO_SCORE`. Results rank by descending score, then ascending id.
    """

    def __init__(
        self,
        tree: KdTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        cutoffs: tuple[np.ndarray, np.ndarray],
        k: int,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._floors = cutoffs
        # Doubles are fast, but exact only while sums stay below 2 ** 53. Fall back to Python ints.
        max_abs_coord = np.abs(
            np.append(tree.lows[0], tree.highs[0]).astype(float)
        ).max()
        score_bound = max_abs_coord * np.abs(queries.astype(float)).sum(axis=1).max()
        self._number = np.float64 if score_bound < 2**52 else object
        self._queries = queries.astype(self._number)
        self._scores, self._ids = (
            np.repeat(cutoff[:, None], k, axis=1) for cutoff in cutoffs
        )
        self.leaves_scanned = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, point id and score of each result."""
        first_leaf = len(self._tree.lows) // 2
        active = np.arange(len(self._queries))
        frontier = np.full((len(active), len(self._tree.lows)), NO_SCORE)
        frontier[:, 0] = self._bounds(active, np.zeros_like(active))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            can_improve = (bounds > NO_SCORE) & (bounds >= self._scores[active, -1])
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = NO_SCORE
            is_internal = nodes < first_leaf
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[active[is_internal], children] = self._bounds(
                    active[is_internal], children
                )
            if not is_internal.all():
                self._scan(active[~is_internal], nodes[~is_internal] - first_leaf)
        found = _ranks_before(
            self._scores, self._ids, *(cutoff[:, None] for cutoff in self._floors)
        )
        return (
            self._query_ids[found.nonzero()[0]],
            self._ids[found],
            self._scores[found],
        )

    def _bounds(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        queries = self._queries[rows]
        corners = np.where(queries > 0, self._tree.highs[nodes], self._tree.lows[nodes])
        return _as_scores((queries * corners.astype(self._number)).sum(axis=1))

    def _scan(self, rows: np.ndarray, leaves: np.ndarray) -> None:
        """Score each query against its leaf, with one matrix product for each distinct leaf."""
        self.leaves_scanned += len(rows)
        order, candidates = leaves.argsort(), []
        for start, end in pairwise(run_offsets(leaves[order]).tolist()):
            query_rows = rows[order[start:end]]
            leaf = leaves[order[start]]
            leaf_slice = slice(*self._tree.leaf_offsets[leaf : leaf + 2])
            points = self._tree.points[leaf_slice].astype(self._number)
            scores = _as_scores(self._queries[query_rows] @ points.T)
            row, point = np.nonzero(scores >= self._scores[query_rows, -1:])
            candidates.append(
                (query_rows[row], scores[row, point], self._tree.ids[leaf_slice][point])
            )
        rows, scores, ids = map(np.concatenate, zip(*candidates))
        is_better = _ranks_before(
            scores, ids, self._scores[rows, -1], self._ids[rows, -1]
        )
        is_better &= ids != self._query_ids[rows]
        self._merge(rows[is_better], scores[is_better], ids[is_better])

    def _merge(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        affected_rows = np.unique(rows)
        k = self._scores.shape[1]
        rows = np.append(rows, np.repeat(affected_rows, k))
        scores = np.append(scores, self._scores[affected_rows])
        ids = np.append(ids, self._ids[affected_rows])
        order = np.lexsort((ids, ~scores, rows))
        top_k = order[rows[order].searchsorted(affected_rows)[:, None] + np.arange(k)]
        self._scores[affected_rows], self._ids[affected_rows] = (
            scores[top_k],
            ids[top_k],
        )


def _ranks_before(scores, ids, other_scores, other_ids) -> np.ndarray:
    return (scores > other_scores) | (scores == other_scores) & (ids < other_ids)


def _as_scores(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = np.clip(products, NO_SCORE + 1, _INT64_MAX)
    return products.astype(np.int64)
