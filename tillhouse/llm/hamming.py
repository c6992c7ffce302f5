"""Hamming-distance similarity join on 64-bit fingerprints (generalised pigeonhole principle).

Follows Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The bits are grouped into `m`
partitions. If thresholds of -1 or more sum to `distance - m + 1`, two fingerprints within
`distance` are within the threshold in at least one partition. For each fingerprint, we choose the
thresholds with the lowest estimated cost, probe all keys within them, and verify the candidates.
Cost estimates affect performance only and never cause false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_union,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    offsets_to_row_indices,
    chunk_by_size,
    concat_ranges,
    flatten_lists,
)
from tillhouse.llm.tasks import prepare_session
from tillhouse.scratch import materialize

BITS = 64

# A probe is a shuffled row, which costs about as much as verifying this many candidates.
_PROBE_COST = 100
_HISTOGRAM_BITS = 16
_ROWS_PER_BATCH = 1 << 19


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return edges spanning the connected components formed by pairs within `distance` bits.

    The input must be a materialized table with a `fingerprint` column of distinct longs. Skewed
    buckets are split into tiles of about `tile_rows` by `tile_rows`, and tasks emit spanning trees
    instead of all pairs.
    """
    prepare_session(fingerprints.sparkSession)
    fingerprints = fingerprints.select("fingerprint")
    plan = fingerprints.sparkSession.sparkContext.broadcast(
        ProbePlan.fit(fingerprints, distance)
    )

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from plan.value.entries(batch["fingerprint"].to_numpy())

    entries = fingerprints.mapInArrow(
        assign_buckets, "bucket long, fingerprint long, stored boolean, probing boolean"
    )
    return _build_tiles(entries, tile_rows).mapInArrow(
        partial(_verify_candidates, distance), "one long, other long"
    )


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the key distribution statistics used to estimate probe costs.

    Each partition is split into parts of at most 16 bits. `shares[partition][part][d, key]` is the
    fraction of fingerprints that differ from `key` in exactly `d` bits of that part. These tables
    take a few megabytes regardless of corpus size.
    """

    distance: int
    count: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, distance: int) -> "ProbePlan":
        """Fit a plan in two full passes: one for bit correlations and one for key histograms."""
        moments = _sum_over_batches(
            fingerprints, _bit_moments, (BITS + 1) ** 2
        ).reshape(BITS + 1, -1)
        count = int(moments[BITS, BITS])
        cooccurrence = moments[:BITS, :BITS] / max(count, 1)
        partitions = group_correlated_bits(
            cooccurrence, _partition_count(count, distance)
        )
        parts = [part for bits in partitions for part in _split_bits(bits)]
        counts = _sum_over_batches(
            fingerprints,
            partial(_compute_histograms, parts),
            len(parts) << _HISTOGRAM_BITS,
        )
        histograms = iter(counts.reshape(len(parts), -1) / max(count, 1))
        distributions = [
            [
                _compute_distance_distribution(next(histograms), len(part), distance)
                for part in _split_bits(bits)
            ]
            for bits in partitions
        ]
        return cls(distance, count, partitions, distributions)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds by partition (rows) and fingerprint (columns)."""
        matrix, costs = _bit_matrix(fingerprints), []
        for bits, tables in zip(self.partitions, self.shares):
            distributions = [
                table[:, _keys(matrix, part)]
                for part, table in zip(_split_bits(bits), tables)
            ]
            candidates = self.count * np.cumsum(_convolve(distributions), axis=0)
            costs.append(
                candidates + _PROBE_COST * _hamming_ball_sizes(len(bits), self.distance)
            )
        return allocate_thresholds(np.array(costs))[0]

    def entries(self, fingerprints: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield entries for the buckets that each fingerprint is stored in or probes."""
        matrix = _bit_matrix(fingerprints)
        for partition, thresholds in enumerate(self.thresholds(fingerprints)):
            bits = self.partitions[partition]
            buckets = _keys(matrix, bits) | (partition << 32)
            for threshold in np.unique(thresholds).tolist():
                masks = _bit_flip_masks(len(bits), threshold)
                rows = np.flatnonzero(thresholds == threshold)
                for chunk in np.array_split(
                    rows, ceil(len(rows) * len(masks) / _ROWS_PER_BATCH)
                ):
                    yield pa.record_batch(
                        {
                            "bucket": (buckets[chunk, None] ^ masks).ravel(),
                            "fingerprint": np.repeat(fingerprints[chunk], len(masks)),
                            "stored": np.tile(masks == 0, len(chunk)),
                            "probing": np.full(len(chunk) * len(masks), threshold >= 0),
                        }
                    )


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Build equal-width partitions by greedily adding the most correlated unassigned bit.

    `cooccurrence[i, j]` is the fraction of fingerprints with both bits set. Grouping correlated
    bits concentrates skew in a few partitions and leaves the others selective, which threshold
    allocation can then exploit.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for slots in np.array_split(np.arange(BITS), num_partitions):
        members = []
        for _ in slots:
            affinity = correlation[np.ix_(unassigned, members or unassigned)].sum(
                axis=1
            )
            members.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's cheapest valid thresholds and total cost, using dynamic programming.

    `costs[partition, t, query]` is the cost of threshold `t`, from 0 to the distance; -1 costs zero.
    A threshold `t` uses `t + 1` units of a `distance + 1` budget that must be fully allocated.
    """
    num_partitions, budget, num_queries = costs.shape
    padded_costs = np.concatenate(
        [np.zeros((num_partitions, 1, num_queries)), costs], axis=1
    )
    min_costs = np.full((budget + 1, num_queries), np.inf)
    min_costs[0] = 0
    allocations = np.zeros(padded_costs.shape, np.int64)
    for partition in range(num_partitions):
        for total in range(budget, 0, -1):
            options = min_costs[total::-1] + padded_costs[partition, : total + 1]
            allocations[partition, total], min_costs[total] = options.argmin(
                axis=0
            ), options.min(axis=0)
    thresholds = np.empty((num_partitions, num_queries), np.int64)
    remaining = np.full(num_queries, budget)
    for partition in reversed(range(num_partitions)):
        allocated = allocations[partition, remaining, np.arange(num_queries)]
        thresholds[partition], remaining = allocated - 1, remaining - allocated
    return thresholds, min_costs[budget]


def _partition_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Fewer, wider partitions need more probes but yield fewer false positives in a large corpus.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        costs = _hamming_ball_sizes(width, distance) * (
            _PROBE_COST + num_fingerprints / 2**width
        )
        return (
            num_partitions * _PROBE_COST
            + allocate_thresholds(np.array([costs] * num_partitions))[1][0]
        )

    return min(range(2, min(max(distance + 1, 2), BITS) + 1), key=estimate_cost)


def _sum_over_batches(fingerprints: DataFrame, compute_stats, size: int) -> np.ndarray:
    """Sum the arrays of length `size` that `compute_stats` returns for each batch."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (compute_stats(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size),
        )
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = fingerprints.mapInArrow(sum_partition, "cell long, value double")
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), size)


def _bit_moments(fingerprints: np.ndarray) -> np.ndarray:
    """Count co-occurrences of each pair of bits. An extra always-set bit gives the row count."""
    matrix = np.column_stack([_bit_matrix(fingerprints), np.ones(len(fingerprints))])
    return (matrix.T @ matrix).ravel()


def _compute_histograms(
    parts: list[np.ndarray], fingerprints: np.ndarray
) -> np.ndarray:
    matrix = _bit_matrix(fingerprints)
    num_bins = 1 << _HISTOGRAM_BITS
    return np.concatenate(
        [np.bincount(_keys(matrix, part), minlength=num_bins) for part in parts]
    )


def _compute_distance_distribution(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    keys = np.arange(1 << width)
    distribution = np.zeros((distance + 1, len(keys)), np.float32)
    distribution[0] = histogram[keys]
    for bit in range(width):
        distribution[1:] += distribution[:-1, keys ^ (1 << bit)]
    return distribution


def _convolve(distributions: list[np.ndarray]) -> np.ndarray:
    """Convolve the distance distributions of several parts, assuming they are independent."""
    total, *others = distributions
    for other in others:
        total = np.array(
            [(total[: d + 1] * other[d::-1]).sum(axis=0) for d in range(len(total))]
        )
    return total


def _split_bits(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, ceil(len(bits) / _HISTOGRAM_BITS))


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _keys(matrix: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return matrix[:, bits] @ (1 << np.arange(len(bits)))


def _hamming_ball_sizes(width: int, distance: int) -> np.ndarray:
    """Return a column vector counting the keys within 0, 1, ... `distance` bits of a key."""
    return np.cumsum([float(comb(width, d)) for d in range(distance + 1)])[:, None]


@cache
def _bit_flip_masks(width: int, threshold: int) -> np.ndarray:
    """Return all masks with at most `threshold` bits set, always including zero."""
    bit_masks = [1 << bit for bit in range(width)]
    sizes = range(max(threshold, 0) + 1)
    return np.array(
        [sum(subset) for size in sizes for subset in combinations(bit_masks, size)]
    )


def _build_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split each bucket into bounded `probing` and `stored` lists that cover all of its pairs."""
    roles = ("probing", "stored")
    skewed_buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            *(
                F.ceil(count_if(role) / tile_rows).alias(f"{role}_slices")
                for role in roles
            )
        )
        .filter("probing_slices > 1 OR stored_slices > 1")
    )

    def get_slice_index(role: str) -> Column:
        return pmod(xxhash64("fingerprint"), get_slice_count(role))

    def get_slice_count(role: str) -> Column:
        return greatest(f"{role}_slices", lit(1))

    def get_tile_ids(role: str, first: Column, step: Column, count: Column) -> Column:
        tiles = sequence(first, first + step * (count - 1), step)
        return when(col(role), tiles).otherwise(array())

    # Tiles form a grid. Replicate probes across their row and stored fingerprints down their column.
    row = get_slice_index("probing")
    column = get_slice_index("stored")
    width = get_slice_count("stored")
    tile_ids = array_union(
        get_tile_ids("probing", row * width, lit(1), width),
        get_tile_ids("stored", column, width, get_slice_count("probing")),
    )
    tiled_entries = entries.join(skewed_buckets, "bucket", "left").withColumn(
        "tile", explode(tile_ids)
    )
    role_filters = {
        "probing": col("probing") & (floor(col("tile") / width) == row),
        "stored": col("stored") & (col("tile") % width == column),
    }
    agg_exprs = [
        collect_list(when(role_filters[r], col("fingerprint"))).alias(r) for r in roles
    ]
    tiles = tiled_entries.groupBy("bucket", "tile").agg(*agg_exprs)
    return tiles.filter(array_min("probing") < array_max("stored")).select(*roles)


def _verify_candidates(
    distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify the candidate pairs in each tile and yield edges spanning the matches.

    Every match is found from both sides, so keep it only when the probe is the smaller fingerprint.
    """
    for batch in batches:
        probes, probe_offsets = flatten_lists(batch["probing"])
        stored, offsets = flatten_lists(batch["stored"])
        tile_indices = offsets_to_row_indices(probe_offsets)
        starts = offsets[tile_indices]
        sizes = np.diff(offsets)[tile_indices]
        for chunk in chunk_by_size(sizes, _ROWS_PER_BATCH):
            src = np.repeat(probes[chunk], sizes[chunk])
            dst = stored[concat_ranges(starts[chunk], sizes[chunk])]
            is_match = (src < dst) & (
                np.bitwise_count((src ^ dst).view(np.uint64)) <= distance
            )
            yield pa.record_batch(
                list(_to_star_edges(src[is_match], dst[is_match])), ["one", "other"]
            )


def _to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
