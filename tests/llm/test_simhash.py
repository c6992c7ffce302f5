"""Tests for SimHash, threshold allocation and near-duplicate clustering against brute force."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import hamming
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
)
from tillhouse.scratch import materialize

UINT64_MASK = 2**64 - 1
ORIGINAL = generate_text(1, 2000)
ROWS = [
    *((n, generate_text(n + 10, 80)) for n in range(20)),
    *((30 + n, f"{ORIGINAL} edit{n}") for n in range(8)),
    *((40 + n, "The SAME\ttext") for n in range(30)),
    *[(80, None), (81, ""), (82, " \n"), (None, "the same text"), (None, "alone")],
    *[(90, "twice"), (90, "twice"), (90, "other words")],
]


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_pairs(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " ",
        "One",
        "ÉA b",
        "a b c",
        "a\x1cb\xa0c\vd\fe f",
        "x y x y x y x",
        generate_text(0, 300),
    ],
)
def test_fingerprint_matches_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) & UINT64_MASK == reference_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    assert fingerprint(b"a " * 70_000 + b"b " * 80_000) == fingerprint(b"b b b")


def test_threshold_allocation_is_valid_and_minimises_cost():
    costs = np.random.default_rng(0).random((3, 5, 20)).cumsum(axis=1)
    thresholds, totals = hamming.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()
    for query in range(20):
        allocation_costs = {
            allocation: sum(
                costs[part, t, query] for part, t in enumerate(allocation) if t >= 0
            )
            for allocation in product(range(-1, 5), repeat=3)
            if sum(allocation) == 2
        }
        assert allocation_costs[tuple(thresholds[:, query])] == pytest.approx(
            min(allocation_costs.values())
        )
        assert totals[query] == pytest.approx(min(allocation_costs.values()))


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(500, 4))[:, np.arange(64) % 4]
    partitions = hamming.group_correlated_bits(bits.T @ bits / 500, 4)
    assert sorted(tuple(set(part % 4)) for part in partitions) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(("distance", "partitions"), [(3, 4), (3, 2), (5, 3)])
def test_probing_preserves_connectivity_in_skewed_buckets(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(hamming, "_partition_count", lambda *_: partitions)
    rng = random.Random(distance)
    values = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    values += [rng.getrandbits(26) for _ in range(400)]
    for _ in range(500):
        flipped_bits = rng.sample(range(63), rng.randint(1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = set(values)
    fingerprints_df = materialize(
        spark.createDataFrame(zip(values), "fingerprint long").coalesce(2)
    )
    edges = hamming.find_spanning_edges(
        fingerprints_df, distance, tile_rows=100
    ).collect()
    assert reference_components(values, edges) == reference_components(
        values, find_near_pairs(values, distance)
    )


def test_probe_plan_skips_skewed_partition(spark):
    hashes_df = spark.range(20_000, numPartitions=2).selectExpr(
        "shiftleft(xxhash64(id), 16)"
    )
    fingerprints_df = hashes_df.toDF("fingerprint")
    plan = hamming.ProbePlan.fit(fingerprints_df, 3)
    thresholds = plan.thresholds(np.array([fingerprints_df.first()[0]]))[:, 0]
    is_skewed = [set(bits) == set(range(16)) for bits in plan.partitions]
    assert thresholds[is_skewed].tolist() == [-1] and sorted(thresholds) == [
        -1,
        0,
        0,
        1,
    ]


def expected_components() -> list[tuple]:
    fingerprints = [
        (doc_id, reference_fingerprint(text or "")) for doc_id, text in ROWS
    ]
    values = {value for _, value in fingerprints}
    components = reference_components(values, find_near_pairs(values, 3))
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (i for i, other in rows_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


def test_component_id_is_smallest_doc_id_in_cluster(spark, many_partitions):
    result = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in result
    )
    assert actual == Counter(expected_components())


def test_deduplication_keeps_one_row_per_cluster(spark):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(20), 30, 40, 80, None, 90, 90]
    )
    assert preserves_conflicting_columns(deduplicated)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
