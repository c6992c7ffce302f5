"""Tests for the toxicity and quality classifiers on synthetic texts with rule-based labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import quality, toxicity
from tillhouse.llm.training import SampleLimits, sample_labelled_texts

CLASSIFIERS = {
    "toxicity": (toxicity.train_toxicity, toxicity.score_toxicity),
    "quality": (quality.train_quality, quality.score_quality),
}


def to_binary_array(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts])


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)


def test_factorization_machine_learns_interactions_linear_model_cannot():
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    insults, groups = ("grub", "slug"), ("elf", "orc")
    texts = [
        f"{insults[a]} {generate_text(n, 8, 60)} {groups[b]}"
        for n, (a, b) in enumerate(pairs)
    ]
    is_toxic = np.array([a == b for a, b in pairs])

    def compute_holdout_accuracy(factors: int) -> float:
        bags = toxicity.term_bags(to_binary_array(texts[:1000]))
        config = toxicity.TrainingConfig(factors=factors)
        model = toxicity.FactorizationMachine.fit(bags, is_toxic[:1000], config)
        return (
            (model.probabilities(to_binary_array(texts[1000:])).to_numpy() >= 0.5)
            == is_toxic[1000:]
        ).mean()

    assert compute_holdout_accuracy(factors=8) > 0.97
    assert compute_holdout_accuracy(factors=0) < 0.7


def test_knn_matches_brute_force_including_ties():
    train_texts = [generate_text(n % 70, 30, 40) for n in range(100)]
    targets = np.arange(100) % 3 == 0
    bags = quality.term_bags(to_binary_array(train_texts))
    space = quality.LatentSpace.fit(bags, 12)
    model = quality.KnnClassifier(space, space.embed(bags), targets, neighbours=5)
    query_texts = to_binary_array(generate_text(500 + n, 30, 40) for n in range(300))
    expected = []
    for vector in space.embed(quality.term_bags(query_texts)).astype(int):
        similarities = model.vectors.astype(int) @ vector
        is_neighbour = similarities >= sorted(similarities)[-5]
        expected.append(
            similarities[is_neighbour & targets].sum()
            / similarities[is_neighbour].sum()
        )
    assert model.probabilities(query_texts).to_pylist() == expected


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_unseen_and_edge_case_rows(spark, name):
    train, score = CLASSIFIERS[name]

    def make_text(n: int, num_words: int = 40) -> str:
        return generate_text(n, num_words, 300).replace(
            " w1", " GRUB!! w1" if n % 2 else " w1"
        )

    rows = [(n, make_text(n)) for n in range(160)]
    rows += [
        (200, None),
        (201, ""),
        (None, make_text(151)),
        rows[150],
        (203, make_text(203, 300_000)),
    ]
    label_rows = [(n, n % 2) for n in range(120)] + [
        (200, 0),
        (None, 1),
        (130, None),
        (1, 1),
        (999, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = score(docs, train(docs, labels(spark, label_rows))).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    assert all(round(scores[n]) == n % 2 for n in [*range(120, 160), 203])
    assert 0 <= scores[200] == scores[201] <= 1 and scores[None] == scores[151]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_model_trained_without_labels_returns_neutral_score(spark, name):
    train, score = CLASSIFIERS[name]
    model = train(documents(spark, []), labels(spark, []))
    assert score(documents(spark, []), model).collect() == []
    assert 0.3 < score(documents(spark, [(1, "some text")]), model).first().score <= 0.5


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(n, generate_text(n, 20)) for n in range(100)]
    limits = SampleLimits(examples=30, terms=400)
    labels_df = labels(spark, ((n, n % 2) for n in range(100)))
    (bags, targets), (other_bags, other_targets) = (
        sample_labelled_texts(
            documents(spark, input_rows, partitions),
            labels_df,
            quality.term_bags,
            limits,
        )
        for input_rows, partitions in ((rows, 1), (rows[::-1], 3))
    )
    assert 10 < len(bags) <= 30 and len(bags.terms) <= 400
    assert np.array_equal(bags.terms, other_bags.terms) and np.array_equal(
        targets, other_targets
    )
