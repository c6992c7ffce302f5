"""Tests for compressed structures and the n-gram model against array and dict references."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tillhouse.llm import elias_fano, varints
from tillhouse.llm.arrays import distinct_rows, lengths_to_offsets
from tillhouse.llm.language_model import NgramModel, train_language_model
from tillhouse.llm.ngram_trie import DEQUANTISED, quantise

NUMBERS = st.lists(
    st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**61), max_size=60
)
examples = settings(max_examples=150, deadline=None, database=None, derandomize=True)


@examples
@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_search_match_sorted_array(stored, extra_queries):
    values = np.array(sorted(stored), np.int64)
    queries = np.array(stored + extra_queries, np.int64)
    sequence = elias_fano.EliasFano(np.frombuffer(elias_fano.encode(values), np.uint8))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    indexes, is_equal = sequence.successor(queries)
    assert indexes.tolist() == values.searchsorted(queries).tolist()
    assert is_equal.tolist() == [value in stored for value in queries.tolist()]


def test_elias_fano_is_compact():
    assert (
        len(elias_fano.encode(np.arange(0, 640_000, 64))) < 10_000 * (2 + 6 + 0.1) / 8
    )


@examples
@given(st.lists(NUMBERS, max_size=5))
def test_varints_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    offsets = lengths_to_offsets([len(row) for row in rows])
    unpacked, unpacked_offsets = varints.unpack(varints.pack(values, offsets))
    assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_ranks_rows_too_wide_for_single_sort_key():
    rows = np.random.default_rng(0).integers(3, size=(200, 4)) << 40
    distinct_indexes, ranks = distinct_rows(rows.T)
    assert np.array_equal(rows[distinct_indexes], np.unique(rows, axis=0))
    assert np.array_equal(rows[distinct_indexes][ranks], rows)


class ReferenceModel:
    """Dict-based n-gram model with the same smoothing; `stored` simulates trie quantisation."""

    def __init__(self, texts, priors, stored=lambda value: value):
        self.priors = priors
        self.stored = stored
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for history, word in self.events(text):
                for context in (history[start:] for start in range(len(history) + 1)):
                    self.grams[context, word] += 1
                    self.contexts[context] += 1
        self.words = [word for context, word in self.grams if not context]

    def events(self, text) -> list[tuple]:
        tokens = (None, *(text or "").encode().lower().split(), None)
        context_size = len(self.priors)
        return [
            (tokens[max(i - context_size, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context: tuple, word) -> float:
        count = self.grams[context, word]
        total = self.contexts[context]
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(self.words) + 1))
        prior = self.priors[len(context) - 1]
        discounted_prob = count and self.stored(count / (total + prior))
        backoff = prior / (total + prior)
        backoff = self.stored(backoff) if len(context) > 1 else backoff
        return discounted_prob + backoff * self.probability(context[1:], word)

    def score(self, text) -> tuple:
        ngram_counts = Counter(self.events(text))
        return (
            ngram_counts.total(),
            sum(n for (_, word), n in ngram_counts.items() if self.grams[(), word]),
            sum(
                n * log10(self.probability((), word))
                for (_, word), n in ngram_counts.items()
            ),
            sum(
                n * log10(self.probability(*ngram)) for ngram, n in ngram_counts.items()
            ),
        )


def quantised(value: float) -> float:
    return DEQUANTISED[quantise(np.array(value))]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel([generate_text(n, 30, 6) for n in range(9)], (3.0, 2.0))
    for context in [(None,), (b"w1", b"w2"), (b"new", b"w2"), (b"w1", b"new")]:
        total = sum(
            model.probability(context, word) for word in [*model.words, b"unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("priors", [(5.0,), (20.0, 3.0, 2.0)])
def test_scores_match_reference_model(spark, many_partitions, tmp_path, priors):
    rows = [(n, generate_text(n, n, vocabulary=8 + n)) for n in range(60)]
    rows += [
        (60, None),
        (61, " \t"),
        (62, "W1\vÉ w2\xa0w3"),
        (None, "w1 new w2"),
        rows[9],
    ]
    rows += [(63, "w1 w2 " * 60_000)]
    docs = with_conflicting_columns(documents(spark, rows, partitions=3))
    model, blocks = train_language_model(
        docs, str(tmp_path), col("doc_id") % 4 != 0, priors
    )
    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 4]
    quantised_model = ReferenceModel(train_texts, priors, quantised)
    exact_model = ReferenceModel(train_texts, priors)

    result = model.score_blocks(blocks).collect()
    texts = dict(rows)
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert model.unigrams.tokens == exact_model.contexts[()]
    for row in result:
        assert row[1:] == pytest.approx(quantised_model.score(texts[row.doc_id]))
        assert (
            abs(row.score - exact_model.score(texts[row.doc_id])[-1])
            < 0.03 * row.n_tokens
        )


def test_saved_model_scores_unseen_texts(spark, tmp_path):
    train_language_model(documents(spark, [(1, "a b c d " * 500)]), str(tmp_path))
    unseen_docs = documents(spark, [(1, "a b c d"), (2, "d c b a")])
    ordered_row, reversed_row = sorted(
        NgramModel(spark, str(tmp_path)).score(unseen_docs).collect()
    )
    assert (
        ordered_row.score
        > ordered_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert reversed_row.score < reversed_row.base_score


def test_handles_empty_training_corpus(spark, tmp_path):
    model, blocks = train_language_model(documents(spark, []), str(tmp_path))
    assert model.score_blocks(blocks).collect() == []
    assert tuple(model.score(documents(spark, [(1, "a b")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
