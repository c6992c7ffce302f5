"""Tests that winnowing finds exactly the same matches as a brute-force sliding window search."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import drop_contaminated, find_contamination


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text: str | None, items) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        window_size = min(len(item), 10)
        windows = {
            item[i : i + window_size] for i in range(len(item) - window_size + 1)
        } - {()}
        for i in range(len(words) - window_size + 1):
            if words[i : i + window_size] in windows:
                matched_positions |= set(range(i, i + window_size))
                matched_ids |= {item_id} - {None}
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_ids)),
    )


@pytest.mark.parametrize("gram", [2, 6])
def test_find_contamination_matches_brute_force(spark, many_partitions, gram):
    rng = random.Random(gram)
    leaked_words = generate_text(7, 30).split()
    items = [(n, generate_text(n, rng.randint(5, 25), vocabulary=3)) for n in range(12)]
    items += [
        (20, " ".join(leaked_words)),
        (21, "Écoute!"),
        (22, None),
        (23, "?!"),
        (None, "no id here"),
    ]
    items += [(24, "la " * 12), items[0]]
    rows = [
        (n, generate_text(100 + n, rng.randint(1, 300), vocabulary=3))
        for n in range(30)
    ]
    rows += [
        (40 + i, "x " + ",\n".join(leaked_words[i : i + 10]).upper()) for i in range(21)
    ]
    rows += [
        (70, " ".join(leaked_words[:9])),
        (71, " ".join(leaked_words[9:18])),
        (72, "écoute"),
        (73, "Écoute"),
    ]
    rows += [(74, None), (75, ""), (None, "No_id, here"), (76, "la " * 5000)]
    rows += [rows[0], (0, "Écoute")]

    docs = with_conflicting_columns(documents(spark, rows))
    actual = Counter()
    for row in find_contamination(docs, benchmark(spark, items), gram=gram).collect():
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        matched_positions = tuple(
            i for span in row.spans for i in range(span.start, span.end)
        )
        actual[
            row.doc_id, row.n_words, row.n_hit, matched_positions, tuple(row.item_ids)
        ] += 1
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_drops_only_contaminated_documents(spark):
    rows = [
        (1, f"intro {generate_text(1, 12)}"),
        (2, generate_text(2, 12)),
        (3, None),
        (None, "clean"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_rows = drop_contaminated(
        docs, benchmark(spark, [(1, generate_text(1, 40))])
    ).collect()
    assert {row.doc_id for row in clean_rows} == {
        2,
        3,
        None,
    } and preserves_conflicting_columns(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [])
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
