"""Tests for line deduplication against a brute-force reference, and for the index lifecycle."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tillhouse.llm.line_dedup import LineIndex, LineRule, deduplicate_lines, hash_lines

RULE = LineRule(min_length=4, min_documents=3)


def brute_force_line_dedup(rows) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        if len(normalize(line)) < RULE.min_length or len(doc_ids) < RULE.min_documents:
            return True
        return doc_id == max(doc_ids - {None})

    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(line, doc_id)]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_regardless_of_batch_count(spark, many_partitions, batches):
    rng = random.Random(1)
    lines = [
        "",
        "abc",
        "abcd",
        " ABCD\r",
        "\vabcd\f",
        "ÉÉÉÉ",
        "éééé",
        "Éabc",
        "ÉABC",
        "😀😀😀",
    ]
    lines += ["abcd\xa0", *(f"line {i}" for i in range(50))]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 8)))) for n in range(60)]
    rows += [(60, None), (61, ""), (None, "abcd"), rows[3], (59, "éééé\nother text")]
    rows += [(-1, "\n".join(["abcd", "x"] * 20_000))]
    docs = with_conflicting_columns(documents(spark, rows))
    result = deduplicate_lines(docs, RULE, batches).collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result
    )
    assert actual == brute_force_line_dedup(rows)
    assert preserves_conflicting_columns(result)


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    result = deduplicate_lines(documents(spark, []))
    assert result.collect() == []
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_index_compacts_resumes_and_skips_known_duplicates(
    spark, many_partitions, tmp_path
):
    def make_batch(doc_id: int):
        return hash_lines(documents(spark, [(doc_id, f"shared\nown {doc_id}")]), RULE)

    def open_index() -> LineIndex:
        return LineIndex(spark, str(tmp_path), RULE, fan_in=3)

    for batch_id, doc_id in [(0, 5), (1, 9), (1, 9), (2, 7)]:
        open_index().add(make_batch(doc_id), batch_id)
    index = open_index()
    assert index.runs() == [range(3)]
    assert [row.keeper for row in index.repeated().collect()] == [5]

    unresolved_df = index.unsettled(make_batch(11))
    plan = unresolved_df._jdf.queryExecution().executedPlan().toString()
    assert unresolved_df.count() == 1
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    with pytest.raises(ValueError, match="Batch 3 must come"):
        index.add(make_batch(11), 4)
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(spark, str(tmp_path))
