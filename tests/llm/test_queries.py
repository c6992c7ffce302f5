"""Tests for the named corpus queries and the corpus pipeline, using the sample tables."""

import base64
import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.definitions import load_sql
from tillhouse.llm import queries
from tillhouse.llm.pii_detection import find_mentions
from tillhouse.scratch import materialize


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 0


@pytest.mark.parametrize(
    "name", ["line_dedup", "benchmark_decontamination", "exact_top_k"]
)
def test_query_matches_reference_sql(spark, small_dir, name):
    conn = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    expected = conn.sql(load_sql(name)).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, small_dir).toArrow(), expected)


def test_warc_round_trip_preserves_lengths_and_digests(spark, tmp_path):
    htmls = ["é", None, "é", ""]
    pages = pa.table({"page_id": [4, 3, 2, 1], "url": ["u"] * 4, "html": htmls})
    pq.write_table(pages, tmp_path / "pages.parquet")
    digests = (hashlib.sha1(html.encode()).digest() for html in ("é", ""))
    letter_digest, empty_digest = (
        base64.b32encode(digest).decode() for digest in digests
    )
    assert sorted(
        map(tuple, queries.warc_round_trip(spark, str(tmp_path)).collect())
    ) == [
        (1, 0, empty_digest, "response", None, None),
        (2, 2, letter_digest, "response", None, None),
        (3, 0, empty_digest, "revisit", 1, None),
        (4, 2, letter_digest, "revisit", 2, None),
    ]


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_have_high_per_class_recall_on_held_out_rows(
    spark, large_dir, query, column
):
    labels = read_column_by_id(large_dir, "labels", column)
    rows = query(spark, large_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id, 5) and 0 <= row.score <= 1
        for row in rows
    )
    training_rows = queries.read_training_labels(spark, large_dir, column).collect()
    assert not any(is_held_out(row.doc_id, 5) for row in training_rows)
    for label in (0, 1):
        correct = [
            r.predicted == label
            for r in rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert sum(correct) > 0.9 * len(correct) > 0


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, large_dir
):
    rows = queries.language_model_scores(spark, large_dir).collect()
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(row.held_out == is_held_out(row.doc_id, 10) for row in rows)
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_replaces_all_detected_pii_and_preserves_clean_texts(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    original_values = {
        mention.value for text in texts.values() for mention in find_mentions(text)
    }
    rows = queries.pii_surrogates(spark, small_dir).collect()
    assert original_values and len(rows) == len(texts)
    for row in rows:
        assert row.n_replaced == len(find_mentions(texts[row.doc_id]))
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
        assert not original_values & {
            mention.value for mention in find_mentions(row.text)
        }


def write_corpus(
    data_dir: Path, texts: dict, labels: dict, benchmark_texts: list[str]
) -> str:
    tables = {
        "documents": {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
            "n_chars": pa.array(
                [len(text or "") for text in texts.values()], pa.int64()
            ),
        },
        "labels": {
            "doc_id": pa.array(labels, "int64"),
            "toxic": pa.array(labels.values(), "int32"),
        },
        "benchmark": {
            "item_id": pa.array(range(len(benchmark_texts)), pa.int64()),
            "text": pa.array(benchmark_texts, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    # Synthetic corpus in which the word "grub" marks a text as toxic.
    footer = generate_text(900, 60)
    benchmark_text = generate_text(901, 30)
    texts = {n: generate_text(n, 60) + " grub" * 3 * (n < 20) for n in range(80)}
    texts |= {100 + n: f"{generate_text(100 + n, 60)}\n{footer}" for n in range(5)}
    texts |= {
        110: texts[30],
        111: texts[30].upper(),
        120: f"{generate_text(120, 40)} {benchmark_text}",
    }
    texts |= {
        130: None,
        131: "",
        None: generate_text(132, 60),
        133: generate_text(133, 100_000),
    }
    data_dir = write_corpus(
        tmp_path, texts, {n: int(n < 20) for n in range(5, 70)}, [benchmark_text]
    )

    docs = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    docs = docs.withColumns(
        {name: lit("own") for name in ("score", "n_lines", "n_dropped")}
    )
    expected_dtypes, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(20), [], [110, 111, 131], [120]]
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, data_dir)
        ), remaining_ids - set(dropped_ids)
        rows = docs.collect()
        assert (
            docs.dtypes == expected_dtypes
            and len(rows) == len(remaining_ids)
            and preserves_conflicting_columns(rows)
        )
        assert {(r.doc_id, r.score, r.n_dropped) for r in rows} == {
            (i, "own", "own") for i in remaining_ids
        }
    assert [row.doc_id for row in rows if footer in (row.text or "")] == [104]
    assert all(row.n_chars == len(row.text) for row in rows if row.text)

    tokens = corpus_pipeline.tokenize(spark, docs, data_dir).select(
        "doc_id", "decoded_sha256"
    )
    digests = {
        row.doc_id: hashlib.sha256((row.text or "").encode()).hexdigest()
        for row in rows
    }
    assert dict(tokens.collect()) == digests


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, {}, {}, [])).collect() == []
    )
