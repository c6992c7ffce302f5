"""Tests for BPE encoding (against tiktoken), offsets (against tokenizers) and decoding."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import bpe
from tillhouse.llm.queries import load_standard_vocabulary

# Pre-tokenization regex that corresponds to the BPE rank file.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"aé漢😀'.1٣ \n\t\r\0\x1c\x85\xa0 ́",
    "  ",
    "'s",
    "'LL",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    return tiktoken_encoder()


def tiktoken_encoder():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_ids_offsets_and_round_trip_for_edge_case_texts(
    vocabulary, expected_ids, texts
):
    batch = pa.array([text.encode() for text in texts])
    ids = vocabulary.encode(batch)
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids) == batch
    for text, spans in zip(texts, vocabulary.character_offsets(batch, ids).to_pylist()):
        assert [tuple(span.values()) for span in spans] == vocabulary.tokenizer.encode(
            text
        ).offsets


def test_encodes_and_decodes_each_dataframe_row(spark, vocabulary, expected_ids):
    texts = [None, "", "naïve 😀", "naïve 😀", generate_text(1, 900_000), "x" * 20_000]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).toArrow().to_pylist()
    assert [row["token_ids"] for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row["decoded_text"] for row in rows] == [text or "" for text in texts]
    assert preserves_conflicting_columns(rows)
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_tokens_of_multibyte_character_share_offsets(spark, vocabulary):
    docs = documents(spark, [(1, "a😀")])
    row = bpe.encode(docs, vocabulary, offsets=True, round_trip=True).first()
    assert list(map(tuple, row.token_offsets)) == [(0, 1), (1, 2), (1, 2)]
    assert row.decoded_bytes == "a😀".encode()


def test_decode_replaces_invalid_utf8_and_unknown_ids(spark, vocabulary, expected_ids):
    ids = expected_ids("a😀")
    sequences = [ids[:-1], [ids[0], 10**6, -1, None], [], None]
    tokens_df = spark.createDataFrame(
        [(seq,) for seq in sequences], "token_ids array<int>"
    ).coalesce(1)
    rows = bpe.decode(tokens_df, vocabulary).collect()
    assert [row.decoded_text for row in rows] == ["a�", "a" + "�" * 3, "", ""]
    assert rows[0].decoded_bytes == "a😀".encode()[:-1]
