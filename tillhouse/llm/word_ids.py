"""Encode a corpus as blocks of word ids, keeping the vocabulary in a distributed table.

A block holds a few megabytes of whole texts and a dictionary of their distinct words. Word counts
and id lookups shuffle these dictionaries instead of the tokens, so even the most frequent word
contributes only one row per block.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from tillhouse.llm import varints
from tillhouse.llm.arrays import flatten_binary, list_array, chunk_by_size
from tillhouse.llm.tasks import encode_utf8
from tillhouse.llm.words import WHITESPACE, split_words
from tillhouse.operators.joins import never_broadcast
from tillhouse.operators.numbering import number_rows
from tillhouse.scratch import materialize

# Words are never empty, so the empty string can serve as the end-of-text token.
_END_MARKER = pa.array([b""])
_BLOCK_BYTES = 9 << 20
_TEXT_SCHEMA = "ids array<long>, learn array<boolean>, lengths array<long>"


def tokenize_into_blocks(
    documents: DataFrame, is_training: Column, id_column: str, text_column: str
) -> DataFrame:
    """Tokenize documents into numbered blocks whose `tokens` index the block's own `words`.

    `counts` holds word frequencies in the training texts. Materialize the result before using it.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        coalesce(is_training, lit(False)).alias("learn"),
        encode_utf8(text_column).alias("text"),
    )
    schema = f"{_TEXT_SCHEMA}, tokens binary, words array<binary>, counts array<int>"
    return texts.mapInArrow(_tokenize_partition, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _tokenize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_by_size(
            np.diff(flatten_binary(batch["text"])[1]), _BLOCK_BYTES
        ):
            yield _block(batch[row_slice])


def _block(texts: pa.RecordBatch) -> pa.RecordBatch:
    tokenized = split_words(texts["text"], WHITESPACE)
    dictionary = pa.concat_arrays([tokenized.spellings, _END_MARKER])
    lengths = tokenized.counts + 1
    codes = np.insert(tokenized.codes, tokenized.offsets[1:], len(tokenized.spellings))
    training_codes = codes[
        np.repeat(texts["learn"].to_numpy(zero_copy_only=False), lengths)
    ]
    frequency_order = np.argsort(-np.bincount(codes))
    list_columns = {
        "ids": texts["id"],
        "learn": texts["learn"],
        "lengths": lengths,
        "words": dictionary.take(frequency_order),
        "counts": np.bincount(training_codes, minlength=len(dictionary))[
            frequency_order
        ].astype(np.int32),
    }
    block = pa.record_batch(
        {
            name: list_array(values, [0, len(values)])
            for name, values in list_columns.items()
        }
    )
    return block.add_column(3, "tokens", varints.pack(frequency_order.argsort()[codes]))


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each training `word` with its `count` and a 1-based `word_id` by descending count."""
    counts = (
        blocks.select(inline(arrays_zip("words", "counts")))
        .filter("counts > 0")
        .groupBy(col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    return number_rows(materialize(counts), "word_id", [desc("count"), "word"])


def with_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace block-local `tokens` with vocabulary ids, using 0 for out-of-vocabulary words."""
    block_words = blocks.select("block", posexplode("words").alias("code", "word"))
    known = (
        never_broadcast(block_words)
        .join(vocabulary, "word")
        .select("block", "code", "word_id")
    )
    texts = blocks.select(
        col("block").alias("block"), "ids", "learn", "lengths", "tokens"
    )
    return (
        texts.groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInArrow(_map_tokens_to_ids, f"block long, {_TEXT_SCHEMA}, tokens binary")
    )


def _map_tokens_to_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    codes, _ = varints.unpack(block["tokens"].combine_chunks())
    word_ids = np.zeros(codes.max() + 1, np.int64)
    word_ids[known["code"].to_numpy()] = known["word_id"].to_numpy()
    return block.drop_columns("tokens").append_column(
        "tokens", varints.pack(word_ids[codes])
    )
