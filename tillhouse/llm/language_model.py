"""Score texts with an n-gram language model stored as a sharded Elias-Fano trie.

Training n-grams are not pruned. Each order is smoothed towards the next lower one with a Dirichlet
prior (MacKay and Peto, 1995), down to unigrams with add-0.1 smoothing:

    P(word | context) = (count(context, word) + prior * P(word | shorter context))
                        / (count(context) + prior)

The trie is sharded by a hash of an n-gram's first two words, so a frequent word spreads over all
shards. It is never broadcast. Instead, each text block's distinct n-grams are shuffled by shard and
looked up in memory-mapped shard files, and the quantised results are interpolated per block.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.llm import varints
from tillhouse.llm.arrays import (
    binary_array,
    flatten_binary,
    distinct_rows,
    mix64,
    lengths_to_offsets,
    chunk_by_size,
    run_offsets,
    flatten_lists,
)
from tillhouse.llm.ngram_trie import DEQUANTISED, NgramTrie, build_trie
from tillhouse.llm.storage import create_file, create_empty_folder, open_file
from tillhouse.llm.tasks import prepare_session
from tillhouse.llm.word_ids import build_vocabulary, tokenize_into_blocks, with_word_ids
from tillhouse.scratch import (
    materialize,
    new_scratch_location,
    scratch_scope,
    materialize_at,
)
from tillhouse.session import clone_session, get_shuffle_partitions
from tillhouse.sources.files import Folder

TRIGRAM_PRIORS = (1000.0, 100.0)

_PSEUDO_COUNT = 0.1
_TOKENS_PER_SHARD = 750_000
_LOOKUP_BYTES = 4 << 20
_SETTINGS_FILE = "model.json"
_SCORE_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded word counts. Ids are ordered by count, so equal counts share one entry.

    Distinct counts cannot sum to more than the `N` tokens, so there are under `sqrt(2 N)` entries:
    a few million for the largest corpora. This is the only data that is collected or broadcast.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Unigrams":
        histogram = (
            vocabulary.groupBy("count").agg(F.count("*").alias("words")).toArrow()
        )
        counts, num_words = (
            c.to_numpy() for c in histogram.sort_by([("count", "descending")]).columns
        )
        first_ids = lengths_to_offsets(num_words)[:-1] + 1
        return cls(
            first_ids,
            np.append(0, counts),
            int(counts @ num_words),
            int(num_words.sum()),
        )

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[self.first_ids.searchsorted(word_ids, "right")]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + _PSEUDO_COUNT) / (
            self.tokens + _PSEUDO_COUNT * (self.words + 1)
        )


@dataclass(frozen=True)
class _ModelLayout:
    """The prior for each n-gram order from bigrams up, and the number of trie shards."""

    priors: Sequence[float]
    shards: int

    @property
    def order(self) -> int:
        return len(self.priors) + 1

    def grams(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return n-grams as columns, zero-padded past the end of each text.

        Column `i` has token `i` as its second word. The end token also serves as the context of a
        text's first word.
        """
        remaining = np.repeat(lengths.cumsum(), lengths) - np.arange(len(tokens))
        shifts = range(-1, self.order - 1)
        return np.stack(
            [np.roll(tokens, -shift) * (remaining > shift) for shift in shifts]
        )

    def deal(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams sorted by shard, their shard ids, and the inverse indices."""
        prefix_hash = mix64(
            mix64(ngrams[0].view(np.uint64)) + ngrams[1].view(np.uint64)
        )
        shards = (prefix_hash % self.shards).view(np.int64)
        unique_indices, inverse = distinct_rows([shards, *ngrams])
        return ngrams.take(unique_indices, axis=1), shards[unique_indices], inverse


class NgramModel:
    """A trained model stored in a folder accessible to all executors.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    or empty text yields only the end token. Training and scoring process every row, including
    duplicates and rows with a null id. A model trained on no data assigns probability one to every
    text.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._jobs = _session_with_shuffle_cleanup(spark)
        self._folder = Folder(spark, Folder(spark, location).qualified)
        self._layout = _ModelLayout(
            **json.loads(self._folder.read_text(_SETTINGS_FILE))
        )
        self._vocabulary = self._jobs.read.parquet(
            (self._folder / "vocabulary").location
        )
        self.unigrams = Unigrams.of(self._vocabulary)

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, `n_tokens`, `n_known`, `base_score` and `score` of each row.

        Both scores are log10 probabilities of the whole text: `base_score` uses only unigrams and
        `score` uses the full model.
        """
        blocks = tokenize_into_blocks(documents, lit(False), id_column, text_column)
        blocks = with_word_ids(materialize(blocks, self._jobs), self._vocabulary)
        return self.score_blocks(materialize(blocks), id_column)

    def score_blocks(self, blocks: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Like `score`, for blocks that `train_language_model` has already encoded as word ids."""
        layout = self._layout
        unigrams = self._spark.sparkContext.broadcast(self.unigrams)
        packet_schema = "shard long, block long, packet binary"
        responses = (
            blocks.mapInArrow(partial(_build_lookup_requests, layout), packet_schema)
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_serve_lookup_requests, layout, self._folder.location),
                packet_schema,
            )
        )
        scores = (
            blocks.groupBy("block")
            .cogroup(materialize(responses).groupBy("block"))
            .applyInArrow(
                lambda block, codes: _score_from_lookups(
                    layout, unigrams, block, codes
                ),
                _SCORE_SCHEMA,
            )
        )
        return materialize(scores.withColumnRenamed("id", id_column), self._spark)


def train_language_model(
    documents: DataFrame,
    location: str,
    train_filter: Column | None = None,
    priors: Sequence[float] = TRIGRAM_PRIORS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[NgramModel, DataFrame]:
    """Train a model on the rows matching `train_filter` (default: all) and save it to a new folder.

    The order is `len(priors) + 1`. Returns the model and all rows encoded as blocks for
    `score_blocks`. The settings file is written last, so an incomplete model cannot be loaded.
    """
    if not priors or min(priors) <= 0:
        raise ValueError("Give one positive prior for each order from the second on")
    spark = documents.sparkSession
    job_session = _session_with_shuffle_cleanup(spark)
    folder = create_empty_folder(spark, location)
    encoded_location = new_scratch_location(spark, "word-ids")
    with scratch_scope(spark):
        train_filter = lit(True) if train_filter is None else train_filter
        blocks = materialize(
            tokenize_into_blocks(documents, train_filter, id_column, text_column),
            job_session,
        )
        with scratch_scope(spark):
            vocabulary = materialize_at(
                build_vocabulary(blocks), (folder / "vocabulary").location
            )
        encoded = materialize_at(with_word_ids(blocks, vocabulary), encoded_location)

    unigrams = spark.sparkContext.broadcast(Unigrams.of(vocabulary))
    num_shards = max(
        ceil(unigrams.value.tokens / _TOKENS_PER_SHARD), get_shuffle_partitions(spark)
    )
    layout = _ModelLayout(tuple(priors), num_shards)
    path = folder.location
    shard_placeholders = job_session.range(num_shards).select("id", lit(b""))
    written_shards = (
        encoded.mapInArrow(partial(_count, layout), "shard long, packet binary")
        .union(shard_placeholders)
        .groupBy("shard")
        .applyInArrow(
            lambda packets: _build_shard(layout, unigrams, path, packets), "shard long"
        )
    )
    written_shards.write.format("noop").mode("append").save()
    folder.write_text(_SETTINGS_FILE, json.dumps(asdict(layout)))
    return NgramModel(spark, location), encoded


def _session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Clone the session with eager shuffle file cleanup, as every job here stores its result."""
    prepare_session(spark)
    return clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08}.trie"


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _unpack_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return varints.unpack(block["tokens"])[0], flatten_lists(block["lengths"])[0]


def _pack_by_shard(columns: Sequence[np.ndarray], shards: np.ndarray) -> pa.RecordBatch:
    """Pack each shard's rows into one varint-encoded binary value."""
    shard_offsets = run_offsets(shards)
    packed = varints.pack(
        np.column_stack(columns).ravel(), shard_offsets * len(columns)
    )
    return pa.record_batch({"shard": shards[shard_offsets[:-1]], "packet": packed})


def _count(
    layout: _ModelLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        tokens, lengths = _unpack_block(block)
        train_mask, _ = flatten_lists(block["learn"])
        ngrams = layout.grams(
            tokens[np.repeat(train_mask, lengths)], lengths[train_mask]
        )
        ngrams, shards, inverse = layout.deal(ngrams)
        yield _pack_by_shard([*ngrams, np.bincount(inverse)], shards)


def _build_shard(
    layout: _ModelLayout, unigrams: Broadcast, folder: str, packets: pa.Table
) -> pa.Table:
    rows = varints.unpack(packets["packet"].combine_chunks())[0].reshape(
        -1, layout.order + 1
    )
    unique_indices, inverse = distinct_rows(rows.T[:-1])
    counts = np.bincount(inverse, rows[:, -1]).astype(np.int64)
    ngrams = np.ascontiguousarray(rows.take(unique_indices, axis=0).T[:-1])
    with create_file(folder, _shard_file_name(packets["shard"][0].as_py())) as file:
        file.write(
            build_trie(ngrams, counts, unigrams.value.count(ngrams[0]), layout.priors)
        )
    return packets.select(["shard"]).slice(0, 1)


def _build_lookup_requests(
    layout: _ModelLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        packets = _pack_by_shard(*layout.deal(layout.grams(*_unpack_block(block)))[:2])
        yield packets.add_column(1, "block", pa.repeat(block["block"][0], len(packets)))


def _serve_lookup_requests(
    layout: _ModelLayout, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(run_offsets(shards).tolist()):
            with open_file(f"{folder}/{_shard_file_name(shards[start])}") as file:
                trie, requests = NgramTrie(file.read_buffer()), batch[start:end]
                for chunk in chunk_by_size(
                    np.diff(flatten_binary(requests["packet"])[1]), _LOOKUP_BYTES
                ):
                    codes = _look_up_ngrams(
                        trie, layout.order, requests["packet"][chunk]
                    )
                    yield requests[chunk].set_column(2, "packet", codes)


def _look_up_ngrams(trie: NgramTrie, order: int, packets: pa.Array) -> pa.Array:
    values, offsets = varints.unpack(packets)
    rows = values.reshape(-1, order)
    unique_indices, inverse = distinct_rows(rows.T)
    codes = trie.lookup(rows.take(unique_indices, axis=0).T).take(inverse, axis=0)
    return binary_array(codes.ravel(), offsets // order * codes.shape[1])


def _score_from_lookups(
    layout: _ModelLayout, unigrams: Broadcast, texts: pa.Table, responses: pa.Table
) -> pa.Table:
    """Score one block of texts from its trie lookup responses.

    Responses are in request order, which is cheaper to recompute than to send through the shuffle.
    """
    (block,) = _iter_blocks(texts.to_batches())
    tokens, lengths = _unpack_block(block)
    inverse = layout.deal(layout.grams(tokens, lengths))[2]
    codes, _ = flatten_binary(responses.sort_by("shard")["packet"].combine_chunks())
    codes = codes.reshape(-1, 2 * layout.order - 3).take(inverse, axis=0).T

    counts = unigrams.value.count(tokens)
    unigram_prob = unigrams.value.probability(counts)
    prior = layout.priors[0]
    probability = (
        DEQUANTISED[codes[0]] + prior / (np.roll(counts, 1) + prior) * unigram_prob
    )
    for shift, (backoff_codes, prob_codes) in enumerate(
        zip(codes[1::2], codes[2::2]), start=1
    ):
        probability *= DEQUANTISED[np.roll(backoff_codes, shift)]
        probability += DEQUANTISED[np.roll(prob_codes, shift)]

    starts = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "id": block["ids"].flatten(),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(unigram_prob), starts),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )
