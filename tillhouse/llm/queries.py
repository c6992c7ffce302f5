"""Named queries that run each operator over its full input table in a data directory."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    substring_index,
)

from tillhouse.llm import bpe, warc
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language_model import train_language_model
from tillhouse.llm.line_dedup import deduplicate_lines
from tillhouse.llm.pii import pseudonymise
from tillhouse.llm.quality import score_quality, train_quality
from tillhouse.llm.search import quantise, top_k
from tillhouse.llm.simhash import cluster_near_duplicates
from tillhouse.llm.tasks import encode_utf8
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.llm.training import is_held_out
from tillhouse.scratch import materialize, new_scratch_location

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

_CLASSIFIER_FOLDS = 5
_LANGUAGE_MODEL_FOLDS = 10

# For demos only: anyone who knows the key can test guessed values against the surrogates.
_DEMO_SURROGATE_KEY = "tillhouse-trial"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the labels table as `label`, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )
    return labels.filter(~is_held_out("doc_id", _CLASSIFIER_FOLDS))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_ranks(Path(tokenizer_dir) / "byte_bpe_50k.tiktoken")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and its remaining text's digest."""
    deduped = deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(encode_utf8("text"), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then summarise the records read back."""
    location = new_scratch_location(spark, "archives")
    warc.write_warc_archives(
        read_table(spark, data_dir, "pages"), location, datetime.now(UTC)
    )
    records = warc.read_warc_archives(spark, location).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
        "problem",
    )
    return warc.resolve_revisits(
        materialize(records), "page_id", "payload_bytes"
    ).select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
        "problem",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogates keyed by `TILLHOUSE_SURROGATE_KEY`."""
    key = os.environ.get("TILLHOUSE_SURROGATE_KEY", _DEMO_SURROGATE_KEY).encode()
    masked = pseudonymise(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return masked.withColumn("n_replaced", size("surrogates").cast("long"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(documents, read_training_labels(spark, data_dir, "toxic"))
    return _to_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a kNN classifier trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality(documents, read_training_labels(spark, data_dir, "quality"))
    return _to_predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = is_held_out("doc_id", _CLASSIFIER_FOLDS).alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantising in steps of 1/64."""
    vector = quantise(col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    held_out = is_held_out("doc_id", _LANGUAGE_MODEL_FOLDS)
    model, blocks = train_language_model(
        read_table(spark, data_dir, "documents"),
        new_scratch_location(spark, "ngrams"),
        ~held_out,
    )
    return model.score_blocks(blocks).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    encoded = bpe.encode(documents, load_standard_vocabulary(), round_trip=True)
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return the token count and digest columns that summarise a BPE round trip."""
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    ]
