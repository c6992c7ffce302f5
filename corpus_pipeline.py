"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `labels` and `benchmark` tables.
Each stage's output is materialized as Parquet, so recomputation after an executor failure is
limited to one stage's task. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.llm import bpe, queries
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_dedup import deduplicate_lines
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.scratch import materialize


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on labelled data and keep documents scoring below the threshold."""
    training_docs = queries.read_table(spark, sf_dir, "documents")
    model = train_toxicity(
        training_docs, queries.read_training_labels(spark, sf_dir, "toxic")
    )
    scored_df = score_toxicity(_wrap_rows(docs), model)
    return scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update `n_chars` if present. No documents are dropped."""
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("row")
    cleaned_df = deduplicate_lines(docs.select("doc_id", "text", metadata))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_dropped") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return cleaned_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text."""
    encoded_df = bpe.encode(docs, queries.load_standard_vocabulary(), round_trip=True)
    return encoded_df.select("doc_id", *queries.token_digests(), "token_ids")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
