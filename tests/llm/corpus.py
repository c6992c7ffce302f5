"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "text_hash",
    "lines",
    "found",
    "number",
    "class",
    "label",
    "a.b",
)


def documents(spark: SparkSession, rows, partitions: int = 2) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with at most `partitions` partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))
