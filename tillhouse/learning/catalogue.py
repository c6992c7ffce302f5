"""Predict product groups from names, to classify unlabelled products and find mislabelled ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    pmod,
    sequence,
    split,
    struct,
    upper,
    when,
)

from tillhouse.operators.joins import lookup, never_broadcast
from tillhouse.reports.common import PRODUCT_GROUP_COLUMNS
from tillhouse.scratch import materialize

# Zero-weight token added to every name, so names with no known word default to the largest group.
_WILDCARD_NAME = ""


def suggest_groups(
    products_df: DataFrame, folds: int = 10, smoothing: float = 2.0
) -> DataFrame:
    """Add `suggested_category` and `suggested_subcategory` to products with an ID and a name.

    Each word in a name votes for the group in which it is most frequent. Its weight is the cube of
    that group's share of the word's occurrences, with `smoothing` added to the denominator, so one
    discriminative word outweighs several ambiguous ones. Names are hashed into folds and predicted
    out-of-fold, so a mislabelled product's own label cannot leak into its prediction.
    """
    name = lower(upper("product_name"))
    words = array_distinct(
        array_append(split(name, r"[^\p{L}\p{M}\p{N}]+"), _WILDCARD_NAME)
    )
    valid_df = products_df.dropna(subset=["product_id", "product_name"])
    valid_df = materialize(
        valid_df.select("product_id", "product_name", *PRODUCT_GROUP_COLUMNS)
    )
    fold = pmod(F.hash(name), folds).alias("fold")
    tokens_df = valid_df.select("*", fold, explode(words).alias("word"))
    votes_df = never_broadcast(_votes(tokens_df, folds, smoothing))
    predictions_df = (
        lookup(tokens_df, votes_df, ["word", "fold"], "inner")
        .groupBy("product_id", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("product_id")
        .agg(F.max(struct("weight", "group"))["group"].alias("group"))
    )
    group = coalesce("group", *_leave_one_out_groups(valid_df, name))
    return valid_df.join(predictions_df, "product_id", "left").select(
        *valid_df.columns,
        group["category_name"].alias("suggested_category"),
        group["subcategory_name"].alias("suggested_subcategory"),
    )


def _leave_one_out_groups(products_df: DataFrame, name: Column) -> list[Column]:
    """Return fallback groups for when a single fold contains all labelled products.

    Uses the groups of the two most frequent names, excluding the product's own name.
    """
    labelled_by_name = products_df.dropna(subset=PRODUCT_GROUP_COLUMNS).groupBy(
        name.alias("name")
    )
    counts_df = labelled_by_name.agg(
        F.min(struct(*PRODUCT_GROUP_COLUMNS)), count("*").alias("products")
    )
    fallbacks = []
    for candidate_name, group, _ in counts_df.orderBy(desc("products"), "name").take(2):
        levels = (lit(group[level]).alias(level) for level in PRODUCT_GROUP_COLUMNS)
        fallbacks.append(when(name != candidate_name, struct(*levels)))
    return fallbacks


def _votes(tokens_df: DataFrame, folds: int, smoothing: float) -> DataFrame:
    """Return the most frequent out-of-fold `group` and its `weight` for each word and fold."""
    other_folds = array_remove(sequence(lit(0), lit(folds - 1)), col("fold"))
    out_of_fold_counts_df = (
        tokens_df.dropna(subset=PRODUCT_GROUP_COLUMNS)
        .groupBy("word", "fold", struct(*PRODUCT_GROUP_COLUMNS).alias("group"))
        .count()
        .withColumn("fold", explode(other_folds))
        .groupBy("word", "fold", "group")
        .agg(F.sum("count").alias("products"))
    )
    # Use integer weights so that sums are deterministic regardless of aggregation order.
    weight = ceil(F.pow(F.max("products") / (F.sum("products") + smoothing), 3) * 1e9)
    return out_of_fold_counts_df.groupBy("word", "fold").agg(
        F.max(struct("products", "group"))["group"].alias("group"),
        when(col("word") == _WILDCARD_NAME, 0).otherwise(weight).alias("weight"),
    )
