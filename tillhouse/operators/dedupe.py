"""Deduplicate to one complete row per key.

Each task first deduplicates its own partition, so a hot key shuffles only one row per task. Spark
applies this map-side reduction to aggregates and to windows filtered to their first row. The window
is cheaper because it does not pack rows into structs.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    isnull,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import KeyBloomFilter
from tillhouse.scratch import materialize


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the `key` and `order` columns of each key's first row, sorted ascending, nulls last.

    All values come from the same row, including nulls, and null keys are grouped like any other.
    `aggregates` are computed over all of the key's rows in the same pass.
    """
    if aggregates:
        return _select_extreme_per_key(F.min, rows, key, order, aggregates)
    return _keep_top_ranked(rows, key, map(asc_nulls_last, order)).select(*key, *order)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `first_per_key`, but return the last row in the same sort order."""
    if aggregates:
        return _select_extreme_per_key(F.max, rows, key, order, aggregates)
    return _keep_top_ranked(rows, key, map(desc_nulls_first, order)).select(
        *key, *order
    )


def reduce_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    max_rows: int = 1_000,
) -> DataFrame:
    """Apply `reducer` to the rows of keys with more than `max_rows` rows. Scans `rows` three times.

    The result can then be grouped by key in one shuffle without straggler tasks. Bloom filter false
    positives are reduced too, so `reducer` must not change the final result for any key.
    """
    hot_key_filter = KeyBloomFilter(
        materialize(rows.groupBy(*key).count().filter(col("count") > max_rows)), key
    )
    return hot_key_filter.others(rows).unionByName(
        reducer(hot_key_filter.candidates(rows))
    )


def _keep_top_ranked(
    rows: DataFrame, key: Sequence[str], order: Iterable[Column]
) -> DataFrame:
    key_window = Window.partitionBy(F.hash(*key), *key).orderBy(*order)
    return rows.withColumn("_rank", row_number().over(key_window)).filter("_rank = 1")


def _select_extreme_per_key(
    min_or_max: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    nulls_last_key = struct(*(part for name in order for part in (isnull(name), name)))
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # Spark uses a sort aggregate here, and hashes compare much faster than IDs with a common prefix.
    deduplicated = rows.groupBy(xxhash64(*key), *key).agg(
        min_or_max(nulls_last_key).alias("_row"), *agg_columns
    )
    return deduplicated.select(*key, *(f"_row.{name}" for name in order), *aggregates)
