"""Null-safe lookups, salted joins and as-of joins.

Only the Bloom filter, whose size is bounded, forces a broadcast. Elsewhere Spark broadcasts a side
it finds small enough, or shuffles both sides and splits skewed partitions. This skew join
optimization requires both sides to be read directly from a shuffle, which the null-safe condition
ensures even when one side has just been aggregated by the join key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    expr,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.operators.rows import repartition_for_fanout, union_by_name

_SALT_COLUMN = "_slice"


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of `lookup_df` with a null-safe join. Its keys must be unique."""
    key_aliases = {name: f"_other_{name}" for name in on}
    join_condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def null_safe_semi_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key exists in `keys_df`, using null-safe equality."""
    return lookup(rows, keys_df.select(*on), on, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key does not exist in `keys_df`, using null-safe equality."""
    return lookup(rows, keys_df.select(*on), on, "left_anti")


class KeyBloomFilter:
    """A Bloom filter over join keys that filters rows at scan time, without a shuffle.

    When neither side can be broadcast, a join shuffles both in full, however few rows match. The
    filter has at most `max_words` 64-bit words, so it can always be broadcast. It has no false
    negatives but a few false positives, so an exact join must follow. `keys_df` should be
    materialized, and its key types must match those of the rows being filtered.
    """

    def __init__(self, keys_df: DataFrame, on: Sequence[str], max_words: int = 2**20):
        key_hash = xxhash64(*on)
        one = lit(1).cast("long")
        word_index = pmod(
            shiftright(key_hash, 24), lit(min(keys_df.count() // 4 + 1, max_words))
        )
        bit_positions = (
            shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in range(0, 24, 6)
        )
        mask = reduce(
            lambda left, right: left.bitwiseOR(right),
            (call_function("shiftleft", one, position) for position in bit_positions),
        )
        self._words = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._passes = (word_index == col("_word")) & (
            bitwise_not("_bits").bitwiseAND(mask) == 0
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives."""
        return rows.join(broadcast(self._words), self._passes, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the non-candidate rows, whose keys definitely have no match."""
        return rows.join(broadcast(self._words), self._passes, "left_anti")


def bloom_semi_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run `null_safe_semi_join` after a Bloom filter, so that only candidate rows are shuffled.

    Use this when `keys_df` is materialized and few rows match it.
    """
    return null_safe_semi_join(
        KeyBloomFilter(keys_df, on).candidates(rows), keys_df.select(*on).distinct(), on
    )


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Force a sort-merge join for exploded rows, whose size Spark estimates before the explode."""
    return rows.hint("merge")


def with_group_aggregates(
    rows: DataFrame, group_columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never sends a whole group to one task.

    Scans `rows` twice, so materialize the input if it is expensive to compute.
    """
    aggregated = rows.groupBy(*group_columns).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup(rows, aggregated, group_columns)


@dataclass(frozen=True)
class SaltedJoin:
    """A salted join for skew that Spark cannot handle itself: pair generation or a cached side.

    On the salted side, each key's rows are split into buckets of about `rows_per_slice` rows. Its
    rows on the other side are replicated to every bucket. On both sides, the column named by `size`
    holds the key's row count on the salted side.
    """

    key: Sequence[str]
    size: str
    rows_per_slice: int

    def assign(self, rows: DataFrame, hash_column: str) -> DataFrame:
        """Salt each row by hashing `hash_column`, then repartition and sort by key and salt."""
        salted = rows.withColumn(
            _SALT_COLUMN, pmod(xxhash64(hash_column), self._count())
        )
        return repartition_for_fanout(
            salted, *self.key, _SALT_COLUMN
        ).sortWithinPartitions(*self.key, _SALT_COLUMN)

    def join(self, salted: DataFrame, unsalted: DataFrame) -> DataFrame:
        """Replicate `unsalted` for every salt value and inner join it to `salted`."""
        replicated = unsalted.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), self._count() - 1))
        )
        return salted.join(never_broadcast(replicated), [*self.key, _SALT_COLUMN]).drop(
            _SALT_COLUMN
        )

    def _count(self) -> Column:
        return ceil(col(self.size) / self.rows_per_slice)


def attach_nearest_event(
    dates: DataFrame,
    events: DataFrame,
    key: str,
    date_column: str,
    event_date_column: str,
    forward: bool = False,
) -> DataFrame:
    """Add the columns of the key's latest event on or before each date, or nulls if there is none.

    With `forward`, use the earliest event on or after the date. Both inputs must be unique by key
    and date, so that the number of calendar days bounds the size of each window partition.
    """
    event_columns = [name for name in events.columns if name != key]
    timeline = union_by_name(
        [
            dates,
            events.select(
                key,
                col(event_date_column).alias(date_column),
                struct(*event_columns).alias("_event"),
            ),
        ]
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(desc(date_column) if forward else asc(date_column), isnull("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "_nearest", last("_event", ignorenulls=True).over(running_window)
        )
        .filter(isnull("_event"))
        .select(*dates.columns, "_nearest.*")
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    date_column: str,
    event_date_column: str,
    forward: bool = False,
) -> DataFrame:
    """Like `attach_nearest_event`, but allow any number of rows per key and date.

    Events are matched to the distinct dates, then equi-joined back to `rows`. A range join would
    instead compare every row of a hot key with every one of its events. Scans `rows` twice.
    """
    dates = rows.select(key, date_column).distinct()
    return lookup(
        rows,
        attach_nearest_event(
            dates, events, key, date_column, event_date_column, forward
        ),
        [key, date_column],
    )
