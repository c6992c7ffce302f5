"""Row numbers, surrogate keys and running totals over a whole table, computed in parallel.

An unpartitioned window, or one over a skewed key, sorts all its rows in a single task. These
operators range-partition the rows instead, compute a local result per partition and add an offset
from the preceding partitions. Range boundaries come from sampling, so the partitioned rows are
materialized before use.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    when,
)

from tillhouse.operators.joins import null_safe_anti_join, lookup
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

SortOrder = Sequence[Column | str]

_PART = "_part"
_POSITION = "_position"
_COPY = "_copy"
_BLOCK = "_block"
# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_POSITION_MASK = 2**33 - 1


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: SortOrder = (),
    after: int = 0,
    has_copies: bool = False,
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers starting at `after + 1`.

    Column names in `order_by` sort ascending with nulls last. Without a sort order the numbering is
    arbitrary and needs no shuffle. Set `has_copies` if many rows can share a sort key: this adds a
    materialized tie-breaker, so a large group of duplicates can span several partitions.
    """
    columns = df.columns
    if has_copies:
        df = materialize(df.withColumn(_COPY, monotonically_increasing_id()))
        order_by = [*order_by, _COPY]
    indexed_df = _materialize_with_positions(df, order_by)
    (row_offset,) = _aggregate_preceding_partitions(indexed_df, [count("*")])
    return indexed_df.select(
        (row_offset + F.col(_POSITION) + (after + 1)).alias(output_col), *columns
    )


def number_rows_where(
    df: DataFrame, output_col: str, condition: Column, after: int = 0
) -> DataFrame:
    """Materialize all rows once and number those matching `condition`, in arbitrary order.

    All other rows get null.
    """
    indexed_df = _materialize_with_positions(
        df.sortWithinPartitions(~condition), (), dense=True
    )
    (row_offset,) = _aggregate_preceding_partitions(indexed_df, [count_if(condition)])
    row_number = when(condition, row_offset + F.col(_POSITION) + (after + 1))
    return indexed_df.select(row_number.alias(output_col), *df.columns)


class BlockNumbering:
    """Numbers an expensive DataFrame in one pass, using block counts to avoid materializing it.

    `block_expr` must be non-null and non-decreasing in the sort order. `block_keys_df` holds the
    same rows, but needs only the columns that `block_expr` references, so it is cheap to count.
    Each block is numbered in its own window partition, offset by the row count of the preceding
    blocks. Falls back to `number_rows` if a block is large enough to cause a straggler task.
    `total` is the total row count.
    """

    def __init__(
        self,
        block_keys_df: DataFrame,
        block_expr: Column,
        min_skew_threshold: int = 50_000,
    ):
        self._block, self._starts = block_expr, None
        block_sizes_df = materialize(
            block_keys_df.groupBy(block_expr.alias(_BLOCK)).count()
        )
        max_block_size, total_rows = block_sizes_df.agg(
            F.max("count"), F.sum("count")
        ).first()
        self.total = total_rows or 0
        num_partitions = get_shuffle_partitions(block_keys_df.sparkSession)
        if not total_rows or max_block_size <= max(
            min_skew_threshold, total_rows / num_partitions / 2
        ):
            block_ends_df = with_running_totals(
                block_sizes_df, [_BLOCK], {"end": F.col("count")}
            )
            self._starts = materialize(
                block_ends_df.selectExpr(_BLOCK, "end - count AS _start")
            )

    def number(
        self, df: DataFrame, output_col: str, order_by: Sequence[str], after: int = 0
    ) -> DataFrame:
        """Number rows like `number_rows`. Materialize the result before reusing it."""
        if self._starts is None:
            return number_rows(df, output_col, order_by, after, has_copies=True)
        block_window = Window.partitionBy(_BLOCK).orderBy(
            *map(asc_nulls_last, order_by)
        )
        row_number = F.col("_start") + F.row_number().over(block_window) + after
        # Match the stored type so the join needs no cast and the window reuses its shuffle.
        block_expr = self._block.cast(self._starts.schema[_BLOCK].dataType)
        joined_df = df.withColumn(_BLOCK, block_expr).join(self._starts, _BLOCK)
        return joined_df.select(row_number.alias(output_col), *df.columns)


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of a key column, or 0 for an empty table."""
    return df.agg(F.max(key_col)).first()[0] or 0


def assign_new_member_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    natural_key: Sequence[str],
    key_col: str,
    order_by: SortOrder,
) -> DataFrame:
    """Return members missing from `existing_df`, with surrogate keys following its maximum key."""
    new_members_df = null_safe_anti_join(incoming_df, existing_df, natural_key)
    return number_rows(
        new_members_df, key_col, order_by, after=get_max_key(existing_df, key_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each of `totals`, sorted by `order_by` and including the current row.

    The sums restart for each `within` group. The summed values must not be null.
    """
    indexed_df = _materialize_with_positions(df, [*within, *order_by])
    sums = [F.sum(value) for value in totals.values()]
    if within:
        indexed_df, offsets = _with_group_offsets(indexed_df, within, sums)
    else:
        offsets = _aggregate_preceding_partitions(indexed_df, sums)
    cumulative_window = (
        Window.partitionBy(_PART, *within)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        total.over(cumulative_window) + offset for total, offset in zip(sums, offsets)
    ]
    return indexed_df.select(
        *df.columns, *(total.alias(name) for name, total in zip(totals, running_totals))
    )


def with_lead(
    df: DataFrame,
    within: Sequence[str],
    order_by: SortOrder,
    lead_cols: Mapping[str, str],
) -> DataFrame:
    """Compute `lead` over groups of any size. `lead_cols` maps output columns to source columns."""
    numbered_df = number_rows(df, "_row", [*within, *order_by])
    lead_df = numbered_df.select(
        (F.col("_row") - 1).alias("_row"),
        *within,
        *(F.col(source).alias(name) for name, source in lead_cols.items()),
    )
    return lookup(numbered_df, lead_df, ["_row", *within]).drop("_row")


def _materialize_with_positions(
    df: DataFrame, order_by: SortOrder, dense: bool = False
) -> DataFrame:
    """Materialize the rows in order, adding the partition ID and position within the partition."""
    if order_by:
        sort_cols = [
            asc_nulls_last(col) if isinstance(col, str) else col for col in order_by
        ]
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed_df = df.withColumns({_PART: spark_partition_id(), _POSITION: position})
    return materialize(indexed_df, dense=dense)


def _aggregate_preceding_partitions(
    indexed_df: DataFrame, aggregates: Sequence[Column]
) -> list[Column]:
    """Sum each aggregate over the preceding partitions. Collects one row per partition."""
    summary_df = indexed_df.groupBy(_PART).agg(*aggregates)
    partition_totals = {row[0]: row[1:] for row in summary_df.collect()}
    offsets = []
    for index, field in enumerate(summary_df.schema.fields[1:]):
        partition_ids = range(max(partition_totals, default=0))
        values = (
            partition_totals[pid][index] if pid in partition_totals else 0
            for pid in partition_ids
        )
        offsets_csv = lit(",".join(map(str, accumulate(values, initial=0))))
        offsets_array = split(offsets_csv, ",").cast(
            f"array<{field.dataType.simpleString()}>"
        )
        offsets.append(get(offsets_array, _PART))
    return offsets


def _with_group_offsets(
    indexed_df: DataFrame, within: Sequence[str], aggregates: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Join each row to its group's totals from the preceding partitions."""
    offset_cols = [f"_carry_{index}" for index in range(len(aggregates))]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_PART)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        indexed_df.groupBy(_PART, *within)
        .agg(
            *(aggregate.alias(name) for name, aggregate in zip(offset_cols, aggregates))
        )
        .withColumns({name: F.sum(name).over(preceding_window) for name in offset_cols})
        .dropna(subset=offset_cols)
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast holds at
    # most one row per partition.
    joined_df = lookup(indexed_df, broadcast(offsets_df), [_PART, *within])
    return joined_df, [coalesce(name, lit(0)) for name in offset_cols]
