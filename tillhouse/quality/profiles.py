"""Profiles of raw staging data: column statistics, id gaps and hot keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from tillhouse.functions.measures import sum_where
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.rows import values_to_df, union_by_name


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, empty, padded and distinct counts, maximum length and mode per string column.

    One shuffle counts each value of each column; all statistics are derived from those counts.
    """
    frequencies = union_by_name(
        _value_counts(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    value, frequency = col("value"), col("lines")
    mode = F.min(when(value.isNotNull(), struct((-frequency).alias("rarity"), value)))
    return frequencies.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        sum_where(value.isNull(), "lines").alias("null_count"),
        sum_where(value == "", "lines").alias("empty_count"),
        sum_where(value.startswith(" ") | value.endswith(" "), "lines").alias(
            "padded_count"
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        coalesce(-mode["rarity"], lit(0)).alias("top_count"),
    )


def find_id_gaps(staged: DataFrame) -> DataFrame:
    """Find the ranges of missing row ids between each channel's minimum and maximum id.

    This is a gaps-and-islands problem. Each id n emits a "present" marker at n and a "follows"
    marker at n + 1, so a number with only one kind of marker is an island boundary. Only boundaries
    are sorted; starts and ends alternate, so each end and the next start enclose a gap.
    """
    row_id = col("row_id").cast("bigint")
    boundaries = (
        staged.filter(col("row_id").rlike(r"\A[0-9]{1,18}\z"))
        .select(
            "channel", posexplode(array(row_id, row_id + 1)).alias("follows", "number")
        )
        .groupBy("channel", "number")
        .agg((F.min("follows") == F.max("follows")).alias("is_edge"))
        .filter("is_edge")
    )
    return (
        number_rows(boundaries, "edge_no", ["channel", "number"])
        .groupBy("channel", shiftright("edge_no", 1))
        .agg(
            F.min("number").alias("first_missing"),
            (F.max("number") - 1).alias("last_missing"),
        )
        .withColumn("missing_count", col("last_missing") - col("first_missing") + 1)
        .filter("missing_count > 0")
        .select("channel", "first_missing", "last_missing", "missing_count")
    )


def find_hot_keys(
    staged: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find the values that account for at least `min_percent` of a column's non-null rows.

    A fixed-size Misra-Gries summary finds a superset of them without shuffling the keys. A second
    pass counts only those candidates, so the reported counts are exact.
    """
    frequent_items = staged.freqItems(list(columns), support=min_percent / 200).first()
    candidates = list(set().union(*frequent_items) - {None})
    # Group all other values under a null key, leaving only a few rows per column.
    key = when(col("value").isin(candidates), col("value")).alias("key_value")
    non_null_count = F.sum("estimated_lines").over(Window.partitionBy("column_name"))
    return (
        staged.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", key)
        .agg(count("*").alias("estimated_lines"))
        .select(
            "column_name",
            "key_value",
            non_null_count.alias("filled_lines"),
            "estimated_lines",
        )
        .filter(col("estimated_lines") * 100 >= col("filled_lines") * min_percent)
        .dropna()
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count rows per string column and value; zero-count rows preserve an empty table's columns."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], string_columns, "column_name", "value")
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("lines"))
    placeholders = values_to_df(
        df.sparkSession, "column_name", string_columns
    ).withColumn("lines", lit(0))
    return union_by_name([counts, placeholders])
