"""Helpers for filtering, unioning and reshaping DataFrames."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.schema import RUN_TIME, Field, Table
from tillhouse.session import get_shuffle_partitions


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def values_to_df(spark: SparkSession, output_col: str, values: Iterable) -> DataFrame:
    """Return one row per value. Union it with an aggregation's input to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(output_col)
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves an ordinary filter below the projection that defines its columns and
    inlines their expressions once per reference. Spark cannot push a filter below the generator
    that produces its input.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a fan-out step.

    Otherwise Spark coalesces partitions by their current size, which does not reflect the fan-out.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_load_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    """Set `ta_insert_dt` to `load_time`, using a literal so task retries produce the same value."""
    return df.withColumn("ta_insert_dt", timestamp_ntz_literal(load_time))


def conform_to_schema(
    df: DataFrame,
    table: Table,
    run_time: datetime | None = None,
    sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, order and cast columns to match a table's declared schema.

    `sources` maps target columns to source columns where the names differ. Missing columns take
    their default, or null. Defaults never apply to columns present in the input, so explicit nulls
    are preserved. Values that cannot be cast become null.
    """
    sources, input_cols = sources or {}, set(df.columns)

    def resolve_column(field: Field) -> Column:
        source = sources.get(field.name, field.name)
        if source in input_cols:
            return col(source)
        if field.default is RUN_TIME:
            return timestamp_ntz_literal(run_time or datetime.now())
        return lit(field.default)

    return df.select(
        [
            resolve_column(field).try_cast(field.type).alias(field.name)
            for field in table.fields
        ]
    )
