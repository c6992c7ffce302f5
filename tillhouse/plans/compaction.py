"""Validate that compacting the fact table preserves its rows and reduces its file count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    substring_index,
    when,
)

from tillhouse.functions.measures import sum_money
from tillhouse.model.tables import FCT_SALES
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.sources.facts import YEAR
from tillhouse.sources.layer import Layer


def compare_storage(before: Layer, after: Layer) -> DataFrame:
    """Report each year's original load count, before/after row and file counts and changed rows."""
    combined_df = union_by_name(
        layer.read(FCT_SALES.name).withColumns(
            {"file": input_file_name(), "sign": lit(sign)}
        )
        for layer, sign in ((before, -1), (after, 1))
    )
    changed_counts_df = (
        combined_df.groupBy(YEAR, *FCT_SALES.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus <> 0")
        .groupBy(YEAR)
        .agg(count_distinct("sales_id").alias("changed_rows"))
    )
    is_old = col("sign") < 0
    is_new = col("sign") > 0
    amount_cols = ("sales_amount", "total_cost")
    load_dir = substring_index(substring_index("file", "/", -3), "/", 1)
    yearly_df = (
        combined_df.groupBy(YEAR, "sign", "file")
        .agg(
            count("*").alias("rows"), *(F.sum(name).alias(name) for name in amount_cols)
        )
        .groupBy(YEAR)
        .agg(
            count_distinct(when(is_old, load_dir)).alias("loads"),
            F.sum(when(is_old, col("rows"))).alias("rows_before"),
            F.sum(when(is_new, col("rows"))).alias("rows_after"),
            *(sum_money(when(is_new, col(name))).alias(name) for name in amount_cols),
            count_if(is_old).alias("files_before"),
            count_if(is_new).alias("files_after"),
        )
    )
    report_df = lookup(yearly_df, changed_counts_df, [YEAR]).fillna(
        0, ["rows_before", "rows_after", "changed_rows"]
    )
    return report_df.select(
        *yearly_df.columns[:4], "changed_rows", *yearly_df.columns[4:]
    )
