"""Erase PII (names and phone numbers) of lapsed customers, preserving all sales and keys.

The library never deletes its input data. Redacted tables are written alongside the originals, and
the job returns the directories that still contain the erased values. Erasure is complete only once
their owner has deleted them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.dataset import Dataset
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.functions.measures import sum_where
from tillhouse.model.tables import CUSTOMER_VERSIONS, DIM_CUSTOMER
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import values_to_df, union_by_name
from tillhouse.scratch import (
    materialize,
    new_scratch_location,
    scratch_scope,
    materialize_at,
)
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.layer import Layer
from tillhouse.sources.staging import StagingTable

HISTORY_LABEL = "core_customers_scd2"

_HISTORY_PII_COLUMNS = ("first_name", "last_name", "phone")
_STAGING_PII_COLUMNS = tuple(f"customer_{name}" for name in _HISTORY_PII_COLUMNS)
_MART_PII_COLUMNS = ("customer_name",)


@dataclass(frozen=True)
class ErasureResult:
    """The per-table erasure report and the superseded locations that must now be deleted."""

    report: DataFrame
    superseded: list[str]


def erase_lapsed_customers(
    spark: SparkSession,
    staging_location: str,
    new_staging_location: str,
    mart_location: str,
    core_location: str,
    cutoff: datetime,
) -> ErasureResult:
    """Erase PII for customers with no lines staged at or after `cutoff`.

    Writes new versions of the mart's customer dimension and the normalised layer's history. Staging
    is append-only, so it is replaced by a copy at `new_staging_location`, which retains the
    delivery log but not the quarantine.
    """
    dataset = Dataset(spark, staging_location)
    report_location = new_scratch_location(spark, "erasure")
    with scratch_scope(spark):
        lapsed_df = materialize(find_lapsed_customers(dataset.staged(), cutoff))

        def erase_staging_pii(feed: Feed) -> tuple[DataFrame, list[str]]:
            old_table, new_table = (
                StagingTable(spark, location, feed)
                for location in (staging_location, new_staging_location)
            )
            new_table.succeed(
                old_table, erase_pii(old_table.read(), lapsed_df, _STAGING_PII_COLUMNS)
            )
            counts_df = _compare_pii_counts(
                feed.staging_table,
                old_table.read(),
                new_table.read(),
                _STAGING_PII_COLUMNS,
            )
            return counts_df, [old_table.folder.location]

        def erase_layer_pii(
            location: str, table_name: str, label: str, pii_cols: Sequence[str]
        ):
            layer = Layer(spark, location)
            old_df = layer.read(table_name)
            layer.replace(table_name, erase_pii(old_df, lapsed_df, pii_cols))
            layer.commit()
            return _compare_pii_counts(
                label, old_df, layer.read(table_name), pii_cols
            ), layer.unlisted_folders(table_name)

        results = map_concurrently(spark, erase_staging_pii, FEEDS) + run_concurrently(
            spark,
            lambda: erase_layer_pii(
                mart_location, DIM_CUSTOMER.name, DIM_CUSTOMER.name, _MART_PII_COLUMNS
            ),
            lambda: erase_layer_pii(
                core_location,
                CUSTOMER_VERSIONS.name,
                HISTORY_LABEL,
                _HISTORY_PII_COLUMNS,
            ),
        )
        report_df = materialize_at(
            _build_erasure_report(
                union_by_name(counts_df for counts_df, _ in results), lapsed_df
            ),
            report_location,
        )
    return ErasureResult(
        report_df, [folder for _, folders in results for folder in folders]
    )


def find_lapsed_customers(staged_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each `customer_id` whose latest line was staged before `cutoff`, flagged `lapsed`."""
    by_customer = staged_df.dropna(subset="customer_id").groupBy("customer_id")
    is_lapsed = (F.max("ta_insert_dt") < timestamp_ntz_literal(cutoff)).alias("lapsed")
    return by_customer.agg(is_lapsed).filter("lapsed")


def erase_pii(
    df: DataFrame, lapsed_df: DataFrame, pii_cols: Sequence[str]
) -> DataFrame:
    """Set `pii_cols` to null for lapsed customers, keeping all rows."""
    redacted_cols = {name: when(isnull("lapsed"), col(name)) for name in pii_cols}
    return (
        lookup(df, lapsed_df, ["customer_id"]).withColumns(redacted_cols).drop("lapsed")
    )


def _compare_pii_counts(
    label: str, old_df: DataFrame, new_df: DataFrame, pii_cols: Sequence[str]
) -> DataFrame:
    """Union both versions of a table, with each row's non-null PII count in `values`."""
    pii_count: Column = reduce(add, (isnotnull(name).cast("int") for name in pii_cols))
    columns = (lit(label).alias("table_name"), "customer_id", pii_count.alias("values"))
    return union_by_name(
        df.select(*columns, lit(df is new_df).alias("is_new"))
        for df in (old_df, new_df)
    )


def _build_erasure_report(counts_df: DataFrame, lapsed_df: DataFrame) -> DataFrame:
    labels = [*(feed.staging_table for feed in FEEDS), DIM_CUSTOMER.name, HISTORY_LABEL]
    table_names_df = values_to_df(counts_df.sparkSession, "table_name", labels)
    is_new = col("is_new")
    is_lapsed = col("is_new") & col("lapsed")
    return (
        union_by_name([lookup(counts_df, lapsed_df, ["customer_id"]), table_names_df])
        .groupBy("table_name")
        .agg(
            count_if(is_new).alias("row_count"),
            count_if(is_lapsed).alias("lapsed_rows"),
            count_distinct(when(is_lapsed, col("customer_id"))).alias(
                "lapsed_customers"
            ),
            (sum_where(~is_new, "values") - sum_where(is_new, "values")).alias(
                "erased_values"
            ),
            sum_where(is_new, "values").alias("remaining_values"),
        )
    )
