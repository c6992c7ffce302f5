"""Named queries that run a load into a scratch location and report on its output.

They never modify their input directory, so they also serve as dry runs of this package's jobs.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit

from tillhouse.dataset import Dataset, split_by_load_time
from tillhouse.defaults import CUTOFF, RUN_TIME
from tillhouse.functions.measures import sum_money_columns, sum_columns
from tillhouse.model import customers, star, tables
from tillhouse.model.hierarchy import PRODUCT_HIERARCHY
from tillhouse.model.lines import LINE_COLUMNS, cleanse, filter_within_bounds
from tillhouse.model.tables import FCT_SALES, SALES_YEARS, STAR_TABLES
from tillhouse.model.validation import build_star, has_year_partition
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import values_to_df, union_by_name
from tillhouse.plans import (
    core,
    history,
    publishing,
    restatement,
)
from tillhouse.plans.compaction import compare_storage
from tillhouse.plans.erasure import erase_lapsed_customers
from tillhouse.schema import Table
from tillhouse.scratch import (
    materialize,
    new_scratch_location,
    scratch_scope,
    materialize_at,
)
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.delimited import filter_well_formed
from tillhouse.sources.feeds import FEEDS, OFFLINE, ONLINE, PRODUCT_COLUMNS, Feed
from tillhouse.sources.layer import Layer
from tillhouse.sources.staging import StagingTable

_LOOKUP_FILTERS = {
    "customer_surr_id": 7,
    "product_surr_id": 7,
    "geography_id": 7,
    "channel": "Offline",
}


def core_layer_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load all fourteen normalised tables, and count their rows, keys and orphans."""
    prior_catalogue = Dataset(spark, data_dir).prior_catalogue()
    report = core.load_core(
        spark, data_dir, new_scratch_location(spark, "core"), run_time, prior_catalogue
    )
    return report.drop("faulty_rows")


def mart_from_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the core layer, publish a star schema from it, and sum sales by segment and market."""
    prior_catalogue = Dataset(spark, data_dir).prior_catalogue()
    mart_location = new_scratch_location(spark, "mart")
    with scratch_scope(spark):
        core_location = new_scratch_location(spark, "core")
        core.load_core(spark, data_dir, core_location, RUN_TIME, prior_catalogue)
        mart = publishing.publish_from_core(spark, core_location, mart_location)
    return publishing.aggregate_sales_by_segment_and_market(mart)


def customer_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge later changes from the staged lines into the prior SCD Type 2 customer history."""
    dataset = Dataset(spark, data_dir)
    prior_history = dataset.prior(tables.CUSTOMER_VERSIONS)
    layer = history.merge_into_history(
        dataset.bounded_lines(),
        new_scratch_location(spark, "history"),
        RUN_TIME,
        prior_history,
    )
    prior_keys = prior_history.select(
        "customer_surr_id", col("customer_surr_id").alias("kept_id")
    )
    return lookup(layer.read(history.HISTORY), prior_keys, ["customer_surr_id"]).select(
        "customer_surr_id",
        "kept_id",
        "customer_id",
        *customers.TRACKED_COLUMNS,
        "start_dt",
        "end_dt",
        "is_active",
    )


def customer_history_late_repair(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Report how lines staged at or after `cutoff` change each customer version and its orders."""
    location = new_scratch_location(spark, "history")
    original, repaired = (
        history.repair_history(
            filter_within_bounds(cleanse(staged)), location, RUN_TIME
        )
        for staged in split_by_load_time(Dataset(spark, data_dir).staged(), cutoff)
    )
    return history.compare_histories(original, repaired)


def lapsed_customer_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Report how erasing customers last seen before `cutoff` affects staging, history and mart.

    Runs on temporary copies, all versions of which are deleted once the report is materialized.
    """
    dataset = Dataset(spark, data_dir)
    report_location = new_scratch_location(spark, "report")

    def publish_table(table: Table, df: DataFrame) -> None:
        layer = Layer(spark, f"{copies_location}/{table.name}")
        layer.replace(table.name, df)
        layer.commit()

    def copy_staging_table(feed: Feed) -> None:
        StagingTable(spark, f"{copies_location}/staging", feed).import_rows(
            dataset.staging(feed)
        )

    with scratch_scope(spark):
        copies_location = new_scratch_location(spark, "copies")
        history_table = tables.CUSTOMER_VERSIONS
        run_concurrently(
            spark,
            lambda: map_concurrently(spark, copy_staging_table, FEEDS),
            lambda: publish_table(
                tables.DIM_CUSTOMER, star.CUSTOMER.build(dataset.staged())
            ),
            lambda: publish_table(
                history_table,
                customers.derive_history(dataset.bounded_lines(), RUN_TIME),
            ),
        )
        subdirs = (
            "staging",
            "erased-staging",
            tables.DIM_CUSTOMER.name,
            history_table.name,
        )
        erasure = erase_lapsed_customers(
            spark, *(f"{copies_location}/{name}" for name in subdirs), cutoff
        )
        return materialize_at(erasure.report, report_location)


def _profile_loads(df: DataFrame, feed: Feed, *extra_aggs: Column) -> DataFrame:
    text_columns = [col(name) for name in feed.columns]
    return df.groupBy(lit(feed.channel).alias("channel"), "ta_insert_dt").agg(
        count("*").alias("row_count"),
        *extra_aggs,
        F.sum(_count_true(column.isNull() for column in text_columns)).alias(
            "null_values"
        ),
        F.sum(_count_true(column.eqNullSafe("") for column in text_columns)).alias(
            "empty_values"
        ),
        F.sum(length(concat_ws("", *text_columns))).alias("characters"),
    )


def _count_true(conditions) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(add, (condition.cast("int") for condition in conditions))
