"""Named data-quality queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, isnull, lit, posexplode, struct

from tillhouse.dataset import Dataset
from tillhouse.model import orders, star, tables
from tillhouse.model.lines import cleanse, tag_channel
from tillhouse.model.validation import validate_dimensions, validate_facts
from tillhouse.operators.rows import union_by_name
from tillhouse.quality import checks, profiles, reconciliation
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.delimited import filter_malformed, split_records
from tillhouse.sources.feeds import FEEDS, Feed

_PREVIEW_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "sales",
)


def check_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered records that cannot be parsed into their feed's columns, with the reason."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        tag_channel(
            filter_malformed(split_records(dataset.records(feed), feed)), feed
        ).select("channel", "file_name", "record_no", "reason")
        for feed in FEEDS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values that would violate a warehouse NOT NULL constraint."""
    return checks.find_missing_values(Dataset(spark, data_dir).lines())


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate line ids in staging, and entity keys with conflicting attributes."""
    return checks.find_duplicate_keys(Dataset(spark, data_dir).lines())


def check_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid numbers and strings that are too long for their warehouse column."""
    return checks.find_out_of_bounds_values(Dataset(spark, data_dir).lines())


def check_partition_range(
    spark: SparkSession, data_dir: str, start: int = 20220101, end: int = 20280101
) -> DataFrame:
    """Report facts whose date falls outside every yearly partition."""
    return checks.find_facts_outside_partitions(
        star.build_fact(Dataset(spark, data_dir).lines()), start, end
    )


def check_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlaps, gaps, inverted periods and wrong active flags in prior customer history."""
    return checks.find_history_violations(
        Dataset(spark, data_dir).prior(tables.CUSTOMER_VERSIONS)
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, padding, lengths and most frequent value of every raw staging column."""
    dataset = Dataset(spark, data_dir)
    return profiles.profile_columns(
        {feed.staging_table: dataset.staging(feed) for feed in FEEDS}
    )


def row_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ranges of source row ids missing from staging, so the feeds can resend them."""
    return profiles.find_id_gaps(Dataset(spark, data_dir).staged())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers, products, stores and orders with at least 1% of the staged lines."""
    key_columns = ("customer_id", "product_id", "store_id", "order_id")
    return profiles.find_hot_keys(Dataset(spark, data_dir).staged(), key_columns)


def preview_rows(
    spark: SparkSession, data_dir: str, records: int = 5, rows: int = 10
) -> DataFrame:
    """Return a few rows from each feed and staging table for inspection after a load."""
    dataset = Dataset(spark, data_dir)
    samples = {
        feed.record_table: dataset.delivered_records(feed).limit(records)
        for feed in FEEDS
    }
    samples |= {feed.staging_table: dataset.staging(feed).limit(rows) for feed in FEEDS}
    return union_by_name(
        sample.agg(collect_list(struct(*_PREVIEW_COLUMNS)).alias("shown"))
        .select(posexplode("shown"))
        .select(
            lit(name).alias("source_table"),
            (col("pos") + 1).alias("preview_no"),
            "col.*",
        )
        for name, sample in samples.items()
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updated lines that the append-only load skips because their id is already staged."""
    dataset = Dataset(spark, data_dir)

    def find_feed_updates(feed: Feed) -> DataFrame:
        return reconciliation.find_skipped_updates(
            dataset.delivered_records(feed), dataset.staging(feed), feed
        )

    return union_by_name(map_concurrently(spark, find_feed_updates, FEEDS))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted, undated, out-of-range, rejected and late lines of each staging load."""
    return reconciliation.summarize_load_outcomes(Dataset(spark, data_dir).lines())


def rejected_fact_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why facts fail mart validation, with the sales amount affected by each reason."""
    lines = Dataset(spark, data_dir).lines()
    return reconciliation.summarize_rejected_facts(
        validate_facts(lines, validate_dimensions(lines))
    )


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimension attributes that are stale because the feeds have since changed them."""
    staged = Dataset(spark, data_dir).staged()
    dimensions = (star.PRODUCT, star.CUSTOMER, star.STORE, star.CASHIER)
    return union_by_name(
        reconciliation.find_stale_attributes(staged, dimension)
        for dimension in dimensions
    )


def core_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that differ between the core layer and the mart."""
    dataset = Dataset(spark, data_dir)
    order_items, facts = run_concurrently(
        spark,
        lambda: orders.derive_item_lines(
            dataset.bounded_lines(), dataset.prior(tables.PRODUCTS)
        ),
        lambda: validate_facts(dataset.lines(), validate_dimensions(dataset.lines())),
    )
    return reconciliation.reconcile_orders(order_items, facts.filter(isnull("reason")))
