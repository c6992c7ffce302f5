"""Named queries that each show one step of the warehouse build in isolation.

Use them to find which step produced an incorrect fact row. Most rows include `channel`, `row_id`
and `ta_insert_dt`, which trace back to the staged line.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.dataset import Dataset
from tillhouse.defaults import RUN_TIME
from tillhouse.functions import dates
from tillhouse.functions.numbers import (
    normalise_money_text,
    parse_decimal,
    normalise_rate_text,
)
from tillhouse.functions.text import full_name
from tillhouse.model import lines, star, tables
from tillhouse.model.lines import LINEAGE_COLUMNS
from tillhouse.operators.constraints import count_rows
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.rows import (
    conform_to_schema,
    union_by_name,
    with_load_timestamp,
)
from tillhouse.schema import Table
from tillhouse.sources.feeds import FEEDS


def scan_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both staging tables as stored, tagging each row with its source table."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        dataset.staging(feed).select(lit(feed.staging_table).alias("source_table"), "*")
        for feed in FEEDS
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from each delivery's well-formed records; nulls compare equal."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        dataset.delivered_rows(feed)
        .distinct()
        .select(lit(feed.record_table).alias("source_table"), "*")
        for feed in FEEDS
    )


def audit_stamp(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Add the same load timestamp to all well-formed delivered records."""
    dataset = Dataset(spark, data_dir)
    records = union_by_name(
        lines.tag_channel(dataset.delivered_records(feed), feed) for feed in FEEDS
    )
    return with_load_timestamp(records, load_time).select(
        *LINEAGE_COLUMNS, "file_name", "record_no"
    )


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's channel, derived from its staging table, and the feed's original label."""
    dataset = Dataset(spark, data_dir)
    staged_by_feed = {
        feed: dataset.staging(feed).withColumn("feed_label", col("channel"))
        for feed in FEEDS
    }
    return lines.union_channels(staged_by_feed).select(*LINEAGE_COLUMNS, "feed_label")


def union_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both unparsed feeds by column name, filling missing columns with null."""
    return Dataset(spark, data_dir).staged().drop("arrival")


def cleanse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed order and ship dates."""
    return _select_raw_and_cleansed(
        spark, data_dir, order_date="order_date", ship_date="ship_date"
    )


def cleanse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed sales, profit and freight, flagging invalid values."""
    return _select_raw_and_cleansed(
        spark,
        data_dir,
        sales_amount="sales",
        profit="profit",
        shipping_cost="shipping_cost",
    )


def cleanse_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed discount, flagging invalid values."""
    return _select_raw_and_cleansed(spark, data_dir, discount="discount")


def cleanse_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw and parsed quantity, flagging invalid values."""
    return _select_raw_and_cleansed(spark, data_dir, quantity="quantity")


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's decimal measures both at scale 10 and cast to their schema types."""
    normalised_measures = {
        "sales_amount": normalise_money_text(col("sales")),
        "discount": normalise_rate_text(col("discount")),
        "profit": normalise_money_text(col("profit")),
        "shipping_cost": normalise_money_text(col("shipping_cost")),
    }
    high_precision_columns = (
        parse_decimal(text, "decimal(38,10)").alias(f"stated_{name}")
        for name, text in normalised_measures.items()
    )
    cast_columns = (
        parse_decimal(normalised_measures[field.name], field.type).alias(field.name)
        for field in tables.FCT_SALES.fields
        if field.name in normalised_measures
    )
    return (
        Dataset(spark, data_dir)
        .staged()
        .select(*LINEAGE_COLUMNS, *high_precision_columns, *cast_columns)
    )


def total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's total cost and the three amounts it is derived from."""
    return (
        Dataset(spark, data_dir)
        .lines()
        .select(
            *LINEAGE_COLUMNS, "sales_amount", "profit", "shipping_cost", "total_cost"
        )
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's order date and its YYYYMMDD key."""
    date_id = dates.date_key("order_date").alias("date_id")
    return (
        Dataset(spark, data_dir).lines().select(*LINEAGE_COLUMNS, "order_date", date_id)
    )


def calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's order date with its day, month, month name, quarter and year."""
    order_dates = (
        Dataset(spark, data_dir).lines().select(*LINEAGE_COLUMNS, "order_date")
    )
    return order_dates.withColumns(dates.calendar_attributes("order_date"))


def customer_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's full customer name, as derived for the customer dimension."""
    name = full_name("customer_first_name", "customer_last_name").alias("customer_name")
    return (
        Dataset(spark, data_dir).staged().select(*LINEAGE_COLUMNS, "customer_id", name)
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product, location and cashier columns to warehouse names; online rows have no cashier."""
    dataset = Dataset(spark, data_dir)
    dimensions = (star.PRODUCT, star.GEOGRAPHY, star.CASHIER)
    string_fields = tuple(
        field
        for dimension in dimensions
        for field in dimension.table.fields
        if field.max_length
    )
    sources = {
        name: source
        for dimension in dimensions
        for name, source in dimension.sources.items()
    }
    return union_by_name(
        conform_to_schema(
            dataset.staging(feed),
            Table("conformed", (), string_fields),
            sources=sources,
        )
        for feed in FEEDS
    )


def keep_first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line per product, which supplies its dimension attributes."""
    staged_df = Dataset(spark, data_dir).staged()
    order_by = ["arrival", *star.PRODUCT.attributes, *LINEAGE_COLUMNS]
    return first_per_key(staged_df, star.PRODUCT.identity, order_by).drop("arrival")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all staged lines from 1 in arrival order, the order used to assign surrogate keys."""
    staged_df = Dataset(spark, data_dir).staged().select(*LINEAGE_COLUMNS, "arrival")
    return number_rows(staged_df, "line_no", ["arrival"], has_copies=True).drop(
        "arrival"
    )


def lookup_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key for each line's customer id."""
    return _lookup_dimension_key(spark, data_dir, star.CUSTOMER)


def lookup_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key for each line's product id."""
    return _lookup_dimension_key(spark, data_dir, star.PRODUCT)


def lookup_geography_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each line's geography key with a null-safe join on the six location columns."""
    return _lookup_dimension_key(spark, data_dir, star.GEOGRAPHY)


def drop_unkeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that resolve all four fact keys: date, customer, product and geography."""
    cleansed_df = Dataset(spark, data_dir).lines()
    keyed_df = star.filter_fully_keyed(
        cleansed_df, star.build_dimensions(cleansed_df, star.KEYED_DIMENSIONS)
    )
    return keyed_df.select(*LINEAGE_COLUMNS, *star.FACT_KEYS)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows and the rows a refresh would build, without assigning keys or writing."""
    dataset = Dataset(spark, data_dir)
    staged_df = dataset.staged()
    cleansed_df = dataset.lines()
    return count_rows(
        {
            **{feed.name: dataset.staging(feed) for feed in FEEDS},
            "combined": staged_df,
            tables.DIM_DATE.name: star.DATE.build(cleansed_df),
            **{
                dimension.table.name: dimension.members(staged_df)
                for dimension in star.MEMBER_DIMENSIONS
            },
            tables.FCT_SALES.name: star.filter_dated_lines(cleansed_df),
        }
    )


def _select_raw_and_cleansed(
    spark: SparkSession, data_dir: str, **staged_names: str
) -> DataFrame:
    columns = []
    for name, staged_name in staged_names.items():
        columns += [col(f"raw.{staged_name}").alias(f"{name}_text"), col(name)]
        if name in lines.MEASURES:
            columns.append(col(f"bad.{name}").alias(f"{name}_is_bad"))
    return Dataset(spark, data_dir).lines().select(*LINEAGE_COLUMNS, *columns)


def _lookup_dimension_key(
    spark: SparkSession, data_dir: str, dimension: star.Dimension
) -> DataFrame:
    staged_df = Dataset(spark, data_dir).staged()
    return dimension.attach_key(
        staged_df.select(*LINEAGE_COLUMNS, *dimension.identity),
        dimension.build(staged_df),
    )
