"""Named queries that each derive one warehouse table from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from tillhouse.dataset import Dataset, split_by_load_time
from tillhouse.defaults import CUTOFF, RUN_TIME
from tillhouse.model import customers, orders, star, tables
from tillhouse.model.hierarchy import GEO_HIERARCHY, PRODUCT_HIERARCHY
from tillhouse.model.lines import LINE_COLUMNS
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.rows import conform_to_schema, union_by_name
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.feeds import OFFLINE


def cleanse_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both staged feeds with parsed dates and amounts."""
    return Dataset(spark, data_dir).lines().select(*LINE_COLUMNS, "bad_number")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct order dates, in ascending order."""
    # orderBy samples its input first, so materialize the dates to avoid scanning the lines twice.
    return materialize(star.DATE.build(Dataset(spark, data_dir).lines())).orderBy(
        "date_id"
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's first line, with gapless surrogate keys."""
    return star.PRODUCT.build(Dataset(spark, data_dir).staged())


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's first line, with gapless surrogate keys."""
    return star.CUSTOMER.build(Dataset(spark, data_dir).staged())


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from the distinct locations, numbered by first appearance."""
    return star.GEOGRAPHY.build(Dataset(spark, data_dir).staged())


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from each store's first ERP line."""
    return star.STORE.build(Dataset(spark, data_dir).staged(OFFLINE))


def dim_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cashier dimension from each cashier's first ERP line."""
    return star.CASHIER.build(Dataset(spark, data_dir).staged(OFFLINE))


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unvalidated sales fact table: one row per dated line, with its id and keys."""
    return star.build_fact(Dataset(spark, data_dir).lines())


def extend_surrogate_keys(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Extend the customer and product keys as of `cutoff` with later lines, without renumbering."""
    initial_lines, incremental_lines = split_by_load_time(
        Dataset(spark, data_dir).staged(), cutoff
    )

    def build_key_mapping(dimension: star.Dimension) -> DataFrame:
        existing_df = dimension.build(initial_lines)
        return union_by_name(
            members.select(
                lit(dimension.table.name.removeprefix("dim_")).alias("dimension"),
                col(dimension.identity[0]).alias("natural_id"),
                col(dimension.key).alias("surrogate_id"),
                lit(is_new).alias("is_new"),
            )
            for members, is_new in (
                (existing_df, False),
                (dimension.additions(existing_df, incremental_lines), True),
            )
        )

    return union_by_name(
        map_concurrently(spark, build_key_mapping, (star.CUSTOMER, star.PRODUCT))
    )


def core_geo_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build markets, regions, countries, states, cities and addresses, each with its parent id."""
    members = GEO_HIERARCHY.extend(Dataset(spark, data_dir).bounded_lines(), RUN_TIME)
    level = GEO_HIERARCHY.level_name().alias("level_name")
    return members.select(
        level, *GEO_HIERARCHY.path, "member_id", "parent_id", "source_system"
    )


def core_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the prior categories and sub-categories with new ones from the feeds."""
    dataset = Dataset(spark, data_dir)
    return PRODUCT_HIERARCHY.extend(
        dataset.bounded_lines(), RUN_TIME, dataset.prior_catalogue()
    ).select(
        PRODUCT_HIERARCHY.level_name().alias("level_name"),
        *PRODUCT_HIERARCHY.path,
        when(~col("is_new"), col("member_id")).alias("kept_id"),
        "member_id",
        "parent_id",
    )


def core_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history: one row per version, with validity dates."""
    history = customers.derive_history(
        Dataset(spark, data_dir).bounded_lines(), RUN_TIME
    )
    return history.drop("ta_insert_dt")


def core_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised stores, each linked to an address in its city if one exists."""
    dataset = Dataset(spark, data_dir)
    stores = orders.build_stores(
        dataset.bounded_lines(OFFLINE), _build_addresses(dataset.bounded_lines())
    )
    return stores.select(
        "store_id",
        "store_type",
        "store_phone",
        *_address_link_columns(),
        "source_system",
    )


def core_cashiers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the normalised cashiers with their lineage columns."""
    cashiers = orders.build_cashiers(Dataset(spark, data_dir).bounded_lines(OFFLINE))
    return conform_to_schema(cashiers, tables.CASHIERS, run_time)


def core_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one header per order, with its address and customer version as of the order date."""
    required_columns = (*orders.ORDER_SOURCE_COLUMNS, *customers.TRACKED_SOURCE_COLUMNS)
    lines = materialize(
        Dataset(spark, data_dir).bounded_lines().select(*required_columns)
    )
    headers, history, addresses = run_concurrently(
        spark,
        lambda: materialize(orders.headers(lines)),
        lambda: customers.derive_history(lines, RUN_TIME),
        lambda: _build_addresses(lines),
    )
    return orders.resolve_order_foreign_keys(headers, history, addresses).select(
        "order_id",
        "customer_id",
        col("start_dt").alias("customer_start_dt"),
        "customer_surr_id",
        "order_date",
        "ship_date",
        "channel",
        "store_id",
        "cashier_id",
        "device_type",
        "payment_method",
        *_address_link_columns(),
        "source_system",
    )


def core_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one order item, with a surrogate key, per line whose order and product exist."""
    dataset = Dataset(spark, data_dir)
    columns = [*orders.ITEM_VALUE_COLUMNS, "channel", "row_id"]
    items = orders.derive_item_lines(
        dataset.bounded_lines(), dataset.prior(tables.PRODUCTS)
    )
    return number_rows(items.select(*columns), "order_item_id")


def _build_addresses(lines: DataFrame) -> DataFrame:
    return GEO_HIERARCHY.leaves(GEO_HIERARCHY.extend(lines, RUN_TIME))


def _address_link_columns() -> list:
    return ["address_id", isnotnull("address_id").alias("has_address")]
