"""Publish a star schema from the normalised layer without rereading staging.

Unlike the mart built directly from staging, this one has a customer row for every SCD2 version,
so each fact references the customer's attributes as of its order date.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnull, lit

from tillhouse.functions.dates import date_key
from tillhouse.functions.measures import sum_money_columns, total_cost
from tillhouse.functions.text import full_name
from tillhouse.model import star, tables
from tillhouse.model.hierarchy import GEO_HIERARCHY, PRODUCT_HIERARCHY
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.rows import conform_to_schema, union_by_name
from tillhouse.plans.years import ARCHIVE, store_in_range
from tillhouse.schema import Table
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_concurrently, map_concurrently
from tillhouse.sources.facts import YEAR, live_years
from tillhouse.sources.layer import Layer

UNKNOWN_GEOGRAPHY_ID = 0
"""Key of the all-null unknown member, for orders without an address. Address keys start at 1."""


def publish_from_core(
    spark: SparkSession, core_location: str, mart_location: str
) -> Layer:
    """Replace a core-derived mart in one commit. Items outside its live years are quarantined.

    Customer versions, addresses and order items keep their surrogate keys from the normalised
    layer.
    """
    source = Layer(spark, core_location)
    mart = Layer(spark, mart_location)
    core_tables = {table.name: source.read(table.name) for table in tables.CORE_TABLES}

    def write_dimension(dimension: tuple[Table, DataFrame]) -> None:
        table, df = dimension
        mart.replace(table.name, conform_to_schema(df, table))

    with scratch_scope(spark):
        dimensions = _build_dimensions(core_tables)
        facts_df = _build_facts(core_tables, dimensions[tables.DIM_PRODUCT])
        _, materialized_facts_df = run_concurrently(
            spark,
            lambda: map_concurrently(spark, write_dimension, dimensions.items()),
            lambda: materialize(facts_df, dense=True),
        )
        keys_df = star.union_surrogate_keys(
            mart.read_all(dim.table for dim in star.KEYED_DIMENSIONS)
        )
        store_in_range(mart, materialized_facts_df, live_years(mart), keys=keys_df)
    mart.drop(ARCHIVE)
    mart.commit()
    return mart


def aggregate_sales_by_segment_and_market(mart: Layer) -> DataFrame:
    """Return a mart's yearly totals by channel, customer segment, market and category."""
    facts_df = mart.read(tables.FCT_SALES.name)
    group_attributes = [
        (star.CUSTOMER, "segment"),
        (star.GEOGRAPHY, "market"),
        (star.PRODUCT, "category_name"),
    ]
    for dimension, attribute in group_attributes:
        dimension_df = mart.read(dimension.table.name).select(dimension.key, attribute)
        facts_df = lookup(facts_df, dimension_df, [dimension.key])
    return facts_df.groupBy(
        YEAR, "channel", *(attribute for _, attribute in group_attributes)
    ).agg(
        count("*").alias("fact_rows"),
        count_distinct("customer_surr_id").alias("customer_versions"),
        *sum_money_columns("sales_amount", "total_cost"),
    )


def _build_dimensions(core_tables: Mapping[str, DataFrame]) -> dict[Table, DataFrame]:
    orders_df = core_tables[tables.ORDERS.name]
    subcategories_df = PRODUCT_HIERARCHY.leaves(PRODUCT_HIERARCHY.members(core_tables))
    products_df = lookup(
        core_tables[tables.PRODUCTS.name], subcategories_df, ["subcategory_id"]
    )
    # Only one order without an address is needed, so each task stops scanning at its first match.
    unknown_address_df = (
        orders_df.filter(isnull("address_id")).select("address_id").limit(1)
    )
    geography_df = union_by_name(
        [GEO_HIERARCHY.leaves(GEO_HIERARCHY.members(core_tables)), unknown_address_df]
    )
    return {
        tables.DIM_DATE: star.DATE.build(orders_df),
        tables.DIM_PRODUCT: number_rows(products_df, "product_surr_id", ["product_id"]),
        tables.DIM_CUSTOMER: core_tables[tables.CUSTOMER_VERSIONS.name].withColumn(
            "customer_name", full_name("first_name", "last_name")
        ),
        tables.DIM_GEOGRAPHY: geography_df.withColumn("geography_id", _geography_id()),
        tables.DIM_STORE: core_tables[tables.STORES.name],
        tables.DIM_CASHIER: core_tables[tables.CASHIERS.name],
    }


def _build_facts(
    core_tables: Mapping[str, DataFrame], products_df: DataFrame
) -> DataFrame:
    headers_df = core_tables[tables.ORDERS.name].drop("ta_insert_dt")
    items_df = lookup(
        core_tables[tables.ORDER_ITEMS.name], headers_df, ["order_id"], "inner"
    )
    items_df = lookup(
        items_df, products_df.select("product_id", "product_surr_id"), ["product_id"]
    )
    derived_cols = {
        "sales_id": col("order_item_id"),
        "date_id": date_key("order_date"),
        "geography_id": _geography_id(),
        "total_cost": total_cost(
            *map(col, ("sales_amount", "profit", "shipping_cost"))
        ),
    }
    return conform_to_schema(items_df.withColumns(derived_cols), tables.FCT_SALES)


def _geography_id() -> Column:
    return coalesce("address_id", lit(UNKNOWN_GEOGRAPHY_ID))
