"""Column expressions shared across reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, first, year

from tillhouse.operators.joins import lookup

PRODUCT_GROUP_COLUMNS = ("category_name", "subcategory_name")


def sales_year() -> Column:
    """Return the year of the order date."""
    return year("order_date").alias("sales_year")


def market_column() -> Column:
    """Return the line's market; null is treated as a separate market."""
    return col("geo_market").alias("market")


def line_count() -> Column:
    """Return an aggregate that counts lines, including duplicates."""
    return count("*").alias("line_count")


def distinct_count_columns(*entities: str) -> list[Column]:
    """Return an exact distinct count of `<entity>_id`, aliased `<entity>_count`, per entity."""
    return [
        count_distinct(f"{entity}_id").alias(f"{entity}_count") for entity in entities
    ]


def prior_year_value(column: str, *partition_columns: str) -> Column:
    """Return the previous calendar year's value, assuming one row per partition key and year."""
    prior_year_window = (
        Window.partitionBy(*partition_columns)
        .orderBy("sales_year")
        .rangeBetween(-1, -1)
    )
    return first(column).over(prior_year_window)


def with_product_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add category and sub-category from the product dimension, as line values may have drifted."""
    return lookup(
        sales, products.select("product_id", *PRODUCT_GROUP_COLUMNS), ["product_id"]
    )
