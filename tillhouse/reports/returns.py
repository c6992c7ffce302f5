"""Match returns to their original sales so that net sales are booked in the month of the sale.

Candidate pairs are never enumerated. Sales are aggregated to one row per product, day and order or
customer, and an as-of join finds the latest one on or before each return, regardless of how often
a product or customer occurs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    min_by,
    struct,
    trunc,
    unix_date,
    when,
)

from tillhouse.functions.measures import sum_money
from tillhouse.operators.joins import as_of_join, lookup, null_safe_semi_join
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.layer import Layer

MATCHES, NET_SALES = "return_matches", "net_sales"

_RETURN_SLIP_KEY = ["channel", "order_id", "product_id"]
_LINE_COLUMNS = [
    "channel",
    "row_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "sales_amount",
]


def write_returns(sales: DataFrame, return_slips: DataFrame, location: str) -> Layer:
    """Write the return matches and monthly net sales to a layer."""
    layer = Layer(sales.sparkSession, location)
    with scratch_scope(layer.spark):
        sales = materialize(sales.select(*_LINE_COLUMNS))
        layer.replace(MATCHES, match_returns(sales, return_slips))
        non_returns = sales.filter("quantity >= 0").select(
            trunc("order_date", "month"), "sales_amount"
        )
        booked_amounts = (
            layer.read(MATCHES)
            .select("booked_month", "sales_amount")
            .union(non_returns)
        )
        net_sales = sum_money("sales_amount").alias("month_net_sales")
        layer.replace(NET_SALES, booked_amounts.groupBy("booked_month").agg(net_sales))
    layer.commit()
    return layer


def match_returns(sales: DataFrame, return_slips: DataFrame) -> DataFrame:
    """Match each return to its original sale. `sales` must be valid and materialized.

    The match is the product's latest sale on or before the return date in an order referenced by
    one of its return slips, falling back to the latest such sale to the same customer. Ties are
    broken by the lowest order ID.
    """
    return_lines = sales.filter("quantity < 0")
    sale_lines = sales.filter("quantity > 0")
    return_key = [*_RETURN_SLIP_KEY, "order_date"]
    receipts = (
        return_slips.select(*_RETURN_SLIP_KEY, "receipt_order_id").dropna().distinct()
    )
    returns_with_receipts = materialize(
        return_lines.select(*return_key).distinct().join(receipts, _RETURN_SLIP_KEY)
    )
    latest_first = struct(-unix_date("sale.sale_date"), "sale.sale_order_id")
    receipt_matches = (
        _with_latest_sale(
            returns_with_receipts, "receipt_order_id", sale_lines, "order_id"
        )
        .filter(isnotnull("sale"))
        .groupBy(*return_key)
        .agg(min_by("sale", latest_first).alias("receipt"))
    )
    customer_matches = _with_latest_sale(
        return_lines, "customer_id", sale_lines, "customer_id"
    )
    matched_by = when(isnotnull("receipt"), "receipt").when(
        isnotnull("sale"), "customer"
    )
    sale = coalesce("receipt", "sale")
    return lookup(customer_matches, receipt_matches, return_key).select(
        *_LINE_COLUMNS,
        matched_by.otherwise("none").alias("matched_by"),
        sale["sale_order_id"].alias("sale_order_id"),
        sale["sale_date"].alias("sale_date"),
        trunc(coalesce(sale["sale_date"], "order_date"), "month").alias("booked_month"),
    )


def _with_latest_sale(
    returns: DataFrame, return_join_key: str, sales: DataFrame, sale_join_key: str
) -> DataFrame:
    """Add the latest `sale` on or before each return, matching on product and the join keys."""
    keyed_returns = returns.withColumn("clues", array("product_id", return_join_key))
    sales = sales.withColumn("clues", array("product_id", sale_join_key))
    daily_sales = (
        null_safe_semi_join(sales, keyed_returns.select("clues").distinct(), ["clues"])
        .groupBy("clues", col("order_date").alias("sale_date"))
        .agg(F.min("order_id").alias("sale_order_id"))
        .select(
            "clues", "sale_date", struct("sale_order_id", "sale_date").alias("sale")
        )
    )
    return as_of_join(
        keyed_returns, daily_sales, "clues", "order_date", "sale_date"
    ).drop("clues", "sale_date")
