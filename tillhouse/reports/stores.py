"""Store and cashier performance reports."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, desc

from tillhouse.functions.measures import sum_money_columns, safe_divide
from tillhouse.operators.joins import lookup, with_group_aggregates
from tillhouse.operators.numbering import with_running_totals
from tillhouse.reports.common import distinct_count_columns, line_count, sales_year
from tillhouse.scratch import materialize


def scorecard(offline_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute yearly store metrics, ranked by sales within each store type. Ties share a rank."""
    store_metrics = (
        offline_sales.dropna(subset="store_id")
        .groupBy("store_id", sales_year())
        .agg(
            count_distinct("order_date").alias("trading_days"),
            *distinct_count_columns("order", "customer", "cashier"),
            *sum_money_columns("sales_amount", "profit"),
            safe_divide(F.sum("sales_amount"), count_distinct("order_id")).alias(
                "average_order_value"
            ),
            count_if(col("quantity") < 0).alias("return_lines"),
        )
    )
    metrics_with_type = materialize(
        lookup(store_metrics, stores.select("store_id", "store_type"), ["store_id"])
    )
    partition_columns = ["store_type", "sales_year"]
    histogram = metrics_with_type.groupBy(*partition_columns, "sales_amount").count()
    cumulative_counts = with_running_totals(
        histogram, [desc("sales_amount")], {"reached": col("count")}, partition_columns
    )
    rank = (col("reached") - col("count") + 1).cast("int")
    ranks = cumulative_counts.select(
        *partition_columns, "sales_amount", rank.alias("rank_in_type")
    )
    return lookup(
        metrics_with_type, ranks, [*partition_columns, "sales_amount"]
    ).select(
        "store_id",
        "sales_year",
        "store_type",
        *store_metrics.columns[2:],
        "rank_in_type",
    )


def cashier_discounts(
    offline_sales: DataFrame, deep_discount_threshold: Decimal = Decimal("0.30")
) -> DataFrame:
    """Compare each cashier's mean discount with that of all other cashiers in the same store."""
    discount = col("discount")
    cashier_totals = materialize(
        offline_sales.dropna(subset=["store_id", "cashier_id"])
        .filter(discount.between(0, 1))
        .groupBy("store_id", "cashier_id")
        .agg(
            line_count(),
            count_if(discount >= deep_discount_threshold).alias("deep_discount_lines"),
            F.sum(discount).alias("granted"),
        )
    )
    with_store_totals = with_group_aggregates(
        cashier_totals,
        ["store_id"],
        store_lines=F.sum("line_count"),
        store_granted=F.sum("granted"),
    )
    peer_lines = col("store_lines") - col("line_count")
    cashier_mean = safe_divide(col("granted"), col("line_count"))
    peer_mean = safe_divide(col("store_granted") - col("granted"), peer_lines)
    return with_store_totals.select(
        "store_id",
        "cashier_id",
        "line_count",
        "deep_discount_lines",
        cashier_mean.alias("mean_discount"),
        peer_lines.alias("peer_lines"),
        peer_mean.alias("peer_mean_discount"),
        safe_divide(cashier_mean, peer_mean).alias("discount_ratio"),
    )
