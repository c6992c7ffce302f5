"""Approximate reports based on sketches and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    row_number,
    shiftright,
    xxhash64,
)

from tillhouse.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_money_columns,
    sum_columns,
)
from tillhouse.operators.joins import lookup
from tillhouse.reports.common import line_count, market_column, sales_year
from tillhouse.scratch import materialize

_STRATUM_COLUMNS = ("channel", "sales_year")
_HASH_BUCKET_BITS = 16


def monthly_customer_sketches(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of customer ids per month and market.

    At the default precision a sketch takes at most 16 KiB and has a standard error of 0.8%.
    """
    # Hash the ids first: sketches ignore empty strings, which are valid ids here.
    sketch = hll_sketch_agg(xxhash64("customer_id"), precision)
    return sales.groupBy(
        sales_year(), month("order_date").alias("sales_month"), market_column()
    ).agg(line_count(), sketch.alias("customers"))


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers overall (`depth` 0), per year (1) and per year and market (2)."""
    merged = sketches.rollup("sales_year", "market").agg(
        (2 - bit_count(grouping_id())).alias("depth"),
        *sum_columns("line_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )
    return merged.select(
        "depth", "sales_year", "market", "line_count", "customer_estimate"
    )


def order_value_quantiles(
    sales: DataFrame,
    percentiles: tuple[int, ...] = (25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate order value percentiles per channel and year, within `1 / accuracy` rank error."""
    # The quantile summary stores doubles, which represent whole cents exactly.
    cents = (col("sales_amount") * 100).cast("bigint")
    quantiles = percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        _aggregate_orders(sales)
        .groupBy(*_STRATUM_COLUMNS)
        .agg(count("*").alias("order_count"), quantiles.alias("cents"))
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "cents")).alias(
                "pct", "value"
            ),
        )
        .withColumn(
            "order_value",
            (col("value").cast(MONEY_TOTAL_TYPE) / 100).cast(MONEY_TOTAL_TYPE),
        )
        .select(*_STRATUM_COLUMNS, "pct", "order_count", "order_value")
    )


def audit_sample(sales: DataFrame, one_in: int = 100, seed: int = 2028) -> DataFrame:
    """Sample exactly one in `one_in` whole orders, rounded up, stratified by channel and year.

    The orders with the lowest seeded hashes are selected, so the sample is independent of input
    partitioning. The top hash bits split each stratum into evenly sized buckets. Cumulative counts
    identify the buckets that contribute to the sample; only those are sorted, each in its own
    window partition.
    """
    order_hash = xxhash64(lit(seed), *_STRATUM_COLUMNS, "order_id")
    orders = materialize(_aggregate_orders(sales)).withColumns(
        {"ticket": order_hash, "lot": shiftright(order_hash, 64 - _HASH_BUCKET_BITS)}
    )
    stratum_window = Window.partitionBy(*_STRATUM_COLUMNS)
    sample_size = ceil(col("stratum_orders") / one_in)
    sampled_buckets = (
        orders.groupBy(*_STRATUM_COLUMNS, "lot")
        .count()
        .withColumn("stratum_orders", F.sum("count").over(stratum_window))
        .withColumn(
            "earlier", F.sum("count").over(stratum_window.orderBy("lot")) - col("count")
        )
        .filter(col("earlier") < sample_size)
    )
    bucket_window = Window.partitionBy(*_STRATUM_COLUMNS, "lot").orderBy(
        "ticket", "order_id"
    )
    return (
        lookup(
            orders, materialize(sampled_buckets), [*_STRATUM_COLUMNS, "lot"], "inner"
        )
        .withColumn("draw_no", col("earlier") + row_number().over(bucket_window))
        .filter(col("draw_no") <= sample_size)
        .select(
            *_STRATUM_COLUMNS,
            "draw_no",
            "stratum_orders",
            "order_id",
            "line_count",
            "sales_amount",
        )
    )


def _aggregate_orders(sales: DataFrame) -> DataFrame:
    return sales.groupBy("channel", sales_year(), "order_id").agg(
        line_count(), *sum_money_columns("sales_amount")
    )
