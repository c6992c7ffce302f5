"""Market basket analysis. A basket is one order across both channels, excluding returns."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
)

from tillhouse.operators import baskets
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently


def compute_pair_affinity(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that share at least `min_orders` orders."""
    basket_items = _build_basket_items(sales.withColumn("item", col("product_id")))
    pairs, order_count = run_concurrently(
        sales.sparkSession,
        lambda: baskets.find_frequent_pairs(basket_items, min_orders).toDF(
            "product_a", "product_b", "orders_both", "orders_a", "orders_b"
        ),
        basket_items.select("basket").distinct().count,
    )
    confidence = col("orders_both") / col("orders_a")
    return pairs.withColumns(
        {"confidence": confidence, "lift": confidence * order_count / col("orders_b")}
    )


def compute_copurchase_rank(
    sales: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of products in the co-purchase graph."""
    basket_items = _build_basket_items(sales.withColumn("item", col("product_id")))
    neighbour_counts, scores = run_concurrently(
        sales.sparkSession,
        lambda: baskets.count_neighbours(basket_items),
        lambda: baskets.page_rank(basket_items, iterations, damping),
    )
    return neighbour_counts.join(scores, "item").withColumnRenamed("item", "product_id")


def mine_frequent_subcategory_sets(
    sales: DataFrame, min_orders: int = 5, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Use FP-growth to find sets of two or more sub-categories that meet both thresholds.

    Infrequent items are dropped before baskets are collected into arrays, so basket size is bounded
    by the number of frequent items, regardless of order size.
    """
    item = concat("category", lit("/"), "sub_category")
    basket_items = _build_basket_items(
        sales.withColumn("item", item).dropna(subset="item")
    )
    order_count = basket_items.select("basket").distinct().count()
    threshold = max(min_orders, ceil(order_count * min_support))
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= threshold)
    )
    multi_item_baskets = materialize(
        null_safe_semi_join(basket_items, frequent_items, ["item"])
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .filter("size(items) > 1")
        .select("items")
    )
    multi_item_count = multi_item_baskets.count()
    if multi_item_count < threshold:
        itemsets = multi_item_baskets.withColumn("freq", lit(0).cast("bigint")).limit(0)
    else:
        # FP-growth converts minSupport back to a count by rounding up, hence the 0.5 offset.
        fp_growth = FPGrowth(minSupport=(threshold - 0.5) / multi_item_count)
        itemsets = fp_growth.fit(multi_item_baskets).freqItemsets
    return itemsets.filter("size(items) > 1").select(
        array_join(sort_array("items"), "|").alias("item_set"),
        size("items").alias("set_size"),
        col("freq").alias("basket_count"),
        (col("freq") / max(order_count, 1)).alias("support"),
    )


def _build_basket_items(sales: DataFrame) -> DataFrame:
    return materialize(
        sales.filter("quantity > 0")
        .select(col("order_id").alias("basket"), "item")
        .distinct()
    )
