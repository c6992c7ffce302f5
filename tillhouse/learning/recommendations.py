"""Product recommendations based on sub-category affinity and product popularity.

The model assumes that a customer picks a product group (the `shelf` column), then a product within
it in proportion to its buyer count. The groups are the sub-categories, weighted by the customer's
purchases in each, plus a global group containing all products.

This avoids scoring every customer against every product. The `top` unpurchased products must rank
within the first `top + owned` of one of the customer's groups, so scoring only those candidates
gives the exact result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from tillhouse.operators.joins import null_safe_anti_join, lookup, with_group_aggregates
from tillhouse.operators.numbering import with_running_totals
from tillhouse.operators.rows import repartition_for_fanout
from tillhouse.scratch import materialize

_GLOBAL_GROUP = ""
_POSITIONS_PER_ROW = 1024


def recommend(
    sales: DataFrame, before_year: int, top: int = 10, prior_purchases: float = 10.0
) -> DataFrame:
    """Return the `top` unpurchased products that each customer is most likely to buy next.

    Only order lines dated before `before_year` are used. The global group has a pseudo-count of
    `prior_purchases`, so it matters most for customers with little purchase history.
    """
    train_df = sales.filter((col("quantity") > 0) & (year("order_date") < before_year))
    group = F.max(concat("category", lit("/"), "sub_category")).alias("group")
    purchases = materialize(train_df.groupBy("customer_id", "product_id").agg(group))
    products = materialize(_compute_popularity(purchases))
    purchase_counts = materialize(
        lookup(purchases.drop("group"), products, ["product_id"])
        .withColumn("shelf", _explode_groups())
        .groupBy("customer_id", "shelf")
        .agg(count("*").alias("owned"))
    )

    is_global_group = col("shelf") == _GLOBAL_GROUP
    affinity = when(is_global_group, 0).otherwise(col("owned") / col("shelf_buyers"))
    raw_score = col("buyers") * (affinity + prior_purchases / max(purchases.count(), 1))
    candidates = (
        lookup(
            _generate_candidate_positions(purchase_counts, top),
            _rank_products_by_group(products),
            ["shelf", "position"],
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max(raw_score).alias("appeal"))
        .dropna(subset="appeal")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("appeal"), "product_id"
    )
    probability = col("appeal") / (col("owned") + prior_purchases)
    return (
        null_safe_anti_join(candidates, purchases, ["customer_id", "product_id"])
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .join(purchase_counts.filter(is_global_group), "customer_id")
        .select("customer_id", "rank_no", "product_id", probability.alias("score"))
    )


def _compute_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's count of `buyers` and its most frequent `group`."""
    most_frequent_group = F.max(struct("count", "group"))["group"]
    return (
        purchases.groupBy("product_id", "group")
        .count()
        .groupBy("product_id")
        .agg(F.sum("count").alias("buyers"), most_frequent_group.alias("group"))
    )


def _rank_products_by_group(products: DataFrame) -> DataFrame:
    """Add the popularity rank per group (`position`) and the group's total (`shelf_buyers`)."""
    group_products = products.withColumn("shelf", _explode_groups())
    group_products = with_group_aggregates(
        group_products, ["shelf"], shelf_buyers=F.sum("buyers")
    )
    popularity_order = [desc("buyers"), "product_id"]
    return with_running_totals(
        group_products, popularity_order, {"position": lit(1)}, within=["shelf"]
    )


def _generate_candidate_positions(purchase_counts: DataFrame, top: int) -> DataFrame:
    """Generate positions 1 to `owned + top` per group, chunked to avoid skew from resellers."""
    first_position = col("first_position")
    last_position = col("owned") + top
    stride = lit(_POSITIONS_PER_ROW).cast("bigint")
    ranges = purchase_counts.withColumn(
        "first_position", explode(sequence(lit(1), last_position, stride))
    )
    position = explode(
        sequence(first_position, least(last_position, first_position + stride - 1))
    )
    return repartition_for_fanout(
        ranges, "customer_id", "shelf", first_position
    ).withColumn("position", position)


def _explode_groups() -> Column:
    return explode(array_compact(array(lit(_GLOBAL_GROUP), "group")))
