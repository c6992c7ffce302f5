"""Exact co-occurrence metrics for baskets of any size.

Public functions take `basket_items`: a materialized DataFrame of distinct (`basket`, `item`) rows.
Enumerating pairs is quadratic in basket size, so each item's largest baskets are handled separately
with lookups and aggregations. Nothing is capped or dropped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.measures import sum_columns
from tillhouse.operators.joins import (
    SaltedJoin,
    null_safe_anti_join,
    lookup,
    null_safe_semi_join,
    with_group_aggregates,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.scratch import materialize

SMALL_BASKET_THRESHOLD = 32
"""Up to this size, enumerating a basket's pairs is cheaper than handling it separately."""


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, small: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Return the pairs `item` < `partner` whose `shared` basket count is at least `min_baskets`.

    `item_baskets` and `partner_baskets` hold the total basket count of each item.

    Uses prefix filtering: a frequent pair still co-occurs in some basket after each item's
    `min_baskets - 1` largest baskets are excluded. Only these candidate pairs are looked up in the
    excluded baskets.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    frequent_items = materialize(frequent_items)
    sized_items = materialize(
        null_safe_semi_join(_with_basket_sizes(basket_items), frequent_items, ["item"])
    )
    largest_baskets = materialize(
        _get_largest_baskets(sized_items, min_baskets - 1, small)
    )
    prefix_items = _exclude_largest_baskets(sized_items, largest_baskets).drop(
        "largest"
    )
    candidates = materialize(
        _join_basket_partners(prefix_items, prefix_items, small)
        .filter("item < partner")
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
    )
    suffix_matches = _shared_largest_baskets(
        candidates, largest_baskets, sized_items.filter(col("size") > small)
    )
    pairs = (
        union_by_name(
            [
                candidates,
                suffix_matches.select("item", "partner", lit(1).alias("shared")),
            ]
        )
        .groupBy("item", "partner")
        .agg(*sum_columns("shared"))
        .filter(col("shared") >= min_baskets)
    )
    for side in ("item", "partner"):
        pairs = lookup(pairs, frequent_items.toDF(side, f"{side}_baskets"), [side])
    return pairs


def count_neighbours(
    basket_items: DataFrame, num_largest: int = 3, small: int = SMALL_BASKET_THRESHOLD
) -> DataFrame:
    """Count the other items that share a basket with each `item`, as `neighbours`.

    Items without neighbours are omitted. The count is the size of the union of the item's baskets,
    minus one. Items in exactly the same large baskets form a group, whose union size is computed
    once. Small baskets then add the partners whose group shares no large basket with the item's.
    """
    sized_items = materialize(_with_basket_sizes(basket_items))
    large_baskets = sized_items.filter(col("size") > small)
    small_baskets = sized_items.filter(col("size") <= small)
    groups = materialize(_group_by_basket_signature(large_baskets))
    basket_groups = materialize(
        lookup(large_baskets, groups, ["item"]).select("basket", "group").distinct()
    )
    union_sizes = _compute_union_sizes(
        basket_groups.toDF("basket", "item"), num_largest, small
    ).toDF("group", "found")

    pairs = (
        _join_basket_partners(small_baskets, small_baskets, small)
        .select("item", "partner")
        .distinct()
    )
    pairs = lookup(
        lookup(pairs, groups, ["item"]), groups.toDF("partner", "other"), ["partner"]
    )
    return (
        union_by_name(
            [
                lookup(groups, union_sizes, ["group"]),
                _filter_disjoint_pairs(materialize(pairs), basket_groups),
            ]
        )
        .groupBy("item")
        .agg((F.sum(coalesce("found", lit(1))) - 1).alias("neighbours"))
    )


def _group_by_basket_signature(large_baskets: DataFrame) -> DataFrame:
    """Assign each item a `group`: its basket count, a 128-bit basket hash and the group's size.

    The hash is an aggregate, so the baskets of a hot item are never collected in one task.
    """
    hash_halves = (
        bit_xor(xxhash64(lit(half), "basket")).alias(half) for half in ("high", "low")
    )
    signatures = large_baskets.groupBy("item").agg(
        count("*").alias("baskets"), *hash_halves
    )
    signature_columns = ["baskets", "high", "low"]
    with_item_counts = with_group_aggregates(
        signatures, signature_columns, items=count("*")
    )
    return with_item_counts.select(
        "item", struct(*signature_columns, "items").alias("group")
    )


def _filter_disjoint_pairs(pairs: DataFrame, basket_groups: DataFrame) -> DataFrame:
    """Return the `item` of each pair whose `group` and `other` share no basket in `basket_groups`."""
    has_both_groups = isnotnull("group") & isnotnull("other")
    # Groups sort by basket count, so the join expands the group with fewer baskets.
    group_columns = ["group", "other"]
    ordered_pairs = pairs.filter(has_both_groups).select(
        "item", least(*group_columns), greatest(*group_columns)
    )
    ordered_pairs = ordered_pairs.toDF("item", *group_columns)
    probes = lookup(
        basket_groups,
        ordered_pairs.select(*group_columns).distinct(),
        ["group"],
        "inner",
    )
    overlaps = null_safe_semi_join(
        probes, basket_groups.toDF("basket", "other"), ["basket", "other"]
    )
    disjoint_pairs = null_safe_anti_join(
        ordered_pairs, overlaps.select(*group_columns).distinct(), group_columns
    )
    return (
        pairs.filter(~has_both_groups)
        .select("item")
        .union(disjoint_pairs.select("item"))
    )


def _compute_union_sizes(
    basket_groups: DataFrame, num_largest: int, small: int
) -> DataFrame:
    """Count the distinct items across each group's baskets. The `item` column holds the group.

    A group's `num_largest` largest baskets, by group count, form a sequence of steps. The items that
    a `step` adds to the preceding (`covered`) steps are counted once for all groups with the same
    prefix of steps. Only the remaining baskets are enumerated per group.
    """
    sized_groups = materialize(
        with_group_aggregates(basket_groups, ["basket"], size=count("*"))
    )
    large_baskets = sized_groups.filter(col("size") > small)
    largest_baskets = materialize(
        _get_largest_baskets(sized_groups, num_largest, small)
    )

    steps = largest_baskets.select("*", posexplode("largest").alias("position", "step"))
    steps = steps.select(
        "item", "step", F.slice("largest", 1, col("position")).alias("covered")
    )
    shared_probes = (
        steps.select("step", "covered", col("step").alias("basket"))
        .distinct()
        .join(large_baskets.select("basket", "size").distinct(), "basket")
    )
    group_probes = _exclude_largest_baskets(
        sized_groups, largest_baskets
    ).withColumnRenamed("largest", "covered")

    direct_partners = _join_basket_partners(
        group_probes.filter(isnull("covered")), sized_groups, small
    )
    candidates = _join_basket_partners(
        union_by_name([group_probes.dropna(subset="covered"), shared_probes]),
        sized_groups,
        small,
    )
    item_counts = materialize(
        union_by_name(
            [
                direct_partners,
                _exclude_covered_partners(candidates, large_baskets, num_largest),
            ]
        )
        .select("item", "step", "covered", "partner")
        .distinct()
        .groupBy("item", "step", "covered")
        .agg(F.sum("partner.items").alias("found"))
    )
    step_counts = item_counts.filter(isnull("item")).drop("item")
    group_step_counts = lookup(steps, step_counts, ["step", "covered"], "inner")
    return (
        union_by_name([item_counts.filter(isnotnull("item")), group_step_counts])
        .groupBy("item")
        .sum("found")
    )


def page_rank(
    basket_items: DataFrame,
    iterations: int,
    damping: float,
    rows_per_slice: int = 10_000,
) -> DataFrame:
    """Compute PageRank with one edge per shared basket, returning `item`, `link_weight` and `score`.

    Edges are never enumerated. Each item contributes its score per edge to its baskets, and receives
    each basket's total minus its own contribution, so an iteration is linear in `basket_items`.
    Those rows are shuffled once by item and once by basket, with hot keys salted; after that only
    aggregates are shuffled.
    """
    sized_items = materialize(_with_basket_sizes(basket_items))
    weights = (count("*").alias("baskets"), F.sum(col("size") - 1).alias("link_weight"))
    items = materialize(sized_items.groupBy("item").agg(*weights))
    item_count = max(items.count(), 1)
    contribution = col("score") / col("link_weight")
    next_score = (1 - damping) / item_count + damping * F.sum("amount")

    item_join = SaltedJoin(["item"], "baskets", rows_per_slice)
    basket_join = SaltedJoin(["basket"], "size", rows_per_slice)
    senders = item_join.assign(lookup(sized_items, items, ["item"]), "basket").drop(
        "baskets", "link_weight"
    )
    senders = senders.persist()
    receivers = basket_join.assign(sized_items, "item").drop("size").persist()
    scores = items.withColumn("score", lit(1 / item_count))
    try:
        for _ in range(iterations):
            sender_scores = item_join.join(senders, scores)
            basket_totals = sender_scores.groupBy("basket", "size").agg(
                F.sum(contribution).alias("amount")
            )
            self_corrections = scores.withColumn(
                "amount", -contribution * col("baskets")
            )
            scores = materialize(
                union_by_name(
                    [
                        self_corrections,
                        basket_join.join(receivers, basket_totals).select(
                            "item", "amount"
                        ),
                    ]
                )
                .groupBy("item")
                .agg(*sum_columns("baskets", "link_weight"), next_score.alias("score"))
            )
    finally:
        senders.unpersist()
        receivers.unpersist()
    return scores.drop("baskets")


def _with_basket_sizes(basket_items: DataFrame) -> DataFrame:
    """Add each basket's `size` and drop single-item baskets."""
    return with_group_aggregates(basket_items, ["basket"], size=count("*")).filter(
        "size > 1"
    )


def _get_largest_baskets(
    sized_items: DataFrame, num_largest: int, small: int
) -> DataFrame:
    """Return each item's top `num_largest` baskets larger than `small`, in a consistent order.

    Spark applies the rank limit before the shuffle, so a hot item cannot overload a task.
    """
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    return (
        sized_items.filter(col("size") > small)
        .withColumn("rank", row_number().over(size_window))
        .filter(col("rank") <= num_largest)
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("rank", "basket")))["basket"].alias(
                "largest"
            )
        )
    )


def _exclude_largest_baskets(
    sized_items: DataFrame, largest_baskets: DataFrame
) -> DataFrame:
    not_in_largest = isnull("largest") | ~array_contains("largest", col("basket"))
    return lookup(sized_items, largest_baskets, ["item"]).filter(not_in_largest)


def _join_basket_partners(
    probes: DataFrame, sized_items: DataFrame, small: int
) -> DataFrame:
    """Join each probe row to every item in its basket as `partner`, salting large baskets."""
    basket_join = SaltedJoin(["basket"], "size", small)
    partners = basket_join.assign(
        sized_items.withColumnRenamed("item", "partner"), "partner"
    )
    return basket_join.join(partners.drop("size"), probes).drop("size")


def _shared_largest_baskets(
    pairs: DataFrame, largest_baskets: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per pair and shared basket that is among either item's largest baskets."""
    pairs = lookup(pairs, largest_baskets, ["item"])
    pairs = lookup(
        pairs, largest_baskets.toDF("partner", "partner_largest"), ["partner"]
    )
    candidate_baskets = array_distinct(
        flatten(array_compact(array("largest", "partner_largest")))
    )
    shared = pairs.select("item", "partner", explode(candidate_baskets).alias("basket"))
    for side in ("item", "partner"):
        shared = null_safe_semi_join(
            shared, large_baskets.withColumnRenamed("item", side), ["basket", side]
        )
    return shared


def _exclude_covered_partners(
    partners: DataFrame, large_baskets: DataFrame, max_covered: int
) -> DataFrame:
    """Drop rows whose `partner` is in any of their `covered` baskets."""
    partner_baskets = large_baskets.withColumnRenamed("item", "partner")
    for position in range(max_covered):
        probes = partners.withColumn("basket", get("covered", position))
        partners = null_safe_anti_join(probes, partner_baskets, ["basket", "partner"])
    return partners
