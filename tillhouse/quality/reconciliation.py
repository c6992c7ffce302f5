"""Reconciliation between layers: skipped updates, rejected rows and mismatched totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    year,
)

from tillhouse.functions.measures import sum_money, sum_money_columns
from tillhouse.model.lines import LOAD_KEY, is_valid_sale
from tillhouse.model.star import Dimension
from tillhouse.model.tables import SALES_YEARS
from tillhouse.operators.dedupe import first_per_key, last_per_key
from tillhouse.operators.joins import (
    KeyBloomFilter,
    null_safe_anti_join,
    bloom_semi_join,
    lookup,
    never_broadcast,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import Feed


def find_skipped_updates(
    records: DataFrame, staged: DataFrame, feed: Feed
) -> DataFrame:
    """Return well-formed records whose `row_id` is staged but that match no staged row exactly.

    `changed_columns` lists the columns in which a record differs from all staged rows with its id.
    """
    fields = array(*feed.columns).alias("fields")
    records_with_id = records.dropna(subset="row_id")
    records = materialize(
        records_with_id.select("file_name", "record_no", "row_id", fields)
    )
    staged_matches = materialize(
        bloom_semi_join(staged, records, ["row_id"]).groupBy("row_id", fields).count()
    )
    staged_counts = staged_matches.groupBy("row_id").agg(
        F.sum("count").alias("staged_rows")
    )
    candidates = KeyBloomFilter(staged_matches, ["row_id"]).candidates(records)
    unmatched = null_safe_anti_join(candidates, staged_matches, ["fields"])
    updates = materialize(
        lookup(unmatched, staged_counts, ["row_id"], "inner").hint("rebalance")
    )
    changes = _find_changed_columns(updates, staged_matches, feed.columns)
    return changes.select(lit(feed.channel).alias("channel"), "*")


def summarize_load_outcomes(lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Count each staging load's lines by outcome, and measure how late accepted lines arrived."""
    outcome = (
        when(isnull("order_date"), "undated")
        .when(
            ~year("order_date").between(SALES_YEARS[0], SALES_YEARS[-1]), "out_of_range"
        )
        .when(is_valid_sale(), "accepted")
        .otherwise("rejected")
    )
    is_accepted = col("outcome") == "accepted"
    delay_days = when(
        is_accepted, datediff(col("ta_insert_dt").cast("date"), "order_date")
    )
    return (
        lines.withColumn("outcome", outcome)
        .groupBy(*LOAD_KEY)
        .agg(
            count("*").alias("staged_lines"),
            *(
                count_if(col("outcome") == name).alias(f"{name}_lines")
                for name in ("undated", "out_of_range", "rejected", "accepted")
            ),
            count_if(delay_days > late_after_days).alias("late_lines"),
            F.max(delay_days).alias("max_delay_days"),
            sum_money(when(is_accepted, col("sales_amount"))).alias("sales_amount"),
        )
    )


def summarize_rejected_facts(validated_facts: DataFrame) -> DataFrame:
    """Count rejected facts and sum their sales by channel and rejection reason.

    A fact is counted under each of its reasons; `sole_reason_rows` counts those with no other.
    """
    reasons = split("reason", ",")
    return (
        validated_facts.select(
            "channel",
            "sales_amount",
            size(reasons).alias("faults"),
            explode(reasons).alias("reason"),
        )
        .groupBy("channel", "reason")
        .agg(
            count("*").alias("rejected_rows"),
            count_if(col("faults") == 1).alias("sole_reason_rows"),
            *sum_money_columns("sales_amount"),
        )
    )


def find_stale_attributes(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Find attributes whose first-seen value, which the dimension keeps, differs from the latest."""
    key = dimension.identity[0]
    attributes = dimension.attributes
    keyed_lines = staged.dropna(subset=key)
    earliest = first_per_key(keyed_lines, [key], ["arrival", *attributes])
    latest = last_per_key(keyed_lines, [key], ["ta_insert_dt", "arrival", *attributes])
    comparisons = arrays_zip(lit(list(attributes)), "kept", array(*attributes))
    return (
        latest.join(earliest.select(key, array(*attributes).alias("kept")), key)
        .select(
            lit(dimension.table.name).alias("table_name"),
            col(key).alias("natural_id"),
            inline(comparisons).alias("column_name", "kept_value", "newest_value"),
            col("ta_insert_dt").alias("last_staged"),
        )
        .filter("NOT kept_value <=> newest_value")
    )


def reconcile_orders(order_items: DataFrame, facts: DataFrame) -> DataFrame:
    """Return orders whose line count or sales differ between the core layer and the mart."""
    layers = {"core": order_items, "mart": facts}
    combined = union_by_name(
        df.select(
            "order_id", lit(1).alias(layer), col("sales_amount").alias(f"{layer}_sales")
        )
        for layer, df in layers.items()
    )
    order_totals = combined.groupBy("order_id").agg(
        *(count(layer).alias(f"{layer}_lines") for layer in layers),
        *sum_money_columns("core_sales", "mart_sales"),
    )
    status = (
        when(col("mart_lines") == 0, "core_only")
        .when(col("core_lines") == 0, "mart_only")
        .otherwise("differs")
    )
    return order_totals.filter(
        "core_lines <> mart_lines OR NOT core_sales <=> mart_sales"
    ).select(
        "order_id",
        status.alias("status"),
        "core_lines",
        "mart_lines",
        "core_sales",
        "mart_sales",
    )


def _find_changed_columns(
    updates: DataFrame, staged_matches: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Replace each record's `fields` with the names of those matching no staged row with its id.

    An id can have many rows on both sides. To avoid a many-to-many join, each value is looked up
    among the distinct staged values for that id and column.
    """
    record_columns = [name for name in updates.columns if name != "fields"]
    exploded_fields = posexplode("fields").alias("position", "value")
    staged_values = never_broadcast(
        bloom_semi_join(staged_matches, updates, ["row_id"])
        .select("row_id", exploded_fields, lit(True).alias("is_staged"))
        .distinct()
    )
    changed_positions = sort_array(
        collect_set(when(isnull("is_staged"), col("position")))
    )
    changed_names = transform(
        changed_positions, lambda position: get(lit(list(column_names)), position)
    )
    return (
        lookup(
            updates.select(*record_columns, exploded_fields),
            staged_values,
            ["row_id", "position", "value"],
        )
        .groupBy(*record_columns)
        .agg(array_join(changed_names, ",").alias("changed_columns"))
    )
