"""Materialized views maintained incrementally from the staging stream.

A line may arrive years after its order date, so there is no watermark. State bounded by the number
of calendar dates is kept in Spark's state store. State that grows with the number of customers is
kept in the layer's tables.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnull,
    lit,
    quarter,
    sequence,
    window,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import sum_money_columns, sum_columns
from tillhouse.model.lines import cleanse, is_valid_sale, filter_valid_sales
from tillhouse.operators.joins import null_safe_anti_join, never_broadcast
from tillhouse.operators.rows import union_by_name
from tillhouse.reports.common import line_count, market_column
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import is_online
from tillhouse.sources.layer import Layer
from tillhouse.sources.rework import LayerUpsert
from tillhouse.streaming.sink import write_to_layer, write_totals

DAILY_SALES = "daily_sales"
REJECT_RATES = "reject_rates"
PURCHASE_RUNS = "purchase_runs"
CROSS_CHANNEL_VISITS = "cross_channel_visits"

_BUYING_DAYS, _QUARTER = "buying_days", "quarter"


def daily_sales(
    staged: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per order date, channel and market, including late-arriving lines."""
    totals_df = (
        filter_valid_sales(cleanse(staged))
        .groupBy("order_date", "channel", market_column())
        .agg(
            line_count(),
            *sum_columns("quantity"),
            *sum_money_columns("sales_amount", "profit"),
            F.max("ta_insert_dt").alias("last_staged"),
        )
    )
    return write_totals(totals_df, location, DAILY_SALES, every)


def reject_rates(
    staged: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each feed's reject rate over four-week load-time windows that slide by one week."""
    quality_flags_df = cleanse(staged).select(
        "channel",
        "ta_insert_dt",
        isnull("order_date").alias("undated"),
        "bad_number",
        (~is_valid_sale()).alias("unusable"),
    )
    flag_counts = [
        count_if(flag).alias(f"{flag}_lines")
        for flag in ("undated", "bad_number", "unusable")
    ]
    windowed_df = quality_flags_df.groupBy(
        "channel", window("ta_insert_dt", "28 days", "7 days")
    ).agg(
        line_count(),
        *flag_counts,
        (count_if("unusable") / count("*")).alias("unusable_share"),
    )
    rates_df = windowed_df.select(
        "channel",
        col("window.start").cast("date").alias("window_start"),
        *windowed_df.columns[2:],
    )
    return write_totals(rates_df, location, REJECT_RATES, every)


def purchase_runs(
    staged: DataFrame, location: str, max_gap_days: int = 14, every: str | None = None
) -> StreamingQuery:
    """Sessionize each customer's purchases into runs. Late data may extend a run or merge two.

    Each batch is aggregated into single-day runs, then merged with the customer's existing runs.
    """

    def process_batch(layer: Layer, daily_runs_df: DataFrame) -> None:
        upsert = LayerUpsert(layer, daily_runs_df, ["customer_id"])
        runs_df = union_by_name(
            [upsert.stored(PURCHASE_RUNS, daily_runs_df.schema), daily_runs_df]
        )
        upsert.replace(PURCHASE_RUNS, _merge_runs(runs_df, max_gap_days))

    sales_df = filter_valid_sales(cleanse(staged))
    purchases_df = sales_df.select(
        "customer_id", "order_date", "channel", "sales_amount"
    )
    return write_to_layer(
        purchases_df,
        location,
        process_batch,
        condense=_build_single_day_runs,
        every=every,
    )


def cross_channel_visits(
    online: DataFrame,
    offline: DataFrame,
    location: str,
    within_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Append online order dates paired with the customer's store dates up to `within_days` later.

    Either side may arrive first, with unbounded delay, so purchase dates are stored in a table
    partitioned by quarter rather than in stream-stream join state. Each batch's new dates are
    joined with each other and with the stored dates in nearby quarters. An equi-join on customer
    and date avoids skew from high-volume customers.
    """
    key_columns = ["channel", "customer_id", "order_date"]

    def process_batch(layer: Layer, days_df: DataFrame) -> None:
        existing_days_df = layer.read_or_empty(
            _BUYING_DAYS, days_df.schema, _collect_nearby_quarters(days_df, within_days)
        )
        new_days_df = materialize(
            null_safe_anti_join(days_df, existing_days_df, key_columns)
        )
        online_matches_df = _match_cross_channel_visits(
            new_days_df, union_by_name([existing_days_df, new_days_df]), within_days
        )
        offline_matches_df = _match_cross_channel_visits(
            existing_days_df, new_days_df, within_days
        )
        rebalanced_df = new_days_df.select(*key_columns, _quarter_key()).hint(
            "rebalance", _QUARTER
        )
        run_concurrently(
            layer.spark,
            lambda: layer.append(
                CROSS_CHANNEL_VISITS,
                union_by_name([online_matches_df, offline_matches_df]),
            ),
            lambda: layer.append(_BUYING_DAYS, rebalanced_df, _QUARTER),
        )

    purchases_df = union_by_name(
        filter_valid_sales(cleanse(staged)).select(*key_columns)
        for staged in (online, offline)
    )
    return write_to_layer(
        purchases_df,
        location,
        process_batch,
        condense=lambda df: df.distinct(),
        every=every,
    )


def _build_single_day_runs(sales: DataFrame) -> DataFrame:
    order_date = col("order_date")
    return sales.groupBy(
        "customer_id", order_date.alias("first_date"), order_date.alias("last_date")
    ).agg(
        line_count(),
        count_if(is_online()).alias("online_lines"),
        *sum_money_columns("sales_amount"),
    )


def _merge_runs(runs_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each customer's runs that overlap or are at most `max_gap_days` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_date")
    max_previous_date = F.max("last_date").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs_df.withColumn(
            "after_gap", datediff("first_date", max_previous_date) > max_gap_days
        )
        .withColumn("run_no", count_if("after_gap").over(customer_window))
        .groupBy("customer_id", "run_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *sum_columns("line_count", "online_lines"),
            *sum_money_columns("sales_amount"),
        )
        .drop("run_no")
    )


def _match_cross_channel_visits(
    left_df: DataFrame, right_df: DataFrame, within_days: int
) -> DataFrame:
    """Join online purchase dates in `left_df` to offline purchase dates in `right_df`.

    A match is a store purchase by the same customer 0 to `within_days` days after the online order.
    """
    store_days_df = right_df.filter(~is_online()).selectExpr(
        "customer_id", "order_date AS store_date"
    )
    return (
        left_df.filter(is_online())
        .withColumn("days_between", explode(sequence(lit(0), lit(within_days))))
        .withColumn("store_date", date_add("order_date", "days_between"))
        .transform(never_broadcast)
        .join(store_days_df, ["customer_id", "store_date"])
        .selectExpr(
            "customer_id", "order_date AS online_date", "store_date", "days_between"
        )
    )


def _collect_nearby_quarters(days_df: DataFrame, within_days: int) -> list[int]:
    date_range = sequence(
        date_sub("order_date", within_days), date_add("order_date", within_days)
    )
    nearby_dates_df = (
        days_df.select("order_date")
        .distinct()
        .select(explode(date_range).alias("order_date"))
    )
    return [
        row[0] for row in nearby_dates_df.select(_quarter_key()).distinct().collect()
    ]


def _quarter_key() -> Column:
    return (year("order_date") * 10 + quarter("order_date")).alias(_QUARTER)
