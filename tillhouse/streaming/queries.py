"""Named queries that replay a dataset through a streaming job and return the job's output."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.dataset import Dataset, split_by_load_time
from tillhouse.defaults import CUTOFF
from tillhouse.functions.measures import sum_money_columns
from tillhouse.model import star
from tillhouse.model.customers import TRACKED_COLUMNS
from tillhouse.model.tables import FCT_SALES
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.history import HISTORY
from tillhouse.reports.common import line_count, sales_year
from tillhouse.scratch import new_scratch_location
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import FEEDS, OFFLINE, ONLINE, Feed
from tillhouse.sources.layer import Layer
from tillhouse.sources.rework import read_current_rows
from tillhouse.streaming import loads, views
from tillhouse.streaming.replay import replay_deliveries, replay_staging


def stream_stage_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into staging and reconcile record counts for each delivery."""
    dataset = Dataset(spark, data_dir)
    staging_path = new_scratch_location(spark, "staging")

    def reconcile_feed(feed: Feed) -> DataFrame:
        by_delivery = dataset.records(feed).groupBy(
            lit(feed.channel).alias("channel"), "delivered_at"
        )
        counts_df = by_delivery.agg(
            count_if(col("record_no") != 1).alias("data_records")
        )
        return lookup(
            counts_df,
            replay_deliveries(dataset, feed, staging_path).load_report(),
            ["delivered_at"],
        )

    skipped_count = (
        col("data_records") - col("malformed_records") - col("appended_rows")
    )
    reconciliation_df = union_by_name(map_concurrently(spark, reconcile_feed, FEEDS))
    return reconciliation_df.fillna(0).withColumn("skipped_records", skipped_count)


def stream_fact_append(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Stream all lines against the dimensions as of `cutoff`; count appended and deferred lines."""
    return _summarise_fact_outcomes(_stream_facts(spark, data_dir, cutoff))


def parked_lines_release(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Summarise the streamed facts after retrying deferred lines against up-to-date dimensions."""
    layer = _stream_facts(spark, data_dir, cutoff)
    current_dimensions = star.build_dimensions(
        Dataset(spark, data_dir).staged(), star.KEYED_DIMENSIONS
    )
    loads.retry_deferred_lines(layer, current_dimensions)
    return _summarise_fact_outcomes(layer)


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attributes of each product, as maintained by the streaming upsert."""
    layer = _replay(spark, data_dir, loads.upsert_products)
    return read_current_rows(layer, loads.LATEST_PRODUCTS).drop("arrival")


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history built from a stream of out-of-order lines."""
    history_df = read_current_rows(
        _replay(spark, data_dir, loads.maintain_history), HISTORY
    )
    return history_df.select(
        "customer_id", *TRACKED_COLUMNS, "start_dt", "end_dt", "is_active"
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed daily totals per channel and market, including late-arriving lines."""
    return _replay(spark, data_dir, views.daily_sales).read(views.DAILY_SALES)


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's reject rate over sliding four-week windows of load time."""
    return _replay(spark, data_dir, views.reject_rates).read(views.REJECT_RATES)


def stream_purchase_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's purchases into runs, using a two-week inactivity gap."""
    return read_current_rows(
        _replay(spark, data_dir, views.purchase_runs), views.PURCHASE_RUNS
    )


def stream_cross_channel_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both streams to find customers who buy in store within a week after an online order."""

    def start_query(staging_path: str, output_path: str) -> StreamingQuery:
        online_df, offline_df = (
            loads.read_staging_stream(spark, staging_path, feed)
            for feed in (ONLINE, OFFLINE)
        )
        return views.cross_channel_visits(online_df, offline_df, output_path)

    return replay_staging(Dataset(spark, data_dir), start_query).read(
        views.CROSS_CHANNEL_VISITS
    )


def _replay(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], StreamingQuery]
) -> Layer:
    def start_query(staging_path: str, output_path: str) -> StreamingQuery:
        return job(loads.read_staging_stream(spark, staging_path), output_path)

    return replay_staging(Dataset(spark, data_dir), start_query)


def _stream_facts(spark: SparkSession, data_dir: str, cutoff: datetime) -> Layer:
    before_cutoff_df, _ = split_by_load_time(Dataset(spark, data_dir).staged(), cutoff)
    dimensions = star.build_dimensions(before_cutoff_df, star.KEYED_DIMENSIONS)
    return _replay(spark, data_dir, partial(loads.append_facts, dimensions=dimensions))


def _summarise_fact_outcomes(layer: Layer) -> DataFrame:
    appended_df = layer.read(FCT_SALES.name).withColumn("status", lit("appended"))
    deferred_df = layer.read(loads.DEFERRED_LINES).select("*", sales_year())
    return (
        union_by_name([appended_df, deferred_df])
        .groupBy("sales_year", "channel", "status")
        .agg(line_count(), *sum_money_columns("sales_amount"))
    )
