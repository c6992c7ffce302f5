"""Replay stored tables through a streaming job in chunks, to test it on real data.

The job stops after each chunk and restarts from its checkpoint for the next.
"""

from collections.abc import Callable
from datetime import datetime
from itertools import batched, pairwise, product
from math import ceil

from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tillhouse.dataset import Dataset
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.plans.drills import copy_feed
from tillhouse.scratch import new_scratch_location, scratch_scope
from tillhouse.session import map_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.files import Folder
from tillhouse.sources.landing import delivery_folder, list_deliveries
from tillhouse.sources.layer import Layer
from tillhouse.sources.staging import PendingLoad, StagingTable
from tillhouse.streaming.loads import stage_feed


def replay_staging(
    dataset: Dataset, job: Callable[[str, str], StreamingQuery], num_chunks: int = 3
) -> Layer:
    """Copy staging in load-time order, running `job(staging_path, output_path)` per chunk."""
    spark = dataset.spark
    output_path = new_scratch_location(dataset.spark, "stream")
    with scratch_scope(spark):
        staging_path = new_scratch_location(spark, "staging")
        for loads in batched(
            _prepare_loads(dataset, staging_path, num_chunks), len(FEEDS)
        ):
            for load in loads:
                load.commit()
            job(staging_path, output_path).awaitTermination()
    return Layer(spark, output_path)


def replay_deliveries(
    dataset: Dataset, feed: Feed, staging_path: str, num_chunks: int = 2
) -> StagingTable:
    """Replay a feed's deliveries in time order through a landing area into a copy of staging."""
    spark = dataset.spark
    source_path = copy_feed(dataset, feed, staging_path)
    landing_path = new_scratch_location(spark, "landing")
    deliveries = list_deliveries(spark, source_path)
    for chunk in batched(deliveries, ceil(len(deliveries) / num_chunks) or 1):
        for delivered_at in chunk:
            target = Folder(spark, delivery_folder(landing_path, delivered_at))
            Folder(spark, delivery_folder(source_path, delivered_at)).publish_as(target)
        stage_feed(spark, feed, landing_path, staging_path).awaitTermination()
    return StagingTable(spark, staging_path, feed)


def _prepare_loads(
    dataset: Dataset, staging_path: str, num_chunks: int
) -> list[PendingLoad]:
    """Split staging at load-time quantiles and write one uncommitted load per period and feed."""
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    upper_bounds = (
        dataset.staged().agg(percentile_approx("ta_insert_dt", quantiles)).first()[0]
        or []
    )
    periods = pairwise([datetime.min, *upper_bounds[:-1], datetime.max])

    def prepare_load(
        period_and_feed: tuple[tuple[datetime, datetime], Feed],
    ) -> PendingLoad:
        (start, end), feed = period_and_feed
        staged_at = col("ta_insert_dt")
        in_period = (staged_at >= timestamp_ntz_literal(start)) & (
            staged_at < timestamp_ntz_literal(end)
        )
        load = PendingLoad(StagingTable(dataset.spark, staging_path, feed), "import")
        load.write_rows(dataset.staging(feed).filter(in_period))
        return load

    return map_concurrently(dataset.spark, prepare_load, product(periods, FEEDS))
