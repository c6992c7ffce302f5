"""Streaming loads for staging, the fact table, the product table and customer history.

`staged` is a streaming union of the staging tables, as returned by `read_staging_stream`.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import customers, star
from tillhouse.model.lines import (
    MEASURES,
    LINEAGE_COLUMNS,
    cleanse,
    union_channels,
    filter_valid_sales,
    filter_within_bounds,
)
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.rows import union_by_name
from tillhouse.plans.history import rebuild_versions
from tillhouse.plans.staging import load_arrivals
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import apply_runtime_settings, run_concurrently
from tillhouse.sources.facts import LAST_SALES_ID, store_facts
from tillhouse.sources.feeds import CUSTOMER_COLUMNS, FEEDS, Feed
from tillhouse.sources.files import stream_reader
from tillhouse.sources.layer import Layer
from tillhouse.sources.rework import LayerUpsert
from tillhouse.sources.staging import StagingTable
from tillhouse.streaming.sink import start, write_to_layer

DEFERRED_LINES = "parked_lines"
LATEST_PRODUCTS = "latest_products"
PRODUCT_ATTRIBUTES = ("product_name", "product_supplier", "category", "sub_category")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_staging_stream(
    spark: SparkSession,
    staging_path: str,
    *feeds: Feed,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the staging tables of the given feeds (both by default) as a single stream."""
    apply_runtime_settings(spark)
    tables = (StagingTable(spark, staging_path, feed) for feed in feeds or FEEDS)
    return union_channels(
        {table.feed: table.read_stream(max_bytes_per_batch) for table in tables}
    )


def stage_feed(
    spark: SparkSession,
    feed: Feed,
    landing_path: str,
    staging_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stage deliveries as they arrive in the landing area. Each must be moved in atomically.

    IDs are deduplicated against the staging table rather than streaming state, so they never
    expire. The stream carries only file paths; the records are processed by the batch load logic.
    """
    table = StagingTable(spark, staging_path, feed)

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            load_arrivals(table, landing_path, materialize(batch_df, spark))

    reader = stream_reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.load(landing_path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("source_file")
    )
    checkpoint_path = f"{staging_path}/_checkpoint-{feed.name}"
    return start(files_df.writeStream.foreachBatch(load_batch), checkpoint_path, every)


def append_facts(
    staged: DataFrame,
    location: str,
    dimensions: Mapping[str, DataFrame],
    every: str | None = None,
) -> StreamingQuery:
    """Append valid sales to the fact table, deferring lines that fail a dimension lookup.

    A deferred line keeps its assigned `sales_id`, and its `status` names the unmatched dimension.
    """

    def process_batch(layer: Layer, batch_df: DataFrame) -> None:
        last_id = layer.progress.get(LAST_SALES_ID, 0)
        keyed_df = number_rows(
            star.attach_keys(batch_df, dimensions), "sales_id", after=last_id
        )
        _append_or_defer(layer, keyed_df, layer.append)
        layer.progress[LAST_SALES_ID] = last_id + keyed_df.count()

    natural_key_columns = (
        name for dimension in star.MEMBER_DIMENSIONS for name in dimension.identity
    )
    sales_df = filter_valid_sales(cleanse(staged)).select(
        *LINEAGE_COLUMNS, "order_id", "order_date", *natural_key_columns, *MEASURES
    )
    return write_to_layer(sales_df, location, process_batch, every=every)


def retry_deferred_lines(layer: Layer, dimensions: Mapping[str, DataFrame]) -> None:
    """Move deferred lines whose keys now resolve against `dimensions` into the fact table.

    Call this only while no stream is writing to the layer.
    """
    if DEFERRED_LINES in layer:
        key_columns = (dimension.key for dimension in star.KEYED_DIMENSIONS)
        with scratch_scope(layer.spark):
            keyed_df = star.attach_keys(
                layer.read(DEFERRED_LINES).drop(*key_columns), dimensions
            )
            _append_or_defer(layer, materialize(keyed_df), layer.replace)
        layer.commit()


def upsert_products(
    staged: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each product's attributes from its latest load, even if loads arrive out of order."""

    def deduplicate_products(df: DataFrame) -> DataFrame:
        load_age = lit("9999-12-31").cast("timestamp_ntz") - col("last_staged")
        return first_per_key(
            df.withColumn("age", load_age),
            ["product_id"],
            ["age", "arrival", *PRODUCT_ATTRIBUTES],
            first_staged=F.min("first_staged"),
            last_staged=F.max("last_staged"),
        ).drop("age")

    def process_batch(layer: Layer, changes_df: DataFrame) -> None:
        upsert = LayerUpsert(layer, changes_df, ["product_id"])
        existing_df = upsert.stored(LATEST_PRODUCTS, changes_df.schema)
        upsert.replace(
            LATEST_PRODUCTS,
            deduplicate_products(union_by_name([existing_df, changes_df])),
        )

    products_df = staged.dropna(subset=["product_id", "product_name"]).select(
        "product_id",
        "arrival",
        *PRODUCT_ATTRIBUTES,
        col("ta_insert_dt").alias("first_staged"),
        col("ta_insert_dt").alias("last_staged"),
    )
    return write_to_layer(
        products_df, location, process_batch, condense=deduplicate_products, every=every
    )


def maintain_history(
    staged: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain SCD Type 2 customer history. Late data may split, shift or merge versions."""

    def process_batch(layer: Layer, observations_df: DataFrame) -> None:
        rebuild_versions(
            layer,
            LayerUpsert(layer, observations_df, ["customer_id"]),
            observations_df,
            datetime.now(),
        )

    lines_df = filter_within_bounds(cleanse(staged)).select(
        *CUSTOMER_COLUMNS, "order_date", "channel", "arrival"
    )
    return write_to_layer(
        lines_df, location, process_batch, condense=customers.observations, every=every
    )


def _append_or_defer(
    layer: Layer, keyed_df: DataFrame, write_deferred: Callable[[str, DataFrame], None]
) -> None:
    missing_key_statuses = (
        when(isnull(dimension.key), dimension.table.name.replace("dim_", "no_"))
        for dimension in star.KEYED_DIMENSIONS
    )
    flagged_df = keyed_df.withColumn("status", coalesce(*missing_key_statuses))
    run_concurrently(
        layer.spark,
        lambda: store_facts(
            layer, flagged_df.filter(isnull("status")), append=True, clustered=False
        ),
        lambda: write_deferred(DEFERRED_LINES, flagged_df.filter(isnotnull("status"))),
    )
