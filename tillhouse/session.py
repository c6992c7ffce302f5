"""Spark session configuration and helpers for running independent jobs concurrently."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Settings that the jobs rely on and that can be applied to a running session.
RUNTIME_SETTINGS = {
    # A single reseller or store can account for a large share of all lines. Have Spark split skewed
    # join partitions across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_SETTINGS = {
    **RUNTIME_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Both feeds and most jobs in a load generate the same cleansing code; compile it only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session, preserving explicitly set values."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone a session and apply `settings` without affecting the original."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def with_bounded_tasks(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Return `df` in a cloned session with at least one shuffle partition per `rows_per_task` rows.

    By default, Spark sizes tasks by compressed bytes. Short, high-cardinality keys use many times
    that much memory in an aggregation's hash table.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    num_partitions = max(
        df.count() // rows_per_task + 1, spark.sparkContext.defaultParallelism
    )
    shuffle_settings = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # Dropping a view uncaches its plan, so add a dummy column to make it differ from the caller's.
    df.withColumn(view_name, lit(0)).createTempView(view_name)
    try:
        return clone_session(spark, shuffle_settings).table(view_name).drop(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, sharing its memory and local disk."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def parquet_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for Zstandard level 1 (fastest), unless the session sets a codec."""
    if spark.conf.get("spark.sql.parquet.compression.codec", None):
        return {}
    return {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on all items concurrently so that small tables do not wait for large ones."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
