"""Streaming sinks that write micro-batches to a layer with exactly-once semantics."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import SHUFFLE_PARTITIONS, clone_session
from tillhouse.sources.layer import Layer

_LAST_BATCH_KEY = "last_batch"


def start(
    writer: DataStreamWriter, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval, such as "5 minutes".

    Without an interval, the query processes all available data and then stops.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def write_totals(
    totals_df: DataFrame,
    location: str,
    name: str,
    every: str | None = None,
    partitions: int = 8,
) -> StreamingQuery:
    """Write a bounded-size streaming aggregate to a table, replacing it on every micro-batch.

    Each batch commits one state store per shuffle partition, however small the state is. The query
    therefore runs in a cloned session with few partitions, and is passed to it via a temp view.
    """
    spark = totals_df.sparkSession
    view_name = f"totals_{uuid.uuid4().hex}"
    totals_df.createTempView(view_name)
    totals_df = clone_session(spark, {SHUFFLE_PARTITIONS: str(partitions)}).table(
        view_name
    )
    spark.catalog.dropTempView(view_name)

    def commit_batch(batch_df: DataFrame, _: int) -> None:
        layer = Layer(spark, location)
        layer.replace(name, batch_df)
        layer.commit()

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(commit_batch)
    return start(writer, f"{location}/_checkpoint", every)


def write_to_layer(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[Layer, DataFrame], None],
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stateless query that writes to the layer at `location` using `process_batch`.

    Each micro-batch is transformed by `condense` and materialized, so `process_batch` can read it
    repeatedly. The batch ID is committed atomically with the tables, so an already committed batch
    is skipped if it is replayed after a restart.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        layer = Layer(spark, location)
        if batch_id > layer.progress.get(_LAST_BATCH_KEY, -1):
            with scratch_scope(spark):
                # Read back in the caller's session; the streaming session has no AQE skew handling.
                process_batch(layer, materialize(condense(batch_df), spark))
            layer.progress[_LAST_BATCH_KEY] = batch_id
            layer.commit()

    writer = stream_df.writeStream.foreachBatch(commit_batch)
    return start(writer, f"{location}/_checkpoint", every)
