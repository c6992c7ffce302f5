"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import parquet_compression_options, is_local_mode
from tillhouse.sources.files import Folder

_run_folders: dict[str, Folder] = {}
_run_folders_lock = threading.Lock()
_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if location := configured_dir or spark.sparkContext.getCheckpointDir():
        return location
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def get_run_folder(spark: SparkSession) -> Folder:
    """Get or create this process's folder in the checkpoint directory. It is deleted on exit."""
    location = _get_checkpoint_dir(spark)
    with _run_folders_lock:
        if location not in _run_folders:
            folder = Folder(spark, location) / f"tillhouse-{uuid.uuid4().hex}"
            folder.create()
            folder.filesystem.deleteOnExit(folder.hadoop_path)
            _run_folders[location] = folder
        return _run_folders[location]


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """A new location under `spark.checkpoint.dir`, kept until its scope or the process ends."""
    parent = _scope.get() or get_run_folder(spark)
    return f"{parent.location}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder within the block and delete it on exit.

    Jobs that persist their output use this so long-running streams do not accumulate scratch files.
    """
    scope_folder = Folder(spark, new_scratch_location(spark, "job"))
    token = _scope.set(scope_folder)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_folder.filesystem.delete(scope_folder.hadoop_path, True)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, allows downstream column pruning, and gives the optimizer accurate
    sizes for broadcast decisions. The result is bound to `spark`, which defaults to the session of
    `df`. `dense` enables stronger compression, intended for full copies of large tables.
    """
    return materialize_at(
        df, new_scratch_location(spark or df.sparkSession, "rows"), spark, dense
    )


def materialize_at(
    df: DataFrame, location: str, spark: SparkSession | None = None, dense: bool = False
) -> DataFrame:
    """Like `materialize`, but write to `location`, which must not already exist."""
    df.write.options(
        **(parquet_compression_options(df.sparkSession) if dense else {})
    ).parquet(location)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(location)
