"""Helpers for running this package's Python code on Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tillhouse.llm.arrays import flatten_binary, chunk_by_size
from tillhouse.scratch import get_run_folder
from tillhouse.session import apply_runtime_settings

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_app_ids: set[str] = set()
_prepare_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size unless already configured."""
    apply_runtime_settings(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(8 << 20))
    app_id = spark.sparkContext.applicationId
    with _prepare_lock:
        if app_id not in _prepared_app_ids:
            folder = get_run_folder(spark)
            zip_name = f"tillhouse-{app_id}.zip"
            folder.write_bytes(zip_name, _zip_library())
            spark.sparkContext.addPyFile((folder / zip_name).qualified)
            _prepared_app_ids.add(app_id)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()


def encode_utf8(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text_column).cast("string"), lit("")).cast("binary")


def apply_text_udf(
    spark: SparkSession,
    text_column: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = 1 << 20,
) -> Column:
    """Apply `batch_fn` as an Arrow UDF to a column's UTF-8 bytes, in chunks of whole texts.

    Only the text column leaves the JVM, and invalid UTF-8 is replaced with U+FFFD. Working memory
    scales with `chunk_bytes` or the longest text, whichever is larger.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        sizes = np.diff(flatten_binary(texts)[1])
        result = pa.concat_arrays(
            [batch_fn(texts[chunk]) for chunk in chunk_by_size(sizes, chunk_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return result

    prepare_session(spark)
    # Mark as nondeterministic, or the optimizer may copy the UDF into a filter and evaluate it twice.
    text_udf = arrow_udf(process_batch, result_type).asNondeterministic()
    return text_udf(
        make_valid_utf8(encode_utf8(text_column).cast("string")).cast("binary")
    )
