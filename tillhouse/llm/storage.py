"""Direct file I/O from Spark tasks, on storage shared by all executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillhouse.sources.files import Folder


def create_empty_folder(spark: SparkSession, location: str) -> Folder:
    """Create a job's output folder, raising `FileExistsError` if it exists and is not empty."""
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"{location} is not empty")
    folder.create()
    return Folder(spark, folder.qualified)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so a retried task replaces its output."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted filesystem are memory-mapped."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
