"""Lightweight metadata operations on any file system accessible to Spark."""

from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


class Folder:
    """A location on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}")

    @cached_property
    def hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.location)

    @cached_property
    def filesystem(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified URI, for processes that lack Spark's default file system settings."""
        return self.filesystem.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def create(self) -> None:
        self.filesystem.mkdirs(self.hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the names of entries under this folder that match a glob, sorted by path."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in path order without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self.filesystem.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        stream = self.filesystem.create((self / name).hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: "Folder") -> None:
        """Publish this path with a single rename to `target`, which must not already exist."""
        self.filesystem.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(
                f"Another writer has already published {target.location}"
            )

    def _glob(self, pattern: str):
        return self.filesystem.globStatus((self / pattern).hadoop_path) or []


def stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that ignores file age, since renamed files keep their mtime."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )
