"""A feed's append-only staging table.

This is a plain Parquet table with one subfolder per load. Each load is written to a hidden folder,
along with its quarantined records and a marker file per delivery, and then renamed. Batch and
streaming readers therefore never see a partial load. This requires a single writer and, like
streaming checkpoints, a file system with atomic directory renames.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.operators.rows import union_by_name
from tillhouse.schema import empty_dataframe
from tillhouse.scratch import materialize_at
from tillhouse.sources.feeds import Feed
from tillhouse.sources.files import Folder, stream_reader

_LOAD_MARKER_FORMAT = "_loaded-%Y%m%d-%H%M%S-%f"
# Table scans ignore everything under a folder whose name starts with an underscore.
_QUARANTINE_PATH = "_quarantine/records"
_QUARANTINE_COLUMNS = {
    "source_file": "string",
    "record_no": "long",
    "reason": "string",
    "record_text": "string",
}
_FILE_NAMES_PATH = "_files/names"


class StagingTable:
    """The table `stg_<feed>.parquet` in a staging location."""

    def __init__(self, spark: SparkSession, location: str, feed: Feed):
        self.spark = spark
        self.feed = feed
        self.folder = Folder(spark, location) / f"{feed.staging_table}.parquet"

    def read(self) -> DataFrame:
        """Read all staged rows. Fails on a missing table so a wrong path cannot empty the mart."""
        return self._scan(self.spark.read)

    def read_or_empty(self) -> DataFrame:
        """Read all staged rows, or return an empty DataFrame if the table does not exist yet."""
        return (
            self.read()
            if self.folder.exists()
            else empty_dataframe(self.spark, self.feed.staging_schema)
        )

    def read_stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Read the staged rows as a stream that picks up new loads."""
        return self._scan(stream_reader(self.spark, max_bytes_per_batch))

    def read_delivered(self) -> DataFrame:
        """Read the rows appended by deliveries, excluding imported rows."""
        return self._read_loads("rows", self.feed.staging_schema)

    def read_quarantine(self) -> DataFrame:
        """Read all malformed records with their source position, raw text and rejection reason."""
        schema = self.feed.staging_schema
        for name, data_type in _QUARANTINE_COLUMNS.items():
            schema.add(name, data_type)
        return self._read_loads(_QUARANTINE_PATH, schema)

    def load_report(self) -> DataFrame:
        """Count quarantined records and appended rows for each loaded delivery."""
        appended_df = self.read_delivered().select(
            "ta_insert_dt", isnull("row_id").alias("no_id")
        )
        return (
            union_by_name(
                [appended_df, self.read_quarantine().select("ta_insert_dt", "reason")]
            )
            .groupBy(col("ta_insert_dt").alias("delivered_at"))
            .agg(
                count("reason").alias("malformed_records"),
                count("no_id").alias("appended_rows"),
                count_if("no_id").alias("appended_without_id"),
            )
        )

    def loaded_deliveries(self) -> set[datetime]:
        """Return the load times of all committed deliveries."""
        return {
            datetime.strptime(name, _LOAD_MARKER_FORMAT)
            for name in self.folder.names("[^_]*/_loaded-*")
        }

    def loaded_files(self) -> DataFrame:
        """Return each `source_file` from which a committed load ingested records."""
        return self._read_loads(
            _FILE_NAMES_PATH, StructType().add("source_file", "string")
        )

    def import_rows(self, df: DataFrame) -> None:
        """Append rows that were staged elsewhere, without transforming them."""
        load = PendingLoad(self, "import")
        load.write_rows(df)
        load.commit()

    def succeed(self, previous_table: "StagingTable", df: DataFrame) -> None:
        """Initialize this table with `df` as a replacement for `previous_table`.

        Delivery markers are copied over so that those deliveries are not loaded again.
        """
        if self.folder.names("[^_.]*"):
            raise FileExistsError(f"{self.folder.location} already holds rows")
        load = PendingLoad(self, "import")
        load.write_rows(df)
        load.mark_deliveries(previous_table.loaded_deliveries())
        load.commit()

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.schema(self.feed.staging_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.location)

    def _read_loads(self, subpath: str, schema: StructType) -> DataFrame:
        paths = [
            (self.folder / load_dir / subpath).location
            for load_dir in self.folder.names("load-*")
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


class PendingLoad:
    """An in-progress load that is invisible to readers until `commit` is called."""

    def __init__(self, table: StagingTable, kind: str = "load"):
        name = f"{kind}-{uuid.uuid4().hex}"
        self._columns = table.feed.staging_schema.names
        self._folder = table.folder / f"_pending-{name}"
        self._target = table.folder / name

    def write_rows(self, df: DataFrame) -> None:
        """Write the rows to append to the staging table."""
        df.select(*self._columns).write.parquet((self._folder / "rows").location)

    def write_quarantine(self, records_df: DataFrame) -> None:
        """Write the load's malformed records to quarantine."""
        quarantine_df = records_df.select(*self._columns, *_QUARANTINE_COLUMNS)
        quarantine_df.write.parquet((self._folder / _QUARANTINE_PATH).location)

    def mark_loaded(self, records_df: DataFrame) -> None:
        """Record the load's source files and deliveries so that they are not loaded again."""
        files_df = records_df.select("source_file", "ta_insert_dt").distinct()
        files_df = materialize_at(files_df, (self._folder / _FILE_NAMES_PATH).location)
        self.mark_deliveries(
            row[0] for row in files_df.select("ta_insert_dt").distinct().collect()
        )

    def mark_deliveries(self, load_times: Iterable[datetime]) -> None:
        for load_time in load_times:
            self._folder.write_text(load_time.strftime(_LOAD_MARKER_FORMAT), "")

    def commit(self) -> None:
        """Atomically publish the rows, quarantined records and load metadata."""
        self._folder.publish_as(self._target)
