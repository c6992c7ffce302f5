"""A warehouse layer on disk: a set of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so every write goes to a new folder and a versioned JSON manifest lists
the folders in each table. Publishing the manifest is the commit. An interrupted job leaves only
unreferenced folders, and since nothing is overwritten, readers keep a consistent snapshot of the
version they opened. A layer supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from tillhouse.schema import Table, empty_dataframe
from tillhouse.session import parquet_compression_options
from tillhouse.sources.files import Folder


class Layer:
    """A snapshot of a layer's latest committed version, plus this instance's uncommitted writes.

    `progress` is a JSON-serializable dictionary that is committed with the tables. Jobs use it to
    store their checkpoint state.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self._versions = self._root / "_versions"
        self.version = 0
        self._tables = {}
        self.progress = {}
        if manifest_name := self._versions.last_name("*.json"):
            manifest = json.loads(self._versions.read_text(manifest_name))
            self.version = manifest["version"]
            self._tables = manifest["tables"]
            self.progress = manifest["progress"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the table root."""
        return list(self._tables[name]["folders"]) if name in self else []

    def partitions(self, name: str) -> list[int]:
        """Return the partition value of each folder in a partitioned table."""
        return [int(folder.rpartition("=")[2]) for folder in self.folders(name)]

    def read(self, name: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a table, optionally pruning to `partitions` before any files are listed."""
        if name not in self:
            raise FileNotFoundError(
                f"No table {name} has been published in {self._root.location}"
            )
        schema = StructType.fromJson(self._tables[name]["schema"])
        folders = (
            self.folders(name)
            if partitions is None
            else self._holding(name, partitions)
        )
        if not folders:
            return empty_dataframe(self.spark, schema)
        base_path = (self._root / name).location
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def read_or_empty(
        self, name: str, schema: StructType, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        return (
            self.read(name, partitions)
            if name in self
            else empty_dataframe(self.spark, schema)
        )

    def read_all(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, with empty DataFrames for missing tables."""
        return {
            table.name: self.read_or_empty(table.name, table.schema) for table in tables
        }

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Replace a table's entire contents with `df`."""
        self._write(name, df, [], partition_by, options)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Append rows to a table without rewriting existing files."""
        self._write(name, df, self.folders(name), partition_by, options)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partitions: Iterable[int],
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the given partitions with `df`, leaving all other partitions untouched."""
        replaced_folders = set(self._holding(name, partitions))
        retained_folders = [
            folder for folder in self.folders(name) if folder not in replaced_folders
        ]
        self._write(name, df, retained_folders, partition_by, options)

    def append_each(
        self, name: str, df: DataFrame, load_column: str, partition_by: str
    ) -> None:
        """Write the equivalent of one `append` per integer value of `load_column`, in one job."""
        table_folder = self._root / name
        write_id = self._new_write()
        df = df.withColumn("write", concat_ws("-", lit(write_id), load_column)).drop(
            load_column
        )
        partition_columns = ["write", partition_by]
        writer = df.hint("rebalance", *partition_columns).write.options(
            **parquet_compression_options(self.spark)
        )
        writer.parquet(table_folder.location, "append", partition_columns)
        new_folders = [
            f"{write_dir}/{partition}"
            for write_dir in table_folder.names(f"write={write_id}-*")
            for partition in (table_folder / write_dir).names(f"{partition_by}=*")
        ]
        schema = df.drop("write").schema.jsonValue()
        self._tables[name] = {
            "schema": schema,
            "folders": self.folders(name) + new_folders,
        }

    def drop(self, *names: str) -> None:
        """Drop tables from the next version, if they exist. Their files are not deleted."""
        for name in names:
            self._tables.pop(name, None)

    def commit(self) -> None:
        """Atomically commit all pending writes. Fails if another writer committed first."""
        version = self.version + 1
        manifest = {
            "version": version,
            "tables": self._tables,
            "progress": self.progress,
        }
        temp_name = f"{uuid.uuid4().hex}.draft"
        self._versions.write_text(temp_name, json.dumps(manifest))
        (self._versions / temp_name).publish_as(self._versions / f"{version:012d}.json")
        self.version = version

    def unlisted_folders(self, *names: str) -> list[str]:
        """List orphaned folders left by superseded or interrupted writes.

        Checks all tables unless `names` is given. Delete the folders only while no job is running.
        """
        orphaned_paths = []
        for name in names or self._root.names("[^_]*"):
            table_folder = self._root / name
            referenced_dirs = {folder.split("/")[0] for folder in self.folders(name)}
            orphaned_paths += [
                (table_folder / write_dir).location
                for write_dir in table_folder.names()
                if write_dir not in referenced_dirs
            ]
        return orphaned_paths

    def _new_write(self) -> str:
        return f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _holding(self, name: str, partitions: Iterable[int]) -> list[str]:
        requested_values = set(partitions)
        partition_values = self.partitions(name)
        return [
            folder
            for folder, value in zip(self.folders(name), partition_values)
            if value in requested_values
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_folders: list[str],
        partition_by: str | None,
        options: Mapping[str, str] | None,
    ) -> None:
        write_dir = f"write={self._new_write()}"
        target = self._root / name / write_dir
        options = {**parquet_compression_options(self.spark), **(options or {})}
        df.write.options(**options).parquet(target.location, partitionBy=partition_by)
        if partition_by:
            new_folders = [
                f"{write_dir}/{partition}"
                for partition in target.names(f"{partition_by}=*")
            ]
        else:
            new_folders = [write_dir]
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "folders": retained_folders + new_folders,
        }
