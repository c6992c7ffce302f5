"""Fixed-depth hierarchies of the normalised layer: geography and product groups.

A member is identified by its full path, so the same name under two parents gives two members. All
levels are processed together in one members table with the columns `depth`, the path (null below
the member's level), `member_id`, `parent_id`, `source_system` and `ta_insert_dt`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from tillhouse.model import tables
from tillhouse.model.lines import GEO_PATH
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import assign_new_member_keys
from tillhouse.operators.rows import (
    conform_to_schema,
    union_by_name,
    with_load_timestamp,
)
from tillhouse.schema import Table, empty_dataframe
from tillhouse.sources.feeds import OFFLINE, ONLINE, is_online


@dataclass(frozen=True)
class Hierarchy:
    """A hierarchy whose `levels` are tables, ordered top down, each starting with its key and name.

    `path` lists each level's column in the members table, and `line_path` its column in the order lines.
    """

    levels: tuple[Table, ...]
    path: tuple[str, ...]
    line_path: tuple[str, ...]

    def members(self, stored_tables: Mapping[str, DataFrame]) -> DataFrame:
        """Union the level tables into one members table. Names above a missing parent are null."""
        level_dfs = []
        for depth, table in enumerate(self.levels, start=1):
            level_df = stored_tables[table.name].withColumnsRenamed(
                self._sources(depth)
            )
            if level_dfs:
                parents = level_dfs[-1].select(
                    col("member_id").alias("parent_id"), *self.path[: depth - 1]
                )
                level_df = lookup(level_df, parents, ["parent_id"])
            level_dfs.append(level_df.withColumn("depth", lit(depth)))
        return union_by_name(level_dfs)

    def extend(
        self,
        lines: DataFrame,
        run_time: datetime,
        stored_tables: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Return the existing members unchanged, plus new members from `lines`, flagged `is_new`.

        New keys are assigned in path order, after the highest existing key. If a parent is stored
        twice, new members reference the lower key.
        """
        spark = lines.sparkSession
        stored_tables = stored_tables or {
            table.name: empty_dataframe(spark, table.schema) for table in self.levels
        }
        existing = self.members(stored_tables)
        natural_key = ["depth", *self.path]
        new_members = assign_new_member_keys(
            existing, self._paths_in(lines), natural_key, "member_id", natural_key
        )
        parents = (
            union_by_name([existing, new_members])
            .groupBy(self._path_to(col("depth")).alias("_parent_path"))
            .agg(F.min("member_id").alias("parent_id"))
        )
        new_members = new_members.withColumn(
            "_parent_path", self._path_to(col("depth") - 1)
        )
        new_members = with_load_timestamp(
            lookup(new_members, parents, ["_parent_path"]).drop("_parent_path"),
            run_time,
        )
        return union_by_name(
            [
                existing.withColumn("is_new", lit(False)),
                new_members.withColumn("is_new", lit(True)),
            ]
        )

    def split(self, members: DataFrame) -> dict[str, DataFrame]:
        """Split members into one DataFrame per level in its declared schema, keyed by table name."""
        return {
            table.name: conform_to_schema(
                members.filter(col("depth") == depth), table, None, self._sources(depth)
            )
            for depth, table in enumerate(self.levels, start=1)
        }

    def leaves(self, members: DataFrame) -> DataFrame:
        """Return each leaf member's key, under its declared column name, and its full path."""
        leaf_members = members.filter(col("depth") == len(self.levels))
        return leaf_members.select(
            col("member_id").alias(self.levels[-1].key[0]), *self.path
        )

    def level_name(self) -> Column:
        """Return the name of a member's level, such as `market` or `address`."""
        names = [table.key[0].removesuffix("_id") for table in self.levels]
        return element_at(lit(names), col("depth"))

    def _paths_in(self, lines: DataFrame) -> DataFrame:
        """Return the distinct paths and their ancestors, truncated at the first missing required name."""
        distinct_paths = lines.groupBy(
            *(
                col(source).alias(name)
                for source, name in zip(self.line_path, self.path)
            )
        ).agg(F.max(is_online()).alias("online"))
        cutoff_depths = [
            when(isnull(name), depth)
            for depth, (name, table) in enumerate(zip(self.path, self.levels))
            if table.fields[1].required
        ]
        depths = sequence(lit(1), lit(len(self.levels)))
        valid_depths = F.slice(
            depths, 1, coalesce(*cutoff_depths, lit(len(self.levels)))
        )
        truncated_path = [
            when(col("depth") > level_index, col(name)).alias(name)
            for level_index, name in enumerate(self.path)
        ]
        source_system = when(F.max("online"), ONLINE.source_system).otherwise(
            OFFLINE.source_system
        )
        return (
            distinct_paths.withColumn("depth", explode(valid_depths))
            .groupBy("depth", *truncated_path)
            .agg(when(col("depth") == 1, source_system).alias("source_system"))
        )

    def _path_to(self, depth: Column) -> Column:
        return F.slice(array(*self.path), 1, depth)

    def _sources(self, depth: int) -> dict[str, str]:
        """Map a level table's columns to the corresponding columns of the members table."""
        key, name = self.levels[depth - 1].columns[:2]
        column_mapping = {key: "member_id", name: self.path[depth - 1]}
        if depth > 1:
            column_mapping[self.levels[depth - 2].key[0]] = "parent_id"
        return column_mapping


GEO_HIERARCHY = Hierarchy(
    tables.GEOGRAPHY_TABLES, tuple(tables.DIM_GEOGRAPHY.columns[1:]), GEO_PATH
)
PRODUCT_HIERARCHY = Hierarchy(
    tables.PRODUCT_GROUP_TABLES,
    ("category_name", "subcategory_name"),
    ("category", "sub_category"),
)
