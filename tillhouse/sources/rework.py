"""Merge-on-read upserts for Parquet tables, which cannot be updated in place.

An upsert appends the changed keys' new rows as a revision, and `read_current_rows` returns the
latest revision of each key. Preceding revisions that are not much larger are compacted into the new
one. This keeps the revision count low, and write volume scales with the number of changed keys
rather than the table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import (
    null_safe_anti_join,
    null_safe_semi_join,
    with_group_aggregates,
)
from tillhouse.operators.rows import union_by_name
from tillhouse.schema import empty_dataframe
from tillhouse.scratch import materialize
from tillhouse.sources.layer import Layer

_REVISION, _DELETED = "revision", "deleted"
_UPSERTED_TABLES_KEY = "reworked_tables"


def read_current_rows(layer: Layer, name: str) -> DataFrame:
    """Read a table from a layer, excluding rows superseded or deleted by a `LayerUpsert`."""
    upsert_state = layer.progress.get(_UPSERTED_TABLES_KEY, {}).get(name)
    return (
        _drop_tombstones(_filter_latest_revision(layer.read(name), upsert_state["key"]))
        if upsert_state
        else layer.read(name)
    )


class LayerUpsert:
    """Reads and replaces rows in a layer's tables for the keys present in `changes_df`."""

    def __init__(self, layer: Layer, changes_df: DataFrame, key: Sequence[str]):
        self._layer, self._key = layer, list(key)
        self._keys = materialize(changes_df.select(*key).distinct())

    def stored(self, name: str, schema: StructType) -> DataFrame:
        """Return the table's current rows for the changed keys."""
        if name not in self._layer:
            return empty_dataframe(self._layer.spark, schema)
        matched_df = null_safe_semi_join(self._layer.read(name), self._keys, self._key)
        has_revisions = name in self._layer.progress.get(_UPSERTED_TABLES_KEY, {})
        return (
            _drop_tombstones(_filter_latest_revision(matched_df, self._key))
            if has_revisions
            else matched_df
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace all rows for the changed keys with `df`, leaving other keys unchanged."""
        upsert_states = self._layer.progress.setdefault(_UPSERTED_TABLES_KEY, {})
        revision_sizes = upsert_states.setdefault(
            name, {"key": self._key, "sizes": []}
        )["sizes"]
        num_revisions = len(revision_sizes)
        new_size = self._keys.count()
        while revision_sizes and revision_sizes[-1] <= 2 * new_size:
            new_size += revision_sizes.pop()
        revisions_to_compact = range(len(revision_sizes), num_revisions)

        df = materialize(df)
        deleted_keys_df = null_safe_anti_join(
            self._keys, df.select(*self._key).distinct(), self._key
        )
        revision_parts = [df, deleted_keys_df.withColumn(_DELETED, lit(True))]
        if revisions_to_compact:
            unchanged_df = null_safe_anti_join(
                self._layer.read(name, revisions_to_compact), self._keys, self._key
            )
            revision_parts.append(_filter_latest_revision(unchanged_df, self._key))
        revision_df = union_by_name(revision_parts).withColumn(
            _REVISION, lit(revisions_to_compact.start)
        )
        self._layer.replace_partitions(
            name, revision_df, _REVISION, revisions_to_compact
        )
        revision_sizes.append(new_size)


def _filter_latest_revision(df: DataFrame, key: Sequence[str]) -> DataFrame:
    with_max_revision_df = with_group_aggregates(df, key, _newest=F.max(_REVISION))
    return with_max_revision_df.filter(col(_REVISION) == col("_newest")).drop(
        _REVISION, "_newest"
    )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(isnull(_DELETED)).drop(_DELETED)
