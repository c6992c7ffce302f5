"""Tests for versioned layers, upserts, fact table layout and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.builders import create_df
from tillhouse.model.tables import FCT_SALES
from tillhouse.scratch import materialize, new_scratch_location, scratch_scope
from tillhouse.session import run_concurrently
from tillhouse.sources.layer import Layer
from tillhouse.sources.rework import LayerUpsert, read_current_rows


def to_local_path(url: str) -> Path:
    return Path(url.removeprefix("file://"))


def test_commits_are_atomic_and_readers_get_snapshot_isolation(spark, tmp_path):
    writer = Layer(spark, tmp_path)
    writer.replace("a", spark.range(1))
    writer.commit()
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(3))

    reader = Layer(spark, tmp_path)
    writer.commit()
    assert (reader.read("a").count(), "b" in reader) == (1, False)
    latest = Layer(spark, tmp_path)
    assert (latest.read("a").count(), latest.read("b").count()) == (2, 3)
    assert latest.unlisted_folders() == [f"{tmp_path}/a/{reader.folders('a')[0]}"]


def test_layer_opens_latest_version(spark, tmp_path):
    for version in range(30):
        layer = Layer(spark, tmp_path)
        assert layer.version == version
        layer.commit()


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = Layer(spark, tmp_path)
    second_writer = Layer(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    layer = Layer(spark, tmp_path)
    schema = "key int, value string"
    expected = dict.fromkeys(range(5000), "old")
    initial_df = create_df(spark, schema, expected.items())
    LayerUpsert(layer, initial_df, ["key"]).replace("t", initial_df)
    (base_folder,) = layer.folders("t")

    for key, value in [
        (7, "new"),
        (8, None),
        (7, "newer"),
        (9, "new"),
        (8, "back"),
        (9, None),
    ]:
        change_df = create_df(spark, schema, [(key, value)])
        upsert = LayerUpsert(layer, change_df, ["key"])
        assert dict(upsert.stored("t", initial_df.schema).collect()).get(
            key
        ) == expected.pop(key, None)
        upsert.replace("t", change_df.dropna())
        expected |= {key: value} if value else {}

    assert sorted(read_current_rows(layer, "t").collect()) == sorted(expected.items())
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert (
        rows_written < 5020
        and layer.folders("t")[0] == base_folder
        and len(layer.folders("t")) <= 3
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    unscoped_path, scoped_path = (
        to_local_path(df.inputFiles()[0]) for df in (unscoped_df, scoped_df)
    )
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_path.exists() and not scoped_path.exists()


@pytest.mark.parametrize("master", ["local-cluster[2,1,1024]", "yarn"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(session, "rows")
