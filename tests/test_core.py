"""Tests for loading and reloading the normalised core layer."""

from datetime import datetime

import pytest

from tests.builders import lines
from tests.comparison import assert_tables_equal, to_multiset, connect_duckdb
from tillhouse.definitions import load_sql
from tillhouse.model import tables
from tillhouse.model.queries import core_order_items
from tillhouse.plans.core import CoreLoader, load_core
from tillhouse.sources.layer import Layer

FIRST_RUN = datetime(2028, 2, 1)
SECOND_RUN = datetime(2028, 3, 1)


def snapshot_core_tables(layer: Layer) -> dict:
    return {
        name: to_multiset(df) for name, df in layer.read_all(tables.CORE_TABLES).items()
    }


def test_order_items_have_unique_keys(spark, awkward_dir):
    items = core_order_items(spark, awkward_dir).toArrow()
    expected = (
        connect_duckdb(awkward_dir).sql(load_sql("order_item_lines")).to_arrow_table()
    )
    assert sorted(items["order_item_id"].to_pylist()) == list(
        range(1, items.num_rows + 1)
    )
    assert_tables_equal(items.drop_columns("order_item_id"), expected)
