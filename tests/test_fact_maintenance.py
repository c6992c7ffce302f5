"""Tests for fact table maintenance: year rollover, corrections, compaction and erasure."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import BASE_LOAD_TIME, make_staging_row, lines, staged, write_tables
from tillhouse.model import star, steps
from tillhouse.plans.erasure import erase_lapsed_customers
from tillhouse.plans.history import HISTORY, merge_into_history

NEXT_WEEK = BASE_LOAD_TIME + timedelta(weeks=1)


def collect_keys_and_years(df) -> list[tuple]:
    return sorted(df.selectExpr("sales_id", "int(date_id / 10000)").collect())


def test_amount_is_rounded_only_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stg_online=[make_staging_row(sales="1.00499999999")]
    )
    assert steps.cast_to_schema(spark, data_dir).first().sales_amount == Decimal("1.00")


def test_drops_lines_with_unmatched_dimensions_without_surrogate_key_gaps(spark):
    dimensions = star.build_dimensions(
        lines(spark, [make_staging_row()]), star.KEYED_DIMENSIONS
    )
    lookup_columns = ("customer_id", "product_id", "geo_city", "order_date")
    overrides = [{}, *({name: "?"} for name in lookup_columns), {}]
    rows = [
        make_staging_row(row_id=str(n), order_id=str(n), **override)
        for n, override in enumerate(overrides)
    ]
    facts = star.build_fact(lines(spark, rows), dimensions)
    assert sorted(facts.select("sales_id", "order_id").collect()) == [
        (1, "0"),
        (2, "5"),
    ]
