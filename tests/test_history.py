"""Tests for SCD Type 2 customer history with late-arriving, replayed and conflicting rows."""

from datetime import date

from tests.builders import BASE_LOAD_TIME, make_staging_row, lines
from tests.comparison import to_multiset
from tillhouse.dataset import Dataset
from tillhouse.model.tables import CUSTOMER_VERSIONS
from tillhouse.plans.history import (
    HISTORY,
    ORDER_LINKS,
    merge_into_history,
    repair_history,
)
from tillhouse.sources.rework import read_current_rows


def make_customer_row(
    month: int, segment: str, row_id: str = "1", customer: str = "C1"
) -> dict:
    return make_staging_row(
        row_id=row_id,
        order_id=f"{customer}-{month}-{row_id}",
        order_date=f"1.{month}.2023",
        customer_id=customer,
        customer_segment=segment,
    )


def get_customer_versions(layer, customer: str = "C1") -> list[tuple]:
    history_df = read_current_rows(layer, HISTORY).orderBy("start_dt")
    rows = history_df.filter(f"customer_id = '{customer}'").collect()
    return [
        (row.customer_surr_id, row.segment, row.start_dt.month, row.end_dt)
        for row in rows
    ]


def get_customer_keys_by_order(layer) -> dict[str, int]:
    return dict(
        read_current_rows(layer, ORDER_LINKS)
        .select("order_id", "customer_surr_id")
        .collect()
    )


def test_late_arriving_rows_split_and_merge_versions(spark, tmp_path):
    def ingest(*rows):
        return repair_history(lines(spark, rows), tmp_path, BASE_LOAD_TIME)

    layer = ingest(
        make_customer_row(1, "A"),
        make_customer_row(4, "A"),
        make_customer_row(1, "Z", customer="C2"),
    )
    assert get_customer_versions(layer) == [(1, "A", 1, None)]

    layer = ingest(make_customer_row(3, "B"))
    assert get_customer_versions(layer) == [
        (1, "A", 1, date(2023, 3, 1)),
        (3, "B", 3, date(2023, 4, 1)),
        (4, "A", 4, None),
    ]
    assert get_customer_keys_by_order(layer) == {
        "C1-1-1": 1,
        "C1-3-1": 3,
        "C1-4-1": 4,
        "C2-1-1": 2,
    }

    layer = ingest(make_customer_row(3, "A", row_id="2"))
    assert get_customer_versions(layer) == [(1, "A", 1, None)]
    assert set(get_customer_keys_by_order(layer).values()) == {1, 2}

    layer = ingest(make_customer_row(9, "C"))
    assert get_customer_versions(layer)[-1] == (5, "C", 9, None)
    assert get_customer_versions(layer, "C2") == [(2, "Z", 1, None)]


def test_merge_into_history_is_idempotent(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    first_run, second_run = (
        merge_into_history(
            dataset.bounded_lines(),
            tmp_path,
            run_time,
            dataset.prior(CUSTOMER_VERSIONS),
        )
        for run_time in (BASE_LOAD_TIME, BASE_LOAD_TIME.replace(year=2030))
    )
    assert to_multiset(first_run.read(HISTORY)) == to_multiset(second_run.read(HISTORY))
