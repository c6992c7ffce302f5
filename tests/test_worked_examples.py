"""Test checks and reports against hand-computed results, covering ties, nulls and boundaries.

Unless a test overrides them, a sales line has order date 5 January 2024, quantity 2, sales 100,
discount 0.1, profit 30 and shipping cost 5.
"""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import make_archived_records, make_staging_row, write_tables
from tillhouse.registry import QUERIES
from tillhouse.sources.feeds import ONLINE


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on staging rows and archived online records."""

    def run_query(name: str, online=(), offline=(), delivered=(), **extra_tables):
        records = make_archived_records(ONLINE, delivered)
        tables = {
            "stg_online": list(online),
            "stg_offline": list(offline),
            "online_csv": records,
        }
        return QUERIES[name](spark, write_tables(tmp_path, **tables, **extra_tables))

    return run_query


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build staging rows with the given column values and row IDs that default to 1, 2, ..."""
    names = columns.split()
    return [
        make_staging_row(**{"row_id": str(n), **dict(zip(names, row))})
        for n, row in enumerate(rows, 1)
    ]


def assert_rows(result, columns: str, *expected: tuple) -> None:
    def normalise(value):
        return round(float(value), 6) if isinstance(value, Decimal | float) else value

    actual = (
        tuple(map(normalise, row)) for row in result.select(*columns.split()).collect()
    )
    assert Counter(actual) == Counter(tuple(map(normalise, row)) for row in expected)


def test_dim_date_is_deduplicated_and_sorted(run, many_partitions):
    days = ["31.12.9999", "5.3.2024", "05.03.2024", "31.2.2024"]
    days += [f"1.1.{year}" for year in range(2009, 2000, -1)]
    rows = run("dim_date", table("order_date", *zip(days))).collect()
    assert [row.date_id for row in rows] == [
        *range(20010101, 20100101, 10000),
        20240305,
        99991231,
    ]
    assert rows[-2] == (20240305, date(2024, 3, 5), 5, 3, "March", 1, 2024)


def test_not_null_check_runs_after_cleansing_and_requires_store_keys_only_offline(run):
    columns = "order_id quantity store_id geo_postalcode"
    online = table(columns, ("", "x", None, None), (None, "1", None, "1"))
    result = run("check_not_null", online, [make_staging_row(cashier_id=None)] * 2)
    missing = [("Online", "1", "quantity"), ("Online", "2", "order_id")]
    missing += [("Offline", "1", "cashier_id")] * 2
    assert_rows(result, "channel row_id column_name", *missing)


def test_primary_key_check_counts_staging_rows_and_distinct_entity_attributes(run):
    online = table(
        "row_id product_name", ("1", "pan"), ("1", "pan"), (None, "pan "), (None, None)
    )
    duplicates = [
        ("stg_online", "1", 2, 2),
        ("product", make_staging_row()["product_id"], 3, 4),
    ]
    assert_rows(run("check_primary_key", online), "*", *duplicates)


def test_value_bounds_count_code_points_and_are_inclusive(run):
    online = table(
        "geo_postalcode discount", ("😀" * 20, "999,994"), ("1" * 20 + " ", "999,995")
    )
    violations = [("2", "geo_postalcode", "too_long"), ("2", "discount", "bad_number")]
    assert_rows(
        run("check_value_bounds", online), "row_id column_name problem", *violations
    )


def test_partition_range_includes_start_and_excludes_end(run):
    days = ["31.12.2021", "1.1.2022", "junk", "31.12.2027", "1.1.2028"]
    result = run("check_partition_range", table("order_date", *zip(days)))
    assert_rows(
        result, "sales_id date_id side", (1, 20211231, "before"), (4, 20280101, "after")
    )


def test_row_id_gaps_ignore_leading_zeros_and_non_numeric_ids(run):
    ids = zip(["1", "003", "3", " 5", "x", None, "7"])
    result = run("row_id_gaps", table("row_id", *ids))
    assert_rows(result, "*", ("Online", 2, 2, 1), ("Online", 4, 6, 3))


def test_corrections_list_columns_that_differ_from_all_matching_staged_rows(run):
    columns = "row_id order_id sales"
    staged = table(columns, ("1", "a", "1"), ("1", "b", None))
    delivered = table(
        columns, ("1", "b", None), ("1", "b", "1"), ("1", "c", ""), ("2", "c", "")
    )
    result = run("ignored_corrections", staged, delivered=delivered)
    corrections = [(3, 2, ""), (4, 2, "order_id,sales")]
    assert_rows(result, "record_no staged_rows changed_columns", *corrections)


def test_margin_excludes_null_profit_and_growth_requires_prior_year_sales(run):
    online = table(
        "order_date sales profit",
        ("1.1.2023", "0", None),
        ("1.1.2024", "100", "30"),
        ("31.1.2024", "100", None),
        ("1.1.2025", "50", "-5"),
    )
    assert_rows(
        run("monthly_channel_sales", online),
        "sales_year sales_amount total_cost margin prior_year_sales growth",
        (2023, 0, None, None, None, None),
        (2024, 200, 75, 0.3, 0, None),
        (2025, 50, 60, -0.1, 200, -0.75),
    )


def test_tied_customers_get_equal_rfm_scores(run):
    online = table(
        "customer_id order_id order_date sales",
        ("A", "1", "1.1.2024", "10"),
        ("B", "2", "1.1.2024", "10"),
        ("C", "3", "1.1.2024", "50"),
        ("C", "4", "11.1.2024", "-45"),
        ("D", "5", "6.1.2024", "99"),
    )
    assert_rows(
        run("customer_rfm_scores", online),
        "*",
        ("A", 10, 1, 10, 1, 1, 2),
        ("B", 10, 1, 10, 1, 1, 2),
        ("C", 0, 2, 5, 4, 4, 1),
        ("D", 5, 1, 99, 3, 1, 4),
    )


def test_tied_stores_share_rank_and_null_store_type_is_ranked_separately(run):
    offline = table(
        "store_id store_type sales quantity cashier_id",
        ("A", None, "100", "1", None),
        ("B", None, "120", "1", "K"),
        ("B", "Mall", "-20", "-1", "K"),
        ("C", None, "90", "1", "K"),
        ("D", "Mall", "1", "1", "K"),
        (None, None, "500", "1", "K"),
    )
    assert_rows(
        run("store_scorecard", offline=offline),
        "store_id store_type cashier_count average_order_value return_lines rank_in_type",
        ("A", None, 0, 100, 0, 1),
        ("B", None, 1, 100, 1, 1),
        ("C", None, 1, 90, 0, 3),
        ("D", "Mall", 1, 1, 0, 1),
    )


def test_cohorts_count_calendar_months_across_channels(run):
    online = table(
        "customer_id order_date", *zip("AAB", ["1.1.2024", "2.1.2024", "1.12.2023"])
    )
    result = run(
        "cohort_retention",
        online,
        [make_staging_row(customer_id="A", order_date="31.12.2023")],
    )
    december = date(2023, 12, 1)
    assert_rows(result, "*", (december, 0, 2, 2, 1, 200), (december, 1, 2, 1, 0.5, 200))


def test_top_products_break_ties_by_code_point(run):
    online = table(
        "product_id geo_market", *((product_id, None) for product_id in "abcdefghijZ")
    )
    result = run("top_products_by_market", online)
    assert_rows(result, "sales_rank product_id", *enumerate("Zabcdefghi", start=1))


def test_abc_class_thresholds_are_inclusive(run):
    amounts = zip("abcdefg", ["80", "10", "5", "5", "0", "-1"])
    result = run("product_abc_classes", table("product_id sales", *amounts))
    classes = [("a", 80, "A"), ("b", 90, "B"), ("c", 95, "B"), ("d", 100, "C")]
    assert_rows(result, "product_id cumulative_sales abc_class", *classes)


def test_previous_channel_mix_uses_prior_calendar_year(run):
    online = table("order_date", ("1.1.2022",), ("1.1.2023",))
    offline = table("order_date", ("1.1.2023",), ("1.1.2025",))
    assert_rows(
        run("customer_channel_mix", online, offline),
        "*",
        (2022, "online_only", "none", 1, 100, 0),
        (2023, "both", "online_only", 1, 100, 100),
        (2025, "offline_only", "none", 1, 0, 100),
    )


def test_store_follow_up_window_is_thirty_days_inclusive(run):
    days = ["31.12.2023", "1.1.2024", "31.1.2024", "1.2.2024"]
    online = table("order_id order_date", *zip("abcd", days))
    offline = table(
        "order_date store_id", *(("31.1.2024", store) for store in (None, "b", "Z"))
    )
    assert_rows(
        run("web_to_store_follow_up", online, offline),
        "order_id days_between store_sales store_id",
        ("a", None, None, None),
        ("b", 30, 300, "Z"),
        ("c", 0, 300, "Z"),
        ("d", None, None, None),
    )


def test_lag_percentiles_are_not_interpolated(run):
    ship_dates = zip(
        [None, "4.1.2024", "5.1.2024", "6.1.2024", "8.1.2024", "15.1.2024"]
    )
    result = run("shipping_lag_percentiles", table("ship_date", *ship_dates))
    assert_rows(
        result.drop("sales_year", "market", "channel"),
        "*",
        (1, 1, 4, 3.5, 1, 10, 10, 10),
    )


def test_trailing_28_day_total_crosses_year_boundary(run):
    result = run(
        "daily_sales_trend",
        [make_staging_row(order_date="31.12.2023", geo_market=None)],
    )
    days = [date(2023, 12, 31), date(2024, 1, 27), date(2024, 1, 28)]
    assert result.count() == 6 * 365 + 1
    assert_rows(
        result.filter(result.sales_date.isin(days)),
        "sales_date line_count trailing_28_days year_to_date",
        *zip(days, [1, 0, 0], [100, 100, 0], [100, 0, 0]),
    )


def test_discount_bands_use_rounded_rate_and_include_upper_bound(run):
    rates = zip(["0,004", "0,154", "0,155", "0,3", "1", "1,01", "-0,1", None])
    result = run("discount_band_margin", table("discount", *rates))
    bands = [("none", 1), ("light", 1), ("medium", 2), ("deep", 1), ("unknown", 3)]
    assert_rows(result, "discount_band line_count", *bands)


def test_cashier_is_compared_with_peers_in_same_store(run):
    offline = table(
        "store_id cashier_id discount",
        *[
            ("S", "A", "0,3"),
            ("S", "A", "0,1"),
            ("S", "A", None),
            ("S", "B", "0"),
            ("T", "A", "1"),
        ],
    )
    assert_rows(
        run("cashier_discount_review", offline=offline),
        "*",
        ("S", "A", 2, 1, 0.2, 1, 0, None),
        ("S", "B", 1, 0, 0, 2, 0.2, 0),
        ("T", "A", 1, 1, 1, 0, None, None),
    )


def test_rollup_distinguishes_null_geography_from_subtotal(run):
    result = run(
        "geography_sales_rollup", table("geo_market sales", (None, "25"), ("M", "75"))
    )
    shares = [(0, None, 1, 100, None), (1, None, 1, 25, 0.25), (1, "M", 1, 75, 0.75)]
    columns = "depth market order_count sales_amount share_of_parent"
    assert_rows(result.filter("depth < 2"), columns, *shares)


def test_cube_uses_labels_from_dimensions(run):
    result = run(
        "category_segment_cube",
        [make_staging_row(category=None)],
        [make_staging_row(category="later")],
    )
    assert_rows(
        result.filter("totalled IN (2, 3, 7)"),
        "totalled category_name channel line_count customer_count",
        *[(2, None, "Online", 1, 1), (2, None, "Offline", 1, 1)],
        *[(3, None, None, 2, 1), (7, None, None, 2, 1)],
    )


def test_null_and_empty_device_types_are_separate_groups(run):
    online = table(
        "device_type session_id sales", (None, None, "30"), *[("", "V", "10")] * 2
    )
    columns = "device_type session_count average_order_value share_of_year"
    assert_rows(
        run("device_payment_mix", online), columns, (None, 0, 30, 0.6), ("", 1, 20, 0.4)
    )


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_five(run):
    prices = ["1,99", "2", "10", "10", "10", "12", "12", "12", "50", "50,01"]
    result = run(
        "unit_price_outliers",
        [make_staging_row(sales=price, quantity="1") for price in prices],
    )
    assert_rows(
        result,
        "unit_price median_price direction",
        (1.99, 10, "low"),
        (50.01, 10, "high"),
    )


def test_sales_use_customer_segment_as_of_end_of_day(run):
    history = [("1.1.2024", "A"), ("2.1.2024", "A"), ("2.1.2024", "B")]
    result = run(
        "sales_by_segment_as_of", table("order_date customer_segment", *history)
    )
    assert_rows(
        result, "segment_then segment_now line_count", ("A", "B", 1), ("B", "B", 2)
    )


def test_returns_match_by_receipt_before_customer_and_exclude_later_sales(run):
    online = table(
        "order_id customer_id order_date quantity sales",
        ("gift", "friend", "1.1.2024", "1", "100"),
        ("b", "A", "1.2.2024", "1", "100"),
        ("a", "A", "1.2.2024", "1", "100"),
        ("later", "B", "2.3.2024", "1", "100"),
        ("r1", "A", "1.3.2024", "-1", "-10"),
        ("r2", "A", "1.2.2024", "-1", "-20"),
        ("r3", "B", "1.3.2024", "-1", "-30"),
    )
    slips = [
        make_staging_row(channel="Online", order_id=order, receipt_order_id=receipt)
        for order, receipt in [
            ("r1", "gift"),
            ("r1", None),
            ("r2", "gift "),
            ("r3", "later"),
        ]
    ]
    assert_rows(
        run("return_matches", online, return_slips=slips),
        "order_id matched_by sale_order_id booked_month month_net_sales",
        ("r1", "receipt", "gift", date(2024, 1, 1), 90),
        ("r2", "customer", "a", date(2024, 2, 1), 180),
        ("r3", "none", None, date(2024, 3, 1), 70),
    )


def test_supplier_comes_from_first_line_of_each_product(run):
    online = table(
        "product_supplier order_date quantity sales profit",
        ("First", "1.1.2024", "8", "200", "50"),
        ("Later", "2.1.2024", "-2", "-50", None),
        ("Later", "1.1.2025", "-1", "-25", None),
        ("Later", "1.1.2028", "1", "25", "5"),
    )
    assert_rows(
        run("supplier_scorecard", online),
        "*",
        ("First", 2024, 1, 8, 2, 150, 50, 0.25, 0.25),
        ("First", 2025, 1, 0, 1, -25, None, None, None),
    )


def test_drift_is_reported_only_when_latest_value_differs_from_first(run):
    history = [("pan", "Trade"), ("pot", "Trade"), ("pan", None)]
    result = run("dimension_drift", table("product_name customer_segment", *history))
    columns = "table_name column_name kept_value newest_value"
    assert_rows(result, columns, ("dim_customer", "customer_segment", "Trade", None))


def test_reconciliation_assigns_one_outcome_per_line_and_flags_late_after_thirty_days(
    run,
):
    days = [None, "1.1.2028", "1.1.2022", "9.12.2023", "8.12.2023"]
    result = run(
        "load_reconciliation", table("order_date quantity", *zip(days, "xxx11"))
    )
    assert_rows(
        result.drop("channel", "ta_insert_dt"), "*", (5, 1, 1, 1, 2, 1, 31, 200)
    )


def test_customer_versions_must_be_contiguous_and_end_in_one_active_row(run):
    columns = ("customer_surr_id", "customer_id", "start_dt", "end_dt", "is_active")
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    versions = [
        (1, "sound", january, february, False),
        (2, "sound", february, None, True),
        (3, "faulty", january, january, False),
        (4, "faulty", february, None, True),
        (5, "faulty", february, march, True),
    ]
    prior = [dict(zip(columns, version)) for version in versions]
    assert_rows(
        run("check_customer_history", prior_customer_versions=prior),
        "customer_surr_id problem",
        *[
            (3, "inverted"),
            (3, "gap"),
            (4, "overlap"),
            (5, "flag_mismatch"),
            (5, "active_count"),
        ],
    )


def test_items_use_year_and_market_from_order_header(run):
    online = table("order_date geo_city", ("1.1.2030", None), ("1.1.2024", "Ulm"))
    columns = "sales_year market_name item_count order_count sales_amount"
    assert_rows(run("core_sales_report", online), columns, (2030, None, 2, 1, 200))
