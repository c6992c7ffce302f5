"""Tests for sketches, samples and previews against exact results."""

from bisect import bisect_left, bisect_right
from math import ceil, sqrt

import pytest

from tests.comparison import to_multiset, connect_duckdb
from tillhouse.dataset import Dataset
from tillhouse.definitions import load_sql
from tillhouse.quality.queries import preview_rows
from tillhouse.reports import estimates, queries


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def exact(folder):
    conn = connect_duckdb(folder)
    conn.execute(f"CREATE TABLE sales AS {load_sql('sales_lines')}")
    conn.execute("""CREATE TABLE orders AS
           SELECT channel, sales_year, order_id, count(*) AS line_count,
                  sum(sales_amount) AS amount, min(order_date) AS first_date
           FROM sales GROUP BY ALL""")
    return conn


def test_approx_distinct_customers_is_within_three_percent(spark, folder, exact):
    expected_rows = exact.sql(
        """SELECT 2 - bit_count(grouping(sales_year, market)), sales_year, market,
                  count(*), count(DISTINCT customer_id)
           FROM sales GROUP BY ROLLUP (sales_year, market)"""
    ).fetchall()
    actual = {
        row[:4]: row[4]
        for row in queries.approx_distinct_customers(spark, folder).collect()
    }
    assert actual == pytest.approx({row[:4]: row[4] for row in expected_rows}, rel=0.03)


def test_approx_quantiles_are_order_values_within_rank_tolerance(spark, folder, exact):
    strata = exact.sql(
        "SELECT (channel, sales_year), list(amount ORDER BY amount) FROM orders GROUP BY 1"
    )
    sorted_amounts = dict(strata.fetchall())
    quantiles = queries.approx_order_value_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(sorted_amounts)
    for channel, year, percentile, count, value in quantiles:
        values = sorted_amounts[channel, year]
        rank_tolerance = 0.001 * count + 1
        assert count == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - rank_tolerance <= percentile * count / 100
        )
        assert percentile * count / 100 <= bisect_right(values, value) + rank_tolerance


def test_stratified_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, folder, exact
):
    sample_df = queries.stratified_audit_sample(spark, folder)
    sample_pdf = (
        sample_df.toPandas()
        .set_index(["channel", "sales_year", "order_id"])
        .sort_index()
    )
    for stratum, orders in (
        exact.table("orders").df().groupby(["channel", "sales_year"])
    ):
        stratum_sample = sample_pdf.loc[stratum]
        size = ceil(len(orders) / 100)
        sampled_orders = orders.set_index("order_id").loc[stratum_sample.index]
        assert (
            sorted(stratum_sample.draw_no) == list(range(1, size + 1))
            and stratum_sample.index.is_unique
        )
        assert set(stratum_sample.stratum_orders) == {len(orders)}
        assert list(stratum_sample.line_count) == list(sampled_orders.line_count)
        for measure in ("amount", "first_date"):
            fractions_below_median = [
                (pdf[measure] < orders[measure].median()).mean()
                for pdf in (orders, sampled_orders)
            ]
            assert abs(
                fractions_below_median[0] - fractions_below_median[1]
            ) <= 2.5 / sqrt(size)
    assert to_multiset(
        estimates.audit_sample(Dataset(spark, folder).sales().repartition(5))
    ) == to_multiset(sample_df)
