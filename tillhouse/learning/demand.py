"""Unit demand forecasting and discount response modelling per sub-category."""

from statistics import linear_regression

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    make_date,
    posexplode,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tillhouse.reports.common import (
    PRODUCT_GROUP_COLUMNS,
    line_count,
    sales_year,
    with_product_category,
)
from tillhouse.scratch import materialize

_MONTHS = range(1, 13)


def forecast_demand(
    sales: DataFrame,
    products: DataFrame,
    year: int,
    prior_units: float = 1000.0,
    decay: float = 0.6,
) -> DataFrame:
    """Return forecast and actual monthly units per sub-category for `year`.

    The forecast uses only earlier years. It is the product of the overall trend, the sub-category's
    share of total units and its monthly seasonal share. The share of total units is exponentially
    weighted by a factor of `decay` per year. The seasonal share is smoothed towards the overall
    seasonality with a pseudo-count of `prior_units`, which stabilises sparse series.
    """
    monthly_units = materialize(
        with_product_category(sales.filter("quantity > 0"), products)
        .dropna(subset=PRODUCT_GROUP_COLUMNS)
        .groupBy(
            *PRODUCT_GROUP_COLUMNS, sales_year(), F.month("order_date").alias("month")
        )
        .agg(F.sum("quantity").alias("units"))
    )
    years_ago = year - col("sales_year")
    series = monthly_units.groupBy(*PRODUCT_GROUP_COLUMNS).agg(
        F.sum(when(years_ago > 0, col("units"))).alias("history"),
        F.sum(when(years_ago > 0, col("units") * F.pow(decay, years_ago))).alias(
            "remembered"
        ),
        _units_by_month(years_ago > 0).alias("history_by_month"),
        _units_by_month(years_ago == 0).alias("actuals"),
    )
    units_by_year = dict(
        sorted(
            monthly_units.filter(years_ago > 0)
            .groupBy("sales_year")
            .sum("units")
            .collect()
        )
    )
    weighted_total = sum(
        units * decay ** (year - past_year)
        for past_year, units in units_by_year.items()
    )
    annual_units = col("remembered") * (
        _extrapolate(units_by_year, year) / (weighted_total or 1)
    )

    month_index = col("index")
    overall_share = get(
        lit(_compute_seasonal_shares(monthly_units.filter(years_ago > 0))), month_index
    )
    smoothed_units = get("history_by_month", month_index) + prior_units * overall_share
    month_share = smoothed_units / (col("history") + prior_units)
    return (
        series.dropna(subset="history")
        .select("*", posexplode("actuals").alias("index", "actual_units"))
        .select(
            *PRODUCT_GROUP_COLUMNS,
            make_date(lit(year), month_index + 1, lit(1)).alias("sales_month"),
            "actual_units",
            (annual_units * month_share).alias("forecast_units"),
        )
    )


def fit_discount_response(
    sales: DataFrame, products: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Regress quantity on discount (OLS) per sub-category with at least `min_lines` order lines."""
    quantity = col("quantity").cast("double")
    discount = col("discount").cast("double")
    quantity_varies = F.min(quantity) < F.max(quantity)
    return (
        with_product_category(
            sales.filter("quantity > 0 AND discount BETWEEN 0 AND 1"), products
        )
        .groupBy(*PRODUCT_GROUP_COLUMNS)
        .agg(
            line_count(),
            regr_intercept(quantity, discount).alias("intercept"),
            when(quantity_varies, regr_slope(quantity, discount))
            .otherwise(0.0)
            .alias("slope"),
            when(quantity_varies, regr_r2(quantity, discount)).alias("r_squared"),
            (F.min(discount) < F.max(discount)).alias("discounts_vary"),
        )
        .filter(col("discounts_vary") & (col("line_count") >= min_lines))
        .drop("discounts_vary")
    )


def _units_by_month(condition: Column) -> Column:
    """Aggregate the units of rows matching `condition` into an array of twelve monthly totals."""
    monthly_units = (
        when(condition & (col("month") == month), col("units")) for month in _MONTHS
    )
    return array(*(F.sum(units.otherwise(0)) for units in monthly_units))


def _compute_seasonal_shares(monthly_units: DataFrame) -> list[float]:
    """Return each calendar month's share of total units."""
    units = dict(monthly_units.groupBy("month").sum("units").collect())
    return [units.get(month, 0) / max(sum(units.values()), 1) for month in _MONTHS]


def _extrapolate(totals: dict[int, int], year: int) -> float:
    """Linearly extrapolate yearly totals to `year`, clamped to 0.5x to 2x the latest total.

    Missing years after the first year with sales are filled with 0.
    """
    totals = {
        past_year: totals.get(past_year, 0)
        for past_year in range(min(totals, default=year), year)
    }
    latest_total = float(totals.get(year - 1, 0))
    if len(totals) < 3:
        return latest_total
    slope, intercept = linear_regression(list(totals), list(totals.values()))
    return min(max(slope * year + intercept, latest_total / 2), latest_total * 2)
