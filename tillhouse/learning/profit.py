"""Order line profit estimation from product, amount, quantity and discount.

Cost is assumed to be a fixed share of a product's list price, regardless of discount. The model
consists of each product's median cost share and list price. Medians are used because some amounts
are missing their decimal separator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize

_OUTPUT_COLUMNS = (
    "channel",
    "row_id",
    "order_id",
    "product_id",
    "order_date",
    "sales_amount",
    "profit",
)


def estimate_profits(
    sales: DataFrame, test_year: int, outlier_factor: float = 5.0
) -> DataFrame:
    """Estimate profit for lines where it is null and, for validation, all lines in `test_year`.

    The model is trained only on earlier years. Amounts above `outlier_factor` times the expected
    list amount are treated as data entry errors and replaced. Values for unseen products and
    unknown discounts are imputed with medians.
    """
    order_lines = materialize(sales.select(*_OUTPUT_COLUMNS, "quantity", "discount"))
    year = F.year("order_date")
    model = materialize(_fit_product_medians(order_lines.filter(year < test_year)))
    global_medians = model.agg(
        coalesce(_median("cost_share"), lit(1.0)).alias("cost_share"),
        coalesce(_median("usual_paid_share"), lit(1.0)).alias("paid_share"),
    ).first()

    paid_share = coalesce(
        _paid_share(), "usual_paid_share", lit(global_medians.paid_share)
    )
    expected_list_amount = col("list_price") * col("quantity")
    is_outlier = (col("quantity") != 0) & (
        F.abs(_amount()) > outlier_factor * F.abs(expected_list_amount)
    )
    revenue = when(is_outlier, expected_list_amount * paid_share).otherwise(_amount())
    list_amount = coalesce(
        revenue / _paid_share(), expected_list_amount, revenue / paid_share
    )
    cost = list_amount * coalesce("cost_share", lit(global_medians.cost_share))

    scoring_df = lookup(
        order_lines.filter(isnull("profit") | (year == test_year)),
        model,
        ["product_id"],
    )
    return scoring_df.select(
        *_OUTPUT_COLUMNS, (revenue - cost).alias("estimated_profit")
    )


def _fit_product_medians(order_lines: DataFrame) -> DataFrame:
    list_amount = _amount() / _paid_share()
    is_valid = (
        isnotnull("profit")
        & _paid_share().isNotNull()
        & (_amount() * col("quantity") > 0)
    )
    return (
        order_lines.filter(is_valid)
        .groupBy("product_id")
        .agg(
            _median((_amount() - col("profit")) / list_amount).alias("cost_share"),
            _median(list_amount / col("quantity")).alias("list_price"),
            _median(_paid_share()).alias("usual_paid_share"),
        )
    )


def _amount() -> Column:
    return col("sales_amount").cast("double")


def _paid_share() -> Column:
    """Return the fraction of the list price paid, or null if the discount is missing or invalid."""
    discount = col("discount").cast("double")
    return when((discount >= 0) & (discount < 1), 1 - discount)


def _median(column: Column | str) -> Column:
    return percentile_approx(column, 0.5)
