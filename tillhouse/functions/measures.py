"""Arithmetic on sales measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, when

MONEY_TOTAL_TYPE = "decimal(22,2)"


def total_cost(sales_amount: Column, profit: Column, shipping_cost: Column) -> Column:
    """Return cost of goods plus shipping cost, or null if any input is null."""
    return shipping_cost + sales_amount - profit


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_money(amount: Column | str) -> Column:
    """Sum an amount as `MONEY_TOTAL_TYPE`, so the type stays fixed across repeated aggregations."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_money_columns(*columns: str) -> list[Column]:
    """Apply `sum_money` to each column, keeping its original name."""
    return [sum_money(name).alias(name) for name in columns]


def sum_where(condition: Column, column: str) -> Column:
    """Sum the column over rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def profit_margin() -> Column:
    """Divide total profit by total sales, excluding lines with a null profit."""
    sales_with_known_profit = when(isnotnull("profit"), col("sales_amount"))
    return safe_divide(F.sum("profit"), F.sum(sales_with_known_profit))
