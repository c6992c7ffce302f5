"""Order lines: union the staged feeds, parse their string columns and validate the result."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    year,
)

from tillhouse.functions.dates import parse_date
from tillhouse.functions.measures import total_cost
from tillhouse.functions.numbers import (
    is_number,
    normalise_money_text,
    parse_decimal,
    parse_integer,
    normalise_rate_text,
    is_amount_present,
)
from tillhouse.model.tables import (
    FREIGHT_TYPE,
    MONEY_TYPE,
    RATE_TYPE,
    SALES_YEARS,
    TEXT_LIMITS,
)
from tillhouse.operators.rows import filter_without_pushdown, union_by_name
from tillhouse.sources import feeds
from tillhouse.sources.feeds import Feed, is_online

MEASURES = (
    "quantity",
    "sales_amount",
    "discount",
    "profit",
    "shipping_cost",
    "total_cost",
)
LINE_COLUMNS = (
    *feeds.ORDER_COLUMNS,
    *feeds.CUSTOMER_COLUMNS,
    *feeds.DESTINATION_COLUMNS,
    *feeds.PRODUCT_COLUMNS,
    *MEASURES,
    "channel",
    *feeds.WEB_SESSION_COLUMNS,
    *feeds.STORE_COLUMNS,
    *feeds.CASHIER_COLUMNS,
    "ta_insert_dt",
)
LINEAGE_COLUMNS = ("channel", "row_id", "ta_insert_dt")
"""The columns that trace a data quality finding back to its staged line."""
LOAD_KEY = ("channel", "ta_insert_dt")
"""The columns that identify a staging load."""
GEO_PATH = tuple(reversed(feeds.DESTINATION_COLUMNS))
"""The destination columns in hierarchy order, from market down to postal code."""

_PARSED_COLUMNS = ("order_date", "ship_date", *feeds.MEASURE_COLUMNS)
_REQUIRED_FOR_SALE = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "sales_amount",
)
_ID_LENGTH_SENTINEL = 2**31 - 1


def tag_channel(df: DataFrame, feed: Feed) -> DataFrame:
    """Set `channel` from the feed, because the value in the source data is unreliable."""
    return df.withColumn("channel", lit(feed.channel))


def union_channels(staged_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the unparsed staging tables by column name and add the `arrival` sort key.

    `arrival` defines "the first line" throughout the pipeline: online before offline, then load
    time, then line number. Ids sort by length and then lexicographically, which orders numeric ids
    as numbers without failing on non-numeric ones. Null ids sort last.
    """
    lines = union_by_name(tag_channel(df, feed) for feed, df in staged_by_feed.items())
    existing_columns = set(lines.columns)
    missing_columns = [
        name
        for feed in feeds.FEEDS
        for name in feed.columns
        if name not in existing_columns
    ]
    arrival = struct(
        (~is_online()).alias("offline"),
        "ta_insert_dt",
        coalesce(length("row_id"), lit(_ID_LENGTH_SENTINEL)).alias("id_length"),
        "row_id",
    )
    return lines.withColumns(
        {**dict.fromkeys(missing_columns, lit(None).cast("string")), "arrival": arrival}
    )


def cleanse(staged_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse the dates and numbers of the unioned lines and derive `total_cost`.

    An unparseable date, discount or quantity becomes null without being flagged. Unparseable money,
    a fractional quantity and any overflow become null and are flagged as invalid: the `bad` struct
    has one flag per measure, and `bad_number` is true if any is set. The `raw` struct preserves the
    original strings for quarantine. Columns outside the feed schemas are dropped unless listed in
    `passthrough_columns`.
    """
    normalised_df = staged_df.withColumns(
        {
            "raw": struct(*_PARSED_COLUMNS),
            "_sales": normalise_money_text(col("sales")),
            "_profit": normalise_money_text(col("profit")),
            "_freight": normalise_money_text(col("shipping_cost")),
            "_rate": normalise_rate_text(col("discount")),
            "_units": col("quantity"),
        }
    )
    parsed_df = normalised_df.withColumns(
        {
            "order_date": parse_date(col("order_date")),
            "ship_date": parse_date(col("ship_date")),
            "quantity": parse_integer(col("_units")),
            "sales_amount": parse_decimal(col("_sales"), MONEY_TYPE),
            "discount": parse_decimal(col("_rate"), RATE_TYPE),
            "profit": parse_decimal(col("_profit"), MONEY_TYPE),
            "shipping_cost": parse_decimal(col("_freight"), FREIGHT_TYPE),
        }
    )
    cost = total_cost(col("sales_amount"), col("profit"), col("shipping_cost"))
    presence_checks = {
        "quantity": is_number(col("_units")),
        "sales_amount": is_amount_present(col("_sales")),
        "discount": is_number(col("_rate")),
        "profit": is_amount_present(col("_profit")),
        "shipping_cost": is_amount_present(col("_freight")),
        "total_cost": cost.isNotNull(),
    }
    invalid_flags = {
        name: isnull(name) & is_present for name, is_present in presence_checks.items()
    }
    flag_columns = {
        "bad": struct(*(flag.alias(name) for name, flag in invalid_flags.items())),
        "bad_number": reduce(or_, invalid_flags.values()),
    }
    return (
        parsed_df.withColumn("total_cost", cost.try_cast(MONEY_TYPE))
        .withColumns(flag_columns)
        .select(
            *LINE_COLUMNS, "bad_number", "bad", "raw", "arrival", *passthrough_columns
        )
    )


def raw_text_columns() -> list[Column]:
    """Return expressions that select the original staged values of a cleansed line."""
    unparsed_columns = (
        name for name in LINE_COLUMNS if name not in (*_PARSED_COLUMNS, *MEASURES)
    )
    return [
        *map(col, unparsed_columns),
        *(col(f"raw.{name}") for name in _PARSED_COLUMNS),
    ]


def numeric_violations() -> dict[str, Column]:
    """Return the conditions that flag invalid measures, keyed by reason."""
    return {f"bad_number:{name}": col(f"bad.{name}") for name in MEASURES}


def bounds_violations() -> dict[str, Column]:
    """Return the conditions that flag values violating the warehouse schema, keyed by reason."""
    length_violations = {
        f"too_long:{name}": length(name) > limit for name, limit in TEXT_LIMITS.items()
    }
    return {**length_violations, **numeric_violations()}


def sale_violations(years: range = SALES_YEARS) -> dict[str, Column]:
    """Return the conditions that make a dated line an invalid sale, keyed by reason."""
    in_range = year("order_date").between(years[0], years[-1])
    return {
        "out_of_range:order_date": ~in_range,
        **{f"missing:{name}": isnull(name) for name in _REQUIRED_FOR_SALE},
        **numeric_violations(),
    }


def is_valid_sale(years: range = SALES_YEARS) -> Column:
    """Check that a cleansed line is complete, has valid measures and is in `years`; never null."""
    return isnotnull("order_date") & ~reduce(or_, sale_violations(years).values())


def filter_valid_sales(lines: DataFrame, years: range = SALES_YEARS) -> DataFrame:
    """Return the cleansed lines that are valid sales facts. All reports are built on these."""
    return filter_without_pushdown(lines, is_valid_sale(years))


def is_within_bounds() -> Column:
    """Check that every value of a cleansed line fits its warehouse column; never null."""
    return ~reduce(or_, bounds_violations().values()).eqNullSafe(True)


def filter_within_bounds(lines: DataFrame) -> DataFrame:
    """Return the cleansed lines that fit the warehouse schema, with or without an order date."""
    return filter_without_pushdown(lines, is_within_bounds())
