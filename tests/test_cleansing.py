"""Tests for parsing staged strings into dates and numbers. The malformed values are synthetic."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, lit

from tests.builders import create_df, make_staging_row, lines
from tillhouse.functions.numbers import parse_decimal, parse_integer
from tillhouse.functions.text import fold, full_name, phone_digits
from tillhouse.model.lines import filter_within_bounds
from tillhouse.model.tables import CUSTOMER_VERSIONS, ORDER_ITEMS
from tillhouse.operators.rows import conform_to_schema

INVALID = "bad"

DATES = {
    "05.03.2024": date(2024, 3, 5),
    "5.3.2024": date(2024, 3, 5),
    "29.02.2024": date(2024, 2, 29),
    "10.10.1582": date(1582, 10, 10),
    "31.12.9999": date(9999, 12, 31),
    **dict.fromkeys(
        ["29.02.2023", "0.1.2024", "1.13.2024", "1.1.0000", "2024-03-05", "05.03.24"]
    ),
    **dict.fromkeys(
        [" 5.3.2024", "5.3.2024\n", "05.03.2024 10:00", "٥.3.2024", "", None]
    ),
}
MONEY = {
    "$1 234,56": "1234.56",
    "-$12,5": "-12.50",
    "$-12,5": "-12.50",
    "1,234": "1.23",
    "1,005": "1.01",
    "-1,005": "-1.01",
    "+12,": "12",
    ",5": "0.50",
    "1e3": "1000",
    "0e99": "0",
    "1e-999999999": "0",
    "9999999999,994": "9999999999.99",
    **dict.fromkeys(["nan", "NaN", "$", "", None]),
    **dict.fromkeys(
        ["1,234.56", "(5,00)", "12d", "1\xa0250", "5\t", "inf", "-", "1e"], INVALID
    ),
    **dict.fromkeys(["9999999999,995", "1e2147483647"], INVALID),
}
DISCOUNTS = {
    "0,15": "0.15",
    " 0.125 ": "0.13",
    "999.994": "999.99",
    "1000": INVALID,
    **dict.fromkeys(["15%", "$0,1", "n/a", "0, 1", None]),
}
QUANTITIES = {
    "3": "3",
    "3.0": "3",
    " +2 ": "2",
    "1e2": "100",
    "250e-1": "25",
    "-2147483648": "-2147483648",
    **dict.fromkeys(["3,0", "x", "nan", "", None]),
    **dict.fromkeys(["2.5", "3." + "0" * 60 + "1", "1e-99999", "2147483648"], INVALID),
}


def read(spark, input_col: str, raw_values, output_col: str) -> dict:
    rows = lines(
        spark,
        [make_staging_row(**{"profit": None, input_col: text}) for text in raw_values],
    ).collect()
    return {
        row.raw[input_col]: INVALID if row.bad_number else row[output_col]
        for row in rows
    }


def test_parses_dates(spark):
    assert read(spark, "order_date", DATES, "order_date") == DATES


@pytest.mark.parametrize(
    "column, result, cases",
    [
        ("sales", "sales_amount", MONEY),
        ("discount", "discount", DISCOUNTS),
        ("quantity", "quantity", QUANTITIES),
    ],
)
def test_parses_numbers(spark, column, result, cases):
    expected = {
        text: value if value in (None, INVALID) else Decimal(value)
        for text, value in cases.items()
    }
    assert read(spark, column, cases, result) == expected


def test_numeric_parsing_matches_python_decimal_on_random_input(spark):
    rng = Random(5)
    texts = {
        "".join(rng.choices("00012559.e-+ ", k=rng.randrange(1, 8)))
        for _ in range(6000)
    }
    text_col = col("text")
    df = create_df(spark, "text string", zip(texts))
    parsed_df = df.select(
        text_col, parse_decimal(text_col, "decimal(5,2)"), parse_integer(text_col)
    )
    for raw, decimal_value, integer_value in parsed_df.collect():
        is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", raw)
        exact = Decimal(raw) if is_number else Decimal("Infinity")
        fits_decimal = abs(exact) < Decimal("999.995")
        assert decimal_value == (
            exact.quantize(Decimal("0.01"), ROUND_HALF_UP) if fits_decimal else None
        ), raw
        is_valid_integer = abs(exact) < 2**31 and exact == exact.to_integral_value()
        assert integer_value == (int(exact) if is_valid_integer else None), raw


def test_total_cost_uses_rounded_inputs_and_flags_overflow(spark):
    cases = [
        make_staging_row(sales="1,005", profit="0,004", shipping_cost="0,005"),
        make_staging_row(profit="nan"),
        make_staging_row(sales="9999999999", profit="-5"),
    ]
    actual = lines(spark, cases).select("total_cost", "bad.total_cost").collect()
    assert actual == [(Decimal("1.02"), False), (None, False), (None, True)]


def test_channel_is_derived_from_source_table(spark):
    combined_df = lines(
        spark, [make_staging_row(channel="Offline")], [make_staging_row(channel=None)]
    )
    assert combined_df.select("channel", "store_id").collect() == [
        ("Online", None),
        ("Offline", "store_id"),
    ]


def test_length_limits_count_characters_not_bytes(spark):
    codes = ["\U0001f600" * 20, "1" * 21]
    valid_df = filter_within_bounds(
        lines(spark, [make_staging_row(geo_postalcode=code) for code in codes])
    )
    assert [row.geo_postalcode for row in valid_df.collect()] == codes[:1]


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    load_time = datetime(2028, 2, 1, 12)
    missing_columns_df = create_df(spark, "sales_amount string", [("1.005",)])
    null_discount_df = create_df(spark, "discount decimal(5,2)", [(None,)])
    conformed = conform_to_schema(missing_columns_df, ORDER_ITEMS, load_time).first()
    assert (conformed.sales_amount, conformed.discount, conformed.profit) == (
        Decimal("1.01"),
        0,
        None,
    )
    assert conformed.ta_insert_dt == load_time
    assert (
        conform_to_schema(null_discount_df, ORDER_ITEMS, load_time).first().discount
        is None
    )
    assert (
        conform_to_schema(missing_columns_df, CUSTOMER_VERSIONS, load_time)
        .first()
        .is_active
        is True
    )


def test_text_helpers(spark):
    null_string = lit(None).cast("string")
    expected = {
        " Kim": full_name(null_string, lit("Kim")),
        " ": full_name(null_string, null_string),
        "5550100": phone_digits(lit("(555) 01-00")),
        None: coalesce(phone_digits(lit("000-0000")), phone_digits(lit("123456"))),
        "cordoba cordoba": fold(lit("Córdoba CO\u0301RDOBA")),
    }
    assert spark.range(1).select(*expected.values()).first() == tuple(expected)
