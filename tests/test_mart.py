"""Tests for building, validating, publishing and extending the star schema."""

from decimal import Decimal

import pytest

from tests.builders import make_staging_row, lines, staged
from tests.comparison import to_multiset
from tillhouse.model import star
from tillhouse.model.tables import STAR_TABLES
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.layer import Layer


def snapshot_star_tables(layer: Layer) -> dict:
    return {name: to_multiset(df) for name, df in layer.read_all(STAR_TABLES).items()}


def test_builds_expected_dimensions_and_facts(spark):
    def make_sale_row(
        row_id,
        order_date,
        customer,
        product,
        postal_code,
        amount,
        profit,
        shipping_cost,
    ):
        columns = (
            "customer_id",
            "customer_first_name",
            "customer_last_name",
            "product_id",
            "product_name",
        )
        return make_staging_row(
            **dict(zip(columns, (*customer, *product))),
            row_id=row_id,
            order_date=order_date,
            geo_postalcode=postal_code,
            sales=amount,
            profit=profit,
            shipping_cost=shipping_cost,
        )

    cleansed_df = lines(
        spark,
        online=[
            make_sale_row(
                "10",
                "31.02.2023",
                ("C3", None, None),
                ("P5", "Lamp"),
                "01001",
                "5",
                "1",
                "1",
            ),
            make_sale_row(
                "2",
                "31.12.2022",
                ("C2", "Ann", "Lee"),
                ("P9", "Desk"),
                None,
                "$1 000,00",
                "200",
                "10,5",
            ),
        ],
        offline=[
            make_sale_row(
                "1",
                "01.01.2023",
                ("C2", "Anne", "Lee"),
                ("P9", "Desk XL"),
                None,
                "50",
                "-$5,25",
                "2",
            ),
            make_sale_row(
                "2",
                "1.1.2023",
                ("C1", None, "Kim"),
                ("P1", "Pen"),
                "01001",
                "3",
                "nan",
                "1",
            ),
        ],
    )
    dimensions = star.build_dimensions(cleansed_df)
    products_df = dimensions["dim_product"].select("product_surr_id", "product_name")
    customers_df = dimensions["dim_customer"].select(
        "customer_surr_id", "customer_name"
    )
    assert sorted(products_df.collect()) == [(1, "Desk"), (2, "Lamp"), (3, "Pen")]
    assert sorted(customers_df.collect()) == [(1, "Ann Lee"), (2, " "), (3, " Kim")]
    keys = (
        "sales_id",
        "date_id",
        "customer_surr_id",
        "product_surr_id",
        "geography_id",
    )
    assert sorted(
        star.build_fact(cleansed_df, dimensions).select(*keys, "total_cost").collect()
    ) == [
        (1, 20221231, 1, 1, 1, Decimal("810.50")),
        (2, 20230101, 1, 1, 1, Decimal("57.25")),
        (3, 20230101, 3, 3, 2, None),
    ]
