"""Generate small input tables with a high rate of edge cases and data quality issues.

All data is synthetic, and much of it is deliberately corrupted. Values are sampled from short
lists to produce duplicate ids, ties on every sort key, and attributes that change and revert.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import make_staging_row, make_feed_record, write_tables
from tillhouse.sources.feeds import FEEDS, Feed

_EDGE_CASE_STRINGS = [
    None,
    None,
    None,
    "",
    " ",
    " x ",
    'a;"b"\nc\\',
    "\U0001f600",
    "Ａ",
    "é" * 50,
    "y" * 300,
]
_VALID_VALUES = {
    "customer_first_name": ["Ann", "ann ", "Anna", "Hannah", "Änn", "Bo"],
    "customer_last_name": ["Lee", "Lee", "Lee", "LEE"],
    "customer_segment": ["Trade", "Trade", "Trade", "Household"],
    "geo_market": ["North", "South"],
    "geo_region": ["Coast", "Coast", "Hills"],
    "geo_country": ["Aland"],
    "geo_state": ["Upper"],
    "geo_city": ["Milltown", "Milltown", "Miltown", "Harbour"],
    "geo_postalcode": ["01001", "01001", "1001", None],
    "store_type": ["Kiosk", "Mall"],
    "store_city": ["Milltown", "Nowhere"],
    "store_state": ["Upper"],
    "store_country": ["Aland"],
    "category": ["Garden", "Garden", "Kitchen"],
    "sub_category": ["Spares", "Spares", "Tools"],
    "product_name": ["red spade", "red spade", "Blue Pan"],
    "device_type": ["Phone", "Laptop"],
    "sales": ["$100,00", "$100,00", "1 234,565 $", "-$12,5", "0", "9.99", "1e2"],
    "quantity": ["1", "2", "3.0", "7", "-1", "0"],
    "discount": ["0", "0,15", "0.155", "0,3", "1", "-0,1", "15%"],
    "profit": ["$30,00", "$-4,005", "nan", "$"],
}
_INVALID_VALUES = {
    "order_date": [
        "31.02.2024",
        "2024-03-05",
        "31.12.2021",
        "1.1.2028",
        "31.12.9999",
        "1.1.1900",
    ],
    "sales": ["1,234.56", "(5,00)", "10000000000", "9999999999,99"],
    "quantity": ["2.5", "x", "3000000000"],
    "discount": ["1000"],
    "row_id": ["007", "A1", "9" * 18, "9" * 19],
}
# The third load time falls in New York's daylight saving time gap.
_LOAD_TIMES = [
    datetime(2022, 1, 6),
    datetime(2025, 1, 6, 2, 0, 0, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2027, 1, 1),
    datetime(2027, 10, 4, 23, 59, 59, 999999),
]
_DELIVERY_TIMES = [
    datetime(2027, 3, 14, 2, 30, 0, 5),
    _LOAD_TIMES[-1],
    datetime(2028, 1, 3),
]
_START_DATES = [
    date(2022, 1, 1),
    date(2024, 12, 10),
    date(2025, 12, 20),
    date(2027, 11, 21),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to `output_dir` and return its path."""
    rng, rows_by_table = Random(seed), {}
    for feed in FEEDS:
        rows = [_generate_staging_row(rng) for _ in range(500)]
        rows += [rows[0]] * 60 + rng.sample(rows, 20)
        rng.shuffle(rows)
        rows_by_table[feed.staging_table] = rows
        rows_by_table[feed.record_table] = _generate_feed_records(rng, feed, rows)
    rows_by_table |= _generate_prior_tables(rng)
    return write_tables(
        output_dir,
        **rows_by_table,
        return_slips=_generate_return_slips(rng, rows_by_table),
    )


def _generate_return_slips(
    rng: Random, rows_by_table: dict[str, list[dict]]
) -> list[dict]:
    """Generate up to two slips per return, most referencing an order for the same product."""
    staging_rows = [row for feed in FEEDS for row in rows_by_table[feed.staging_table]]
    return [
        {
            **row,
            "channel": feed.channel,
            "receipt_order_id": rng.choice([None, "", *order_ids]),
        }
        for feed in FEEDS
        for row in rows_by_table[feed.staging_table]
        if row["quantity"] == "-1"
        for order_ids in [
            [
                o["order_id"]
                for o in staging_rows
                if o["product_id"] == row["product_id"]
            ]
        ]
        for _ in range(rng.randrange(3))
    ]


def _generate_staging_row(rng: Random) -> dict:
    order_date = rng.choice(_START_DATES) + timedelta(rng.randrange(41))
    ship_date = order_date + timedelta(rng.randrange(-1, 9))
    customer_num = min(rng.randrange(40), rng.randrange(40))
    row = make_staging_row(
        row_id=str(rng.randrange(1, 400)),
        order_id=f"O{rng.choice([0, *rng.sample(range(150), 4)])}",
        order_date=rng.choice(
            [
                f"{order_date:%d.%m.%Y}",
                f"{order_date.day}.{order_date.month}.{order_date.year}",
            ]
        ),
        ship_date=f"{ship_date:%d.%m.%Y}",
        customer_id=f"C{customer_num}",
        customer_phone=rng.choice(
            [
                f"555-01{customer_num:02}",
                f"(555) 01{customer_num // 3 * 4:02}",
                "0000000",
            ]
        ),
        product_id=f"P{min(rng.randrange(60), rng.randrange(60))}",
        store_id=f"S{rng.randrange(6)}",
        cashier_id=f"K{rng.randrange(9)}",
        session_id=f"V{rng.randrange(99)}",
        ta_insert_dt=rng.choice(_LOAD_TIMES),
        **{column: rng.choice(options) for column, options in _VALID_VALUES.items()},
    )
    for column in row:
        if column != "ta_insert_dt" and rng.random() < (
            0.08 if column in _INVALID_VALUES else 0.025
        ):
            row[column] = rng.choice(
                _INVALID_VALUES.get(column, []) + _EDGE_CASE_STRINGS
            )
    return row


def _generate_feed_records(
    rng: Random, feed: Feed, staging_rows: list[dict]
) -> list[dict]:
    valid_record = make_feed_record(feed, make_staging_row(row_id="900"))
    malformed = [
        "",
        "1;2",
        valid_record + ";",
        valid_record.rpartition(";")[0] + ';"open',
        '"open;' + valid_record,
    ]
    malformed += [
        make_feed_record(feed, make_staging_row(row_id="1" * 21)),
        make_feed_record(feed, make_staging_row(order_id="z" * 1001)),
    ]
    records = []
    for delivered_at in _DELIVERY_TIMES:
        for file_prefix in ("a b.csv", "_b/c=1%.csv"):
            new_rows = [
                {
                    **_generate_staging_row(rng),
                    "row_id": rng.choice([None, *map(str, range(390, 430))]),
                }
                for _ in range(25)
            ]
            new_rows.append(
                make_staging_row(
                    row_id=str(rng.random())[:9],
                    order_date="1.6.2023",
                    geo_city="\U0001f600" * 1000,
                )
            )
            updated_rows = [
                {**row, "sales": "1", "geo_city": None}
                for row in rng.sample(staging_rows, 8)
            ]
            texts = [
                make_feed_record(feed, row)
                for row in (
                    *new_rows,
                    *new_rows[:3],
                    *updated_rows,
                    *rng.sample(staging_rows, 5),
                )
            ]
            texts = rng.sample(texts + malformed, len(texts) + len(malformed))
            records += [
                {
                    "file_name": f"{file_prefix}{delivered_at:%j}",
                    "record_no": record_no,
                    "delivered_at": delivered_at,
                    "record_text": text,
                }
                for record_no, text in enumerate(['"broken header', *texts], start=1)
            ]
    return records


def _generate_prior_tables(rng: Random) -> dict[str, list[dict]]:
    source = {"source_system": "offline_legacy_erp"}
    categories = [(3, "Garden"), (7, "Garden"), (9, "Retired")]
    subcategories = [
        (2, "Spares", 7),
        (4, "Spares", 3),
        (5, "Tools", 99),
        (20, "Gone", 9),
    ]
    effective_dates = [
        date(2020, 1, 1),
        date(2021, 6, 1),
        date(2024, 12, 20),
        date(2030, 1, 1),
    ]
    return {
        "prior_categories": [
            {"category_id": key, "category_name": name, **source}
            for key, name in categories
        ],
        "prior_subcategories": [
            {
                "subcategory_id": key,
                "subcategory_name": name,
                "category_id": category_id,
            }
            for key, name, category_id in subcategories
        ],
        "prior_products": [
            {
                "product_id": f"P{product_num}",
                "product_name": "red spade",
                "product_supplier": rng.choice(
                    [None, make_staging_row()["product_supplier"]]
                ),
                "subcategory_id": rng.choice([2, 4, 5, 77]),
                "ta_insert_dt": rng.choice([None, datetime(2019, 1, 1)]),
                "ta_update_dt": rng.choice([None, datetime(2031, 1, 1)]),
                **source,
            }
            for product_num in range(20, 70)
        ],
        "prior_customer_versions": [
            {
                "customer_surr_id": key * 3,
                "customer_id": f"C{rng.randrange(10, 45)}",
                "first_name": rng.choice(["Ann", None]),
                "last_name": "Lee",
                "phone": "0000000",
                "segment": "Trade",
                "start_dt": rng.choice(effective_dates),
                "end_dt": rng.choice([None, None, *effective_dates]),
                "is_active": rng.random() < 0.6,
                **source,
            }
            for key in range(1, 60)
        ],
    }
