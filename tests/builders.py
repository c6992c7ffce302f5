"""Builders for small test tables. All names, phone numbers and addresses are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillhouse.model import tables
from tillhouse.model.lines import cleanse, union_channels, filter_valid_sales
from tillhouse.sources.feeds import FEEDS, OFFLINE, ONLINE, Feed

BASE_LOAD_TIME = datetime(2024, 1, 8, 2, 0, 0, 123456)

_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "record_no": pa.int64(),
        "delivered_at": pa.timestamp("us"),
        "record_text": pa.string(),
    }
)
_SCHEMAS = {
    **{feed.staging_table: to_arrow_schema(feed.staging_schema) for feed in FEEDS},
    **{feed.record_table: _RECORD_SCHEMA for feed in FEEDS},
    "return_slips": pa.schema(
        dict.fromkeys(
            ["channel", "order_id", "product_id", "receipt_order_id"], pa.string()
        )
    ),
    "prior_categories": to_arrow_schema(tables.CATEGORIES.schema),
    "prior_subcategories": to_arrow_schema(tables.SUBCATEGORIES.schema),
    "prior_products": to_arrow_schema(tables.PRODUCTS.schema),
    "prior_customer_versions": to_arrow_schema(tables.CUSTOMER_VERSIONS.schema),
}


def make_staging_row(**overrides) -> dict:
    """Build a staging row for either feed from valid defaults and the given overrides."""
    return {
        **{column: column[:8] for feed in FEEDS for column in feed.columns},
        "row_id": "1",
        "order_date": "05.01.2024",
        "ship_date": "07.01.2024",
        "sales": "$100,00",
        "quantity": "2",
        "discount": "0,1",
        "profit": "$30,00",
        "shipping_cost": "$5,00",
        "ta_insert_dt": BASE_LOAD_TIME,
        **overrides,
    }


def make_feed_record(feed: Feed, row: dict) -> str:
    """Serialize a row as a semicolon-delimited CSV record in the feed's column order."""

    def format_field(text: str | None) -> str:
        if text is None:
            return ""
        needs_quotes = text == "" or any(char in text for char in ';"\n\r')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ";".join(format_field(row[column]) for column in feed.columns)


def make_archived_records(
    feed: Feed, rows: Iterable[dict], delivered_at: datetime = BASE_LOAD_TIME
) -> list[dict]:
    """Convert rows to archived records from a single source file."""
    file_metadata = {"file_name": "a.csv", "delivered_at": delivered_at}
    numbered_rows = enumerate(rows, start=2)
    return [
        {**file_metadata, "record_no": n, "record_text": make_feed_record(feed, row)}
        for n, row in numbered_rows
    ]


def write_feed_file(
    path: Path, feed: Feed, rows: Iterable[dict | str], line_ending: str = "\n"
) -> str:
    """Write a header followed by rows or raw records, and return the file's parent directory."""
    records = (
        row if isinstance(row, str) else make_feed_record(feed, row) for row in rows
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(text + line_ending for text in ("any;header", *records)).encode()
    )
    return str(path.parent)


def write_tables(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write all input tables to `output_dir` as Parquet; unspecified tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_staging_df(
    spark: SparkSession, feed: Feed, rows: Iterable[dict]
) -> DataFrame:
    table = pa.Table.from_pylist(list(rows), _SCHEMAS[feed.staging_table])
    return spark.createDataFrame(table, feed.staging_schema)


def staged(
    spark: SparkSession, online: Iterable[dict], offline: Iterable[dict] = ()
) -> DataFrame:
    rows_by_feed = {ONLINE: online, OFFLINE: offline}
    return union_channels(
        {
            feed: create_staging_df(spark, feed, rows)
            for feed, rows in rows_by_feed.items()
        }
    )


def lines(
    spark: SparkSession, online: Iterable[dict], offline: Iterable[dict] = ()
) -> DataFrame:
    return cleanse(staged(spark, online, offline))


def sales(
    spark: SparkSession, online: Iterable[dict], offline: Iterable[dict] = ()
) -> DataFrame:
    return filter_valid_sales(lines(spark, online, offline))
