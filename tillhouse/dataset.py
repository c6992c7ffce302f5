"""Read a directory of input tables, each stored as `<name>.parquet`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.model import lines, star, tables
from tillhouse.schema import Table
from tillhouse.session import apply_runtime_settings
from tillhouse.sources.delimited import split_records, filter_well_formed
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.staging import StagingTable

_RECORD_SCHEMA = (
    "file_name string, record_no bigint, delivered_at timestamp_ntz, record_text string"
)
_RETURN_SLIP_SCHEMA = (
    "channel string, order_id string, product_id string, receipt_order_id string"
)

# Maps each normalised table migrated from a legacy system to its input table name.
_PRIOR_TABLES = {
    tables.CATEGORIES.name: "prior_categories",
    tables.SUBCATEGORIES.name: "prior_subcategories",
    tables.PRODUCTS.name: "prior_products",
    tables.CUSTOMER_VERSIONS.name: "prior_customer_versions",
}


class Dataset:
    """Reader for the two staging tables, plus optional archived feed records and prior tables.

    Methods that accept `*feeds` read both feeds by default.
    """

    def __init__(self, spark: SparkSession, location: str):
        apply_runtime_settings(spark)
        self.spark = spark
        self.location = str(location)

    def staging(self, feed: Feed) -> DataFrame:
        """Read one feed's staging table as stored."""
        return StagingTable(self.spark, self.location, feed).read()

    def staged(self, *feeds: Feed) -> DataFrame:
        """Union the staged lines and tag them with their channel, leaving values unparsed."""
        return lines.union_channels(
            {feed: self.staging(feed) for feed in feeds or FEEDS}
        )

    def lines(self, *feeds: Feed) -> DataFrame:
        """Return the cleansed lines."""
        return lines.cleanse(self.staged(*feeds))

    def bounded_lines(self, *feeds: Feed) -> DataFrame:
        """Return cleansed lines within the warehouse's value bounds, for the normalised layer."""
        return lines.filter_within_bounds(self.lines(*feeds))

    def sales(self, *feeds: Feed) -> DataFrame:
        """Return the valid sales used as input to the reports."""
        return lines.filter_valid_sales(self.lines(*feeds))

    def products(self) -> DataFrame:
        """Return the product dimension without its surrogate key."""
        return star.PRODUCT.members(self.staged())

    def records(self, feed: Feed) -> DataFrame:
        """Read the raw records archived from the feed's delivered files."""
        return self._read(feed.record_table, _RECORD_SCHEMA)

    def delivered_records(self, feed: Feed) -> DataFrame:
        """Return the well-formed records, split into the feed's columns."""
        return filter_well_formed(split_records(self.records(feed), feed))

    def delivered_rows(self, feed: Feed) -> DataFrame:
        """Return the well-formed records as staging rows, using delivery time as load time."""
        load_time = col("delivered_at").alias("ta_insert_dt")
        return self.delivered_records(feed).select(*feed.columns, load_time)

    def return_slips(self) -> DataFrame:
        """Read the service desk slips that link returns to their original receipts."""
        return self._read("return_slips", _RETURN_SLIP_SCHEMA)

    def prior(self, table: Table) -> DataFrame:
        """Read the legacy rows that seed a normalised table."""
        return self._read(_PRIOR_TABLES[table.name], table.schema)

    def prior_catalogue(self) -> dict[str, DataFrame]:
        """Return the prior categories, subcategories and products, keyed by table name."""
        return {table.name: self.prior(table) for table in tables.PRODUCT_TABLES}

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")


def split_by_load_time(
    staged_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split staged lines into those loaded before the cutoff and those loaded at or after it."""
    is_before_cutoff = col("ta_insert_dt") < timestamp_ntz_literal(cutoff)
    return staged_df.filter(is_before_cutoff), staged_df.filter(~is_before_cutoff)
