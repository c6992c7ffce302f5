"""Definitions of the two order-line feeds: the web store and the retail stores' ERP."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Feed columns, grouped by subject and listed in file order.
ORDER_COLUMNS = ("row_id", "order_id", "order_date", "ship_date")
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_first_name",
    "customer_last_name",
    "customer_phone",
    "customer_segment",
)
DESTINATION_COLUMNS = (
    "geo_postalcode",
    "geo_city",
    "geo_state",
    "geo_country",
    "geo_region",
    "geo_market",
)
STORE_COLUMNS = (
    "store_type",
    "store_id",
    "store_address",
    "store_phone",
    "store_city",
    "store_state",
    "store_country",
)
PRODUCT_COLUMNS = (
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "product_supplier",
)
MEASURE_COLUMNS = ("sales", "quantity", "discount", "profit", "shipping_cost")
CASHIER_COLUMNS = (
    "cashier_id",
    "cashier_first_name",
    "cashier_last_name",
    "cashier_email",
    "cashier_phone",
)
WEB_SESSION_COLUMNS = ("device_type", "payment_method", "session_id")

# Maximum string lengths allowed in staging, in characters.
MAX_ROW_ID_LENGTH = 20
MAX_FIELD_LENGTH = 1000


@dataclass(frozen=True)
class Feed:
    """An order-line source and the column layout of its files."""

    name: str
    channel: str
    source_system: str
    columns: tuple[str, ...]

    @property
    def staging_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def record_table(self) -> str:
        """The name of the table that archives the feed's source files, one raw record per row."""
        return f"{self.name}_csv"

    @property
    def file_schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def staging_schema(self) -> StructType:
        return self.file_schema.add("ta_insert_dt", TimestampNTZType())


ONLINE = Feed(
    name="online",
    channel="Online",
    source_system="online_web_store",
    columns=(
        *ORDER_COLUMNS,
        *CUSTOMER_COLUMNS,
        *DESTINATION_COLUMNS,
        *PRODUCT_COLUMNS,
        *MEASURE_COLUMNS,
        "channel",
        *WEB_SESSION_COLUMNS,
    ),
)
OFFLINE = Feed(
    name="offline",
    channel="Offline",
    source_system="offline_legacy_erp",
    columns=(
        *ORDER_COLUMNS,
        *CUSTOMER_COLUMNS,
        *DESTINATION_COLUMNS,
        *STORE_COLUMNS,
        *PRODUCT_COLUMNS,
        *MEASURE_COLUMNS,
        *CASHIER_COLUMNS,
        "channel",
    ),
)
FEEDS = (ONLINE, OFFLINE)


def is_online() -> Column:
    """Check whether a row's `channel` is the web store."""
    return col("channel") == ONLINE.channel


def source_system() -> Column:
    """Map a row's `channel` to its source system."""
    return when(is_online(), ONLINE.source_system).otherwise(OFFLINE.source_system)
