"""Stores, cashiers, order headers and order items of the normalised layer.

All functions expect cleansed lines whose values fit the warehouse schema.
"""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from tillhouse.model import products, star
from tillhouse.model.customers import lookup_version_as_of
from tillhouse.model.hierarchy import GEO_HIERARCHY
from tillhouse.model.lines import GEO_PATH, MEASURES, LINEAGE_COLUMNS
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import OFFLINE, is_online, source_system

_STORE_CITY_COLUMNS = ("store_city", "store_state", "store_country")
_HEADER_COLUMNS = (
    "order_date",
    "ship_date",
    "customer_id",
    "store_id",
    "cashier_id",
    "device_type",
    "payment_method",
    *GEO_PATH,
    "channel",
)
ORDER_SOURCE_COLUMNS = ("order_id", "arrival", *_HEADER_COLUMNS)
"""The line columns that `headers` requires."""
ITEM_VALUE_COLUMNS = (
    "order_id",
    "product_id",
    *(name for name in MEASURES if name != "total_cost"),
)
"""The line columns stored on an order item."""

_REQUIRED_FOR_HEADER = ("order_id", "customer_id", "order_date")
_REQUIRED_FOR_ITEM = ("order_date", "quantity", "sales_amount")


def first_store_lines(lines: DataFrame) -> DataFrame:
    """Return the first offline line per store, with the columns that `build_stores` needs."""
    return _get_first_offline_lines(
        lines, "store_id", ["store_type", "store_phone", *_STORE_CITY_COLUMNS]
    )


def first_cashier_lines(lines: DataFrame) -> DataFrame:
    """Return the first offline line per cashier, with the columns that `build_cashiers` needs."""
    return _get_first_offline_lines(lines, "cashier_id", star.CASHIER.attributes)


def _get_first_offline_lines(
    lines: DataFrame, key: str, attributes: Iterable[str]
) -> DataFrame:
    offline_lines = lines.filter(~is_online() & isnotnull(key))
    return first_per_key(offline_lines, [key], ["arrival", *attributes, "channel"])


def build_stores(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build one row per store from its first line, with its city's lowest `address_id`, if any.

    The ERP provides no market, region or postal code for stores, so the join key is limited to
    city, state and country.
    """
    first_lines = first_store_lines(lines).drop("channel")
    city_addresses = addresses.groupBy(
        *(col(name.removeprefix("store_")).alias(name) for name in _STORE_CITY_COLUMNS)
    ).agg(F.min("address_id").alias("address_id"))
    return lookup(first_lines, city_addresses, _STORE_CITY_COLUMNS).withColumn(
        "source_system", lit(OFFLINE.source_system)
    )


def build_cashiers(lines: DataFrame) -> DataFrame:
    """Build one row per cashier from the cashier's first line."""
    members = star.CASHIER.members(lines.filter(isnotnull("cashier_id")))
    return members.withColumn("source_system", lit(OFFLINE.source_system))


def headers(lines: DataFrame) -> DataFrame:
    """Return each order's first line that has a customer and a date, deduplicated across feeds."""
    complete_lines = lines.dropna(subset=_REQUIRED_FOR_HEADER)
    return first_per_key(complete_lines, ["order_id"], ["arrival", *_HEADER_COLUMNS])


def with_address_id(order_headers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `address_id`, which is null if any level from market to city is null."""
    return lookup(
        order_headers,
        addresses.withColumnsRenamed(dict(zip(GEO_HIERARCHY.path, GEO_PATH))),
        GEO_PATH,
    )


def resolve_order_foreign_keys(
    order_headers: DataFrame, customer_history: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Look up each header's address and its customer version as of the order date.

    `order_headers` is read twice.
    """
    # Join addresses first to avoid carrying their six string columns through the customer join.
    joined_df = lookup_version_as_of(
        with_address_id(order_headers, addresses), customer_history
    )
    return joined_df.withColumn("source_system", source_system())


def flag_existing_parents(
    lines: DataFrame, known_orders: DataFrame, known_products: DataFrame
) -> DataFrame:
    """Flag whether each line's parent order and product exist, for use by `item_violations`."""
    for parent_df, key in ((known_products, "product_id"), (known_orders, "order_id")):
        lines = lookup(
            lines, parent_df.select(key, lit(True).alias(f"_has_{key}")), [key]
        )
    return lines


def provides_parents() -> Column:
    """Check whether a line creates its own parent order and product, so neither needs a lookup."""
    return _all_not_null([*_REQUIRED_FOR_HEADER, *products.REQUIRED_COLUMNS])


def flag_self_provided_parents(lines: DataFrame) -> DataFrame:
    """Set the `flag_existing_parents` flags without a join; lines must meet `provides_parents`."""
    return lines.withColumns(
        dict.fromkeys(["_has_product_id", "_has_order_id"], lit(True))
    )


def item_violations() -> dict[str, Column]:
    """Return the conditions that reject a line as an order item, keyed by reason.

    The conditions require the flags added by `flag_existing_parents`.
    """
    return {
        **{f"missing:{name}": isnull(name) for name in _REQUIRED_FOR_ITEM},
        **{
            f"no_parent:{key}": isnull(f"_has_{key}")
            for key in ("order_id", "product_id")
        },
    }


def derive_item_lines(lines: DataFrame, prior_products: DataFrame) -> DataFrame:
    """Return the lines that qualify as order items, without building their parent tables."""
    columns = (*LINEAGE_COLUMNS, "order_date", *ITEM_VALUE_COLUMNS)
    projected_df = materialize(
        lines.select(
            *columns,
            _all_not_null(_REQUIRED_FOR_HEADER).alias("gives_order"),
            _all_not_null(products.REQUIRED_COLUMNS).alias("gives_product"),
        )
    )
    order_ids = projected_df.filter("gives_order").select("order_id").distinct()
    incoming_product_ids = projected_df.filter("gives_product").select("product_id")
    product_ids = incoming_product_ids.union(
        prior_products.select("product_id")
    ).distinct()
    return filter_item_lines(projected_df.select(*columns), order_ids, product_ids)


def filter_item_lines(
    lines: DataFrame, known_orders: DataFrame, known_products: DataFrame
) -> DataFrame:
    """Return lines with an order date, quantity and sales amount whose order and product exist."""
    flagged_df = flag_existing_parents(lines, known_orders, known_products)
    return flagged_df.filter(~reduce(or_, item_violations().values())).select(
        *lines.columns
    )


def _all_not_null(columns: Iterable[str]) -> Column:
    return reduce(and_, map(isnotnull, columns))
