"""Table definitions for the star schema and the normalised layer, in dependency order."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tillhouse.schema import RUN_TIME, Field, Table

SALES_YEARS = range(2022, 2028)
"""The years for which the sales fact table has a partition."""

MONEY_TYPE = DecimalType(12, 2)
FREIGHT_TYPE = DecimalType(10, 2)
RATE_TYPE = DecimalType(5, 2)


def _text_field(
    name: str, max_length: int, required: bool = False, parent: str | None = None
) -> Field:
    return Field(name, StringType(), required, max_length, parent=parent)


def _id_field(name: str, parent: str | None = None, required: bool = True) -> Field:
    return Field(name, LongType(), required, parent=parent)


def _integer_field(name: str, parent: str | None = None) -> Field:
    return Field(name, IntegerType(), required=True, parent=parent)


def _define_table(name: str, primary_key: Field, *other_fields: Field) -> Table:
    return Table(name, (primary_key.name,), (primary_key, *other_fields))


_SOURCE_SYSTEM_FIELD = _text_field("source_system", 50, required=True)
_INSERT_DT_FIELD = Field("ta_insert_dt", TimestampNTZType(), default=RUN_TIME)
_UPDATE_DT_FIELD = Field("ta_update_dt", TimestampNTZType(), default=RUN_TIME)
_MEASURE_FIELDS = (
    _integer_field("quantity"),
    Field("sales_amount", MONEY_TYPE, required=True),
    Field("discount", RATE_TYPE, default=0),
    Field("profit", MONEY_TYPE),
    Field("shipping_cost", FREIGHT_TYPE),
)
_CASHIER_FIELDS = (
    _text_field("cashier_id", 50),
    _text_field("first_name", 100),
    _text_field("last_name", 100),
    _text_field("email", 150),
    _text_field("phone", 50),
)

DIM_DATE = _define_table(
    "dim_date",
    _integer_field("date_id"),
    Field("full_date", DateType(), required=True),
    _integer_field("day"),
    _integer_field("month"),
    _text_field("month_name", 20, required=True),
    _integer_field("quarter"),
    _integer_field("year"),
)
DIM_PRODUCT = _define_table(
    "dim_product",
    _id_field("product_surr_id"),
    _text_field("product_id", 50, required=True),
    _text_field("product_name", 255),
    _text_field("subcategory_name", 100),
    _text_field("category_name", 100),
    _text_field("product_supplier", 150),
)
DIM_CUSTOMER = _define_table(
    "dim_customer",
    _id_field("customer_surr_id"),
    _text_field("customer_id", 50, required=True),
    _text_field("customer_name", 200),
    _text_field("segment", 50),
)
DIM_GEOGRAPHY = _define_table(
    "dim_geography",
    _id_field("geography_id"),
    *(
        _text_field(level, 100)
        for level in ("market", "region", "country", "state", "city")
    ),
    _text_field("postal_code", 20),
)
DIM_STORE = _define_table(
    "dim_store",
    _text_field("store_id", 50),
    _text_field("store_address", 200),
    _text_field("store_type", 50),
    _text_field("store_phone", 50),
)
DIM_CASHIER = _define_table("dim_cashier", *_CASHIER_FIELDS)
FCT_SALES = Table(
    "fct_sales",
    key=("sales_id", "date_id"),
    fields=(
        _id_field("sales_id"),
        _text_field("order_id", 50, required=True),
        _integer_field("date_id", parent=DIM_DATE.name),
        _id_field("customer_surr_id", parent=DIM_CUSTOMER.name),
        _id_field("product_surr_id", parent=DIM_PRODUCT.name),
        _id_field("geography_id", parent=DIM_GEOGRAPHY.name),
        _text_field("store_id", 50, parent=DIM_STORE.name),
        _text_field("cashier_id", 50, parent=DIM_CASHIER.name),
        _text_field("channel", 20, required=True),
        *_MEASURE_FIELDS,
        Field(
            "total_cost",
            MONEY_TYPE,
            formula='"shipping_cost" + "sales_amount" - "profit"',
        ),
    ),
)
DIMENSION_TABLES = (
    DIM_DATE,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    DIM_STORE,
    DIM_CASHIER,
)
STAR_TABLES = (*DIMENSION_TABLES, FCT_SALES)


def _define_level_table(name: str, level: str, parent: Table | None = None) -> Table:
    """Define a hierarchy level. The root stores the source system; the others reference a parent."""
    lineage_field = (
        _id_field(parent.key[0], parent=parent.name) if parent else _SOURCE_SYSTEM_FIELD
    )
    name_field = _text_field(f"{level}_name", 100, required=True)
    return _define_table(
        name, _id_field(f"{level}_id"), name_field, lineage_field, _INSERT_DT_FIELD
    )


MARKETS = _define_level_table("ce_geo_markets", "market")
REGIONS = _define_level_table("ce_geo_regions", "region", MARKETS)
COUNTRIES = _define_level_table("ce_geo_countries", "country", REGIONS)
STATES = _define_level_table("ce_geo_states", "state", COUNTRIES)
CITIES = _define_level_table("ce_geo_cities", "city", STATES)
ADDRESSES = _define_table(
    "ce_geo_addresses",
    _id_field("address_id"),
    _text_field("postal_code", 20),
    _id_field("city_id", parent=CITIES.name),
    _INSERT_DT_FIELD,
)
CATEGORIES = _define_level_table("ce_product_categories", "category")
SUBCATEGORIES = _define_level_table(
    "ce_product_subcategories", "subcategory", CATEGORIES
)
PRODUCTS = _define_table(
    "ce_products",
    _text_field("product_id", 50),
    _text_field("product_name", 255, required=True),
    _text_field("product_supplier", 150),
    _id_field("subcategory_id", parent=SUBCATEGORIES.name),
    _SOURCE_SYSTEM_FIELD,
    _INSERT_DT_FIELD,
    _UPDATE_DT_FIELD,
)
CUSTOMER_VERSIONS = _define_table(
    "ce_customers_scd",
    _id_field("customer_surr_id"),
    _text_field("customer_id", 50, required=True),
    _text_field("first_name", 100),
    _text_field("last_name", 100),
    _text_field("phone", 50),
    _text_field("segment", 50),
    Field("start_dt", DateType(), required=True),
    Field("end_dt", DateType()),
    Field("is_active", BooleanType(), required=True, default=True),
    _SOURCE_SYSTEM_FIELD,
    _INSERT_DT_FIELD,
)
STORES = _define_table(
    "ce_stores",
    _text_field("store_id", 50),
    _text_field("store_type", 50),
    _id_field("address_id", parent=ADDRESSES.name, required=False),
    _text_field("store_phone", 50),
    _SOURCE_SYSTEM_FIELD,
    _INSERT_DT_FIELD,
)
CASHIERS = _define_table(
    "ce_cashiers", *_CASHIER_FIELDS, _SOURCE_SYSTEM_FIELD, _INSERT_DT_FIELD
)
ORDERS = _define_table(
    "ce_orders",
    _text_field("order_id", 50),
    _id_field("customer_surr_id", parent=CUSTOMER_VERSIONS.name),
    Field("order_date", DateType(), required=True),
    Field("ship_date", DateType()),
    _text_field("channel", 20, required=True),
    _text_field("store_id", 50, parent=STORES.name),
    _text_field("cashier_id", 50, parent=CASHIERS.name),
    _text_field("device_type", 30),
    _text_field("payment_method", 30),
    _id_field("address_id", parent=ADDRESSES.name, required=False),
    _SOURCE_SYSTEM_FIELD,
    _INSERT_DT_FIELD,
)
ORDER_ITEMS = _define_table(
    "ce_order_items",
    _id_field("order_item_id"),
    _text_field("order_id", 50, required=True, parent=ORDERS.name),
    _text_field("product_id", 50, required=True, parent=PRODUCTS.name),
    *_MEASURE_FIELDS,
    _INSERT_DT_FIELD,
)
GEOGRAPHY_TABLES = (MARKETS, REGIONS, COUNTRIES, STATES, CITIES, ADDRESSES)
PRODUCT_GROUP_TABLES = (CATEGORIES, SUBCATEGORIES)
PRODUCT_TABLES = (*PRODUCT_GROUP_TABLES, PRODUCTS)
CORE_TABLES = (
    *GEOGRAPHY_TABLES,
    *PRODUCT_TABLES,
    CUSTOMER_VERSIONS,
    STORES,
    CASHIERS,
    ORDERS,
    ORDER_ITEMS,
)

# Maximum length, in characters, that the tables above accept for each feed column.
TEXT_LIMITS = {
    "order_id": 50,
    "customer_id": 50,
    "customer_first_name": 100,
    "customer_last_name": 100,
    "customer_phone": 50,
    "customer_segment": 50,
    "geo_postalcode": 20,
    "geo_city": 100,
    "geo_state": 100,
    "geo_country": 100,
    "geo_region": 100,
    "geo_market": 100,
    "store_type": 50,
    "store_id": 50,
    "store_address": 200,
    "store_phone": 50,
    "product_id": 50,
    "category": 100,
    "sub_category": 100,
    "product_name": 255,
    "product_supplier": 150,
    "cashier_id": 50,
    "cashier_first_name": 100,
    "cashier_last_name": 100,
    "cashier_email": 150,
    "cashier_phone": 50,
    "device_type": 30,
    "payment_method": 30,
}
