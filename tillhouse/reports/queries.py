"""Named report queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import Dataset
from tillhouse.defaults import RUN_TIME
from tillhouse.model import orders, star, tables
from tillhouse.model.customers import observations, derive_versions
from tillhouse.model.hierarchy import GEO_HIERARCHY, PRODUCT_HIERARCHY
from tillhouse.model.products import upsert_products
from tillhouse.model.validation import validate_dimensions, validate_facts
from tillhouse.operators.joins import lookup
from tillhouse.reports import customers, estimates, products, returns, sales, stores
from tillhouse.scratch import materialize, new_scratch_location
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import OFFLINE, ONLINE, PRODUCT_COLUMNS
from tillhouse.sources.layer import Layer


def monthly_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, profit and margin by channel, with year-over-year growth."""
    return sales.monthly_by_channel(Dataset(spark, data_dir).sales())


def return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original sale and add the net sales for that sale's month."""
    dataset = Dataset(spark, data_dir)
    returns_layer = returns.write_returns(
        dataset.sales(), dataset.return_slips(), new_scratch_location(spark, "net")
    )
    return lookup(
        returns_layer.read(returns.MATCHES),
        returns_layer.read(returns.NET_SALES),
        ["booked_month"],
    )


def geography_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales at every geographic level, from city to grand total."""
    return sales.geography_rollup(Dataset(spark, data_dir).sales())


def category_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by product category, customer segment and channel, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return sales.category_segment_cube(
        dataset.sales(), dataset.products(), star.CUSTOMER.members(dataset.staged())
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales by market, with trailing 28-day and year-to-date totals."""
    return sales.daily_trend(Dataset(spark, data_dir).sales())


def shipping_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the days from order to shipment."""
    return sales.shipping_lags(Dataset(spark, data_dir).sales())


def device_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online sales by year, device and payment method."""
    return sales.device_payment_mix(Dataset(spark, data_dir).sales(ONLINE))


def core_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order items by year, market and category using the geo and product hierarchies."""
    dataset = Dataset(spark, data_dir)
    measures = ("quantity", "sales_amount", "profit")
    lines = materialize(
        dataset.bounded_lines().select(
            *orders.ORDER_SOURCE_COLUMNS, *PRODUCT_COLUMNS, *measures, "ta_insert_dt"
        )
    )
    headers, addresses, (catalogue, subcategories) = run_concurrently(
        spark,
        lambda: materialize(orders.headers(lines)),
        lambda: GEO_HIERARCHY.leaves(GEO_HIERARCHY.extend(lines, RUN_TIME)),
        lambda: _build_product_tables(lines, dataset.prior_catalogue()),
    )
    items = orders.filter_item_lines(lines, headers, catalogue)
    return sales.normalised_sales(
        items,
        orders.with_address_id(headers, addresses),
        addresses,
        catalogue,
        subcategories,
    )


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products for each market and year."""
    dataset = Dataset(spark, data_dir)
    return products.top_by_market(dataset.sales(), dataset.products())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and classify them as A, B or C."""
    return products.abc_classes(Dataset(spark, data_dir).sales())


def discount_band_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the margin by subcategory and discount band."""
    dataset = Dataset(spark, data_dir)
    return products.margin_by_discount_band(dataset.sales(), dataset.products())


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sales, margin and return rate by supplier from the validated star schema."""
    lines = Dataset(spark, data_dir).lines()
    dimensions = validate_dimensions(lines)
    facts = validate_facts(lines, dimensions).filter("reason IS NULL")
    return products.supplier_performance(
        {**dimensions.accepted(), tables.FCT_SALES.name: facts}
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced far from their product's median, e.g. due to a missing decimal comma."""
    return products.price_outliers(Dataset(spark, data_dir).sales())


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly metrics for each store, ranked within its store type."""
    dataset = Dataset(spark, data_dir)
    return stores.scorecard(
        dataset.sales(OFFLINE), star.STORE.members(dataset.staged(OFFLINE))
    )


def cashier_discount_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cashier's discounts with those of other cashiers in the same store."""
    return stores.cashier_discounts(Dataset(spark, data_dir).sales(OFFLINE))


def sales_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by customer segment as of the order date and by current segment."""
    dataset = Dataset(spark, data_dir)
    return customers.sales_by_segment_as_of(
        dataset.sales(), derive_versions(observations(dataset.bounded_lines()))
    )


def customer_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers who buy online, in stores or both, with year-over-year migration."""
    return customers.channel_mix(Dataset(spark, data_dir).sales())


def web_to_store_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each web order to the same customer's next store purchase within 30 days."""
    dataset = Dataset(spark, data_dir)
    return customers.store_follow_ups(dataset.sales(ONLINE), dataset.sales(OFFLINE))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(Dataset(spark, data_dir).sales())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts grouped by first purchase month."""
    return customers.cohort_retention(Dataset(spark, data_dir).sales())


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per market, per year and overall from stored monthly sketches."""
    sketch_layer = Layer(spark, new_scratch_location(spark, "summaries"))
    sketch_layer.replace(
        "customers",
        estimates.monthly_customer_sketches(Dataset(spark, data_dir).sales()),
    )
    sketch_layer.commit()
    return estimates.estimate_distinct_customers(sketch_layer.read("customers"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles by channel and year."""
    return estimates.order_value_quantiles(Dataset(spark, data_dir).sales())


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of complete orders, stratified by channel and year."""
    return estimates.audit_sample(Dataset(spark, data_dir).sales())


def _build_product_tables(
    lines: DataFrame, prior: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the normalised product and subcategory tables after upserting from `lines`."""
    subcategories = materialize(
        PRODUCT_HIERARCHY.leaves(PRODUCT_HIERARCHY.extend(lines, RUN_TIME, prior))
    )
    return (
        materialize(upsert_products(prior[tables.PRODUCTS.name], lines, subcategories)),
        subcategories,
    )
