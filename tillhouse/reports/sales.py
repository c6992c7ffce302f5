"""Sales reports by period, geography and channel."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    grouping_id,
    isnull,
    lit,
    month,
    sequence,
    when,
    year,
)

from tillhouse.functions.measures import (
    MONEY_TOTAL_TYPE,
    profit_margin,
    sum_money_columns,
    safe_divide,
    sum_where,
    sum_columns,
)
from tillhouse.model.tables import SALES_YEARS
from tillhouse.operators.joins import lookup, with_group_aggregates
from tillhouse.reports.common import (
    prior_year_value,
    distinct_count_columns,
    line_count,
    market_column,
    sales_year,
    with_product_category,
)
from tillhouse.scratch import materialize

_GEOGRAPHY_COLUMNS = ("market", "region", "country", "state", "city")


def monthly_by_channel(sales: DataFrame) -> DataFrame:
    """Compute monthly totals and margin by channel, with year-over-year growth."""
    monthly_totals = sales.groupBy(
        sales_year(), month("order_date").alias("sales_month"), "channel"
    ).agg(
        line_count(),
        *distinct_count_columns("order", "customer"),
        *sum_columns("quantity"),
        *sum_money_columns("sales_amount", "profit", "total_cost"),
        profit_margin().alias("margin"),
    )
    prior_year_sales = prior_year_value("sales_amount", "channel", "sales_month")
    growth = safe_divide(col("sales_amount") - prior_year_sales, prior_year_sales)
    return monthly_totals.withColumns(
        {"prior_year_sales": prior_year_sales, "growth": growth}
    )


def geography_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales from city to grand total (`depth` 0), with each row's share of its parent."""
    geo_columns = (col(f"geo_{name}").alias(name) for name in _GEOGRAPHY_COLUMNS)
    orders = sales.groupBy(*geo_columns, "order_id").agg(
        line_count(), *sum_columns("sales_amount", "profit")
    )
    # A distinct count would shuffle every order once per level. There is now one row per order and
    # location, and nearly all orders have a single location, so a plain count works for those.
    is_multi_location = count("*").over(Window.partitionBy("order_id")) > 1
    order_count = count_if(isnull("scattered_id")) + count_distinct("scattered_id")
    geo_totals = materialize(
        orders.withColumn("scattered_id", when(is_multi_location, col("order_id")))
        .rollup(*_GEOGRAPHY_COLUMNS)
        .agg(
            (len(_GEOGRAPHY_COLUMNS) - bit_count(grouping_id())).alias("depth"),
            *sum_columns("line_count"),
            order_count.alias("order_count"),
            *sum_money_columns("sales_amount", "profit"),
        )
    )
    path = array(*_GEOGRAPHY_COLUMNS)
    depth = col("depth")
    parents = geo_totals.select(F.slice(path, 1, depth), "sales_amount").toDF(
        "parent", "parent_sales"
    )
    children = geo_totals.withColumn(
        "parent", when(depth > 0, F.slice(path, 1, depth - 1))
    )
    share = safe_divide(col("sales_amount"), col("parent_sales")).alias(
        "share_of_parent"
    )
    return lookup(children, parents, ["parent"]).select(
        "depth",
        *_GEOGRAPHY_COLUMNS,
        "line_count",
        "order_count",
        "sales_amount",
        "profit",
        share,
    )


def category_segment_cube(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate sales by product category, customer segment and channel, with all subtotals.

    `totalled` is a bitmask of the rolled-up columns: 4 for category, 2 for segment, 1 for channel.
    """
    customer_totals = (
        with_product_category(sales, products)
        .groupBy("customer_id", "category_name", "channel")
        .agg(line_count(), *sum_columns("quantity", "sales_amount", "profit"))
    )
    cube = (
        lookup(
            customer_totals, customers.select("customer_id", "segment"), ["customer_id"]
        )
        .cube("category_name", "segment", "channel")
        .agg(
            *sum_columns("line_count"),
            *distinct_count_columns("customer"),
            *sum_columns("quantity"),
            *sum_money_columns("sales_amount", "profit"),
            grouping_id().cast("int").alias("totalled"),
        )
    )
    return cube.select("totalled", *cube.columns[:-1])


def daily_trend(sales: DataFrame, years: range = SALES_YEARS) -> DataFrame:
    """Compute gap-filled daily sales by market, with trailing 28-day and year-to-date totals."""
    daily_totals = materialize(
        sales.groupBy(market_column(), col("order_date").alias("sales_date")).agg(
            line_count(), *sum_money_columns("sales_amount")
        )
    )
    all_dates = sequence(lit(date(years[0], 1, 1)), lit(date(years[-1], 12, 31)))
    date_spine = (
        daily_totals.select("market")
        .distinct()
        .withColumn("sales_date", explode(all_dates))
    )
    daily_series = lookup(date_spine, daily_totals, ["market", "sales_date"]).fillna(0)

    trailing_window = (
        Window.partitionBy("market").orderBy("sales_date").rowsBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("market", year("sales_date")).orderBy("sales_date")
    return daily_series.withColumns(
        {
            "trailing_28_days": F.sum("sales_amount")
            .over(trailing_window)
            .cast(MONEY_TOTAL_TYPE),
            "year_to_date": F.sum("sales_amount")
            .over(ytd_window)
            .cast(MONEY_TOTAL_TYPE),
        }
    )


def shipping_lags(
    sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the days from order to shipment by year, market and channel.

    Percentiles are derived from a histogram of the lags, whose size is bounded by the date range.
    """
    group_columns = ("sales_year", "market", "channel")
    lag_days = datediff("ship_date", "order_date").alias("lag")
    histogram = sales.groupBy(
        sales_year(), market_column(), "channel", lag_days
    ).count()

    lag, is_shipped = col("lag"), col("lag") >= 0
    shipped_lines = sum_where(is_shipped, "count")
    group_window = Window.partitionBy(*group_columns)
    cumulative_counts = histogram.withColumns(
        {
            "reached": shipped_lines.over(group_window.orderBy("lag")),
            "total": shipped_lines.over(group_window),
        }
    )

    def percentile_column(percentile: int) -> Column:
        meets_threshold = col("reached") * 100 >= col("total") * percentile
        return F.min(when(is_shipped & meets_threshold, lag)).alias(
            f"p{percentile}_days"
        )

    return cumulative_counts.groupBy(*group_columns).agg(
        sum_where(lag.isNull(), "count").alias("unshipped_lines"),
        sum_where(lag < 0, "count").alias("backdated_lines"),
        shipped_lines.alias("shipped_lines"),
        safe_divide(F.sum(when(is_shipped, lag * col("count"))), shipped_lines).alias(
            "mean_days"
        ),
        *map(percentile_column, percentiles),
        F.max(when(is_shipped, lag)).alias("max_days"),
    )


def device_payment_mix(online_sales: DataFrame) -> DataFrame:
    """Aggregate online sales by year, device and payment method, with the share of yearly sales."""
    totals = online_sales.groupBy(sales_year(), "device_type", "payment_method").agg(
        line_count(),
        *distinct_count_columns("order", "session"),
        *sum_money_columns("sales_amount"),
    )
    amount = col("sales_amount")
    return with_group_aggregates(
        materialize(totals), ["sales_year"], year_total=F.sum(amount)
    ).select(
        *totals.columns,
        safe_divide(amount, col("order_count")).alias("average_order_value"),
        safe_divide(amount, col("year_total")).alias("share_of_year"),
    )


def normalised_sales(
    items: DataFrame,
    orders: DataFrame,
    addresses: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
) -> DataFrame:
    """Aggregate sales by year, market and category from the normalised layer, bypassing the mart.

    `addresses` and `subcategories` are the leaves of the geography and product hierarchies,
    including their full paths.
    """
    order_markets = lookup(
        orders.select("order_id", sales_year(), "address_id"),
        addresses.select("address_id", col("market").alias("market_name")),
        ["address_id"],
    )
    product_categories = lookup(
        products.select("product_id", "subcategory_id"),
        subcategories,
        ["subcategory_id"],
    )
    order_totals = (
        with_product_category(items, product_categories)
        .groupBy("order_id", "category_name")
        .agg(count("*").alias("item_count"), *sum_columns("sales_amount", "profit"))
    )
    return (
        lookup(order_totals, order_markets, ["order_id"])
        .groupBy("sales_year", "market_name", "category_name")
        .agg(
            *sum_columns("item_count"),
            count("*").alias("order_count"),
            *sum_money_columns("sales_amount", "profit"),
        )
    )
