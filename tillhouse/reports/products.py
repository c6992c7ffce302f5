"""Product reports: top sellers, ABC classes, discount margins, suppliers and price outliers."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    shiftright,
    when,
)

from tillhouse.functions.measures import (
    MONEY_TOTAL_TYPE,
    profit_margin,
    sum_money_columns,
    safe_divide,
    sum_columns,
)
from tillhouse.model.tables import DIM_DATE, DIM_PRODUCT, FCT_SALES, MONEY_TYPE
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import with_running_totals
from tillhouse.reports.common import (
    PRODUCT_GROUP_COLUMNS,
    line_count,
    market_column,
    sales_year,
    with_product_category,
)
from tillhouse.scratch import materialize


def top_by_market(sales: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the best-selling products for each year and market.

    Spark applies the rank limit in each task before the shuffle, so each task shuffles at most
    `top_n` rows per year and market instead of every product.
    """
    totals = sales.groupBy(sales_year(), market_column(), "product_id").agg(
        *sum_money_columns("sales_amount"), *sum_columns("quantity")
    )
    market_window = Window.partitionBy("sales_year", "market")
    rank = row_number().over(market_window.orderBy(desc("sales_amount"), "product_id"))
    top_products = totals.withColumn("sales_rank", rank).filter(
        col("sales_rank") <= top_n
    )
    product_columns = ("product_id", "product_name", "category_name")
    return lookup(top_products, products, ["product_id"], "inner").select(
        "sales_year",
        "market",
        "sales_rank",
        *product_columns,
        "sales_amount",
        "quantity",
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and classify each by the sales share ranked above it."""
    totals = materialize(
        sales.groupBy("product_id")
        .agg(*sum_money_columns("sales_amount"))
        .filter("sales_amount > 0")
    )
    grand_total = lit(totals.agg(F.sum("sales_amount")).first()[0] or Decimal(0))
    ranked = with_running_totals(
        totals,
        [desc("sales_amount"), "product_id"],
        {"sales_rank": lit(1), "cumulative_sales": col("sales_amount")},
    ).withColumn("cumulative_sales", col("cumulative_sales").cast(MONEY_TOTAL_TYPE))
    scaled_preceding_sales = (col("cumulative_sales") - col("sales_amount")) * 100
    abc_class = (
        when(scaled_preceding_sales < grand_total * a_percent, "A")
        .when(scaled_preceding_sales < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class)


def margin_by_discount_band(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales, margin and loss-making lines by subcategory and discount band."""
    discount = col("discount")
    band = (
        when(discount < 0, "unknown")
        .when(discount == 0, "none")
        .when(discount <= Decimal("0.15"), "light")
        .when(discount <= Decimal("0.30"), "medium")
        .when(discount <= 1, "deep")
        .otherwise("unknown")
    )
    return (
        with_product_category(sales, products)
        .groupBy(*PRODUCT_GROUP_COLUMNS, band.alias("discount_band"))
        .agg(
            line_count(),
            count_if((col("quantity") > 0) & (col("profit") < 0)).alias("loss_lines"),
            *sum_money_columns("sales_amount", "profit"),
            profit_margin().alias("margin"),
        )
    )


def supplier_performance(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each supplier's yearly sales, margin and unit return rate from the star schema.

    The fact table is pre-aggregated by product and year before joining the product dimension.
    Lines with a null profit are grouped separately because the margin excludes them.
    """
    quantity = col("quantity")
    years = star_tables[DIM_DATE.name].select(
        "date_id", col("year").alias("sales_year")
    )
    product_totals = (
        lookup(star_tables[FCT_SALES.name], years, ["date_id"])
        .groupBy("product_surr_id", "sales_year", isnull("profit"))
        .agg(
            F.sum(greatest(quantity, lit(0))).alias("units_sold"),
            (-F.sum(least(quantity, lit(0)))).alias("units_returned"),
            *sum_columns("sales_amount", "profit"),
        )
    )
    return (
        product_totals.join(star_tables[DIM_PRODUCT.name], "product_surr_id")
        .groupBy("product_supplier", "sales_year")
        .agg(
            count_distinct("product_surr_id").alias("product_count"),
            *sum_columns("units_sold", "units_returned"),
            *sum_money_columns("sales_amount", "profit"),
            profit_margin().alias("margin"),
            safe_divide(F.sum("units_returned"), F.sum("units_sold")).alias(
                "return_rate"
            ),
        )
    )


def price_outliers(sales: DataFrame, factor: int = 5, min_lines: int = 10) -> DataFrame:
    """Find lines priced over `factor` times above or below their product's exact lower median."""
    price = col("unit_price")
    median = col("median_price")
    unit_price = (
        (col("sales_amount") / col("quantity")).cast(MONEY_TYPE).alias("unit_price")
    )
    positive_sales = sales.filter("quantity > 0 AND sales_amount > 0")
    priced_lines = materialize(
        positive_sales.select("channel", "row_id", "order_id", "product_id", unit_price)
    )
    histogram = priced_lines.groupBy("product_id", "unit_price").agg(line_count())
    cumulative_counts = with_running_totals(
        histogram, ["unit_price"], {"reached": col("line_count")}, ["product_id"]
    )
    eligible_products = (
        priced_lines.groupBy("product_id")
        .agg(count("*").alias("product_lines"))
        .filter(col("product_lines") >= min_lines)
    )
    median_rank = shiftright(col("product_lines") + 1, 1)
    medians = (
        lookup(cumulative_counts, eligible_products, ["product_id"], "inner")
        .filter(
            median_rank.between(col("reached") - col("line_count") + 1, col("reached"))
        )
        .select("product_id", price.alias("median_price"), "product_lines")
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(priced_lines, medians, ["product_id"], "inner")
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
    )
