"""Reports on customer behaviour over time and across channels.

Lines are aggregated per customer and day, month or year before any window function is applied. This
limits skew: even a high-volume reseller's partition has at most one row per calendar period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    months_between,
    trunc,
    when,
)

from tillhouse.functions.measures import (
    MONEY_TOTAL_TYPE,
    sum_money,
    sum_money_columns,
    safe_divide,
    sum_where,
    sum_columns,
)
from tillhouse.operators.joins import as_of_join, attach_nearest_event
from tillhouse.operators.numbering import with_running_totals
from tillhouse.reports.common import (
    prior_year_value,
    distinct_count_columns,
    line_count,
    sales_year,
)
from tillhouse.scratch import materialize
from tillhouse.sources.feeds import is_online


def sales_by_segment_as_of(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate yearly sales by customer segment as of the order date and by current segment."""
    versions = materialize(
        versions.select("customer_id", "start_dt", "segment", "is_active")
    )
    daily_sales = sales.groupBy("customer_id", "order_date").agg(
        line_count(), *sum_columns("sales_amount")
    )
    segment_history = versions.select(
        "customer_id", "start_dt", col("segment").alias("segment_then")
    )
    current_segments = versions.filter("is_active").select(
        "customer_id", col("segment").alias("segment_now")
    )
    return (
        attach_nearest_event(
            daily_sales, segment_history, "customer_id", "order_date", "start_dt"
        )
        .join(current_segments, "customer_id", "left")
        .groupBy(
            sales_year(),
            isnotnull("start_dt").alias("has_version"),
            "segment_then",
            "segment_now",
        )
        .agg(
            *sum_columns("line_count"),
            *distinct_count_columns("customer"),
            *sum_money_columns("sales_amount"),
        )
    )


def channel_mix(sales: DataFrame) -> DataFrame:
    """Count customers per year by channel mix (online, offline or both) and prior-year mix."""
    online = is_online()
    mix = (
        when(F.min(online), "online_only")
        .when(F.max(online), "both")
        .otherwise("offline_only")
    )
    yearly_sales = sales.groupBy("customer_id", sales_year()).agg(
        mix.alias("channel_mix"),
        sum_where(online, "sales_amount").alias("online_sales"),
        sum_where(~online, "sales_amount").alias("offline_sales"),
    )
    previous_mix = coalesce(prior_year_value("channel_mix", "customer_id"), lit("none"))
    return (
        yearly_sales.withColumn("previous_mix", previous_mix)
        .groupBy("sales_year", "channel_mix", "previous_mix")
        .agg(
            count("*").alias("customer_count"),
            *sum_money_columns("online_sales", "offline_sales"),
        )
    )


def store_follow_ups(
    online_sales: DataFrame, offline_sales: DataFrame, within_days: int = 30
) -> DataFrame:
    """Match each online order to the customer's next store visit, up to `within_days` later."""
    by_order = online_sales.groupBy("order_id", "customer_id", "order_date")
    online_orders = materialize(
        by_order.agg(sum_money("sales_amount").alias("online_sales"))
    )
    store_date = col("order_date").alias("next_store_date")
    daily_store_sales = offline_sales.groupBy("customer_id", store_date).agg(
        sum_money("sales_amount").alias("store_sales"),
        F.min("store_id").alias("store_id"),
    )
    matched = as_of_join(
        online_orders,
        daily_store_sales,
        "customer_id",
        "order_date",
        "next_store_date",
        forward=True,
    )
    is_within_window = col("days_between") <= within_days
    follow_up_columns = ("next_store_date", "days_between", "store_sales", "store_id")
    return matched.withColumn(
        "days_between", datediff("next_store_date", "order_date")
    ).select(
        *online_orders.columns,
        *(when(is_within_window, col(name)).alias(name) for name in follow_up_columns),
    )


def rfm_values(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency (as of the latest sale overall), order count and spend."""
    totals = materialize(
        sales.groupBy("customer_id").agg(
            F.max("order_date").alias("last_date"),
            *distinct_count_columns("order"),
            *sum_money_columns("sales_amount"),
        )
    )
    reference_date = lit(totals.agg(F.max("last_date")).first()[0]).cast("date")
    recency = datediff(reference_date, "last_date").alias("recency_days")
    return totals.select("customer_id", recency, "order_count", "sales_amount")


def rfm_scores(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score customers from 1 to `num_buckets` by how many rank strictly lower; ties share a score.

    Only distinct values are sorted. This gives the minimum value of each quantile bucket, and
    customers are scored against those few thresholds without a join.
    """
    rfm = rfm_values(sales)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("sales_amount"),
    }
    histogram = (
        rfm.select(
            *(
                metric.cast(MONEY_TOTAL_TYPE).alias(name)
                for name, metric in metrics.items()
            )
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    bucket = expr(
        f"{num_buckets} * (reached - count) DIV {max(rfm.count(), 1)} + 1"
    ).cast("int")
    thresholds = (
        with_running_totals(histogram, ["merit"], {"reached": col("count")}, ["score"])
        .groupBy("score", bucket.alias("grade"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = [
            when(metrics[name] >= row.lowest, row.grade)
            for row in thresholds
            if row.score == name
        ]
        return array_max(array(lit(1), *candidate_scores))

    return rfm.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    monthly_sales = sales.groupBy(
        "customer_id", trunc("order_date", "month").alias("month")
    ).agg(*sum_columns("sales_amount"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = (
        monthly_sales.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), *sum_money_columns("sales_amount"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(col("active_customers"), cohort_size).alias("retention"),
        "sales_amount",
    )
