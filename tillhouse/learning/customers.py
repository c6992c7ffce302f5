"""Customer value segmentation and churn risk scoring."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillhouse.scratch import materialize

_RFM_FEATURES = ("recency_days", "order_count", "sales_amount")
_CHURN_FEATURES = ("recency_days", "order_count", "recent_orders", "tenure_days")
_POINTS_PER_PARTITION = 200_000


def cluster_by_rfm(
    rfm_values: DataFrame, num_clusters: int = 5, seed: int = 2028
) -> DataFrame:
    """Add `cluster_no` using k-means on log-transformed, standardised RFM features."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_FEATURES
    ]
    point = struct(*log_features)
    customer_count, has_variance = rfm_values.agg(
        count("*"), F.min(point) < F.max(point)
    ).first()
    if not has_variance:
        return rfm_values.withColumn("cluster_no", lit(0))
    features_df = rfm_values.withColumn(
        "features", _assemble_vector(_standardise_features(rfm_values, log_features))
    )

    # K-means initialisation samples each partition, so partition and sort deterministically.
    train_df = features_df.repartition(
        customer_count // _POINTS_PER_PARTITION + 1, "customer_id"
    )
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster_no"
    )
    model = k_means.fit(train_df.sortWithinPartitions("customer_id"))
    return model.transform(features_df).drop("features")


def score_churn(sales: DataFrame, year: int) -> DataFrame:
    """Return the churn label and predicted probability in `year` for each pre-existing customer.

    A customer churns by making no purchase that year. A logistic regression is trained on the
    previous year's features and labels, so no data from `year` or later leaks into the scores.
    """
    features_df = materialize(_build_churn_features(sales, [year - 1, year]))
    probability = _fit_churn(features_df.filter(col("year") < year))
    # Round to six decimals to hide coefficient noise caused by floating-point summation order.
    score = F.round(probability, 6).alias("churn_score")
    scoring_df = features_df.filter(col("year") == year)
    return scoring_df.select(
        "customer_id", "recency_days", "order_count", "churned", score
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    # Round the moments because their last digits depend on floating-point summation order.
    moments = df.agg(
        *(
            array(F.round(avg(feature), 9), F.round(stddev_pop(feature), 9))
            for feature in features
        )
    )
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments.first())
    ]


def _build_churn_features(sales: DataFrame, years: list[int]) -> DataFrame:
    """Build purchase history features and a churn label per year and customer with prior orders."""
    year_start = explode(lit([date(year, 1, 1) for year in years]))
    age_days = datediff("new_year", "order_date")
    order_lines = sales.withColumn("new_year", year_start).select(
        "customer_id",
        F.year("new_year").alias("year"),
        when(age_days > 0, age_days).alias("age"),
        when(age_days > 0, col("order_id")).alias("order_id"),
        (F.year("order_date") == F.year("new_year")).alias("bought"),
    )
    orders = order_lines.groupBy("customer_id", "year", "order_id").agg(
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
        F.max("bought").alias("bought"),
    )
    customers = orders.groupBy("customer_id", "year").agg(
        F.min("youngest").alias("recency_days"),
        F.max("oldest").alias("tenure_days"),
        count("order_id").alias("order_count"),
        count_if(col("youngest") <= 365).alias("recent_orders"),
        (~F.max("bought")).alias("churned"),
    )
    return customers.filter("order_count > 0")


def _fit_churn(train_df: DataFrame) -> Column:
    """Return the fitted churn probability, or the smoothed base rate for single-class data."""
    churned_count, total_count = train_df.agg(count_if("churned"), count("*")).first()
    if churned_count in (0, total_count):
        return lit((churned_count + 1) / (total_count + 2))
    features = [*map(log1p, _CHURN_FEATURES), col("recency_days") / 365]
    examples = train_df.select(
        _assemble_vector(features), col("churned").cast("double")
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(
        examples.toDF("features", "label")
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _assemble_vector(features: list[Column]) -> Column:
    return array_to_vector(array(*features))
