"""Named queries that train and apply a model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dataset import Dataset
from tillhouse.learning import catalogue, customers, demand, profit, recommendations
from tillhouse.reports.customers import rfm_values


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value."""
    return customers.cluster_by_rfm(rfm_values(Dataset(spark, data_dir).sales()))


def customer_churn_scores(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Return each pre-existing customer's churn score and actual outcome for `year`."""
    return customers.score_churn(Dataset(spark, data_dir).sales(), year)


def subcategory_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Return forecast and actual monthly units per sub-category for `year`."""
    dataset = Dataset(spark, data_dir)
    return demand.forecast_demand(dataset.sales(), dataset.products(), year)


def discount_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress order line quantity on discount for each sub-category."""
    dataset = Dataset(spark, data_dir)
    return demand.fit_discount_response(dataset.sales(), dataset.products())


def missing_profit_estimates(
    spark: SparkSession, data_dir: str, test_year: int = 2027
) -> DataFrame:
    """Estimate profit for order lines where it is missing, and for a holdout year."""
    return profit.estimate_profits(Dataset(spark, data_dir).sales(), test_year)


def product_subcategory_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current group and the group predicted from its name."""
    return catalogue.suggest_groups(Dataset(spark, data_dir).products())


def product_recommendations(
    spark: SparkSession, data_dir: str, before_year: int = 2027
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on sales in both channels."""
    return recommendations.recommend(Dataset(spark, data_dir).sales(), before_year)
