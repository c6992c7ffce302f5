"""Tests for model accuracy on holdout data and for data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.builders import create_df, make_staging_row, sales
from tests.comparison import to_multiset, connect_duckdb
from tillhouse.dataset import Dataset
from tillhouse.definitions import load_sql
from tillhouse.learning import (
    catalogue,
    customers,
    demand,
    profit,
    queries,
    recommendations,
)
from tillhouse.scratch import materialize


@pytest.fixture(scope="module")
def known_sales(large_dir) -> pd.DataFrame:
    columns = "customer_id, order_id, product_id, sales_year, order_date, quantity, sales_amount, profit"
    return connect_duckdb(large_dir).sql(load_sql("sales_lines")).select(columns).df()


@pytest.fixture(scope="module")
def awkward_sales(spark, awkward_dir):
    return materialize(Dataset(spark, awkward_dir).sales())


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_value_clusters_are_compact_stable_and_deterministic(
    spark, large_dir, configure
):
    clustered_df = queries.customer_value_clusters(spark, large_dir)
    result = clustered_df.toPandas()
    log_features = np.log1p(
        result[["recency_days", "order_count", "sales_amount"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(result.cluster_no).mean()
    distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.95
    assert (
        distances[result.index, result.cluster_no].sum()
        <= 0.4 * (scaled.values**2).sum()
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert to_multiset(
        queries.customer_value_clusters(spark, large_dir)
    ) == to_multiset(clustered_df)


@pytest.mark.parametrize("kinds", [1, 3])
def test_cluster_count_is_capped_at_distinct_rfm_profiles(spark, kinds):
    rows = [(f"C{i}", 9 * (i % kinds), 1, -5.0 * i) for i in range(6)]
    schema = (
        "customer_id string, recency_days int, order_count bigint, sales_amount double"
    )
    clustered_df = customers.cluster_by_rfm(create_df(spark, schema, rows))
    assert len(to_multiset(clustered_df.select("cluster_no"))) == kinds
    assert len(to_multiset(clustered_df.select("cluster_no", "recency_days"))) == kinds


def test_churn_auc_matches_or_beats_recency_baseline(spark, large_dir, known_sales):
    result = (
        queries.customer_churn_scores(spark, large_dir)
        .toPandas()
        .set_index("customer_id")
    )
    prior_sales = known_sales[known_sales.sales_year < 2026].groupby("customer_id")
    active_ids = set(known_sales[known_sales.sales_year == 2026].customer_id)
    assert result.order_count.to_dict() == prior_sales.order_id.nunique().to_dict()
    recency = (pd.Timestamp(2026, 1, 1) - prior_sales.order_date.max()).dt.days
    assert result.recency_days.to_dict() == recency.to_dict()
    assert set(result.index[result.churned]) == set(result.index) - active_ids
    assert result.churn_score.between(0, 1).all()
    baseline = area_under_curve(result.recency_days, result.churned)
    assert area_under_curve(result.churn_score, result.churned) >= baseline


def test_forecast_beats_prior_year_average_baseline(spark, large_dir):
    result, prior_year = (
        queries.subcategory_demand_forecast(spark, large_dir, year).toPandas()
        for year in (2026, 2025)
    )
    series_keys = ["category_name", "subcategory_name"]
    baseline = result.join(
        prior_year.groupby(series_keys).actual_units.mean().rename("naive"),
        on=series_keys,
    ).naive
    assert (result.groupby(series_keys).size() == 12).all() and (
        result.forecast_units >= 0
    ).all()
    error = (result.forecast_units - result.actual_units).abs().sum()
    assert error < 0.7 * (baseline.fillna(0) - result.actual_units).abs().sum()


def test_profit_estimates_beat_average_margin_baseline(spark, large_dir, known_sales):
    result = queries.missing_profit_estimates(spark, large_dir).toPandas()
    assert (
        len(result)
        == (known_sales.profit.isna() | (known_sales.sales_year == 2027)).sum()
    )
    training = known_sales[(known_sales.sales_year < 2027) & known_sales.profit.notna()]
    holdout = (
        result[["sales_amount", "profit", "estimated_profit"]].dropna().astype(float)
    )
    baseline = (
        holdout.sales_amount * training.profit.sum() / training.sales_amount.sum()
    )
    error = (holdout.estimated_profit - holdout.profit).abs().mean()
    assert error <= 0.5 * (baseline - holdout.profit).abs().mean()


def test_subcategory_suggestions_meet_accuracy_threshold(spark, large_dir):
    result = queries.product_subcategory_suggestions(spark, large_dir).toPandas()
    assert result.suggested_subcategory.notna().all()
    labelled = result.dropna()
    same_category = labelled.suggested_category == labelled.category_name
    same_subcategory = labelled.suggested_subcategory == labelled.subcategory_name
    assert (same_category & same_subcategory).mean() >= 0.75


def test_mislabelled_product_does_not_leak_its_own_label(spark):
    rows = [
        (f"S{size}", f"steel spade {size}", "Garden", "Digging") for size in range(12)
    ]
    rows += [(f"X{i}", "Odd SPADE", "Kitchen", "Baking") for i in range(30)]
    rows += [
        ("unfiled", "odd spade", None, None),
        ("unnamed", None, "Garden", "Digging"),
    ]
    schema = "product_id string, product_name string, category_name string, subcategory_name string"
    result_df = catalogue.suggest_groups(create_df(spark, schema, rows)).where(
        "product_id NOT LIKE 'S%'"
    )
    assert to_multiset(result_df.select("suggested_subcategory")) == {("Digging",): 31}


def test_recommendations_beat_random_baseline(spark, large_dir, known_sales):
    purchases = known_sales[known_sales.quantity > 0]
    training = (
        purchases[purchases.sales_year < 2027]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    holdout = (
        purchases[purchases.sales_year == 2027]
        .groupby("customer_id")
        .product_id.agg(set)
    )
    candidates = set().union(*training)
    recommended = (
        queries.product_recommendations(spark, large_dir)
        .toPandas()
        .groupby("customer_id")
        .product_id.agg(set)
    )
    hits = baseline_hits = 0
    for customer in holdout.index.intersection(recommended.index):
        new_products = (holdout[customer] & candidates) - training[customer]
        hits += len(recommended[customer] & new_products)
        baseline_hits += (
            len(recommended[customer])
            * len(new_products)
            / (len(candidates) - len(training[customer]))
        )
    assert hits >= 5 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(7)
    purchases = {
        (f"C{rng.integers(25)}", int(rng.integers(60, size=2).min()))
        for _ in range(300)
    }
    buyer_counts = Counter(product for _, product in purchases)
    purchases |= {("reseller", product) for product in sorted(buyer_counts)[:-3]}
    buyer_counts, products_by_customer = Counter(
        product for _, product in purchases
    ), defaultdict(set)
    subcategory_counts = Counter(product % 4 for _, product in purchases)
    for customer, product in purchases:
        products_by_customer[customer].add(product)

    def score(customer: str, product: int) -> float:
        affinity = sum(
            purchased % 4 == product % 4 for purchased in products_by_customer[customer]
        )
        return buyer_counts[product] * (
            affinity / subcategory_counts[product % 4] + 10 / len(purchases)
        )

    expected = {
        (customer, rank, f"P{product:02}")
        for customer in products_by_customer
        for rank, (_, product) in enumerate(
            sorted(
                (-score(customer, candidate), candidate)
                for candidate in set(buyer_counts) - products_by_customer[customer]
            )[:10],
            start=1,
        )
    }
    rows = [
        make_staging_row(
            customer_id=customer,
            product_id=f"P{product:02}",
            sub_category=str(product % 4),
        )
        for customer, product in purchases
    ]
    assert to_multiset(
        recommendations.recommend(sales(spark, rows), 2027).drop("score")
    ) == Counter(expected)


def test_holdout_data_does_not_leak_into_predictions(spark, awkward_dir, awkward_sales):
    year = F.year("order_date")
    products_df = Dataset(spark, awkward_dir).products()
    training_df = awkward_sales.where(year < 2026)
    masked_profit_df = awkward_sales.withColumn(
        "profit", when(year < 2027, col("profit"))
    )
    for predict, altered_df, label_col in (
        (lambda df: customers.score_churn(df, 2026), training_df, "churned"),
        (
            lambda df: demand.forecast_demand(df, products_df, 2026),
            training_df,
            "actual_units",
        ),
        (lambda df: profit.estimate_profits(df, 2027), masked_profit_df, "profit"),
    ):
        predictions = to_multiset(predict(awkward_sales).drop(label_col))
        assert predictions and all(np.isfinite(row[-1]) for row in predictions)
        assert to_multiset(predict(altered_df).drop(label_col)) == predictions


def test_products_in_single_labelled_fold_are_predicted_from_each_other(spark):
    rows = [("1", "spade", "Garden", "Digging"), ("2", "whisk", "Kitchen", "Baking")]
    schema = "product_id string, product_name string, category_name string, subcategory_name string"
    result_df = catalogue.suggest_groups(create_df(spark, schema, rows), folds=1)
    suggested = dict(result_df.select("product_id", "suggested_subcategory").collect())
    assert suggested == {"1": "Baking", "2": "Digging"}


def test_trend_treats_year_without_sales_as_zero():
    assert demand._extrapolate({2022: 90, 2024: 90}, 2025) == pytest.approx(60)
