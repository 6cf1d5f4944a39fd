"""Tests that the models recover effects injected into synthetic sales and handle held-out and edge-case data."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from tests.helpers import (
    assert_same_rows,
    rows_from_columns,
    raw_sales,
    make_cleaned_sales_df,
    collect_tuples,
)
from tillroll.models.elasticity import price_elasticity
from tillroll.models.feedback import feedback_drivers
from tillroll.models.forecast import forecast_regional_sales
from tillroll.models.fraud import score_fraud_anomalies
from tillroll.models.recommendations import recommend_products
from tillroll.models.segments import ConvergenceError, cluster_customers
from tillroll.queries import dataset, models

AS_OF = date(2024, 12, 31)
FORECAST_DATES = date(2023, 1, 1), date(2024, 9, 30), AS_OF


@pytest.fixture
def sample(spark, data_root):
    return dataset.cleaned_sales(spark, f"{data_root}/sf0.01")


def assert_valid_segments(segments):
    customers = (
        segments.toPandas().astype(float).sort_values(["total_spent", "customer_id"])
    )
    log_features = np.log1p(
        customers[["total_spent", "purchase_frequency", "days_inactive"]]
        .clip(lower=0)
        .to_numpy()
    )
    log_features = log_features[:, np.ptp(log_features, axis=0) > 0]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = customers["cluster_id"].astype(int).to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    assert customers.groupby("cluster_id")["total_spent"].mean().is_monotonic_increasing

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    spend_tier_inertia = sum(
        ((tier - tier.mean(axis=0)) ** 2).sum() for tier in np.array_split(points, 4)
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= spend_tier_inertia + 1e-9
    )


def test_segments_are_valid_on_sample_data(sample):
    assert_valid_segments(cluster_customers(sample, AS_OF))


def test_no_empty_segments_when_most_customers_are_identical(spark):
    amounts = [*[1] * 700, *range(100, 2100, 20)]
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(customer_id=range(len(amounts)), transaction_amount=amounts),
    )
    assert_valid_segments(cluster_customers(sales, AS_OF))


@pytest.mark.parametrize(
    ("amounts", "cluster_ids"), [([], []), ([None], [1]), ([50, -5], [2, 1])]
)
def test_clustering_with_fewer_customers_than_segments(spark, amounts, cluster_ids):
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(customer_id=range(len(amounts)), transaction_amount=amounts),
    )
    assert [
        row["cluster_id"] for row in sorted(cluster_customers(sales, AS_OF).collect())
    ] == cluster_ids


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tillroll.models.segments._SETTLED_SHARE", -1)
    monkeypatch.setattr("tillroll.models.segments._MAX_STEPS", 1)
    with pytest.raises(ConvergenceError):
        cluster_customers(make_cleaned_sales_df(spark, [{}]), AS_OF)


def test_elasticity(spark):
    rows = rows_from_columns(
        product_name="AAAAABBCC",
        discount_percent=[0, 50, 75, 100, 10, 0, 30, 10, 10],
        quantity=[3, 12, 48, 1, 0, 7, 7, 1, 2],
    )
    fits = sorted(
        collect_tuples(
            price_elasticity(make_cleaned_sales_df(spark, rows), min_sales=2)
        )
    )
    assert_same_rows(fits, [("A", 3, -2.0, math.log(3)), ("B", 2, 0.0, math.log(7))])
    assert fits[1][2] == 0


def test_feedback_fit_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    costs = rng.integers(0, 9000, 60) / 100
    days = rng.integers(0, 9, 60)
    scores = rng.integers(1, 6, 60)
    rows = rows_from_columns(
        shipping_cost=costs.tolist(),
        delivery_time_days=days.tolist(),
        feedback_score=scores.tolist(),
    )
    coefficients, [residual_sum_squares], *_ = np.linalg.lstsq(
        np.column_stack([np.ones(60), costs, days]), scores
    )
    fit = feedback_drivers(
        make_cleaned_sales_df(
            spark, [*rows, {"feedback_score": None}, {"feedback_score": 10}]
        )
    )
    assert_same_rows(
        fit.collect(),
        [(60, *coefficients, 1 - residual_sum_squares / 60 / scores.var())],
    )


@pytest.mark.parametrize(
    ("costs", "scores", "figures"),
    [
        ([0.1, 0.2, 0.3], [1, 2, 4], (None,) * 4),
        ([0.1, 0.2, 0.4], [3, 3, 3], (3.0, 0.0, 0.0, None)),
    ],
    ids=["collinear", "constant score"],
)
def test_degenerate_feedback_fits(spark, costs, scores, figures):
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(
            shipping_cost=costs, delivery_time_days=[1, 2, 3], feedback_score=scores
        ),
    )
    assert collect_tuples(feedback_drivers(sales)) == [(3, *figures)]


def test_injected_fraud_scores_higher_than_sales_typical_for_their_product(spark):
    rng = random.Random(5)

    def make_sale(customer_id, product, price, discount, **overrides):
        amount = round(price * rng.uniform(0.9, 1.1), 2)
        discount_percent = discount + rng.randrange(5)
        defaults = {"transaction_amount": amount, "discount_percent": discount_percent}
        return {
            "customer_id": customer_id,
            "product_name": product,
            **defaults,
            **overrides,
        }

    legitimate = [
        *(make_sale(i % 5, "Mug", 10, 0) for i in range(1500)),
        *(make_sale(5, "Piano", 900, 0) for _ in range(100)),
        *(make_sale(6, "Clearance", 10, 45) for _ in range(100)),
        *(make_sale(7, "On approval", 10, 0, returned="Yes") for _ in range(100)),
    ]
    fraudulent = [
        make_sale(1, "Mug", 900, 0),
        make_sale(2, "Mug", 10, 45),
        make_sale(3, "Mug", 10, 0, returned="Yes"),
    ]
    top_anomalies = (
        score_fraud_anomalies(raw_sales(spark, [*fraudulent, *legitimate]))
        .orderBy(desc("anomaly_score"))
        .limit(3)
    )
    assert set(
        collect_tuples(top_anomalies.select("transaction_id", "main_reason"))
    ) == {(1, "amount"), (2, "discount"), (3, "return")}


def test_fraud_scores_are_finite_on_edge_case_data(spark, awkward_dir):
    scores = [
        row["anomaly_score"]
        for row in models.score_fraud_anomalies(spark, awkward_dir).collect()
    ]
    assert len(scores) == dataset.raw_sales(spark, awkward_dir).count()
    assert all(0 <= score < math.inf for score in scores)
    assert score_fraud_anomalies(raw_sales(spark, [])).isEmpty()


def test_recommendations_rank_unpurchased_products_by_highest_confidence(spark):
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(
            customer_id=[1, 1, 1, 2, None, 3], product_name=[*"ABABA", "Unknown"]
        ),
    )
    rules = spark.sql(
        """VALUES ('A', 'B', 0.9D), ('A', 'D', 0.5D), ('A', 'C', 0.5D), ('A', 'E', 0.4D), ('B', 'A', 0.8D),
           ('B', 'D', 0.5D), ('B', 'E', 0.1D) AS rules (product_a, product_b, confidence)"""
    )
    expected = [
        (1, 1, "C", "A", 0.5),
        (1, 2, "D", "A", 0.5),
        (2, 1, "A", "B", 0.8),
        (2, 2, "D", "B", 0.5),
    ]
    assert sorted(collect_tuples(recommend_products(sales, rules, n=2))) == expected


def test_forecast_beats_baseline_on_holdout_quarter_without_leakage(sample):
    forecast = forecast_regional_sales(sample, *FORECAST_DATES)
    forecast_pdf = forecast.toPandas()
    mse = {
        name: (
            (forecast_pdf[name] - forecast_pdf["actual_sales"].astype(float)) ** 2
        ).mean()
        for name in forecast_pdf.columns[3:]
    }
    assert len(forecast_pdf) == 92 * forecast_pdf["region"].nunique(dropna=False)
    assert mse["forecast_sales"] < mse["baseline_sales"]
    without_holdout = forecast_regional_sales(
        sample.where(col("transaction_date") <= FORECAST_DATES[1]), *FORECAST_DATES
    )
    assert_same_rows(
        forecast.drop("actual_sales").collect(),
        without_holdout.drop("actual_sales").collect(),
    )


def test_forecast_baseline_with_sparse_history(spark):
    rows = rows_from_columns(
        region=["North", "North", None, None, None, "Only later"],
        transaction_date=[
            "2023-09-10",
            "2023-10-10",
            "2024-08-05",
            "2024-08-06",
            "2024-10-01",
            "2024-10-01",
        ],
        transaction_amount=[30, 62, 999, 80, 7, 5],
    )
    result = {
        row[:2]: row[2:]
        for row in forecast_regional_sales(
            make_cleaned_sales_df(spark, rows), *FORECAST_DATES
        ).collect()
    }
    assert len(result) == 2 * 92 and all(
        0 <= forecast < math.inf for *_, forecast in result.values()
    )
    dates = [date(2024, 10, 1), date(2024, 10, 7), date(2024, 11, 5)]
    assert [result[None, day][:2] for day in dates] == [(7, 20), (0, 0), (0, 10)]
    assert forecast_regional_sales(
        make_cleaned_sales_df(spark, []), *FORECAST_DATES
    ).isEmpty()
