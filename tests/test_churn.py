"""Tests for churn model accuracy on held-out months, including short histories and invalid dates."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, rows_from_columns, make_cleaned_sales_df
from tillroll.models.churn import evaluate_churn_predictions, predict_churn
from tillroll.queries import dataset

CUTOFF = date(2024, 6, 30)


@pytest.fixture
def sample(spark, data_root):
    return dataset.cleaned_sales(spark, f"{data_root}/sf0.01")


def roc_auc(scores, labels):
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def evaluate_predictions(predictions):
    """Return the model's ROC AUC, the inactivity baseline's ROC AUC and the model's Brier score."""
    probability = predictions["churn_probability"]
    churned = predictions["churned"]
    aucs = (
        roc_auc(scores, churned)
        for scores in (probability, predictions["days_inactive"])
    )
    return *aucs, ((probability - churned) ** 2).mean()


def test_six_month_holdout_metrics_meet_thresholds_and_match_reference(sample):
    predictions = predict_churn(sample, CUTOFF)
    predictions_pdf = predictions.toPandas()
    model_auc, baseline_auc, brier_score = evaluate_predictions(predictions_pdf)
    assert model_auc >= baseline_auc - 0.02 and brier_score < 0.2

    counts = len(predictions_pdf), predictions_pdf["churned"].sum()
    expected = [
        ("model", *counts, model_auc, brier_score),
        ("days_inactive", *counts, baseline_auc, None),
    ]
    assert_same_rows(evaluate_churn_predictions(predictions).collect(), expected)


@pytest.mark.parametrize(
    "kept",
    [
        "true",
        "transaction_date >= '2023-10-01'",
        "transaction_date >= '2023-10-01' OR transaction_date = '2000-01-01'",
        "transaction_date >= '2024-01-01' OR transaction_date = '2000-01-01'",
    ],
    ids=[
        "all",
        "nine months",
        "nine months and reset clocks",
        "six months and reset clocks",
    ],
)
def test_handles_short_histories_and_clock_resets(spark, data_root, kept):
    sales = dataset.cleaned_sales(spark, f"{data_root}/sf0.1").where(kept)
    model_auc, baseline_auc, brier_score = evaluate_predictions(
        predict_churn(sales, CUTOFF).toPandas()
    )
    assert model_auc >= baseline_auc - 0.02 and brier_score < 0.25


def test_future_sales_do_not_leak_into_predictions(sample):
    with_future = predict_churn(sample, CUTOFF)
    without_future = predict_churn(
        sample.where(col("transaction_date") < CUTOFF), CUTOFF
    )
    assert_same_rows(
        with_future.drop("churned").collect(), without_future.drop("churned").collect()
    )


def test_falls_back_to_recency_curve_without_training_months(spark):
    dates = [
        "2024-06-29",
        "2024-06-30",
        "2024-06-10",
        "2024-06-30",
        None,
        "2024-01-01",
        "2000-01-01",
    ]
    sales = make_cleaned_sales_df(
        spark,
        rows_from_columns(customer_id=[1, 1, 2, 3, 4, None, 5], transaction_date=dates),
    )
    expected = [(1, 1, 0, 1 / 181), (2, 20, 1, 0.1), (5, 8947, 1, 8947 / 9127)]
    assert_same_rows(predict_churn(sales, CUTOFF).collect(), expected)
