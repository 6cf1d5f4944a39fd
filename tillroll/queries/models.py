"""Queries that fit and apply statistical and machine learning models."""

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    cannibalization,
    churn,
    elasticity,
    feedback,
    forecast,
    fraud,
    recommendations,
    segments,
)
from tillroll.operators.categories import standardize_categories
from tillroll.queries.dataset import (
    PERIOD_START,
    REPORTING_DATE,
    cleaned_sales,
    raw_sales,
)
from tillroll.reports.baskets import product_association_rules
from tillroll.reports.customers import CHURN_MONTHS


def predict_churn(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Predict churn for the six months up to `as_of` using only earlier sales, and include the actual outcomes."""
    cutoff = (as_of - pd.DateOffset(months=CHURN_MONTHS)).date()
    return churn.predict_churn(cleaned_sales(spark, data_dir), cutoff)


def evaluate_churn_predictions(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Evaluate the churn model against the inactivity baseline on the six months up to `as_of`."""
    return churn.evaluate_churn_predictions(predict_churn(spark, data_dir, as_of))


def cluster_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Cluster customers into four segments by spend, frequency and recency."""
    return segments.cluster_customers(cleaned_sales(spark, data_dir), as_of)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from units per sale and the discounted price."""
    return elasticity.price_elasticity(cleaned_sales(spark, data_dir))


def feedback_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the feedback score jointly on shipping cost and delivery time."""
    return feedback.feedback_drivers(cleaned_sales(spark, data_dir))


def score_fraud_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every raw sale, relative to its customer and its product."""
    return fraud.score_fraud_anomalies(raw_sales(spark, data_dir))


def estimate_cannibalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the full-price revenue that promotions cannibalize from a product and its likely substitutes."""
    sales = standardize_categories(cleaned_sales(spark, data_dir), ["product_name"])
    return cannibalization.estimate_cannibalization(
        sales, cannibalization.find_likely_substitutes(sales)
    )


def recommend_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Recommend up to `n` products that each customer has not yet bought, using association rules."""
    sales = cleaned_sales(spark, data_dir)
    return recommendations.recommend_products(
        sales, product_association_rules(sales), n
    )


def forecast_regional_sales(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast each region's daily revenue for the quarter up to `as_of` from earlier sales, and include actuals."""
    history_end = (as_of - pd.DateOffset(months=3)).date()
    return forecast.forecast_regional_sales(
        cleaned_sales(spark, data_dir), PERIOD_START, history_end, as_of
    )
