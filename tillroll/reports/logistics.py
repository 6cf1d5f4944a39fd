"""Reports on shipping cost, delivery time and customer feedback.

Cleaning fills missing costs, delivery times and scores with 0, and these reports include those zeros.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tillroll.functions.aggregates import correlation
from tillroll.functions.bands import shipping_band
from tillroll.reports.shapes import breakdown, leaderboard
from tillroll.reports.summaries import Measures


def orders_by_shipping_band(
    sales: DataFrame, low: int = 50, high: int = 100
) -> DataFrame:
    """Return order count and average order value for the low, medium and high shipping cost bands."""
    measures = Measures(sales)
    band = shipping_band(col("shipping_cost"), low, high).alias(
        "shipping_cost_category"
    )
    return breakdown(
        sales,
        band,
        total_orders=measures.transactions(),
        avg_order_value=measures.order_value(),
    )


def order_value_by_shipping_band(
    sales: DataFrame, low: int = 50, high: int = 100
) -> DataFrame:
    """Return average order value for the low, medium and high shipping cost bands."""
    return orders_by_shipping_band(sales, low, high).drop("total_orders")


def avg_shipping_cost(sales: DataFrame) -> DataFrame:
    """Return a single row with the average shipping cost."""
    return breakdown(sales, avg_shipping_cost=Measures(sales).mean("shipping_cost"))


def avg_delivery_time(sales: DataFrame) -> DataFrame:
    """Return a single row with the average delivery time in days."""
    return breakdown(
        sales, avg_delivery_time=Measures(sales).mean("delivery_time_days")
    )


def feedback_by_delivery_time(sales: DataFrame) -> DataFrame:
    """Return the average feedback score per delivery time, sorted by delivery time ascending."""
    scores = breakdown(
        sales,
        "delivery_time_days",
        avg_feedback_score=Measures(sales).mean("feedback_score"),
    )
    return scores.orderBy("delivery_time_days")


def feedback_distribution(sales: DataFrame) -> DataFrame:
    """Count sales by feedback score, sorted by score ascending."""
    return breakdown(sales, "feedback_score", row_count=Measures(sales).rows()).orderBy(
        "feedback_score"
    )


def slowest_delivery_regions(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` regions with the longest average delivery time, and their average feedback score."""
    measures = Measures(sales)
    return leaderboard(
        sales,
        "region",
        avg_delivery_days=measures.mean("delivery_time_days"),
        avg_feedback_score=measures.rounded_mean("feedback_score", DecimalType(12, 2)),
    ).limit(n)


def feedback_correlations(sales: DataFrame) -> DataFrame:
    """Return a single row with the correlations of feedback score with shipping cost and delivery time."""
    return breakdown(
        sales,
        shipping_cost_feedback_correlation=correlation(
            "shipping_cost", "feedback_score"
        ),
        delivery_time_feedback_correlation=correlation(
            "delivery_time_days", "feedback_score"
        ),
    )


def shipping_feedback_correlation(sales: DataFrame) -> DataFrame:
    """Return a single row with the correlation of feedback score with shipping cost."""
    return feedback_correlations(sales).select("shipping_cost_feedback_correlation")
