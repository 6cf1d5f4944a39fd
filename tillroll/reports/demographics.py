"""Demographic reports by age, gender and loyalty points. Counts are of sales, not distinct customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, when

from tillroll.functions.aggregates import decimal_ratio
from tillroll.functions.bands import age_group
from tillroll.reports.shapes import breakdown
from tillroll.reports.summaries import AMOUNT, Measures, Summary

BY_LOYALTY = Summary(("loyalty_points",), (AMOUNT, "loyalty_points"))


def sales_by_gender(sales: DataFrame) -> DataFrame:
    """Return transaction count and revenue per gender."""
    measures = Measures(sales)
    return breakdown(
        sales,
        "customer_gender",
        total_transactions=measures.transactions(),
        total_sales=measures.revenue(),
    )


def sales_by_age_group(sales: DataFrame) -> DataFrame:
    """Return transaction count and revenue per age group, using recorded rather than imputed age."""
    measures = Measures(sales)
    group = age_group(col("customer_age")).alias("age_group")
    return breakdown(
        sales,
        group,
        total_transactions=measures.transactions(),
        total_sales=measures.revenue(),
    ).orderBy("age_group")


def age_gender_distribution(sales: DataFrame) -> DataFrame:
    """Count sales by recorded age and gender."""
    counts = breakdown(
        sales, "customer_age", "customer_gender", customer_count=Measures(sales).rows()
    )
    return counts.orderBy(asc_nulls_last("customer_age"), "customer_gender")


def loyalty_points_distribution(sales: DataFrame) -> DataFrame:
    """Count sales by exact loyalty balance."""
    return breakdown(
        sales, "loyalty_points", customer_count=Measures(sales).rows()
    ).orderBy("loyalty_points")


def loyalty_split(sales: DataFrame) -> DataFrame:
    """Return transaction count and average order value for high (at least average) and low loyalty balances."""
    loyalty_summary = BY_LOYALTY.of(sales)
    points_col = "loyalty_points"
    measures = Measures(loyalty_summary)
    threshold = loyalty_summary.agg(
        decimal_ratio(measures.total(points_col), measures.count(points_col))
    ).scalar()
    category = when(col(points_col) >= threshold, "High Loyalty").otherwise(
        "Low Loyalty"
    )
    return breakdown(
        loyalty_summary.withColumn("loyalty_category", category),
        "loyalty_category",
        total_transactions=measures.transactions(),
        avg_order_value=measures.order_value(),
    )
