"""Reports on the revenue impact of discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, min_by, struct, when
from pyspark.sql.types import DecimalType

from tillroll.functions.aggregates import decimal_ratio, mean
from tillroll.functions.bands import discount_range, discount_tier
from tillroll.functions.rules import (
    DISCOUNTED_AMOUNT_PLACES,
    discounted_amount,
    is_discounted,
)
from tillroll.reports.shapes import breakdown, leaderboard
from tillroll.reports.summaries import DISCOUNTED_AMOUNT, Measures


def _with_tier(sales: DataFrame) -> DataFrame:
    return sales.withColumn("discount_tier", discount_tier(col("discount_percent")))


def discount_impact(sales: DataFrame) -> DataFrame:
    """Return revenue with and without a discount. Null and negative discounts are treated as no discount."""
    category = when(is_discounted(), "With Discount").otherwise("Without Discount")
    return breakdown(
        sales,
        category.alias("discount_category"),
        total_sales=Measures(sales).revenue(),
    )


def discount_cannibalization(sales: DataFrame) -> DataFrame:
    """Compare revenue and transaction count for discounted sales and all other sales."""
    measures = Measures(sales)
    sale_type = (
        when(is_discounted(), "Discounted")
        .otherwise("Non-Discounted")
        .alias("sale_type")
    )
    return breakdown(
        sales,
        sale_type,
        total_sales=measures.revenue(),
        total_transactions=measures.transactions(),
    )


def discount_response(sales: DataFrame) -> DataFrame:
    """Return revenue, order count and average order value per discount percentage, sorted by discount ascending."""
    measures = Measures(sales)
    return breakdown(
        sales,
        "discount_percent",
        total_revenue=measures.revenue(),
        total_orders=measures.transactions(),
        avg_order_value=measures.order_value(),
    ).orderBy(asc_nulls_last("discount_percent"))


def discount_range_performance(sales: DataFrame) -> DataFrame:
    """Return average transaction amount, sales count and revenue per discount range."""
    measures = Measures(sales)
    return breakdown(
        sales,
        discount_range(col("discount_percent")).alias("discount_range"),
        avg_transaction_amount=measures.mean("transaction_amount"),
        transaction_count=measures.rows(),
        total_revenue=measures.revenue(),
    ).orderBy("discount_range")


def discount_tier_net_revenue(sales: DataFrame) -> DataFrame:
    """Rank discount tiers by average revenue per sale after discount."""
    measures = Measures(sales)
    return leaderboard(
        _with_tier(sales),
        "discount_tier",
        avg_revenue_after_discount=measures.mean(
            DISCOUNTED_AMOUNT, DISCOUNTED_AMOUNT_PLACES
        ),
        transaction_count=measures.rows(),
    )


def best_discount_tier(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Return the tier with the highest average revenue after discount for each product.

    Sales with a null amount or discount are excluded, as are tiers with fewer than `min_sales` remaining sales.
    Ties are broken in favor of the lower tier.
    """
    # Reducing the sum's precision gives the quotient a larger scale, which helps distinguish close averages.
    discounted_total = F.sum(discounted_amount()).cast(
        DecimalType(24, DISCOUNTED_AMOUNT_PLACES)
    )
    tiers = breakdown(
        _with_tier(sales.dropna(subset=["transaction_amount", "discount_percent"])),
        "product_name",
        "discount_tier",
        avg_revenue_after_discount=mean(discounted_amount(), DISCOUNTED_AMOUNT_PLACES),
        transaction_count=count("*"),
        standing=struct(
            -decimal_ratio(discounted_total, count("*")), F.min("discount_percent")
        ),
    )
    tier_metrics = struct(
        "discount_tier", "avg_revenue_after_discount", "transaction_count"
    )
    return breakdown(
        tiers.filter(col("transaction_count") >= min_sales),
        "product_name",
        best=min_by(tier_metrics, "standing"),
        tiers_compared=count("*").cast("int"),
    ).select("product_name", "best.*", "tiers_compared")
