"""Sales channel reports by city, region, store type and payment method."""

from pyspark.sql import DataFrame

from tillroll.reports.shapes import breakdown, leaderboard
from tillroll.reports.summaries import Measures


def top_payment_method(sales: DataFrame, n: int = 1) -> DataFrame:
    """Return the top `n` payment methods by sales count."""
    return leaderboard(
        sales, "payment_method", payment_count=Measures(sales).rows()
    ).limit(n)


def top_store_type(sales: DataFrame, n: int = 1) -> DataFrame:
    """Return the top `n` store types by sales count."""
    return leaderboard(sales, "store_type", store_count=Measures(sales).rows()).limit(n)


def top_cities_by_revenue(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` cities by revenue. 'Unknown' is ranked like any other city."""
    return leaderboard(sales, "city", total_sales=Measures(sales).revenue()).limit(n)


def city_revenue(sales: DataFrame) -> DataFrame:
    """Rank all cities by revenue."""
    return leaderboard(sales, "city", total_revenue=Measures(sales).revenue())


def region_revenue(sales: DataFrame) -> DataFrame:
    """Rank all regions by revenue. Sales with a missing region count toward the imputed region."""
    return leaderboard(sales, "region", total_revenue=Measures(sales).revenue())


def payment_method_revenue(sales: DataFrame) -> DataFrame:
    """Rank all payment methods by revenue."""
    return leaderboard(sales, "payment_method", total_revenue=Measures(sales).revenue())


def store_type_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue per store type (in-store vs. online)."""
    return breakdown(sales, "store_type", total_revenue=Measures(sales).revenue())


def region_product_revenue(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue within each region."""
    return leaderboard(
        sales, "region", "product_name", total_revenue=Measures(sales).revenue()
    )


def region_store_product_revenue(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue within each region and store type."""
    return leaderboard(
        sales,
        "region",
        "store_type",
        "product_name",
        total_revenue=Measures(sales).revenue(),
    )
