"""Overall business metrics: totals, daily revenue and return rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillroll.functions.aggregates import rounded_ratio
from tillroll.reports.shapes import breakdown
from tillroll.reports.summaries import Measures
from tillroll.sources.schemas import MONEY_TOTAL, PERCENT


def revenue_summary(sales: DataFrame) -> DataFrame:
    """Return a single row with revenue, transaction count, revenue per transaction and average discount.

    Revenue per transaction can differ from the average amount: sales with a null id add to revenue but not the count.
    """
    measures = Measures(sales)
    return breakdown(
        sales,
        total_revenue=measures.revenue(),
        total_transactions=measures.transactions(),
        avg_order_value=rounded_ratio(
            measures.revenue(), measures.transactions(), MONEY_TOTAL
        ),
        avg_discount_applied=measures.rounded_mean("discount_percent", PERCENT),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Return revenue per calendar day, sorted by date. Days without sales are omitted."""
    daily_revenue = breakdown(
        sales, "transaction_date", daily_sales=Measures(sales).revenue()
    )
    return daily_revenue.orderBy(asc_nulls_last("transaction_date"))


def return_rate(sales: DataFrame) -> DataFrame:
    """Return a single row with the returned sales count, total sales count and return rate as a percentage."""
    measures = Measures(sales)
    return breakdown(
        sales,
        total_returns=measures.returns(),
        total_orders=measures.rows(),
        return_percentage=rounded_ratio(
            100 * measures.returns(), measures.rows(), PERCENT
        ),
    )
