"""Product reports: top sellers, slow movers and refunds."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillroll.functions.aggregates import decimal_ratio, returns, transactions
from tillroll.reports.shapes import breakdown, leaderboard
from tillroll.reports.summaries import Measures, Summary
from tillroll.sources.schemas import MONEY_TOTAL
from tillroll.sources.scratch import materialize


def top_products_by_units(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` products by units sold, net of negative quantities."""
    return leaderboard(
        sales, "product_name", total_units_sold=Measures(sales).total("quantity")
    ).limit(n)


def product_revenue(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue."""
    return leaderboard(sales, "product_name", total_revenue=Measures(sales).revenue())


def product_units(sales: DataFrame) -> DataFrame:
    """Rank all products by units sold."""
    return leaderboard(
        sales, "product_name", total_quantity=Measures(sales).total("quantity")
    )


def product_avg_discount(sales: DataFrame) -> DataFrame:
    """Rank all products by average discount, weighting each sale equally."""
    return leaderboard(
        sales, "product_name", avg_discount=Measures(sales).mean("discount_percent")
    )


def slow_moving_products(sales: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` lowest-selling products whose total units are below the average quantity per sale.

    Few products fall below this threshold; `below_average_products` uses the average per product instead.
    """
    summary_df = Summary(("product_name",), ("quantity",)).of(sales)
    measures = Measures(summary_df)
    units_per_sale = summary_df.agg(
        decimal_ratio(measures.total("quantity"), measures.count("quantity"))
    ).scalar()
    return (
        breakdown(
            summary_df,
            "product_name",
            total_sold=measures.total("quantity"),
            total_transactions=measures.transactions(),
        )
        .filter(col("total_sold") < units_per_sale)
        .orderBy("total_sold", "product_name")
        .limit(n)
    )


def below_average_products(sales: DataFrame) -> DataFrame:
    """Return products that sold fewer units than the average product, with their last sale date, for stock review."""
    products_df = breakdown(
        sales,
        "product_name",
        total_sold=F.sum("quantity"),
        total_transactions=transactions(),
        last_sale_date=F.max("transaction_date"),
    )
    products_df = materialize(products_df, "product-units")
    units_per_product = products_df.agg(
        decimal_ratio(F.sum("total_sold"), count("total_sold"))
    ).scalar()
    return products_df.filter(col("total_sold") < units_per_product)


def refund_impact(sales: DataFrame) -> DataFrame:
    """Calculate the net revenue (after discount) lost to returns for each product.

    Null sums default to 0, and the percentage is null unless the product's net revenue is positive.
    """
    zero = lit(Decimal("0.00"))
    total = coalesce(F.sum("net_revenue"), zero)
    refunded = coalesce(F.sum(when(col("return_flag") == 1, col("net_revenue"))), zero)
    return breakdown(
        sales,
        "product_name",
        total_orders=count("*"),
        total_returns=returns(),
        total_net_revenue=total,
        refunded_revenue=refunded,
        retained_revenue=(total - refunded).cast(MONEY_TOTAL),
        refund_percentage=when(
            total > 0, (F.round(refunded / total, 4) * 100).try_cast(MONEY_TOTAL)
        ),
    )
