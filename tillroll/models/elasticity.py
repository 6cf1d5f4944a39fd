"""Estimate the price elasticity of units per sale from discounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, log, log1p, regr_slope, when

from tillroll.functions.aggregates import has_multiple_values
from tillroll.reports.shapes import breakdown


def price_elasticity(sales: DataFrame, min_sales: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(fraction of full price paid) for each product.

    An elasticity of -1 means that a 1% lower price sells 1% more units. Valid sales have a positive quantity and a
    discount in [0, 100). A product needs at least `min_sales` valid sales and two or more distinct discounts.
    """
    discount = col("discount_percent")
    valid_sales = sales.filter(
        (col("quantity") > 0) & (discount >= 0) & (discount < 100)
    )
    log_price = log1p(-discount.cast("double") / 100)
    log_units = log("quantity")
    slope = when(
        has_multiple_values("quantity"), regr_slope(log_units, log_price)
    ).otherwise(0.0)
    product_estimates = breakdown(
        valid_sales,
        "product_name",
        row_count=count("*"),
        elasticity=slope,
        intercept=avg(log_units) - slope * avg(log_price),
        price_varies=has_multiple_values(discount),
    )
    return product_estimates.filter(
        (col("row_count") >= min_sales) & col("price_varies")
    ).drop("price_varies")
