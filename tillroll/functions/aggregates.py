"""Aggregate expressions shared across reports.

Means are computed from exact sums, so they do not depend on partitioning. They ignore nulls and return null
instead of raising an error when there are no non-null values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    covar_pop,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import DecimalType

from tillroll.sources.schemas import MONEY


def revenue() -> Column:
    """Sum transaction amounts before discounts."""
    return F.sum("transaction_amount")


def transactions() -> Column:
    """Count rows with a non-null transaction ID."""
    return F.count("transaction_id")


def returns() -> Column:
    """Count returned sales in cleaned data."""
    return count_if(col("return_flag") == 1)


def average_order_value() -> Column:
    """Return the mean transaction amount, rounded to the nearest cent."""
    return rounded_mean("transaction_amount", MONEY)


def decimal_ratio(total: Column, count: Column) -> Column:
    """Return `total / count` to at least 18 decimal places, enough for exact rounding and comparison."""
    return try_divide(total, count.cast(DecimalType(19, 0)))


def rounded_ratio(total: Column, count: Column, data_type: DecimalType) -> Column:
    """Return `total / count`, rounded half away from zero to the scale of `data_type`."""
    return decimal_ratio(total, count).cast(data_type)


def rounded_mean(column: Column | str, data_type: DecimalType) -> Column:
    """Return the mean, rounded once to the scale of `data_type`.

    `round(avg(x))` would round twice, because `avg` keeps only four extra decimal places.
    """
    return rounded_ratio(F.sum(column), F.count(column), data_type)


def double_ratio(total: Column, count: Column, scale: int = 2) -> Column:
    """Return `total / count` as a double, where `total` has at most `scale` decimal places.

    Both operands are scaled to integers so that equal means produce identical doubles and tie when sorted.
    """
    scale_factor = 10**scale
    return try_divide(
        rint(total.cast("double") * scale_factor), count.cast("double") * scale_factor
    )


def mean(column: Column | str, scale: int = 2) -> Column:
    """Return the unrounded mean as a double."""
    return double_ratio(F.sum(column), F.count(column), scale)


def has_multiple_values(column: Column | str) -> Column:
    """Check for at least two distinct values, avoiding the floating-point error of a variance check."""
    return F.min(column) < F.max(column)


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation over rows with both values, or null if either is constant in those rows."""
    x = when(col(y_col).isNotNull(), col(x_col).cast("double"))
    y = when(col(x_col).isNotNull(), col(y_col).cast("double"))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))),
    )
