"""Outlier detection for transaction amounts, based on the interquartile range (IQR)."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillroll.operators.ranks import Distribution


@dataclass(frozen=True)
class OutlierBounds:
    """Inclusive lower and upper bounds for non-outlier amounts. Both are None if the table has no amounts."""

    low: Decimal | None
    high: Decimal | None

    def is_outlier(self) -> Column:
        """Return a predicate that is true if the amount is strictly outside the bounds. Null amounts yield false."""
        amount = col("transaction_amount")
        return coalesce(
            (amount < lit(self.low)) | (amount > lit(self.high)), lit(False)
        )


def compute_outlier_bounds(
    amounts: Distribution, iqr_multiplier: float = 1.5
) -> OutlierBounds:
    """Compute Tukey's fences: `iqr_multiplier` times the IQR beyond the exact first and third quartiles."""
    q1, q3 = amounts.quantiles(0.25, 0.75)
    if q1 is None:
        return OutlierBounds(None, None)
    margin = Decimal(str(iqr_multiplier)) * (q3 - q1)
    return OutlierBounds(q1 - margin, q3 + margin)


def drop_amount_outliers(sales: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Drop sales outside the outlier bounds, which are computed once from `sales`. Null amounts are kept."""
    bounds = compute_outlier_bounds(
        Distribution(sales, col("transaction_amount")), iqr_multiplier
    )
    return sales.filter(~bounds.is_outlier())
