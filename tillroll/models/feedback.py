"""Estimate the joint effect of shipping cost and delivery time on the feedback score."""

from fractions import Fraction
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Valid score range; any other value is an imputed 0 or a data entry error.
SCORE_RANGE = (1, 5)

_COST, _DAYS, _SCORE = _VARIABLES = (
    "shipping_cost",
    "delivery_time_days",
    "feedback_score",
)
_VARIABLE_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))
_STAT_COLUMNS = (
    "intercept",
    "shipping_cost_effect",
    "delivery_day_effect",
    "r_squared",
)
_RESULT_SCHEMA = pa.schema(
    [("row_count", pa.int64()), *((name, pa.float64()) for name in _STAT_COLUMNS)]
)


def _compute_exact_sums(
    sales: DataFrame,
) -> tuple[int, dict[str | tuple[str, str], Fraction]]:
    """Return the row count and the exact sum of each variable and each pairwise product."""
    decimal_cols = {name: col(name).cast("decimal(12,2)") for name in _VARIABLES}
    terms = {
        **decimal_cols,
        **{
            (first, second): decimal_cols[first] * decimal_cols[second]
            for first, second in _VARIABLE_PAIRS
        },
    }
    # The three variables have few distinct combinations, so pre-aggregating avoids most of the decimal arithmetic.
    value_counts = sales.groupBy(*_VARIABLES).count()
    weight = col("count").cast("decimal(15,0)")
    [[count, *totals]] = value_counts.agg(
        F.sum("count"), *(F.sum(term * weight) for term in terms.values())
    ).collect()
    return count or 0, {key: Fraction(total or 0) for key, total in zip(terms, totals)}


def _fit_least_squares(
    count: int, sums: dict[str | tuple[str, str], Fraction]
) -> dict[str, Fraction]:
    """Solve the normal equations, omitting undefined statistics from the result."""
    scaled_cov = {
        (first, second): count * sums[first, second] - sums[first] * sums[second]
        for first, second in _VARIABLE_PAIRS
    }
    cov_cost_days = scaled_cov[_COST, _DAYS]
    cov_cost_score = scaled_cov[_COST, _SCORE]
    cov_days_score = scaled_cov[_DAYS, _SCORE]
    determinant = scaled_cov[_COST, _COST] * scaled_cov[_DAYS, _DAYS] - cov_cost_days**2
    if not determinant:
        return {}
    cost_coef = (
        cov_cost_score * scaled_cov[_DAYS, _DAYS] - cov_days_score * cov_cost_days
    ) / determinant
    days_coef = (
        cov_days_score * scaled_cov[_COST, _COST] - cov_cost_score * cov_cost_days
    ) / determinant
    stats = {
        "intercept": (sums[_SCORE] - cost_coef * sums[_COST] - days_coef * sums[_DAYS])
        / count,
        "shipping_cost_effect": cost_coef,
        "delivery_day_effect": days_coef,
    }
    if scaled_cov[_SCORE, _SCORE]:
        stats["r_squared"] = (
            cost_coef * cov_cost_score + days_coef * cov_days_score
        ) / scaled_cov[_SCORE, _SCORE]
    return stats


def feedback_drivers(sales: DataFrame) -> DataFrame:
    """Regress valid scores on shipping cost and delivery days, returning one row of OLS coefficients and R-squared.

    Exact decimal sums are computed in a single pass, so a singular system is detected without a numerical tolerance.
    In that case all four statistics are null. If the score is constant, only `r_squared` is null.
    """
    count, sums = _compute_exact_sums(sales.filter(col(_SCORE).between(*SCORE_RANGE)))
    stats = {
        name: float(value) for name, value in _fit_least_squares(count, sums).items()
    }
    return sales.sparkSession.createDataFrame(
        pa.Table.from_pylist([{"row_count": count, **stats}], _RESULT_SCHEMA)
    )
