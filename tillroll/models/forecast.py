"""Daily revenue forecasting by region.

Regions share trend, seasonality and peak days, and a single region is too noisy to estimate them. One sales index is
therefore fitted to the company-wide daily totals, then scaled to each region based on its recent sales.
"""

from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    when,
)

from tillroll.functions.aggregates import revenue
from tillroll.reports.shapes import breakdown
from tillroll.sources.schemas import MONEY_TOTAL
from tillroll.sources.scratch import materialize

# Returns a boolean mask of the dates on which a recurring event falls.
Event = Callable[[pd.DatetimeIndex], np.ndarray]

_BASELINE_WEEKS = 8
# Days between trend changepoints, and the fraction of the final slope used for extrapolation.
_TREND_DAYS = 182
_TREND_DAMPING = 0.5
_HALF_LIFE_DAYS = 90
# In units of mean daily revenue. Keeps effects that are not identifiable from the history at zero.
_L2_PENALTY = 0.1
_MAX_STEPS = 100


def black_friday(days: pd.DatetimeIndex) -> np.ndarray:
    """Return a mask for Black Friday, the day after the fourth Thursday of November."""
    return (
        (days.month == 11) & (days.weekday == 4) & (days.day >= 23) & (days.day <= 29)
    )


def _fit_poisson_index(
    totals: pd.Series, days: pd.DatetimeIndex, events: Sequence[Event]
) -> pd.Series:
    """Fit an L2-regularized Poisson regression to daily `totals` and predict over `days` (history plus horizon)."""
    age = (totals.index[-1] - days).days.to_numpy() / _TREND_DAYS
    hinge_terms = (np.maximum(age - knot, 0) for knot in range(1, int(age[0]) + 1))
    trend = [np.where(age < 0, _TREND_DAMPING * age, age), *hinge_terms]
    seasonality = [
        *(days.weekday == day for day in range(7)),
        *(days.month == month for month in range(1, 13)),
    ]
    design = np.column_stack(
        [*trend, *seasonality, *(event(days) for event in events)]
    ).astype(float)

    # Exclude days before the first sale, since they do not indicate low demand.
    sales = totals.clip(lower=0).to_numpy()
    is_trading = np.cumsum(sales) > 0
    x = design[: len(totals)][is_trading]
    y = sales[is_trading] * is_trading.sum() / (sales.sum() or 1)
    weights = np.zeros(design.shape[1])
    penalty = _L2_PENALTY * np.eye(design.shape[1])
    for _ in range(_MAX_STEPS):
        fitted = np.exp(x @ weights)
        step = np.linalg.solve(
            x.T * fitted @ x + penalty, x.T @ (y - fitted) - penalty @ weights
        )
        weights += step / max(1, np.abs(x @ step).max(initial=0))
        if np.abs(step).max() < 1e-8:
            return pd.Series(np.exp(design @ weights), days)
    raise RuntimeError(f"the sales index has not settled after {_MAX_STEPS} steps")


def _compute_seasonal_factors(
    totals: pd.Series, forecast_dates: pd.DatetimeIndex
) -> np.ndarray:
    """Return the prior-year ratio of mean daily revenue in each date's month to that in the last history month.

    The factor defaults to 1 unless both months had positive revenue.
    """
    monthly_totals = totals.groupby(totals.index.to_period("M")).sum()

    def prior_year_daily_mean(month: pd.Period) -> float:
        return round(monthly_totals.get(month - 12, 0), 2) / (month - 12).days_in_month

    reference_mean = prior_year_daily_mean(totals.index[-1].to_period("M"))
    means = map(prior_year_daily_mean, forecast_dates.to_period("M"))
    return np.array(
        [
            mean / reference_mean if mean > 0 and reference_mean > 0 else 1.0
            for mean in means
        ]
    )


def forecast_regional_sales(
    sales: DataFrame,
    history_start: date,
    history_end: date,
    until: date,
    events: Sequence[Event] = (black_friday,),
) -> DataFrame:
    """Compute daily `forecast_sales` after `history_end` through `until` for each region with historical sales.

    The model is fitted on the history window only. `actual_sales` holds observed revenue, so a `history_end` in the
    past gives a backtest. `baseline_sales` is the benchmark: the same-weekday mean over the last eight weeks, scaled by
    prior-year monthly seasonality. Only one total per calendar day is collected to the driver.
    """
    if not history_start <= history_end < until:
        raise ValueError(
            "the history must start before it ends, and end before the forecast does"
        )
    day = col("transaction_date")
    daily = breakdown(
        sales.where(day.between(history_start, until)),
        "region",
        "transaction_date",
        sales=revenue(),
    )
    daily = materialize(daily.fillna(0, "sales"), "regional-days")
    history = daily.where(day <= history_end)
    age = datediff(lit(history_end), day)

    days = pd.date_range(history_start, until)
    past = days[days.date <= history_end]
    future = days[days.date > history_end]
    totals_by_date = dict(
        history.groupBy(day).agg(F.sum("sales").cast("double")).collect()
    )
    totals = pd.Series(
        [totals_by_date.get(past_date, 0.0) for past_date in past.date], past
    )
    index = _fit_poisson_index(totals, days, events)
    normalized_index = index[future] / (
        index[past] @ 0.5 ** (np.arange(len(past))[::-1] / _HALF_LIFE_DAYS)
    )

    recent = [
        when((age < 7 * _BASELINE_WEEKS) & (F.weekday(day) == weekday), col("sales"))
        for weekday in range(7)
    ]
    region_stats = breakdown(
        history,
        "region",
        level=greatest(
            F.sum(col("sales") * F.pow(0.5, age / _HALF_LIFE_DAYS)), lit(0.0)
        ),
        by_weekday=array(
            *(
                F.sum(amount.otherwise(0)).cast("double") / _BASELINE_WEEKS
                for amount in recent
            )
        ),
    )
    factors = arrays_zip(
        lit(_compute_seasonal_factors(totals, future)), lit(normalized_index.to_numpy())
    )
    forecast_date = date_add(lit(history_end), col("ahead") + 1)
    forecasts = region_stats.select(
        "*", posexplode(factors).alias("ahead", "factors")
    ).select(
        "region",
        forecast_date.alias("transaction_date"),
        (col("by_weekday")[F.weekday(forecast_date)] * col("factors")["0"]).alias(
            "baseline"
        ),
        (col("level") * col("factors")["1"]).alias("forecast"),
    )
    return breakdown(
        forecasts.unionByName(daily.where(day > history_end), allowMissingColumns=True),
        "region",
        day.alias("forecast_date"),
        actual_sales=coalesce(F.sum("sales"), lit(0)).cast(MONEY_TOTAL),
        baseline_sales=F.max("baseline"),
        forecast_sales=F.max("forecast"),
    ).dropna(subset="forecast_sales")
