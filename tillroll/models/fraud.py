"""Transaction-level anomaly scoring to detect fraud that fixed thresholds miss.

Each sale is compared with leave-one-out baselines for its customer and its product, so an outlier cannot distort
its own baseline. Baselines are smoothed toward a global prior to keep them stable for customers and products with
few sales. Scores are negative log-likelihoods, so they are additive.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    nullif,
    signum,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillroll.functions.rules import as_flag, was_returned
from tillroll.operators.lookups import join_lookup
from tillroll.reports.shapes import breakdown
from tillroll.sources.scratch import materialize

# The signal for each score component, by grouping key. Customers are compared on amount, products on unit price.
_SIGNALS = {
    "customer_id": {
        "amount_score": "log_amount",
        "discount_score": "discount",
        "return_score": "is_return",
    },
    "product_name": {
        "amount_score": "log_unit_price",
        "discount_score": "discount",
        "return_score": "is_return",
    },
}
_REASONS = {
    "amount_score": "amount",
    "discount_score": "discount",
    "return_score": "return",
}

# Weight of the global prior in each group's baseline, as a pseudo-count of sales.
_PRIOR_SALES = 5
# Student-t degrees of freedom. Heavy tails prevent a single outlier from dominating the score.
_TAIL_DEGREES_OF_FREEDOM = 4
_MIN_VARIANCE = 1e-4
_MIN_RETURN_RATE = 1e-6


class _Prior(NamedTuple):
    mean: float
    variance: float


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _signal_values() -> dict[str, Column]:
    amount = col("transaction_amount").cast("double")
    return {
        "log_amount": _signed_log(amount),
        "log_unit_price": _signed_log(try_divide(amount, col("quantity"))),
        "discount": col("discount_percent").cast("double"),
        "is_return": as_flag(was_returned()).cast("double"),
    }


def _compute_group_stats(sales: DataFrame, key: str) -> DataFrame:
    """Materialize each group's row count and the count, sum and sum of squares of each signal.

    Single-row groups have no leave-one-out baseline and are dropped. This also keeps one-off product names, which
    grow with the data, from making the table too large to broadcast.
    """
    values, aggregates = _signal_values(), {}
    for signal in _SIGNALS[key].values():
        value = values[signal]
        aggregates[f"{signal}_count"] = count(value)
        aggregates[f"{signal}_sum"] = F.sum(value)
        aggregates[f"{signal}_squares"] = F.sum(value * value)
    group_stats = breakdown(
        sales.dropna(subset=key), key, group_rows=count("*"), **aggregates
    )
    return materialize(group_stats.filter("group_rows > 1"), "fraud-baselines")


def _score_signal(signal: str, value: Column, prior: _Prior) -> Column:
    """Score `value` against its group's leave-one-out baseline. Nulls and unset return flags score 0."""

    def leave_one_out(stat: str, contribution: Column | int) -> Column:
        return coalesce(col(f"{signal}_{stat}") - contribution, lit(0.0))

    weight = leave_one_out("count", 1) + _PRIOR_SALES
    mean = (leave_one_out("sum", value) + _PRIOR_SALES * prior.mean) / weight
    if signal == "is_return":
        return when(
            value == 1, F.abs(log(greatest(mean, lit(_MIN_RETURN_RATE))))
        ).otherwise(0.0)
    mean_square = (
        leave_one_out("squares", value * value)
        + _PRIOR_SALES * (prior.variance + prior.mean**2)
    ) / weight
    variance = greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
    deviation = value - mean
    return coalesce(
        (_TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(deviation * deviation / variance / _TAIL_DEGREES_OF_FREEDOM),
        lit(0.0),
    )


def score_fraud_anomalies(raw_sales: DataFrame) -> DataFrame:
    """Add three component scores, their sum as `anomaly_score`, and the largest one's label as `main_reason`.

    Takes raw sales because cleaning removes the outliers and duplicates worth investigating. `amount_score`,
    `discount_score` and `return_score` each average the customer-level and product-level scores. Typical sales
    score about 1, and each additional point makes a sale e times less likely.
    """
    values = _signal_values()
    [moments] = raw_sales.agg(
        *(struct(avg(value), var_pop(value)) for value in values.values())
    ).collect()
    priors = {
        signal: _Prior(mean or 0.0, variance or 0.0)
        for signal, (mean, variance) in zip(values, moments)
    }

    scored = raw_sales.withColumns(dict.fromkeys(_REASONS, lit(0.0)))
    for key, signals in _SIGNALS.items():
        with_baselines = join_lookup(
            scored, _compute_group_stats(raw_sales, key), key, rows_per_key="group_rows"
        )
        component_scores = {
            name: col(name)
            + _score_signal(signal, values[signal], priors[signal]) / len(_SIGNALS)
            for name, signal in signals.items()
        }
        scored = with_baselines.withColumns(component_scores).select(scored.columns)

    max_score = nullif(greatest(*_REASONS), lit(0.0))
    main_reason = coalesce(
        *(when(col(name) == max_score, reason) for name, reason in _REASONS.items())
    )
    return scored.withColumns(
        {"anomaly_score": sum(map(col, _REASONS)), "main_reason": main_reason}
    )
