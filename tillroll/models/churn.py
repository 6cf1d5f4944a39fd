"""Predict customer churn.

The model predicts the probability of no purchase in the next month. The churn probability is the product of these over
consecutive months, aging the purchase history by one month at each step. The model can therefore be trained on a
history shorter than the prediction horizon.

It is a logistic regression offset by a recency baseline, under which a customer inactive for d days stays inactive for
h more with probability d / (d + h). L2 regularization keeps the model close to the baseline when training data is
scarce, so the same procedure works for ten customers or a billion.
"""

from datetime import date
from functools import reduce
from itertools import combinations_with_replacement
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    datediff,
    exists,
    exp,
    explode,
    lit,
    log,
    log1p,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tillroll.operators.running_totals import add_exclusive_running_totals
from tillroll.reports.customers import CHURN_MONTHS
from tillroll.reports.shapes import breakdown
from tillroll.sources.scratch import materialize

LOOKBACK_DAYS = 3 * 365

_MONTH_DAYS = 30
_TRAINING_MONTHS = 12
# Exponential decay time constant for recent activity: a visit this many days ago has 1/e the weight of one today.
_DECAY_DAYS = 90
# L2 regularization strength, roughly equivalent to a prior of forty training examples.
_L2_PENALTY = 10.0
_TOLERANCE = 1e-3


def _summarize_history(days_ago: Column) -> Column:
    """Compute a customer's recency, tenure, frequency and decayed activity from an array of days since each visit."""
    decayed_activity = aggregate(
        days_ago, lit(0.0), lambda acc, days: acc + exp(-days / _DECAY_DAYS)
    )
    return struct(
        array_min(days_ago).alias("inactive"),
        array_max(days_ago).alias("known"),
        size(days_ago).alias("visits"),
        decayed_activity.alias("activity"),
    )


def _build_offset_and_features(
    history: Column, days_later: int = 0
) -> tuple[Column, list[Column]]:
    """Return the baseline log-odds of a month with no purchase, and the features, after `days_later` inactive days."""
    months_inactive, tenure_months = (
        (history[name] + days_later) / _MONTH_DAYS for name in ("inactive", "known")
    )
    activity = history["activity"] * float(np.exp(-days_later / _DECAY_DAYS))
    log_features = [
        log(months_inactive),
        log1p(months_inactive),
        log1p(tenure_months),
        log(history["visits"]),
        log1p(activity),
    ]
    return log(months_inactive), [lit(1.0), *log_features]


def _log_odds(offset: Column, features: list[Column], weights: np.ndarray) -> Column:
    return sum(
        (feature * float(weight) for feature, weight in zip(features, weights)), offset
    )


def _build_training_examples(customers: DataFrame) -> DataFrame:
    """Build one example per customer and past month: the prior `history` and the no-purchase label `stayed_away`."""
    month_start = explode(
        lit([month * _MONTH_DAYS for month in range(1, _TRAINING_MONTHS + 1)])
    )
    days_before_start = transform("days_ago", lambda days: days - col("start"))
    customer_months = customers.withColumn("start", month_start).filter(
        array_max("days_ago") > col("start")
    )
    return customer_months.select(
        _summarize_history(F.filter(days_before_start, lambda days: days > 0)).alias(
            "history"
        ),
        (~exists(days_before_start, lambda days: days.between(1 - _MONTH_DAYS, 0)))
        .cast("double")
        .alias("stayed_away"),
    )


def _fit_logistic_regression(examples: DataFrame) -> np.ndarray:
    """Fit L2-regularized weights using Newton's method with step halving, running one aggregation per iteration."""
    offset, features = _build_offset_and_features(col("history"))
    feature_cols = [f"x{index}" for index in range(len(features))]
    training_data = materialize(
        examples.select("stayed_away", offset, *features).toDF(
            "y", "offset", *feature_cols
        ),
        "churn-examples",
    )
    aggregates = [
        "sum(greatest(odds, 0) + log1p(exp(-abs(odds))) - y * odds)",
        *(f"sum((chance - y) * {name})" for name in feature_cols),
        *(
            f"sum(chance * (1 - chance) * {first} * {second})"
            for first, second in combinations_with_replacement(feature_cols, 2)
        ),
    ]
    num_features = len(feature_cols)
    weights = np.zeros(num_features)
    step = np.zeros(num_features)
    best_loss = np.inf
    while best_loss == np.inf or np.abs(step).max() > _TOLERANCE:
        trial_weights = weights + step
        scored = training_data.withColumn(
            "odds",
            _log_odds(col("offset"), list(map(col, feature_cols)), trial_weights),
        )
        [totals] = (
            scored.withColumn("chance", 1 / (1 + exp(-col("odds"))))
            .selectExpr(aggregates)
            .collect()
        )
        totals = np.array([total or 0.0 for total in totals])
        if (
            loss := totals[0] + _L2_PENALTY * trial_weights @ trial_weights / 2
        ) >= best_loss:
            step /= 2
            continue
        hessian = np.zeros((num_features, num_features))
        hessian[np.triu_indices(num_features)] = hessian.T[
            np.triu_indices(num_features)
        ] = totals[num_features + 1 :]
        step = -np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(num_features),
            totals[1 : num_features + 1] + _L2_PENALTY * trial_weights,
        )
        weights, best_loss = trial_weights, loss
    return weights + step


def predict_churn(
    sales: DataFrame,
    cutoff: date,
    months: int = CHURN_MONTHS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Predict the probability of no purchase in the next `months` months for each customer seen before `cutoff`.

    The model is trained on the twelve months before the cutoff. Later sales only determine `churned`, the outcome
    observed so far, so a past cutoff backtests the model on held-out data.

    Sales more than `lookback_days` before the cutoff, such as those from tills with a reset clock, are excluded from
    the model. They still count towards `days_inactive`, and customers with no other sales fall back to the recency
    baseline.
    """
    days_ago = datediff(lit(cutoff), "transaction_date")
    histories = breakdown(
        sales.dropna(subset=["customer_id", "transaction_date"]),
        "customer_id",
        days_inactive=F.min(when(days_ago > 0, days_ago)),
        churned=(F.min(days_ago) > 0).cast("int"),
        # Deduplicating by day bounds the array size, even for the walk-in account.
        days_ago=sort_array(
            collect_set(when(days_ago.between(1, lookback_days), days_ago))
        ),
    )
    customers = histories.dropna(subset="days_inactive").withColumn(
        "history", _summarize_history(col("days_ago"))
    )
    customers = materialize(customers, "customer-histories")
    weights = _fit_logistic_regression(_build_training_examples(customers))

    monthly_logits = (
        _log_odds(
            *_build_offset_and_features(col("history"), month * _MONTH_DAYS), weights
        )
        for month in range(months)
    )
    model_probability = reduce(mul, (1 / (1 + exp(-logit)) for logit in monthly_logits))
    baseline_probability = col("days_inactive") / (
        col("days_inactive") + months * _MONTH_DAYS
    )
    probability = coalesce(model_probability, baseline_probability).alias(
        "churn_probability"
    )
    return customers.select("customer_id", "days_inactive", "churned", probability)


def _evaluate_predictor(
    predictions: DataFrame, predictor: str, score_col: str, squared_error: Column
) -> DataFrame:
    churned = col("churned")
    score_groups = breakdown(
        predictions,
        score_col,
        left=F.sum(churned),
        stayed=F.sum(1 - churned),
        error=F.sum(squared_error),
    )
    ranked = add_exclusive_running_totals(
        score_groups, [score_col], {"stayed_below": col("stayed")}
    )
    concordant_pairs = F.sum(col("left") * (col("stayed_below") + col("stayed") / 2))
    churned_count = F.sum("left")
    retained_count = F.sum("stayed")
    return breakdown(
        ranked,
        lit(predictor).alias("predictor"),
        customer_count=churned_count + retained_count,
        churned_count=churned_count,
        area_under_curve=try_divide(
            concordant_pairs, churned_count.cast("double") * retained_count
        ),
        brier_score=F.sum("error") / (churned_count + retained_count),
    )


def evaluate_churn_predictions(predictions: DataFrame) -> DataFrame:
    """Compare the model with the inactivity baseline, given the output of `predict_churn` for a past cutoff.

    Returns one row per `predictor`. `area_under_curve` is the exact ROC AUC: the probability of ranking a churned
    customer above a retained one. `brier_score` is the model's mean squared error.
    """
    model_metrics = _evaluate_predictor(
        predictions,
        "model",
        "churn_probability",
        (col("churn_probability") - col("churned")) ** 2,
    )
    return model_metrics.union(
        _evaluate_predictor(
            predictions, "days_inactive", "days_inactive", lit(None).cast("double")
        )
    )
