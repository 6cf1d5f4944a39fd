"""Transaction-level and customer-level feature engineering."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillroll.functions.aggregates import revenue, transactions
from tillroll.functions.bands import frequency_segment
from tillroll.functions.rules import as_flag, discounted_amount
from tillroll.operators.lookups import fits_broadcast, join_lookup
from tillroll.operators.ranks import Distribution
from tillroll.sources.schemas import MONEY
from tillroll.sources.scratch import materialize

# Orders at or above this quantile are flagged as high-value.
HIGH_VALUE_QUANTILE = 0.9
# Columns derived from customer totals.
CUSTOMER_FEATURES = ("customer_segment", "customer_lifetime_value")


def add_net_revenue(sales: DataFrame) -> DataFrame:
    """Add `net_revenue`: the discounted amount rounded to the cent, or null if it is unknown or overflows."""
    return sales.withColumn("net_revenue", discounted_amount().try_cast(MONEY))


def flag_high_discount(sales: DataFrame, threshold: int = 20) -> DataFrame:
    """Add `high_discount_flag`: 1 if the discount is at least `threshold` percent, otherwise 0."""
    return sales.withColumn(
        "high_discount_flag", as_flag(col("discount_percent") >= threshold)
    )


def flag_high_value_by_threshold(
    sales: DataFrame, threshold: Decimal | None
) -> DataFrame:
    """Add `high_value_order`: 1 if the amount is at least `threshold`, otherwise 0."""
    return sales.withColumn(
        "high_value_order", as_flag(col("transaction_amount") >= lit(threshold))
    )


def flag_high_value_orders(
    sales: DataFrame, quantile: float = HIGH_VALUE_QUANTILE
) -> DataFrame:
    """Add `high_value_order`: 1 if the amount is at least the exact `quantile` of amounts in `sales`, otherwise 0."""
    [threshold] = Distribution(sales, col("transaction_amount")).quantiles(quantile)
    return flag_high_value_by_threshold(sales, threshold)


def _materialize_totals(history: DataFrame, **totals: Column) -> DataFrame:
    known_sales = history.filter(col("customer_id").isNotNull())
    aggregates = (total.alias(name) for name, total in totals.items())
    return materialize(
        known_sales.groupBy("customer_id").agg(*aggregates), "customer-totals"
    )


def _join_customer_totals(
    sales: DataFrame, history: DataFrame, **totals: Column
) -> DataFrame:
    """Join per-customer aggregates of `history` to `sales`. Anonymous sales get nulls.

    Uses an aggregation and a join because a window would sort all rows of the skewed walk-in account in one task.
    """
    lookup = _materialize_totals(history, _rows=count("*"), **totals)
    return join_lookup(sales.drop(*totals), lookup, "customer_id", rows_per_key="_rows")


def add_frequency_segment(
    sales: DataFrame, loyal_threshold: int = 10, regular_threshold: int = 3
) -> DataFrame:
    """Add `customer_segment` based on the customer's transaction count. Anonymous sales are 'One-Time'."""
    with_counts = _join_customer_totals(sales, sales, _purchases=transactions())
    segment = frequency_segment(col("_purchases"), loyal_threshold, regular_threshold)
    return with_counts.withColumn("customer_segment", segment).drop("_purchases")


def add_lifetime_value(sales: DataFrame) -> DataFrame:
    """Add `customer_lifetime_value`: the customer's total spend before discounts, or null for anonymous sales."""
    return _join_customer_totals(sales, sales, customer_lifetime_value=revenue())


def materialize_customer_totals(history: DataFrame) -> DataFrame:
    """Materialize the aggregates used to derive customer features, one row per non-null `customer_id`."""
    return _materialize_totals(
        history,
        row_count=count("*"),
        purchase_count=transactions(),
        amount_count=count("transaction_amount"),
        total_spent=revenue(),
    )


def _as_lookup(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "customer_id",
        "row_count",
        "purchase_count AS _purchases",
        "total_spent AS _value",
    )


def totals_fit_broadcast(totals: DataFrame) -> bool:
    """Return whether `add_customer_features` can broadcast `totals` and avoid shuffling the sales."""
    return fits_broadcast(_as_lookup(totals).drop("row_count"))


def _join_feature_totals(
    sales: DataFrame, totals: DataFrame, optional: bool = False
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `sales` joined to `totals`, and the two feature expressions over the added `_purchases` and `_value`."""
    features = {
        "customer_segment": frequency_segment(col("_purchases")),
        "customer_lifetime_value": col("_value"),
    }
    return (
        join_lookup(
            sales,
            _as_lookup(totals),
            "customer_id",
            rows_per_key="row_count",
            optional=optional,
        ),
        features,
    )


def add_customer_features(
    sales: DataFrame, totals: DataFrame, optional: bool = False
) -> DataFrame:
    """Add the customer segment and lifetime value with one join to the output of `materialize_customer_totals`.

    If `optional` is set, only queries that use one of the two columns incur the cost of the join.
    """
    joined, features = _join_feature_totals(sales, totals, optional)
    return joined.withColumns(features).drop("_purchases", "_value")


def update_customer_features(sales: DataFrame, totals: DataFrame) -> DataFrame:
    """Recompute the `add_customer_features` columns, keeping existing values for known customers not in `totals`."""
    joined, features = _join_feature_totals(sales, totals)
    unmatched = col("_purchases").isNull() & col("customer_id").isNotNull()
    updated = joined.withColumns(
        {
            name: when(unmatched, col(name)).otherwise(new)
            for name, new in features.items()
        }
    )
    return updated.drop("_purchases", "_value")
