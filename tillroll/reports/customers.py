"""Reports with one row per customer: value, churn and fraud detection.

Anonymous sales are grouped as one customer with a null id, unless a report is limited to known customers.
"""

from dataclasses import dataclass
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    current_date,
    datediff,
    desc_nulls_last,
    lit,
    min_by,
    struct,
)

from tillroll.functions import bands
from tillroll.functions.aggregates import (
    average_order_value,
    decimal_ratio,
    mean,
    returns,
    revenue,
    transactions,
)
from tillroll.functions.rules import FraudThresholds
from tillroll.operators.lookups import fits_broadcast
from tillroll.operators.ranks import Ranking
from tillroll.reports.shapes import breakdown
from tillroll.sources.schemas import MONEY_TOTAL
from tillroll.sources.scratch import materialize

TOP_SHARE = 0.05
CHURN_MONTHS = 6

# Average loyalty balance at which a customer's value score doubles.
_POINTS_TO_DOUBLE_SCORE = 1000


def customer_totals(
    sales: DataFrame, fraud_thresholds: FraudThresholds = FraudThresholds()
) -> DataFrame:
    """Return all per-customer aggregates used by the reports in this module.

    With column pruning, a single report computes only the aggregates it selects. A job that runs several
    reports can cache this DataFrame so that they share one shuffle.
    """
    return breakdown(
        sales,
        "customer_id",
        row_count=count("*"),
        purchase_count=transactions(),
        amount_count=count("transaction_amount"),
        total_spent=revenue(),
        avg_spend=mean("transaction_amount"),
        avg_order_value=average_order_value(),
        avg_loyalty_points=mean("loyalty_points"),
        first_purchase_date=F.min("transaction_date"),
        last_purchase_date=F.max("transaction_date"),
        largest_discount=F.max("discount_percent"),
        total_returns=returns(),
        high_discount_orders=count_if(fraud_thresholds.is_deep_discount()),
    )


def _sort_descending(customers: DataFrame, *sort_cols: str) -> DataFrame:
    return customers.orderBy(
        *map(desc_nulls_last, sort_cols), asc_nulls_last("customer_id")
    )


def _filter_known_customers(customers: DataFrame) -> DataFrame:
    return customers.filter(col("customer_id").isNotNull())


def _has_churned(as_of: date | None, months: int) -> Column:
    reference_date = current_date() if as_of is None else lit(as_of)
    return coalesce(
        col("last_purchase_date") < add_months(reference_date, -months), lit(False)
    )


@dataclass(frozen=True)
class _CustomerBase:
    """Materialized customer totals for rules that compare a customer with the whole customer base."""

    customers: DataFrame

    def is_top(self, share: float) -> Column:
        [[known_customer_count]] = self.customers.agg(count("customer_id")).collect()
        top_n = int(
            (Decimal(str(share)) * known_customer_count).to_integral_value(
                ROUND_HALF_UP
            )
        )
        return Ranking(
            self.customers, -col("total_spent"), col("customer_id")
        ).among_first(top_n)

    def value_segment(self) -> Column:
        overall_spend = F.sum("total_spent").cast(MONEY_TOTAL)
        amount_per_sale = self.customers.agg(
            decimal_ratio(overall_spend, F.sum("amount_count"))
        ).scalar()
        sales_per_customer = self.customers.agg(
            decimal_ratio(F.sum("row_count"), count("*"))
        ).scalar()
        return bands.value_segment(
            col("total_spent") > amount_per_sale, col("row_count") > sales_per_customer
        )


def customer_purchase_behavior(sales: DataFrame) -> DataFrame:
    """Return purchase frequency and average spend per customer, sorted by frequency descending."""
    behavior = customer_totals(sales).select(
        "customer_id", col("row_count").alias("purchase_frequency"), "avg_spend"
    )
    return _sort_descending(behavior, "purchase_frequency", "avg_spend")


def customer_lifespan(sales: DataFrame) -> DataFrame:
    """Return each customer's order count, revenue and days between first and last purchase."""
    return customer_totals(sales).select(
        "customer_id",
        col("purchase_count").alias("total_orders"),
        col("total_spent").alias("total_revenue"),
        "avg_order_value",
        datediff("last_purchase_date", "first_purchase_date").alias(
            "customer_lifespan_days"
        ),
    )


def top_customers(sales: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Return the top N customers by spend, where N is `share` of the known customer count, rounded half up.

    The "preferred" store type and payment method are the customer's maximum values in code point order.
    See `customer_profile` for the most frequently used payment method.
    """
    totals = customer_totals(sales).select(
        "customer_id", "total_spent", "purchase_count", "avg_order_value"
    )
    base = _CustomerBase(materialize(totals, "customer-spend"))
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct("customer_id").alias("customer")
    top_spenders = base.customers.filter(base.is_top(share)).select("*", join_key)

    # max() on strings requires a sort aggregate, so deduplicate the rows first. The filter on the count
    # keeps the optimizer from removing the deduplication as redundant.
    channels = sales.select(join_key, "store_type", "payment_method")
    if fits_broadcast(top_spenders.select("customer")):
        channels = channels.join(
            broadcast(top_spenders.select("customer")), "customer", "left_semi"
        )
    preferences = breakdown(
        channels.groupBy(channels.columns).count().filter("count > 0"),
        "customer",
        preferred_store_type=F.max("store_type"),
        preferred_payment_method=F.max("payment_method"),
    )
    return _sort_descending(
        top_spenders.join(preferences, "customer").drop("customer"), "total_spent"
    )


def churned_customers(
    sales: DataFrame, as_of: date | None = None, months: int = CHURN_MONTHS
) -> DataFrame:
    """Return customers whose last purchase was more than `months` calendar months before `as_of` (default: today).

    `last_discount_used` is the customer's maximum discount across all purchases.
    """
    return (
        customer_totals(sales)
        .filter(_has_churned(as_of, months))
        .select(
            "customer_id",
            "last_purchase_date",
            "total_spent",
            col("purchase_count").alias("total_orders"),
            col("largest_discount").alias("last_discount_used"),
        )
    )


def suspicious_customers(
    sales: DataFrame, limits: FraudThresholds = FraudThresholds()
) -> DataFrame:
    """Return customers over the fraud thresholds for returns or high-discount orders, sorted by spend descending."""
    flagged = (
        customer_totals(sales, limits)
        .filter(limits.exceeded(col("total_returns"), col("high_discount_orders")))
        .select(
            "customer_id",
            col("purchase_count").alias("total_transactions"),
            "total_spent",
            "total_returns",
            "high_discount_orders",
        )
    )
    return _sort_descending(flagged, "total_spent")


def customer_value_segments(sales: DataFrame) -> DataFrame:
    """Assign known customers to four value segments, sorted by spend descending.

    The segment depends on whether total spend exceeds the average amount per sale, and whether the sales count
    exceeds the average per customer. Both averages include anonymous sales, grouped as one customer.
    """
    totals = customer_totals(sales).select(
        "customer_id", "total_spent", "amount_count", "row_count"
    )
    base = _CustomerBase(materialize(totals, "customer-spend"))
    segments = _filter_known_customers(base.customers).select(
        "customer_id",
        col("total_spent").alias("total_spend"),
        col("row_count").alias("purchase_frequency"),
        base.value_segment().alias("customer_segment"),
    )
    return _sort_descending(segments, "total_spend")


def customer_value_score(sales: DataFrame) -> DataFrame:
    """Rank known customers by spend times purchase frequency, with a multiplier for average loyalty balance.

    Despite its name, `daily_customer_value` has no time component.
    """
    loyalty_factor = 1 + col("avg_loyalty_points") / _POINTS_TO_DOUBLE_SCORE
    scores = _filter_known_customers(customer_totals(sales)).select(
        "customer_id",
        col("total_spent").alias("total_spend"),
        col("row_count").alias("purchase_frequency"),
        "avg_loyalty_points",
        (col("total_spent").cast("double") * col("row_count") * loyalty_factor).alias(
            "daily_customer_value"
        ),
    )
    return _sort_descending(scores, "daily_customer_value")


def customer_profile(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per known customer with their spend, frequency and value segments, and status flags.

    `is_top`, `is_churned` and `is_suspicious` indicate whether the customer appears in `top_customers`,
    `churned_customers` and `suspicious_customers`, respectively.
    """
    most_used_methods = (
        sales.groupBy("customer_id", "payment_method")
        .count()
        .groupBy("customer_id")
        .agg(
            min_by("payment_method", struct(-col("count"), "payment_method")).alias(
                "usual_payment_method"
            )
        )
    )
    totals = customer_totals(sales).drop(
        "avg_spend", "avg_order_value", "avg_loyalty_points", "largest_discount"
    )
    base = _CustomerBase(materialize(totals, "customer-totals"))
    return base.customers.join(most_used_methods, "customer_id").select(
        "customer_id",
        "purchase_count",
        "total_spent",
        "first_purchase_date",
        "last_purchase_date",
        "usual_payment_method",
        bands.frequency_segment(col("purchase_count")).alias("frequency_segment"),
        base.value_segment().alias("value_segment"),
        base.is_top(TOP_SHARE).alias("is_top"),
        _has_churned(as_of, CHURN_MONTHS).alias("is_churned"),
        FraudThresholds()
        .exceeded(col("total_returns"), col("high_discount_orders"))
        .alias("is_suspicious"),
    )
