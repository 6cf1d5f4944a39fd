"""Per-sale and per-customer business rules shared by batch and streaming jobs."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, when

# Placeholder for missing categorical values.
UNKNOWN = "Unknown"

# Point-of-sale clocks reset to 1970 or 2000, so dates before this cutoff are unreliable.
MIN_PLAUSIBLE_DATE = date(2001, 1, 1)

# An amount (scale 2) times a discount rate (scale 4) has six decimal places.
DISCOUNTED_AMOUNT_PLACES = 6


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def was_returned() -> Column:
    """Check whether the raw `returned` value is exactly 'Yes'. Other spellings need `standardize_categories` first."""
    return col("returned") == "Yes"


def is_discounted() -> Column:
    """Check whether the sale has a positive discount."""
    return col("discount_percent") > 0


def discounted_amount() -> Column:
    """Return the exact, unrounded amount after discount, or null if the amount or discount is null."""
    return (
        col("transaction_amount")
        * (100 - col("discount_percent"))
        * lit(Decimal("0.01"))
    )


def sale_date() -> Column:
    """Return the sale date. Timestamps are timezone-naive, so the session time zone has no effect."""
    return col("transaction_date").cast("date")


def has_plausible_date(min_date: date = MIN_PLAUSIBLE_DATE) -> Column:
    """Check that the sale is dated on or after `min_date`, to exclude missing dates and clock resets."""
    return sale_date() >= min_date


def sale_month() -> Column:
    """Truncate the sale date to the first day of the month."""
    return trunc(sale_date(), "month")


@dataclass(frozen=True)
class FraudThresholds:
    """Inclusive per-customer limits on the number of returns and of discounts above `deep_discount` percent."""

    max_returns: int = 5
    deep_discount: int = 50
    max_deep_discounts: int = 3

    def is_deep_discount(self) -> Column:
        return col("discount_percent") > self.deep_discount

    def exceeded(self, return_count: Column, deep_discount_count: Column) -> Column:
        return (return_count > self.max_returns) | (
            deep_discount_count > self.max_deep_discounts
        )
