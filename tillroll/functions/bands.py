"""Bucketing expressions for grouping reports. Each uses its last label as the default for unmatched values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# Age groups in years, with inclusive bounds.
AGE_GROUPS = ((18, 25), (26, 35), (36, 45), (46, 60))
DEFAULT_AGE_GROUP = "60+"

# Discount bands in percent.
DISCOUNT_BANDS = ((0, 10), (10, 20), (20, 30), (30, 40))
DEFAULT_DISCOUNT_BAND = "40%+"


def _first_match(cases: Iterable[tuple[Column, str]], default: str) -> Column:
    return coalesce(
        *(when(condition, label) for condition, label in cases), lit(default)
    )


def age_group(age: Column) -> Column:
    """Bucket ages into '18-25' through '46-60'. Ages over 60, ages under 18 and nulls all map to '60+'."""
    return _first_match(
        ((age.between(low, high), f"{low}-{high}") for low, high in AGE_GROUPS),
        DEFAULT_AGE_GROUP,
    )


def discount_range(discount: Column) -> Column:
    """Bucket discounts with inclusive upper bounds (10 is '0-10%'). Negatives and nulls map to '40%+'."""
    cases = (
        (discount.between(low, high), f"{low}-{high}%") for low, high in DISCOUNT_BANDS
    )
    return _first_match(cases, DEFAULT_DISCOUNT_BAND)


def discount_tier(discount: Column) -> Column:
    """Bucket discounts with exclusive upper bounds (10 is '10-20%'). Negatives map to '0-10%', nulls to '40%+'."""
    return _first_match(
        ((discount < high, f"{low}-{high}%") for low, high in DISCOUNT_BANDS),
        DEFAULT_DISCOUNT_BAND,
    )


def shipping_band(cost: Column, low: int = 50, high: int = 100) -> Column:
    """Bucket shipping costs as low (below `low`), medium (`low` to `high` inclusive) or high (above `high`)."""
    cases = ((cost < low, "Low Shipping Cost"), (cost <= high, "Medium Shipping Cost"))
    return _first_match(cases, "High Shipping Cost")


def frequency_segment(
    purchase_count: Column, loyal_min: int = 10, regular_min: int = 3
) -> Column:
    """Label customers 'Loyal' or 'Regular' by minimum purchase count. Lower or null counts map to 'One-Time'."""
    return _first_match(
        (
            (purchase_count >= loyal_min, "Loyal"),
            (purchase_count >= regular_min, "Regular"),
        ),
        "One-Time",
    )


def value_segment(is_high_spender: Column, is_frequent: Column) -> Column:
    """Assign one of four segments from the spend and frequency conditions, treating null as false."""
    cases = (
        (is_high_spender & is_frequent, "High Value"),
        (is_high_spender, "High Spender"),
        (is_frequent, "Frequent Buyer"),
    )
    return _first_match(cases, "Low Value")
