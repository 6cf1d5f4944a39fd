"""Range validation for raw sales, covering invalid values that cleaning does not catch."""

from collections.abc import Mapping
from datetime import date
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

from tillroll.functions.rules import sale_date

# Maps each column name to its inclusive (min, max) bounds; None means unbounded.
Ranges = Mapping[str, tuple[Any, Any]]


def plausible_ranges(start_date: date, end_date: date) -> Ranges:
    """Return default ranges for a trading period. Amounts and quantities are omitted because reversals are negative."""
    return {
        "transaction_date": (start_date, end_date),
        "discount_percent": (0, 100),
        "customer_age": (1, 119),
        "feedback_score": (1, 5),
        "loyalty_points": (0, None),
        "shipping_cost": (0, None),
        "delivery_time_days": (0, None),
    }


def _build_range_violations(ranges: Ranges) -> dict[str, Column]:
    values = {
        name: sale_date() if name == "transaction_date" else col(name)
        for name in sorted(ranges)
    }
    return {
        name: (value < lit(ranges[name][0])) | (value > lit(ranges[name][1]))
        for name, value in values.items()
    }


def is_out_of_range(ranges: Ranges) -> Column:
    """Return a non-null predicate that is true if any value is out of range.

    Nulls never violate a range, and transaction timestamps are compared by date.
    """
    return coalesce(
        reduce(or_, _build_range_violations(ranges).values(), lit(False)), lit(False)
    )


def failed_columns(ranges: Ranges) -> Column:
    """Return an array of the out-of-range column names, in alphabetical order."""
    names = (
        when(violation, name)
        for name, violation in _build_range_violations(ranges).items()
    )
    return array_compact(array(*names).cast("array<string>"))
