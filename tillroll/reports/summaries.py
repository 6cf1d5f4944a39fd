"""Pre-aggregated summaries that let many reports run without rescanning the cleaned sales.

A summary groups by a few key columns and stores sums and counts of others. A report that builds its aggregates with
`Measures` returns the same result on row-level sales and on any summary that has the required keys and values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType

from tillroll.functions.aggregates import double_ratio, rounded_ratio
from tillroll.functions.rules import discounted_amount
from tillroll.reports.shapes import breakdown
from tillroll.sources.schemas import MONEY
from tillroll.sources.scratch import materialize

AMOUNT = "transaction_amount"
# The unrounded amount after discount. This is a derived value, not a column in the sales table.
DISCOUNTED_AMOUNT = "discounted_amount"

_ROW_COUNT_COLUMN = "_rows"


def _value(name: str) -> Column:
    return discounted_amount() if name == DISCOUNTED_AMOUNT else col(name)


class Measures:
    """Aggregate expressions for `sales`, which may be cleaned rows or a pre-aggregated summary."""

    def __init__(self, sales: DataFrame):
        self._schema = sales.schema
        self.are_summed = _ROW_COUNT_COLUMN in self._schema.names

    def rows(self) -> Column:
        return (
            coalesce(F.sum(_ROW_COUNT_COLUMN), lit(0))
            if self.are_summed
            else F.count("*")
        )

    def count(self, name: str) -> Column:
        return (
            coalesce(F.sum(f"_count_{name}"), lit(0))
            if self.are_summed
            else F.count(_value(name))
        )

    def total(self, name: str) -> Column:
        if not self.are_summed:
            return F.sum(_value(name))
        return F.sum(f"_total_{name}").cast(self._schema[f"_total_{name}"].dataType)

    def mean(self, name: str, scale: int = 2) -> Column:
        """Return the unrounded mean as a double."""
        return double_ratio(self.total(name), self.count(name), scale)

    def rounded_mean(self, name: str, data_type: DecimalType) -> Column:
        return rounded_ratio(self.total(name), self.count(name), data_type)

    def revenue(self) -> Column:
        return self.total(AMOUNT)

    def transactions(self) -> Column:
        return self.count("transaction_id")

    def returns(self) -> Column:
        return coalesce(self.total("return_flag"), lit(0))

    def order_value(self) -> Column:
        return self.rounded_mean(AMOUNT, MONEY)


@dataclass(frozen=True)
class Summary:
    """A pre-aggregation by `keys`: row and transaction counts, plus the sum and count of each of `values`."""

    keys: tuple[str, ...]
    values: tuple[str, ...]

    def of(self, sales: DataFrame) -> DataFrame:
        """Compute and materialize the summary. Return `sales` unchanged if it is already a summary."""
        measures = Measures(sales)
        if measures.are_summed:
            return sales
        counts = {
            f"_count_{name}": measures.count(name)
            for name in ("transaction_id", *self.values)
        }
        totals = {f"_total_{name}": measures.total(name) for name in self.values}
        return materialize(
            breakdown(
                sales,
                *self.keys,
                **{_ROW_COUNT_COLUMN: measures.rows()},
                **counts,
                **totals,
            ),
            "summary",
        )
