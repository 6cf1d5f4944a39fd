"""Exact percentiles and top-k selection without a global sort.

Spark's `percentile` collects every distinct value in one task, and `limit` or an unpartitioned window does the
same with every selected row. This module only counts rows: the first pass builds a histogram with bins of about
0.4% relative width, and later passes split only the bins containing a requested rank, until each of those holds
a single value. Each pass is a map-side aggregation whose output is bounded by the number of bins, regardless of
row count. Two passes resolve amounts up to 10,000.00, and each additional pass covers a range 4,096 times as wide.
"""

from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log1p, signum, when

_BINS_PER_LOG_UNIT = 256
_BINS_PER_SPLIT = 4096

Number = Decimal | int


class _Bin(NamedTuple):
    low: Number
    high: Number
    rows: int


class ValueRun(NamedTuple):
    """A run of equal values in sort order, starting at `first_rank` with length `rows`."""

    value: Number
    first_rank: int
    rows: int


class Distribution:
    """The non-null values of an integer or decimal column in ascending order, indexed by zero-based rank.

    `rows` is scanned once per pass, so it should be cheap to read. Each row is counted `weight` times.
    """

    def __init__(self, rows: DataFrame, value: Column, weight: Column | None = None):
        weight = lit(1) if weight is None else weight
        self._values = rows.filter(value.isNotNull()).select(
            value.alias("value"), weight.alias("weight")
        )
        as_double = col("value").cast("double")
        self._bins = self._count_by(
            F.floor(signum(as_double) * log1p(F.abs(as_double)) * _BINS_PER_LOG_UNIT)
        )
        self.count = sum(bin_.rows for bin_ in self._bins)

    def _count_by(self, bin_id: Column) -> list[_Bin]:
        histogram = (
            self._values.withColumn("bin", bin_id)
            .filter(col("bin").isNotNull())
            .groupBy("bin")
            .agg(F.min("value"), F.max("value"), F.sum("weight"))
        )
        return sorted(_Bin(*row[1:]) for row in histogram.collect())

    def _split(self, wide_bins: set[_Bin]) -> None:
        value = col("value")
        bin_ids = []
        for index, (low, high, _) in enumerate(sorted(wide_bins)):
            sub_bin = F.floor(
                (value - lit(low)).cast("double")
                * (_BINS_PER_SPLIT / float(high - low))
            )
            bin_ids.append(
                when(value.between(low, high), sub_bin * len(wide_bins) + index)
            )
        self._bins = sorted(
            [*(set(self._bins) - wide_bins), *self._count_by(coalesce(*bin_ids))]
        )

    def runs_at(self, ranks: Sequence[int]) -> list[ValueRun]:
        """Return the run of equal values containing each rank. All ranks are resolved in the same passes."""
        if not all(0 <= rank < self.count for rank in ranks):
            raise IndexError(
                f"ranks {list(ranks)} are not all among {self.count} values"
            )
        while True:
            start_ranks = [0, *accumulate(bin_.rows for bin_ in self._bins)]
            indices = [bisect_right(start_ranks, rank) - 1 for rank in ranks]
            target_bins = [self._bins[index] for index in indices]
            wide_bins = {bin_ for bin_ in target_bins if bin_.low != bin_.high}
            if not wide_bins:
                return [
                    ValueRun(bin_.low, start_ranks[index], bin_.rows)
                    for bin_, index in zip(target_bins, indices)
                ]
            self._split(wide_bins)

    def quantiles(self, *levels: float) -> list[Decimal | None]:
        """Return unrounded quantiles interpolated at `level * (count - 1)`, or None for each if there are no values."""
        if not all(0 <= level <= 1 for level in levels):
            raise ValueError(f"quantile levels must lie between 0 and 1, not {levels}")
        if not self.count:
            return [None] * len(levels)
        positions = [Decimal(str(level)) * (self.count - 1) for level in levels]
        runs = self.runs_at(
            [round_fn(position) for position in positions for round_fn in (floor, ceil)]
        )
        return [
            lower.value + (upper.value - lower.value) * (position % 1)
            for position, lower, upper in zip(positions, runs[::2], runs[1::2])
        ]


class Ranking:
    """Ranks rows in ascending order by `value`, then by the unique `tie_break`, with nulls last in both."""

    def __init__(self, rows: DataFrame, value: Column, tie_break: Column):
        self._rows = rows
        self._value = value
        self._tie_break = tie_break
        self._values = Distribution(rows, value)

    def among_first(self, n: int) -> Column:
        """Return a non-null predicate that selects exactly the first `n` rows, even with ties at the cutoff."""
        if n <= 0:
            return lit(False)
        if n > self._values.count:
            before_cutoff = self._value.isNotNull()
            at_cutoff = self._first_of(self._value.isNull(), n - self._values.count)
        else:
            [cutoff] = self._values.runs_at([n - 1])
            before_cutoff = self._value < cutoff.value
            at_cutoff = self._value == cutoff.value
            if n < cutoff.first_rank + cutoff.rows:
                at_cutoff = self._first_of(at_cutoff, n - cutoff.first_rank)
        return coalesce(before_cutoff | at_cutoff, lit(False))

    def _first_of(self, is_tied: Column, n: int) -> Column:
        tie_breaks = Distribution(self._rows.filter(is_tied), self._tie_break)
        if n > tie_breaks.count:
            return is_tied
        [cutoff] = tie_breaks.runs_at([n - 1])
        return is_tied & (self._tie_break <= cutoff.value)
