"""Transform raw sales into the cleaned table that every report reads.

The result depends on the order of the steps:

1. Compute the mean age and the donor region from all raw rows.
2. Drop every row with a duplicated transaction id.
3. Drop amounts outside the outlier bounds computed from the remaining rows.
4. Compute the high-value threshold and the customer features from the retained rows.

All statistics are computed from narrow projections. The full rows are scanned once, or twice if the duplicate ids are
too many to broadcast. A full shuffle happens only if the customer totals are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillroll.concurrency import run_concurrently
from tillroll.operators import casting, duplicates, features, imputation
from tillroll.operators.lookups import join_lookup
from tillroll.operators.outliers import OutlierBounds, compute_outlier_bounds
from tillroll.operators.ranks import Distribution
from tillroll.sources import tables
from tillroll.sources.schemas import CLEANED_COLUMNS
from tillroll.sources.scratch import cached


@dataclass(frozen=True)
class ImputationStats:
    """Statistics for imputing missing ages and regions. Instances can be added to merge in later batches."""

    age_total: int
    age_count: int
    donor_id: int | None
    region: str | None

    @classmethod
    def measure(cls, raw: DataFrame) -> ImputationStats:
        [[age_total, age_count, donor]] = raw.agg(
            F.sum("customer_age"), count("customer_age"), imputation.region_donor()
        ).collect()
        return cls(age_total or 0, age_count, *(donor or (None, None)))

    def __add__(self, other: ImputationStats) -> ImputationStats:
        donors = [
            (stats.donor_id, stats.region)
            for stats in (self, other)
            if stats.donor_id is not None
        ]
        return ImputationStats(
            self.age_total + other.age_total,
            self.age_count + other.age_count,
            *min(donors, default=(None, None)),
        )

    @property
    def age(self) -> int | None:
        """The mean age, rounded half away from zero."""
        if not self.age_count:
            return None
        return int(
            (Decimal(self.age_total) / self.age_count).to_integral_value(ROUND_HALF_UP)
        )

    def apply(self, sales: DataFrame) -> DataFrame:
        """Add `imputed_customer_age` and fill nulls in `region`."""
        return sales.withColumns(
            {
                "imputed_customer_age": coalesce("customer_age", lit(self.age)),
                "region": coalesce("region", lit(self.region)),
            }
        )


@dataclass(frozen=True)
class AmountThresholds:
    """The outlier bounds, and the high-value threshold for sales within those bounds."""

    fences: OutlierBounds
    high_value: Decimal | None

    @classmethod
    def measure(cls, amount_counts: DataFrame) -> AmountThresholds:
        """The limits of deduplicated sales, given as each `transaction_amount` with its `count`."""
        amount = col("transaction_amount")
        row_count = col("count")
        with cached(amount_counts) as cached_counts:
            bounds = compute_outlier_bounds(
                Distribution(cached_counts, amount, row_count)
            )
            inliers = Distribution(
                cached_counts.filter(~bounds.is_outlier()), amount, row_count
            )
            return cls(bounds, *inliers.quantiles(features.HIGH_VALUE_QUANTILE))


@dataclass(frozen=True)
class CleaningStats:
    """The table-level statistics needed to clean each row."""

    fills: ImputationStats
    limits: AmountThresholds

    def apply(self, sales: DataFrame) -> DataFrame:
        """Impute missing ages and regions, and add `high_value_order`."""
        return features.flag_high_value_by_threshold(
            self.fills.apply(sales), self.limits.high_value
        )

    def to_notes(self) -> dict[str, Any]:
        """Serialize the statistics to a JSON-compatible dict without losing precision."""
        amounts = (*astuple(self.limits.fences), self.limits.high_value)
        return {
            "fills": asdict(self.fills),
            "amounts": [None if amount is None else str(amount) for amount in amounts],
        }

    @classmethod
    def from_notes(cls, metadata: Mapping[str, Any]) -> CleaningStats:
        low, high, high_value = (
            None if text is None else Decimal(text) for text in metadata["amounts"]
        )
        return cls(
            ImputationStats(**metadata["fills"]),
            AmountThresholds(OutlierBounds(low, high), high_value),
        )


class CleaningContext:
    """Table-level state for cleaning: id counts (`census`), `statistics` and customer totals (`customers`)."""

    def __init__(self, raw: DataFrame):
        jobs = [
            lambda: ImputationStats.measure(raw),
            lambda: duplicates.count_transaction_ids(raw),
        ]
        imputation_stats, self.census = run_concurrently(raw.sparkSession, jobs)
        amount_counts = self.census.unique.groupBy("transaction_amount").count()
        self.statistics = CleaningStats(
            imputation_stats, AmountThresholds.measure(amount_counts)
        )
        self._within_fences = ~self.statistics.limits.fences.is_outlier()

    @cached_property
    def customers(self) -> DataFrame:
        return features.materialize_customer_totals(
            self.census.unique.filter(self._within_fences)
        )

    def apply(self, raw: DataFrame) -> DataFrame:
        """Clean `raw`, which must be the table this context was built from, optionally with extra columns."""
        return self._finish(
            features.add_customer_features(self._survivors(raw), self.customers)
        )

    def apply_before_customers(self, raw: DataFrame) -> DataFrame:
        """Clean `raw` like `apply`, but leave the customer features for the caller to add."""
        return self._finish(self._survivors(raw))

    def _survivors(self, raw: DataFrame) -> DataFrame:
        return duplicates.exclude_ids(
            raw.filter(self._within_fences), self.census.repeated
        )

    def _finish(self, retained_rows: DataFrame) -> DataFrame:
        return (
            retained_rows.transform(prepare_rows)
            .transform(self.statistics.apply)
            .transform(in_cleaned_order)
        )


def prepare_rows(raw: DataFrame) -> DataFrame:
    """Apply the row-level cleaning steps, which need no table statistics."""
    return (
        raw.transform(casting.narrow_types)
        .transform(casting.flag_returns)
        .transform(imputation.fill_categories)
        .transform(imputation.fill_numerics)
        .transform(features.add_net_revenue)
        .transform(features.flag_high_discount)
    )


def in_cleaned_order(sales: DataFrame) -> DataFrame:
    """Reorder the columns to match `CLEANED_COLUMNS`, with any extra columns last."""
    columns = sales.columns
    return sales.select(
        *dict.fromkeys(
            [*(name for name in CLEANED_COLUMNS if name in columns), *columns]
        )
    )


def clean_sales(raw: DataFrame) -> DataFrame:
    """Impute missing values, drop duplicated ids and outliers, and add the five feature columns."""
    return CleaningContext(raw).apply(raw)


def find_removed_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_sales` drops, with a `reason`: repeated_id, low_outlier or high_outlier."""
    id_counts = duplicates.count_transaction_ids(raw)
    with cached(
        id_counts.unique.groupBy("transaction_amount").count()
    ) as amount_counts:
        bounds = compute_outlier_bounds(
            Distribution(amount_counts, col("transaction_amount"), col("count"))
        )
    reason = (
        when(col("_repeats"), "repeated_id")
        .when(col("transaction_amount") < lit(bounds.low), "low_outlier")
        .when(col("transaction_amount") > lit(bounds.high), "high_outlier")
    )
    duplicate_ids = id_counts.repeated.withColumn("_repeats", lit(True))
    flagged = join_lookup(raw, duplicate_ids, "transaction_id", rows_per_key="copies")
    return flagged.select(*raw.columns, reason.alias("reason")).dropna(subset="reason")


def write_removed_rows(raw: DataFrame, table: str) -> DataFrame:
    """Write the result of `find_removed_rows` to an audit table, and return the stored rows."""
    return tables.publish_version(find_removed_rows(raw), table).read()
