"""The cleaned sales table: written by cleaning jobs, updated by incremental deliveries and read by reports.

A delivery can affect any existing row: it may duplicate its ID, move the outlier bounds past its amount, or change the
mean age, the imputed region and its customer's totals. The base version therefore stores the intermediate cleaning
state in side tables next to the cleaned rows:

    outliers      rows outside the outlier bounds
    dropped_ids   duplicated transaction IDs
    amounts       row count per amount, including outliers
    customers     per-customer totals
    message_ids   feed messages already applied

Each delivery appends a version with its own rows and its changes to the last four side tables, without rewriting
existing data. Readers apply the latest imputed values, thresholds and totals at scan time (merge-on-read).

Joining customer totals that are too large to broadcast requires shuffling the full rows. A table that need not be flat
(denormalized) leaves them in `customers`, and readers join them only if they use the segment or the lifetime value.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillroll.operators import duplicates, features
from tillroll.operators.lookups import filter_by_keys
from tillroll.plans.cleaning import (
    CleaningContext,
    CleaningStats,
    in_cleaned_order,
    prepare_rows,
)
from tillroll.sources import tables
from tillroll.sources.changes import (
    get_latest_per_key,
    union_with_version_number,
    union_versions,
)
from tillroll.sources.scratch import HIGH_COMPRESSION_CODEC, scratch_scope
from tillroll.sources.tables import Version

OUTLIERS = "outliers"
DROPPED_IDS = "dropped_ids"
AMOUNTS = "amounts"
CUSTOMERS = "customers"
MESSAGE_IDS = "message_ids"

_REGION_FILLED = "_region_filled"


def _flag_missing_region(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.withColumn(_REGION_FILLED, col("region").isNull())


def as_candidates(raw_sales: DataFrame) -> DataFrame:
    """Convert raw rows to their stored form, before imputation, flags and customer features are applied."""
    return prepare_rows(_flag_missing_region(raw_sales))


def _publish_version(
    context: CleaningContext,
    raw_sales: DataFrame,
    table: str,
    side_tables: Mapping[str, DataFrame],
    metadata: Mapping[str, Any],
    flat: bool,
) -> Version:
    if flat or features.totals_fit_broadcast(context.customers):
        return tables.publish_version(
            context.apply(raw_sales), table, sides=side_tables, notes=metadata
        )
    side_tables = {**side_tables, CUSTOMERS: context.customers}
    metadata = {**metadata, tables.JOINED_COLUMNS: features.CUSTOMER_FEATURES}
    return tables.publish_version(
        context.apply_before_customers(raw_sales),
        table,
        sides=side_tables,
        notes=metadata,
        codec=HIGH_COMPRESSION_CODEC,
    )


def write_reporting_table(
    raw_sales: DataFrame, table: str, metadata: Mapping[str, Any]
) -> Version:
    """Clean `raw_sales` into a table for `read_cleaned_sales` that does not support incremental deliveries."""
    with scratch_scope(raw_sales.sparkSession):
        return _publish_version(
            CleaningContext(raw_sales), raw_sales, table, {}, metadata, flat=False
        )


def write_cleaned_table(
    raw_sales: DataFrame,
    table: str,
    metadata: Mapping[str, Any] | None = None,
    *,
    flat: bool = True
) -> Version:
    """Clean `raw_sales` into a new full snapshot of `table`. If `flat` is true, the stored rows include every column."""
    with scratch_scope(raw_sales.sparkSession):
        context = CleaningContext(raw_sales)
        is_outlier = context.statistics.limits.fences.is_outlier()
        side_tables = {
            OUTLIERS: as_candidates(
                duplicates.exclude_ids(
                    raw_sales.filter(is_outlier), context.census.repeated
                )
            ),
            DROPPED_IDS: context.census.repeated.select("transaction_id"),
            AMOUNTS: context.census.unique.groupBy("transaction_amount").count(),
            CUSTOMERS: context.customers,
            MESSAGE_IDS: raw_sales.sparkSession.range(0).toDF("message_id"),
        }
        metadata = {
            **(metadata or {}),
            **context.statistics.to_notes(),
            tables.HIDDEN_COLUMNS: [_REGION_FILLED],
        }
        return _publish_version(
            context, _flag_missing_region(raw_sales), table, side_tables, metadata, flat
        )


def store_cleaned_sales(raw_sales: DataFrame, table: str) -> DataFrame:
    """Clean `raw_sales`, overwrite `table` with the result and return the stored rows."""
    return write_cleaned_table(raw_sales, table).read().drop(_REGION_FILLED)


def is_cleaned_table(spark: SparkSession, table: str) -> bool:
    """Return whether `table` holds the output of a cleaning job."""
    latest = tables.find_latest_version(spark, table)
    return latest is not None and MESSAGE_IDS in latest.schemas


def read_candidates(live_versions: Sequence[Version]) -> DataFrame:
    """Read all stored rows whose ID is not duplicated, including outliers, with imputed regions reset to null."""
    base, *deliveries = live_versions
    df = base.read().withColumn("region", when(~col(_REGION_FILLED), col("region")))
    df = df.unionByName(base.read(OUTLIERS), allowMissingColumns=True)
    if not deliveries:
        return df
    df = df.unionByName(union_versions(deliveries), allowMissingColumns=True)
    return filter_by_keys(
        df,
        union_versions(deliveries, DROPPED_IDS),
        "transaction_id",
        "left_anti",
        hot_keys=False,
    )


def _build_cleaned_view(live_versions: Sequence[Version]) -> DataFrame:
    base, *deliveries = live_versions
    df = base.read()
    is_flat = set(base.notes.get(tables.JOINED_COLUMNS, ())) <= set(df.columns)
    if is_flat and not deliveries:
        return df
    if not deliveries:
        return in_cleaned_order(
            features.add_customer_features(df, base.read(CUSTOMERS), optional=True)
        )
    statistics = CleaningStats.from_notes(live_versions[-1].notes)
    inliers = read_candidates(live_versions).filter(
        ~statistics.limits.fences.is_outlier()
    )
    totals = get_latest_per_key(
        union_with_version_number(deliveries if is_flat else live_versions, CUSTOMERS),
        "customer_id",
    )
    apply_features = (
        features.update_customer_features if is_flat else features.add_customer_features
    )
    return in_cleaned_order(statistics.apply(apply_features(inliers, totals)))


def read_cleaned_sales(spark: SparkSession, table: str) -> DataFrame:
    """Read the current cleaned rows from `table` alone, as a snapshot that later writes do not affect."""
    return _build_cleaned_view(tables.get_live_versions(spark, table)).drop(
        _REGION_FILLED
    )


def sum_amount_counts(counts: DataFrame) -> DataFrame:
    """Sum the signed counts per amount, dropping amounts whose net count is zero."""
    return (
        counts.groupBy("transaction_amount")
        .agg(F.sum("count").alias("count"))
        .filter("count != 0")
    )


def compact(spark: SparkSession, table: str, start_index: int = 0) -> None:
    """Merge the live versions from `start_index` onward. By default, rewrite the table as a single cleaned snapshot."""
    live_versions = tables.get_live_versions(spark, table)
    to_merge = live_versions[start_index:]
    side_tables = {
        DROPPED_IDS: union_versions(to_merge, DROPPED_IDS),
        AMOUNTS: sum_amount_counts(union_versions(to_merge, AMOUNTS)),
        CUSTOMERS: get_latest_per_key(
            union_with_version_number(to_merge, CUSTOMERS), "customer_id"
        ),
        MESSAGE_IDS: union_versions(to_merge, MESSAGE_IDS),
    }
    if not start_index:
        side_tables[OUTLIERS] = read_candidates(live_versions).filter(
            CleaningStats.from_notes(live_versions[-1].notes).limits.fences.is_outlier()
        )
    df = union_versions(to_merge) if start_index else _build_cleaned_view(live_versions)
    tables.publish_version(
        df,
        table,
        sides=side_tables,
        notes=live_versions[-1].notes,
        builds_on=live_versions[:start_index],
    )
