"""Incrementally refresh a stored cleaned table with batches of new sales, so that it always equals a full rebuild.

Write volume scales with the batch size. Only a few narrow columns of the existing data are read: to find the rows
whose ids the batch duplicates and, if the outlier bounds change, the rows whose outlier status changes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillroll.functions.rules import as_flag
from tillroll.operators import duplicates
from tillroll.operators.lookups import filter_by_keys, join_lookup
from tillroll.operators.outliers import OutlierBounds
from tillroll.plans import cleaned_table
from tillroll.plans.cleaned_table import AMOUNTS, CUSTOMERS, DROPPED_IDS, MESSAGE_IDS
from tillroll.plans.cleaning import AmountThresholds, ImputationStats, CleaningStats
from tillroll.reports.shapes import breakdown
from tillroll.sources import tables
from tillroll.sources.changes import (
    MAX_CHANGES,
    find_compaction_start,
    get_latest_per_key,
    union_with_version_number,
    union_versions,
)
from tillroll.sources.schemas import MONEY_TOTAL, SchemaMismatch
from tillroll.sources.scratch import materialize, scratch_scope

_ID_COLUMN = "transaction_id"
_NARROW_COLUMNS = [_ID_COLUMN, "customer_id", "transaction_amount"]


def _outlier_status_changed(old: OutlierBounds, new: OutlierBounds) -> Column:
    """Match amounts whose outlier status changes. The leading range predicates let Parquet skip pages."""
    amount = col("transaction_amount")
    status_changed = old.is_outlier() != new.is_outlier()
    if None in (old.low, new.low):
        return status_changed
    return (
        amount.between(*sorted([old.low, new.low]))
        | amount.between(*sorted([old.high, new.high]))
    ) & status_changed


def _update_customer_totals(
    row_deltas: DataFrame, live_versions: Sequence[tables.Version]
) -> DataFrame:
    """Return updated totals for the customers with cleaned rows added (`sign` 1) or removed (`sign` -1)."""
    sign = col("sign")
    amount = col("transaction_amount")
    customer_deltas = breakdown(
        row_deltas.dropna(subset="customer_id"),
        "customer_id",
        row_count=F.sum(sign),
        purchase_count=F.sum(sign * as_flag(col(_ID_COLUMN).isNotNull())),
        amount_count=F.sum(sign * as_flag(amount.isNotNull())),
        total_spent=F.sum(sign * amount).cast(MONEY_TOTAL),
    )
    customer_deltas = materialize(customer_deltas, "customer-gains")
    existing_totals = join_lookup(
        union_with_version_number(live_versions, CUSTOMERS),
        customer_deltas.select("customer_id"),
        "customer_id",
        "left_semi",
    )
    return breakdown(
        get_latest_per_key(existing_totals, "customer_id").unionByName(customer_deltas),
        "customer_id",
        **{
            name: F.sum(name)
            for name in ("row_count", "purchase_count", "amount_count")
        },
        total_spent=when(F.sum("amount_count") > 0, F.sum("total_spent")).cast(
            MONEY_TOTAL
        ),
    )


def _publish_increment(
    batch: DataFrame, live_versions: Sequence[tables.Version], table: str
) -> None:
    existing_rows = cleaned_table.read_candidates(live_versions).select(_NARROW_COLUMNS)
    old_stats = CleaningStats.from_notes(live_versions[-1].notes)
    batch_id_counts = materialize(
        breakdown(batch.dropna(subset=_ID_COLUMN), _ID_COLUMN, copies=count("*")),
        "arrived-ids",
    )
    history = existing_rows.withColumn("sign", lit(-1)).unionByName(
        union_versions(live_versions, DROPPED_IDS), allowMissingColumns=True
    )
    matched_rows = materialize(
        filter_by_keys(
            history,
            batch_id_counts.select(_ID_COLUMN),
            _ID_COLUMN,
            "left_semi",
            hot_keys=False,
        ),
        "ids-met-again",
    )
    id_counts = batch_id_counts.unionByName(
        matched_rows.select(_ID_COLUMN, lit(1).alias("copies"))
    )
    duplicate_ids = materialize(
        breakdown(id_counts, _ID_COLUMN, copies=F.sum("copies")).filter("copies > 1"),
        "repeated-ids",
    )
    accepted_rows = duplicates.exclude_ids(
        batch.drop("message_id", "sent_at"), duplicate_ids
    )

    row_deltas = matched_rows.dropna(subset="sign").unionByName(
        accepted_rows.select(*_NARROW_COLUMNS, lit(1).alias("sign"))
    )
    amount_count_deltas = cleaned_table.sum_amount_counts(
        row_deltas.withColumnRenamed("sign", "count")
    )
    thresholds = AmountThresholds.measure(
        cleaned_table.sum_amount_counts(
            union_versions(live_versions, AMOUNTS).unionByName(amount_count_deltas)
        )
    )
    row_deltas = row_deltas.filter(~thresholds.fences.is_outlier())
    if thresholds.fences != old_stats.limits.fences:
        reclassified_rows = existing_rows.filter(
            _outlier_status_changed(old_stats.limits.fences, thresholds.fences)
        )
        row_deltas = row_deltas.unionByName(
            reclassified_rows.withColumn(
                "sign", when(thresholds.fences.is_outlier(), -1).otherwise(1)
            )
        )

    side_tables = {
        DROPPED_IDS: duplicate_ids.select(_ID_COLUMN).join(
            matched_rows.filter("sign IS NULL"), _ID_COLUMN, "left_anti"
        ),
        AMOUNTS: amount_count_deltas,
        CUSTOMERS: _update_customer_totals(row_deltas, live_versions),
        MESSAGE_IDS: batch.select("message_id"),
    }
    metadata = {
        **live_versions[-1].notes,
        **CleaningStats(
            old_stats.fills + ImputationStats.measure(batch), thresholds
        ).to_notes(),
    }
    tables.publish_version(
        cleaned_table.as_candidates(accepted_rows),
        table,
        sides=side_tables,
        notes=metadata,
        builds_on=live_versions,
    )


def apply_delivery(
    messages: DataFrame, table: str, max_changes: int = MAX_CHANGES
) -> None:
    """Apply a batch of feed messages to a cleaned `table`. Deduplication on `message_id` makes this idempotent.

    Once there are more than `max_changes` increments, the smaller ones are compacted.
    """
    spark = messages.sparkSession
    live_versions = tables.get_live_versions(spark, table)
    if not cleaned_table.is_cleaned_table(spark, table):
        raise SchemaMismatch(f"{table} was not stored by a cleaning job")
    with scratch_scope(spark):
        new_messages = messages.dropDuplicates(["message_id"]).join(
            union_versions(live_versions, MESSAGE_IDS), "message_id", "left_anti"
        )
        batch = materialize(new_messages, "new-messages")
        if not batch.isEmpty():
            _publish_increment(batch, live_versions, table)
    if (
        start := find_compaction_start(
            tables.get_live_versions(spark, table), max_changes
        )
    ) is not None:
        cleaned_table.compact(spark, table, start)
