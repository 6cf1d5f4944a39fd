"""Upsert back-office corrections into a stored copy of the raw sales.

Each corrected row keeps the `issued_at` and `correction_id` of its correction, which resolve conflicts with later
ones. The merge is therefore idempotent and independent of arrival order and batching.

The table is merge-on-read. The base copy is written once, and each batch writes only its latest correction per
transaction as an increment. Readers apply the increments to the base until they are large enough to justify compaction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from tillroll.operators.lookups import filter_by_keys
from tillroll.sources import tables
from tillroll.sources.changes import MAX_CHANGES, find_compaction_start, union_versions
from tillroll.sources.scratch import materialize, scratch_scope

_QUARANTINE = "quarantine"


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    latest_first = Window.partitionBy("transaction_id").orderBy(
        desc("issued_at"), desc("correction_id")
    )
    ranked = corrections.dropna(subset="transaction_id").withColumn(
        "_place", row_number().over(latest_first)
    )
    return ranked.filter(col("_place") == 1).drop("_place")


def apply_corrections(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each transaction id, replacing all existing rows with that id.

    Ties on `issued_at` go to the higher `correction_id`. `sales` may be the result of an earlier call.
    """
    if "correction_id" in sales.columns:
        prior_corrections = sales.dropna(subset="correction_id").join(
            corrections, "transaction_id", "left_semi"
        )
        corrections = corrections.unionByName(prior_corrections)
    latest_corrections = materialize(
        _get_latest_corrections(corrections), "latest-corrections"
    )
    unchanged_rows = filter_by_keys(
        sales,
        latest_corrections.select("transaction_id"),
        "transaction_id",
        "left_anti",
    )
    return unchanged_rows.unionByName(latest_corrections, allowMissingColumns=True)


def _read_corrected(live_versions: Sequence[tables.Version]) -> DataFrame:
    base, *increments = live_versions
    return (
        apply_corrections(base.read(), union_versions(increments))
        if increments
        else base.read()
    )


def _read_rejected(versions: Sequence[tables.Version]) -> DataFrame:
    return union_versions(versions, _QUARANTINE).dropDuplicates(["correction_id"])


def merge_corrections(
    raw: DataFrame, corrections: DataFrame, table: str, max_changes: int = MAX_CHANGES
) -> None:
    """Merge `corrections` into `table`, initializing it from `raw` on the first run.

    Corrections without a transaction id are added to the table's quarantine in the same commit. Once there are more
    than `max_changes` increments, the smaller ones are compacted.
    """
    spark = raw.sparkSession
    side_tables = {_QUARANTINE: corrections.filter(col("transaction_id").isNull())}
    with scratch_scope(spark):
        if not tables.find_latest_version(spark, table):
            tables.publish_version(
                apply_corrections(raw, corrections), table, sides=side_tables
            )
            return
        live_versions = tables.get_live_versions(spark, table)
        live_versions.append(
            tables.publish_version(
                _get_latest_corrections(corrections),
                table,
                sides=side_tables,
                builds_on=live_versions,
            )
        )
        if (start := find_compaction_start(live_versions, max_changes)) is not None:
            compacted = (
                _get_latest_corrections(union_versions(live_versions[start:]))
                if start
                else _read_corrected(live_versions)
            )
            tables.publish_version(
                compacted,
                table,
                sides={_QUARANTINE: _read_rejected(live_versions[start:])},
                builds_on=live_versions[:start],
            )


def read_corrected_sales(spark: SparkSession, table: str) -> DataFrame:
    """Read the raw sales with corrections applied. `correction_id` is null on uncorrected rows."""
    return _read_corrected(tables.get_live_versions(spark, table)).drop("issued_at")


def read_rejected_corrections(spark: SparkSession, table: str) -> DataFrame:
    """Read all corrections quarantined so far for having no transaction id."""
    return _read_rejected(tables.get_live_versions(spark, table))
