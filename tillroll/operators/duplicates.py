"""Deduplication by transaction ID. Null IDs are never treated as duplicates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count, row_number

from tillroll.operators.lookups import filter_by_keys, fits_broadcast
from tillroll.sources.scratch import materialize


@dataclass(frozen=True)
class IdCounts:
    """Duplicate detection results, computed with a single shuffle of only the transaction IDs.

    `repeated` is a materialized table of each duplicate `transaction_id` and its row count (`copies`). `unique` lazily
    reads `transaction_id`, `customer_id` and `transaction_amount` for all other rows from the source. That is enough
    to compute the percentiles and customer totals of the deduplicated table without materializing it.
    """

    repeated: DataFrame
    unique: DataFrame


def count_transaction_ids(sales: DataFrame) -> IdCounts:
    """Count rows per transaction ID. `sales` should be cheap to read, since each use of `unique` rescans it."""
    duplicate_ids = find_duplicate_ids(sales)
    projected = sales.select("transaction_id", "customer_id", "transaction_amount")
    return IdCounts(duplicate_ids, unique=exclude_ids(projected, duplicate_ids))


def find_duplicate_ids(sales: DataFrame) -> DataFrame:
    """Materialize each duplicate `transaction_id` with its row count (`copies`).

    Partial aggregation collapses hot keys and null IDs before the shuffle.
    """
    id_counts = sales.groupBy("transaction_id").agg(count("*").alias("copies"))
    return materialize(id_counts.filter(col("copies") > 1), "repeated-ids").dropna()


def exclude_ids(sales: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return the sales whose transaction ID is not in `duplicate_ids`."""
    return filter_by_keys(
        sales, duplicate_ids, "transaction_id", "left_anti", rows_per_key="copies"
    )


def drop_duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Drop all rows with a duplicate ID, including the first, since there is no way to tell which is correct."""
    return exclude_ids(sales, find_duplicate_ids(sales))


def keep_first_transaction(sales: DataFrame) -> DataFrame:
    """Keep the earliest row per ID, breaking ties by the remaining columns in ascending order, nulls last.

    Spark applies the `row_number` filter within each task before the shuffle, so a hot key shuffles one row per task.
    If the duplicate IDs fit in a broadcast, only their rows are sorted and shuffled.
    """
    duplicate_ids = find_duplicate_ids(sales).select("transaction_id")
    if fits_broadcast(duplicate_ids):
        to_dedup, unique = (
            sales.join(broadcast(duplicate_ids), "transaction_id", how)
            for how in ("semi", "anti")
        )
    else:
        has_id = col("transaction_id").isNotNull()
        to_dedup = sales.filter(has_id)
        unique = sales.filter(~has_id)

    tiebreakers = [
        name
        for name in sales.columns
        if name not in ("transaction_id", "transaction_date")
    ]
    window = Window.partitionBy("transaction_id").orderBy(
        *map(asc_nulls_last, ["transaction_date", *tiebreakers])
    )
    deduplicated = to_dedup.withColumn("_place", row_number().over(window)).filter(
        col("_place") == 1
    )
    return unique.unionByName(deduplicated.drop("_place")).select(sales.columns)
