"""Global running totals that avoid moving the whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from tillroll.sources.scratch import materialize


def add_exclusive_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each of `amounts` with its sum over the preceding rows in `order_by` order (0 for the first).

    Rows are range-partitioned by `order_by`, which should have no ties. Each partition is summed independently, then
    offset by the totals of earlier partitions, using a table with one row per shuffle partition. The partitioned rows
    are materialized because Spark would sample different range boundaries on each evaluation. `df` is scanned twice,
    so it should be cheap to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )

    def sum_preceding(amount: Column, window) -> Column:
        return coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset_columns = [
        sum_preceding(col(name), Window.orderBy("_range")).alias(name)
        for name in amounts
    ]
    offsets = partition_totals.select("_range", struct(*offset_columns).alias("_shift"))
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = {
        name: col("_shift")[name] + sum_preceding(amount, range_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range", "_shift")
    )
