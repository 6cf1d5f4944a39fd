"""Sketch-based monitoring reports that trade a small, known error for single-pass computation."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from tillroll.functions.rules import sale_month
from tillroll.reports.customers import CHURN_MONTHS, TOP_SHARE, customer_totals
from tillroll.reports.shapes import breakdown
from tillroll.sources.scratch import materialize

# The quartiles used for the IQR outlier bounds, the median, and the high-value percentile.
PERCENT_LEVELS = (25, 50, 75, 90)

# This KLL sketch size keeps the normalized rank error below 0.0003 with 99% confidence.
_KLL_SKETCH_SIZE = 16_384
_PERCENTILE_MERGE_TASKS = 512
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_LOG_REGISTERS = 14
# Number of salt buckets used to parallelize sketch merging for each city and month.
_MERGE_TASKS = 32


def _estimate_percentiles(
    df: DataFrame, amount_col: str, levels: Sequence[float], *keys: str
) -> DataFrame:
    """Return `value_count` and an array of estimated `percentiles` per group. `amount_col` must not contain nulls.

    Each input task builds its own sketches, which are merged in two stages so that no single task receives them all.
    """
    sketches = breakdown(
        df.withColumn("salt", spark_partition_id() % _PERCENTILE_MERGE_TASKS),
        *keys,
        "salt",
        rows=count("*"),
        sketch=kll_sketch_agg_bigint(
            (col(amount_col) * 100).cast("long"), _KLL_SKETCH_SIZE
        ),
    )
    merged_sketch = kll_merge_agg_bigint("sketch", _KLL_SKETCH_SIZE)
    group_sketches = breakdown(
        sketches, *keys, value_count=F.sum("rows"), sketch=merged_sketch
    )
    cents = kll_sketch_get_quantile_bigint(
        "sketch", lit([float(level) for level in levels])
    )
    amounts = transform(
        cents,
        lambda value: (value * lit(Decimal("0.01"))).cast(
            df.schema[amount_col].dataType
        ),
    )
    return group_sketches.filter("value_count > 0").select(
        *keys, "value_count", amounts.alias("percentiles")
    )


def approx_amount_thresholds(
    raw_sales: DataFrame, levels: tuple[int, ...] = PERCENT_LEVELS
) -> DataFrame:
    """Estimate percentiles of each month's raw amounts to monitor drift in the cleaning thresholds."""
    amounts = raw_sales.select(
        sale_month().alias("sale_month"), "transaction_amount"
    ).dropna(subset="transaction_amount")
    monthly_stats = _estimate_percentiles(
        amounts, "transaction_amount", [level / 100 for level in levels], "sale_month"
    )
    estimates = inline(arrays_zip(lit(list(levels)), "percentiles")).alias(
        "percent_level", "amount"
    )
    return monthly_stats.select("sale_month", estimates, "value_count")


def approx_active_customers(sales: DataFrame, months: int = CHURN_MONTHS) -> DataFrame:
    """Estimate distinct customers per city for each month and the trailing window of `months` months ending with it.

    A single scan builds HyperLogLog sketches per city and month, which are merged for the trailing windows.
    """
    valid_sales = sales.select("city", "transaction_date", "customer_id").dropna(
        subset=["transaction_date", "customer_id"]
    )
    monthly_sketches = breakdown(
        valid_sales.withColumn("salt", spark_partition_id() % _MERGE_TASKS),
        "city",
        sale_month().alias("bought_in"),
        "salt",
        rows=count("*"),
        sketch=hll_sketch_agg("customer_id", _LOG_REGISTERS),
    )
    is_purchase_month = col("months_later") == 0
    return breakdown(
        monthly_sketches.withColumn(
            "months_later", explode(sequence(lit(0), lit(months - 1)))
        ),
        "city",
        add_months("bought_in", "months_later").alias("sale_month"),
        row_count=F.sum(when(is_purchase_month, col("rows"))),
        monthly_customers=hll_sketch_estimate(
            hll_union_agg(when(is_purchase_month, col("sketch")))
        ),
        active_customers=hll_sketch_estimate(hll_union_agg("sketch")),
    ).filter(col("row_count").isNotNull())


def approx_top_customers(sales: DataFrame, share: float = TOP_SHARE) -> DataFrame:
    """Return known customers at or above the estimated spend cutoff for the top `share`, including ties."""
    totals = (
        customer_totals(sales)
        .select("customer_id", "total_spent", "purchase_count")
        .dropna()
    )
    customers = materialize(totals, "customer-spend")
    # The sketch is non-deterministic, so collect the cutoff once to keep the result consistent across actions.
    cutoff_row = _estimate_percentiles(customers, "total_spent", [1 - share]).first()
    return customers.filter(
        col("total_spent") >= lit(cutoff_row and cutoff_row["percentiles"][0])
    )
