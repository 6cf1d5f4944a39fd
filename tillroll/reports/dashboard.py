"""A precomputed cube that lets a dashboard filter and drill down without scanning the sales table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, when

from tillroll.functions.aggregates import returns, revenue
from tillroll.functions.rules import sale_month
from tillroll.reports.shapes import breakdown
from tillroll.sources.schemas import MONEY_TOTAL

# Maps each dimension to its bit in the `rolled_up` bitmask, set in rows that aggregate over that dimension.
DIMENSIONS = {"sale_month": 8, "region": 4, "store_type": 2, "payment_method": 1}

# Target sales rows per task. A task holds up to 16 copies of each in memory while counting distinct customers.
_SALES_PER_TASK = 100_000


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set. Unlike `cube`, this preserves the partitioning."""
    expanded = df.withColumn(
        "rolled_up", explode(sequence(lit(0), lit(sum(DIMENSIONS.values()))))
    )
    return expanded.withColumns(
        {
            name: when(col("rolled_up").bitwiseAND(bit) == 0, col(name))
            for name, bit in DIMENSIONS.items()
        }
    )


def dashboard_extract(sales: DataFrame) -> DataFrame:
    """Aggregate sales, returns, revenue and exact distinct customers for all 16 grouping sets of the four dimensions.

    `rolled_up` distinguishes subtotals from null values. Additive measures are rolled up from the finest grain.
    Distinct counts are not additive, so rows are first repartitioned by customer: the 16x expansion is then
    generated and counted within each task and never shuffled. The partition count scales with the sales row count
    so that the expanded rows fit in memory; Spark would otherwise size tasks by their input alone.
    """
    sales_with_month = sales.withColumn("sale_month", sale_month())
    base_aggregates = breakdown(
        sales_with_month,
        *DIMENSIONS,
        rows=count("*"),
        returns=returns(),
        revenue=revenue(),
        net_revenue=F.sum("net_revenue"),
    )
    distinct_customers = (
        sales_with_month.dropna(subset="customer_id")
        .select(*DIMENSIONS, "customer_id")
        .distinct()
    )
    num_partitions = max(
        sales.sparkSession.sparkContext.defaultParallelism,
        sales.count() // _SALES_PER_TASK + 1,
    )
    customer_counts = breakdown(
        _expand_grouping_sets(
            distinct_customers.repartition(num_partitions, "customer_id")
        ).distinct(),
        "rolled_up",
        *DIMENSIONS,
        customers=count("*"),
    )
    return breakdown(
        _expand_grouping_sets(base_aggregates).unionByName(
            customer_counts, allowMissingColumns=True
        ),
        "rolled_up",
        *DIMENSIONS,
        row_count=F.sum("rows"),
        total_returns=F.sum("returns"),
        total_revenue=F.sum("revenue").cast(MONEY_TOTAL),
        total_net_revenue=F.sum("net_revenue").cast(MONEY_TOTAL),
        customer_count=coalesce(F.sum("customers"), lit(0)),
    )
