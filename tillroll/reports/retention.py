"""Customer retention reports."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between, when

from tillroll.functions.aggregates import revenue
from tillroll.functions.rules import MIN_PLAUSIBLE_DATE, has_plausible_date, sale_month
from tillroll.reports.shapes import breakdown
from tillroll.sources.schemas import MONEY_TOTAL


def cohort_retention(
    sales: DataFrame, min_date: date = MIN_PLAUSIBLE_DATE
) -> DataFrame:
    """Calculate monthly active customers, revenue and retention for each cohort, defined by first purchase month.

    Unlike the churn report, this shows whether newer cohorts are retained longer than older ones. Months in which a
    cohort has no sales are omitted.

    A sale with a null date, or a date before `min_date` due to a clock reset, has a null month. It is counted in its
    customer's cohort under a null `months_since_first`, and customers with only such sales form the null cohort, so
    revenue reconciles with the total for all known customers. Sales are aggregated by month before the window
    functions run, so the walk-in account does not cause data skew.
    """
    month = when(has_plausible_date(min_date), sale_month()).alias("sale_month")
    monthly_spend_df = breakdown(
        sales.dropna(subset="customer_id"), "customer_id", month, spent=revenue()
    )
    cohorts_df = breakdown(
        monthly_spend_df.withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
        ),
        "cohort_month",
        months_between("sale_month", "cohort_month")
        .cast("int")
        .alias("months_since_first"),
        active_customers=count("*"),
        total_revenue=F.sum("spent").cast(MONEY_TOTAL),
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )
