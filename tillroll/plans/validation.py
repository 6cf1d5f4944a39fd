"""Compute control totals and reconcile every revenue breakdown with the headline revenue."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillroll.sources.schemas import MONEY_TOTAL

# Maps each report that breaks down total revenue to its revenue column.
REVENUE_BREAKDOWNS = {
    "daily_sales": "daily_sales",
    "discount_impact": "total_sales",
    "sales_by_gender": "total_sales",
    "sales_by_age_group": "total_sales",
    "product_revenue": "total_revenue",
    "region_revenue": "total_revenue",
    "region_product_revenue": "total_revenue",
    "region_store_product_revenue": "total_revenue",
    "store_type_revenue": "total_revenue",
    "city_revenue": "total_revenue",
    "payment_method_revenue": "total_revenue",
    "discount_response": "total_revenue",
    "discount_cannibalization": "total_sales",
    "discount_range_performance": "total_revenue",
}

# Returns a report's DataFrame by name, whether stored or computed.
ReportReader = Callable[[str], DataFrame]


class ReportTotalsDiffer(ValueError):
    """Raised when the totals of the listed `reports` do not match the headline revenue."""

    def __init__(self, reports: list[str]):
        super().__init__(
            f"totals differ from the headline revenue in: {', '.join(reports)}"
        )
        self.reports = reports


def compute_control_totals(
    read_report: ReportReader, column_by_report: Mapping[str, str]
) -> DataFrame:
    """Return one row per `report` with its `row_count` and the sum of its mapped column as `control_total`."""
    totals = (
        read_report(name).agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            F.sum(column).cast(MONEY_TOTAL).alias("control_total"),
        )
        for name, column in column_by_report.items()
    )
    return reduce(DataFrame.unionByName, totals)


def validate_report_totals(read_report: ReportReader) -> DataFrame:
    """Check that the rows of each breakdown sum to the total in `revenue_summary`, to the cent.

    Returns one row per breakdown, or raises `ReportTotalsDiffer`.
    """
    expected = read_report("revenue_summary").select("total_revenue").scalar()
    comparison = (
        compute_control_totals(read_report, REVENUE_BREAKDOWNS)
        .withColumnRenamed("control_total", "report_total")
        .withColumn("expected_total", expected)
        .withColumn("is_equal", col("report_total").eqNullSafe(col("expected_total")))
    )
    results = comparison.toArrow()
    mismatched_reports = [
        row["report"] for row in results.to_pylist() if not row["is_equal"]
    ]
    if mismatched_reports:
        raise ReportTotalsDiffer(mismatched_reports)
    return comparison.sparkSession.createDataFrame(results)
