"""Standalone jobs for the two reporting phases. A rerun fully overwrites each output."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when
from pyspark.sql.types import NumericType

from tillroll.concurrency import run_concurrently
from tillroll.plans.validation import compute_control_totals
from tillroll.reports.customers import customer_totals
from tillroll.reports.shapes import breakdown
from tillroll.reports.suite import HEADLINE_REPORTS, SharedScans, get_standard_reports
from tillroll.sources import tables
from tillroll.sources.schemas import MONEY_TOTAL
from tillroll.sources.scratch import cached, scratch_scope

# Maps each report of the advanced phase to the column summed for its control total.
ADVANCED_REPORTS = {
    "top_customers": "total_spent",
    "churned_customers": "total_spent",
    "discount_response": "total_revenue",
    "product_pairs": "frequency",
    "suspicious_customers": "total_spent",
    "discount_cannibalization": "total_sales",
}


def _to_metric_rows(name: str, report: DataFrame) -> DataFrame:
    measures = [
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    ]
    keys = [column for column in report.columns if column not in measures]
    return report.select(
        lit(name).alias("report"),
        (col(keys[0]).cast("string") if keys else lit("all")).alias("label"),
        *(col(measure).cast(MONEY_TOTAL) for measure in measures),
    ).unpivot(["report", "label"], measures, "measure", "figure")


def key_insights(sales: DataFrame) -> DataFrame:
    """Return the headline reports in long format: `report`, `label` (the row's key, or 'all'), `measure`, `figure`."""
    scans = SharedScans(sales)
    results = run_concurrently(
        sales.sparkSession, [partial(scans.run, report) for report in HEADLINE_REPORTS]
    )
    metrics = (
        _to_metric_rows(report.__name__, result)
        for report, result in zip(HEADLINE_REPORTS, results)
    )
    return reduce(DataFrame.unionByName, metrics)


def publish_key_insights(sales: DataFrame, table: str) -> DataFrame:
    """Write `key_insights` to a single table, and return it."""
    with scratch_scope(sales.sparkSession):
        return tables.publish_version(key_insights(sales), table).read()


def restate_key_insights(
    old_sales: DataFrame, new_sales: DataFrame, table: str
) -> DataFrame:
    """Compare the `key_insights` of two cleaned tables, then write and return the comparison.

    `status` is 'added' or 'removed' for a metric present on only one side, and otherwise 'changed' or 'unchanged'.
    """
    spark = old_sales.sparkSession
    old_value = col("old_figure")
    new_value = col("new_figure")
    status = (
        when(col("only_new"), "added")
        .when(~col("in_new"), "removed")
        .when(old_value.eqNullSafe(new_value), "unchanged")
        .otherwise("changed")
    )
    with scratch_scope(spark):
        old_metrics, new_metrics = run_concurrently(
            spark, [partial(key_insights, sales) for sales in (old_sales, new_sales)]
        )
        paired_metrics = breakdown(
            old_metrics.withColumn("is_new", lit(False)).unionByName(
                new_metrics.withColumn("is_new", lit(True))
            ),
            "report",
            "label",
            "measure",
            old_figure=F.max(when(~col("is_new"), col("figure"))),
            new_figure=F.max(when(col("is_new"), col("figure"))),
            only_new=bool_and("is_new"),
            in_new=bool_or("is_new"),
        )
        comparison = paired_metrics.withColumns(
            {"difference": (new_value - old_value).cast(MONEY_TOTAL), "status": status}
        )
        return tables.publish_version(
            comparison.drop("only_new", "in_new"), table
        ).read()


def publish_advanced_analysis(
    sales: DataFrame, output: str, as_of: date | None = None
) -> DataFrame:
    """Write each of `ADVANCED_REPORTS` to a table under `output`, and return control totals read from those tables."""
    spark = sales.sparkSession
    reports = get_standard_reports(as_of)
    scans = SharedScans(sales)

    def publish_report(name: str) -> DataFrame:
        return tables.publish_version(
            scans.run(reports[name]), f"{output}/{name}"
        ).read()

    with scratch_scope(spark), cached(customer_totals(sales)):
        published = run_concurrently(
            spark, [partial(publish_report, name) for name in ADVANCED_REPORTS]
        )
    return compute_control_totals(
        dict(zip(ADVANCED_REPORTS, published)).__getitem__, ADVANCED_REPORTS
    )
