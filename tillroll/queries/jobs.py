"""Batch jobs that write their results under `output`."""

import uuid
from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ranges import Ranges, plausible_ranges
from tillroll.plans import (
    analysis,
    cleaned_table,
    cleaning,
    corrections,
    ingest,
    publishing,
    refresh,
    validation,
)
from tillroll.queries import dataset
from tillroll.queries.dataset import (
    REPORTING_DATE,
    cleaned_sales,
    resolve_output_folder,
    raw_sales,
)
from tillroll.reports import customers, dashboard
from tillroll.reports.suite import SharedScans, run_report, get_standard_reports
from tillroll.sources import catalog, inputs, tables

# Row count, customer count and revenue for each combination of the feature columns.
FEATURE_BREAKDOWN_SQL = """
    SELECT customer_segment, high_value_order, high_discount_flag, is_promotional, count(*) AS row_count,
        count(DISTINCT customer_id) AS customer_count, sum(transaction_amount) AS total_amount,
        sum(net_revenue) AS total_net_revenue
    FROM {table}
    GROUP BY ALL
"""


def _generate_table_name() -> str:
    return f"cleaned_sales_{uuid.uuid4().hex[:12]}"


def run_sales_analysis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Clean the raw sales once and write all 44 standard reports, resuming an interrupted run."""
    if cleaned_table.is_cleaned_table(spark, data_dir):
        return analysis.write_standard_reports(
            spark, data_dir, resolve_output_folder(spark, output), as_of
        )
    return analysis.run_sales_analysis(
        spark,
        dataset.get_raw_sales_path(spark, data_dir),
        resolve_output_folder(spark, output),
        as_of,
    )


def clean_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw sales and write them to a table."""
    return cleaned_table.store_cleaned_sales(
        raw_sales(spark, data_dir), resolve_output_folder(spark, output)
    )


def audit_removed_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every raw row that cleaning drops to an audit table, with the reason."""
    return cleaning.write_removed_rows(
        raw_sales(spark, data_dir), resolve_output_folder(spark, output)
    )


def write_cleaned_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Write the cleaned sales to a new catalog table, and return its monthly control totals."""
    name = table_name or _generate_table_name()
    folder = resolve_output_folder(spark, output)
    catalog.require_available_name(spark, name, folder)
    return ingest.write_cleaned_sales(cleaned_sales(spark, data_dir), name, folder)


def query_named_table(
    spark: SparkSession,
    data_dir: str | None,
    stored: str | None = None,
    table_name: str | None = None,
    sql: str | None = None,
) -> DataFrame:
    """Run SQL against a table written by `write_cleaned_sales` in this or an earlier application.

    `stored` is that job's output folder. If omitted, the table is written first. The default query aggregates by the
    feature columns.
    """
    name = table_name or (_generate_table_name() if stored is None else "cleaned_sales")
    if stored is None:
        stored = resolve_output_folder(spark, None)
        write_cleaned_sales(spark, data_dir, stored, name)
    return catalog.query_named_table(
        spark,
        name,
        stored,
        sql or FEATURE_BREAKDOWN_SQL.format(table=name.split(".")[-1]),
    )


def report_from_stored_table(
    spark: SparkSession,
    data_dir: str | None,
    stored: str | None = None,
    report: str = "churned_customers",
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run any standard report, with its parameters, on a stored cleaned table without cleaning again.

    Without a `stored` table, the raw sales are cleaned and refreshed with the feed first. Churn is measured at the
    feed's end date unless overridden in `parameters`.
    """
    if stored is None:
        stored = resolve_output_folder(spark, None)
        clean_sales(spark, data_dir, stored)
        refresh.apply_delivery(
            inputs.read_feed(spark, f"{data_dir}/{dataset.FEED}"), stored
        )
    defaults = {"as_of": dataset.FEED_END} if report == "churned_customers" else {}
    return run_report(
        cleaned_table.read_cleaned_sales(spark, stored),
        report,
        **defaults | dict(parameters or {}),
    )


def quarantine_implausible_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Quarantine raw sales with out-of-range dates, ages, discounts, etc., and write the valid rows for cleaning."""
    ranges = (
        plausible_ranges(dataset.PERIOD_START, REPORTING_DATE)
        if ranges is None
        else ranges
    )
    return ingest.quarantine_implausible_sales(
        raw_sales(spark, data_dir), ranges, resolve_output_folder(spark, output)
    )


def read_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports, and quarantine malformed lines."""
    quarantine_table = f"{resolve_output_folder(spark, output)}/quarantine"
    return ingest.load_csv_sales(
        spark, f"{data_dir}/{dataset.CSV_EXPORTS}", quarantine_table
    )


def clean_sales_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the CSV exports into a stored table, and quarantine malformed lines."""
    folder = resolve_output_folder(spark, output)
    return ingest.clean_csv_sales(
        spark,
        f"{data_dir}/{dataset.CSV_EXPORTS}",
        f"{folder}/sales",
        f"{folder}/quarantine",
    )


def cast_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the string columns of the untyped sales, and quarantine rows with unparseable values."""
    untyped = inputs.read_untyped_sales(spark, f"{data_dir}/{dataset.UNTYPED_SALES}")
    return ingest.load_untyped_sales(
        untyped, f"{resolve_output_folder(spark, output)}/quarantine"
    )


def clean_untyped_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the untyped sales into a stored table, and quarantine rows with unparseable values."""
    folder = resolve_output_folder(spark, output)
    untyped = inputs.read_untyped_sales(spark, f"{data_dir}/{dataset.UNTYPED_SALES}")
    return ingest.clean_untyped_sales(
        untyped, f"{folder}/sales", f"{folder}/quarantine"
    )


def refresh_cleaned_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply new feed messages to the cleaned table at `output`, building it first if it does not exist."""
    table = resolve_output_folder(spark, output)
    feed = inputs.read_feed(spark, f"{data_dir}/{dataset.FEED}")
    if not tables.find_latest_version(spark, table):
        cleaned_table.write_cleaned_table(raw_sales(spark, data_dir), table, flat=False)
    refresh.apply_delivery(feed, table)
    return cleaned_table.read_cleaned_sales(spark, table)


def merge_sales_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections into a stored copy of the raw sales."""
    table = resolve_output_folder(spark, output)
    sales_corrections = inputs.read_corrections(
        spark, f"{data_dir}/{dataset.CORRECTIONS}"
    )
    corrections.merge_corrections(raw_sales(spark, data_dir), sales_corrections, table)
    return corrections.read_corrected_sales(spark, table)


def publish_key_insights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the eleven headline reports to a single metrics table."""
    return publishing.publish_key_insights(
        cleaned_sales(spark, data_dir), resolve_output_folder(spark, output)
    )


def restate_key_insights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the corrections, clean the corrected sales, and write the change in each headline metric."""
    folder = resolve_output_folder(spark, output)
    corrected = merge_sales_corrections(
        spark, data_dir, f"{folder}/corrected_sales"
    ).drop("correction_id")
    table = f"{folder}/{analysis.CLEANED_TABLE}"
    cleaned_table.write_cleaned_table(corrected, table, flat=False)
    restated = cleaned_table.read_cleaned_sales(spark, table)
    return publishing.restate_key_insights(
        cleaned_sales(spark, data_dir), restated, f"{folder}/comparison"
    )


def publish_advanced_analysis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write the six reports of the advanced phase, and return their control totals."""
    return publishing.publish_advanced_analysis(
        cleaned_sales(spark, data_dir), resolve_output_folder(spark, output), as_of
    )


def validate_report_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the revenue breakdowns with total revenue, using the reports in `output` or else computing them."""
    if output:
        return validation.validate_report_totals(
            lambda name: tables.read_table(spark, f"{output}/{name}")
        )
    scans = SharedScans(cleaned_sales(spark, data_dir))
    reports = get_standard_reports()
    return validation.validate_report_totals(lambda name: scans.run(reports[name]))


def customer_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write one row per customer with spend, segments, churn status and the fraud screening result."""
    profiles = customers.customer_profile(cleaned_sales(spark, data_dir), as_of)
    return tables.publish_version(profiles, resolve_output_folder(spark, output)).read()


def dashboard_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dashboard cube over month, region, store type and payment method."""
    extract = dashboard.dashboard_extract(cleaned_sales(spark, data_dir))
    return tables.publish_version(extract, resolve_output_folder(spark, output)).read()
