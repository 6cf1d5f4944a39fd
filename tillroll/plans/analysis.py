"""Resumable end-to-end analysis job: clean the sales once, then write every standard report."""

from collections.abc import Callable
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll import __version__
from tillroll.concurrency import run_concurrently
from tillroll.plans.cleaned_table import read_cleaned_sales, write_cleaned_table
from tillroll.plans.corrections import read_corrected_sales
from tillroll.reports.customers import customer_totals
from tillroll.reports.logistics import feedback_correlations
from tillroll.reports.suite import SharedScans, get_standard_reports
from tillroll.sources import tables
from tillroll.sources.files import Location
from tillroll.sources.inputs import read_raw_sales
from tillroll.sources.schemas import RAW_SALE_SCHEMA, validate_schema
from tillroll.sources.scratch import cached, scratch_scope
from tillroll.sources.tables import Version

CLEANED_TABLE = "clean_sales"


def _find_source_version(spark: SparkSession, source: str) -> Version | None:
    return (
        None
        if Location(spark, source).is_file()
        else tables.find_latest_version(spark, source)
    )


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read raw sales from `source`: either plain Parquet or a versioned table of corrected or validated sales."""
    if not _find_source_version(spark, source):
        return read_raw_sales(spark, source)
    sales = read_corrected_sales(spark, source)
    validate_schema(sales, RAW_SALE_SCHEMA)
    return sales.select(RAW_SALE_SCHEMA.names)


def get_source_fingerprint(spark: SparkSession, source: str) -> dict:
    """Return a fingerprint that changes whenever the result of `read_source` may have changed."""
    version = _find_source_version(spark, source)
    return {"source": version.name if version else Location(spark, source).signature()}


def rebuild_if_stale(
    spark: SparkSession, table: str, inputs: dict, write: Callable[[dict], Version]
) -> Version:
    """Return the latest version if this release built it from the same `inputs`, otherwise `write(metadata)`."""
    metadata = {"inputs": {**inputs, "release": __version__}}
    latest = tables.find_latest_version(spark, table)
    return (
        latest
        if latest and latest.notes.get("inputs") == metadata["inputs"]
        else write(metadata)
    )


def write_standard_reports(
    spark: SparkSession, cleaned_table: str, output_dir: str, as_of: date
) -> DataFrame:
    """Build the 44 standard reports from `cleaned_table` and write each as a table under `output_dir`.

    Each report records its inputs, so a rerun skips reports that are complete and up to date and builds only the
    rest. Most derive from a few shared aggregates, so the sales are scanned 11 times in total.

    Returns each `output_name` with the `row_count` of its stored table.
    """
    sales = read_cleaned_sales(spark, cleaned_table)
    fingerprint = {"sales": tables.latest(spark, cleaned_table).name}
    reports = get_standard_reports(as_of)
    scans = SharedScans(sales)

    def write_report(name: str) -> int:
        table = f"{output_dir}/{name}"
        report = reports[name]
        inputs = {
            **fingerprint,
            **{option: str(value) for option, value in report.keywords.items()},
        }
        version = rebuild_if_stale(
            spark,
            table,
            inputs,
            lambda metadata: tables.publish_version(
                scans.run(report), table, notes=metadata
            ),
        )
        return version.read().count()

    with scratch_scope(spark), cached(customer_totals(sales)), cached(
        feedback_correlations(sales)
    ):
        row_counts = run_concurrently(
            spark, [sales.count, *(partial(write_report, name) for name in reports)]
        )
    return spark.createDataFrame(
        pa.table({"output_name": [CLEANED_TABLE, *reports], "row_count": row_counts})
    )


def run_sales_analysis(
    spark: SparkSession, source: str, output_dir: str, as_of: date
) -> DataFrame:
    """Clean the raw sales at `source` into a table under `output_dir`, then run `write_standard_reports`.

    Nothing is written unless the input matches the expected schema. The cleaned table is reused as long as the raw
    sales are unchanged.
    """
    table = f"{output_dir}/{CLEANED_TABLE}"
    inputs = get_source_fingerprint(spark, source)
    rebuild_if_stale(
        spark,
        table,
        inputs,
        lambda metadata: write_cleaned_table(
            read_source(spark, source), table, metadata
        ),
    )
    return write_standard_reports(spark, table, output_dir, as_of)
