"""Locate and load the sales data for a query.

`data_dir` is usually a folder of the input tables named below, each a single file or a folder of files. To chain
jobs, it may also be a table written by an earlier job: a cleaned table for queries that read cleaned sales, or
corrected or validated raw sales for queries that read raw sales.
"""

import hashlib
import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.analysis import (
    read_source,
    get_source_fingerprint,
    rebuild_if_stale,
)
from tillroll.plans.cleaned_table import (
    is_cleaned_table,
    read_cleaned_sales,
    write_reporting_table,
)
from tillroll.sources import tables
from tillroll.sources.scratch import make_scratch_path, get_scratch_root

RAW_SALES = "sales_data.parquet"
UNTYPED_SALES = "sales_untyped.parquet"
FEED = "sales_feed.parquet"
CORRECTIONS = "sales_corrections.parquet"
CSV_EXPORTS = "sales_csv"

# The reporting period. Churn and recency are measured at its end date unless `as_of` is given.
PERIOD_START = date(2023, 1, 1)
REPORTING_DATE = date(2024, 12, 31)
# The last day of the additional quarter covered by the feed.
FEED_END = date(2025, 3, 31)

_cleaning_lock = threading.Lock()


def get_raw_sales_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path to the raw sales."""
    return (
        data_dir
        if tables.find_latest_version(spark, data_dir)
        else f"{data_dir}/{RAW_SALES}"
    )


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales."""
    return read_source(spark, get_raw_sales_path(spark, data_dir))


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales. Raw input is cleaned once per application, and again whenever it changes."""
    if is_cleaned_table(spark, data_dir):
        return read_cleaned_sales(spark, data_dir)
    fingerprint = get_source_fingerprint(spark, get_raw_sales_path(spark, data_dir))
    table = f"{get_scratch_root(spark)}/cleaned-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"

    def write_table(metadata: dict) -> tables.Version:
        return write_reporting_table(raw_sales(spark, data_dir), table, metadata)

    with _cleaning_lock:
        rebuild_if_stale(spark, table, fingerprint, write_table)
        return read_cleaned_sales(spark, table)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a new folder in scratch space."""
    return output or make_scratch_path(spark, "output")
