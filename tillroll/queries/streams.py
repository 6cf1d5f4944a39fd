"""Streaming job entry points. A job restarted with the same `output` resumes and processes only new feed files.

With an `interval`, a job runs continuously; without one, it processes the available files and returns its output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import dataset
from tillroll.streaming import (
    cleaned_sales,
    customer_value,
    daily_sales,
    duplicate_transactions,
    suspicious_customers,
)
from tillroll.streaming.feed import MAX_BATCH_BYTES, Feed


def _create_feed(
    spark: SparkSession, data_dir: str, interval: str | None, max_batch_bytes: int
) -> Feed:
    return Feed(spark, f"{data_dir}/{dataset.FEED}", interval, max_batch_bytes)


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Clean incoming sales using imputation values and thresholds from historical data."""
    output_dir = dataset.resolve_output_folder(spark, output)
    load_history = partial(dataset.raw_sales, spark, data_dir)
    cleaned_sales.start(
        _create_feed(spark, data_dir, interval, max_batch_bytes),
        load_history,
        output_dir,
    ).awaitTermination()
    return cleaned_sales.read(spark, output_dir)


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update daily revenue, including late-arriving sales."""
    output_dir = dataset.resolve_output_folder(spark, output)
    daily_sales.start(
        _create_feed(spark, data_dir, interval, max_batch_bytes), output_dir
    ).awaitTermination()
    return daily_sales.read(spark, output_dir)


def stream_customer_value(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update each customer's lifetime value and frequency segment."""
    output_dir = dataset.resolve_output_folder(spark, output)
    load_history = partial(dataset.cleaned_sales, spark, data_dir)
    customer_value.start(
        _create_feed(spark, data_dir, interval, max_batch_bytes),
        load_history,
        output_dir,
    ).awaitTermination()
    return customer_value.read(spark, output_dir)


def stream_suspicious_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run fraud detection on incoming sales."""
    output_dir = dataset.resolve_output_folder(spark, output)
    suspicious_customers.start(
        _create_feed(spark, data_dir, interval, max_batch_bytes), output_dir
    ).awaitTermination()
    return suspicious_customers.read(spark, output_dir)


def stream_duplicate_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Detect incoming sales with a previously seen transaction id."""
    output_dir = dataset.resolve_output_folder(spark, output)
    load_history = partial(dataset.raw_sales, spark, data_dir)
    duplicate_transactions.start(
        _create_feed(spark, data_dir, interval, max_batch_bytes),
        load_history,
        output_dir,
    ).awaitTermination()
    return duplicate_transactions.read(spark, output_dir)
