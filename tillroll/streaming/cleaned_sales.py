"""Streaming job that cleans sales using imputation values and outlier thresholds from historical data."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.rules import as_flag
from tillroll.plans.cleaning import (
    CleaningContext,
    CleaningStats,
    in_cleaned_order,
    prepare_rows,
)
from tillroll.sources.files import Location
from tillroll.sources.schemas import FEED_MESSAGE_SCHEMA, create_empty_df
from tillroll.sources.scratch import scratch_scope
from tillroll.streaming.feed import Feed, HistoryReader

_ENVELOPE_COLUMNS = ("message_id", "sent_at")
_STATISTICS_FILE = "history_statistics.json"


def clean_messages(messages_df: DataFrame, stats: CleaningStats) -> DataFrame:
    """Apply the conversions and imputation of `clean_sales`, but keep every row and add `outlier_flag`."""
    prepared_df = stats.apply(prepare_rows(messages_df))
    is_outlier = stats.limits.fences.is_outlier()
    sale_columns = in_cleaned_order(prepared_df.drop(*_ENVELOPE_COLUMNS)).columns
    return prepared_df.select(
        *_ENVELOPE_COLUMNS, *sale_columns, as_flag(is_outlier).alias("outlier_flag")
    )


def _load_pinned_statistics(spark: SparkSession, folder: str) -> CleaningStats:
    return CleaningStats.from_notes(
        json.loads((Location(spark, folder) / _STATISTICS_FILE).read_text())
    )


def start(feed: Feed, history: HistoryReader, folder: str) -> StreamingQuery:
    """Clean each message using statistics from the raw `history` and append it to the output table exactly once.

    The statistics are computed on the first start only, so cleaning stays consistent across restarts.
    """
    stats_file = Location(feed.spark, folder) / _STATISTICS_FILE
    if not stats_file.exists():
        history_df = history()
        with scratch_scope(feed.spark):
            stats_file.write_text(
                json.dumps(CleaningContext(history_df).statistics.to_notes())
            )
    cleaned_df = clean_messages(
        feed.messages(), _load_pinned_statistics(feed.spark, folder)
    )
    return feed.start(
        cleaned_df.writeStream.format("parquet").option("path", f"{folder}/sales"),
        folder,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages cleaned so far."""
    schema = clean_messages(
        create_empty_df(spark, FEED_MESSAGE_SCHEMA),
        _load_pinned_statistics(spark, folder),
    ).schema
    return spark.read.schema(schema).parquet(f"{folder}/sales")
