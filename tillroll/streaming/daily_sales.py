"""Streaming job that maintains daily revenue. Late-arriving sales update the totals for their transaction date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.aggregates import revenue
from tillroll.functions.rules import sale_date, was_returned
from tillroll.reports.shapes import breakdown
from tillroll.streaming.feed import Feed
from tillroll.streaming.upserts import UpsertTable


def _get_daily_sales_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/days", "transaction_date")


def start(feed: Feed, folder: str) -> StreamingQuery:
    """Aggregate messages by day, including duplicate transaction ids and outliers, and upsert the changed totals."""
    daily_sales_df = breakdown(
        feed.messages("transaction_date", "transaction_amount", "returned"),
        sale_date().alias("transaction_date"),
        daily_sales=revenue(),
        total_orders=count("*"),
        total_returns=count_if(was_returned()),
    )
    return feed.start_upserts(
        daily_sales_df, _get_daily_sales_table(feed.spark, folder), folder
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current revenue, order count and return count for each day."""
    return _get_daily_sales_table(spark, folder).read()
