"""Streaming job that maintains the lifetime value and frequency segment of each identified customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.bands import frequency_segment
from tillroll.functions.rules import as_flag, sale_date
from tillroll.reports.customers import customer_totals
from tillroll.reports.shapes import breakdown
from tillroll.sources import tables
from tillroll.sources.schemas import MONEY_TOTAL
from tillroll.streaming.feed import Feed, HistoryReader, stream_parquet
from tillroll.streaming.upserts import UpsertTable


def _get_customers_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/customers", "customer_id")


def _stream_initial_totals(
    spark: SparkSession, history: HistoryReader, table: str
) -> DataFrame:
    """Return a stream that emits the historical customer totals once. They are saved on the first start."""
    columns = ("customer_id", "purchase_count", "total_spent", "last_purchase_date")
    version = tables.find_latest_version(spark, table) or tables.publish_version(
        customer_totals(history()).select(*columns), table
    )
    return stream_parquet(spark, version.path(), version.read().schema)


def start(feed: Feed, history: HistoryReader, folder: str) -> StreamingQuery:
    """Initialize the customer table from the cleaned `history`, then upsert customers as their totals change.

    The first micro-batch seeds the aggregation state with the history, so later batches never read it.
    """
    sales_df = feed.messages(
        "customer_id", "transaction_id", "transaction_amount", "transaction_date"
    ).select(
        "customer_id",
        as_flag(col("transaction_id").isNotNull()).alias("purchase_count"),
        col("transaction_amount").alias("total_spent"),
        sale_date().alias("last_purchase_date"),
    )
    initial_totals_df = _stream_initial_totals(
        feed.spark, history, f"{folder}/opening_totals"
    )
    customers_df = breakdown(
        initial_totals_df.unionByName(sales_df).dropna(subset="customer_id"),
        "customer_id",
        purchase_count=F.sum("purchase_count"),
        customer_lifetime_value=F.sum("total_spent").cast(MONEY_TOTAL),
        last_purchase_date=F.max("last_purchase_date"),
    ).withColumn("customer_segment", frequency_segment(col("purchase_count")))
    return feed.start_upserts(
        customers_df, _get_customers_table(feed.spark, folder), folder
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return each identified customer's current purchase count, lifetime value, last purchase date and segment."""
    return _get_customers_table(spark, folder).read()
