"""Streaming job that detects transaction ids already present in the history or in another message.

Ids from the feed are counted in the query state. Historical ids are counted once and stored in an index partitioned
by id range, so a micro-batch reads only the files that cover its ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.reports.shapes import breakdown
from tillroll.sources.id_index import IdIndex
from tillroll.sources.scratch import cached
from tillroll.streaming.feed import Feed, HistoryReader
from tillroll.streaming.upserts import UpsertTable

_ID_COLUMN = "transaction_id"
_OUTPUT_COLUMNS = [
    _ID_COLUMN,
    "message_count",
    "stored_count",
    "first_message_id",
    "last_message_id",
]


def _get_duplicate_ids_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/repeated_ids", _ID_COLUMN)


def _find_duplicates(id_counts_df: DataFrame, index: IdIndex) -> DataFrame:
    return (
        id_counts_df.join(index.look_up(id_counts_df), _ID_COLUMN, "left")
        .fillna(0, "stored_count")
        .filter(col("message_count") + col("stored_count") > 1)
        .select(_OUTPUT_COLUMNS)
    )


def start(feed: Feed, history: HistoryReader, folder: str) -> StreamingQuery:
    """Upsert each incoming id that is duplicated in the feed or exists in the raw `history` as of the first start."""
    index_folder = f"{folder}/stored_ids"
    table = _get_duplicate_ids_table(feed.spark, folder)
    if not IdIndex.exists(feed.spark, index_folder):
        IdIndex.write(
            breakdown(
                history().dropna(subset=_ID_COLUMN), _ID_COLUMN, stored_count=count("*")
            ),
            index_folder,
            _ID_COLUMN,
        )
    index = IdIndex(feed.spark, index_folder, _ID_COLUMN)
    table.create(
        StructType([StructField(name, LongType()) for name in _OUTPUT_COLUMNS])
    )

    def upsert_duplicates(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(_find_duplicates(batch_df, index), batch_id)

    id_counts_df = breakdown(
        feed.messages(_ID_COLUMN).dropna(subset=_ID_COLUMN),
        _ID_COLUMN,
        message_count=count("*"),
        first_message_id=F.min("message_id"),
        last_message_id=F.max("message_id"),
    )
    return feed.start(
        id_counts_df.writeStream.outputMode("update").foreachBatch(upsert_duplicates),
        folder,
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate transaction ids found so far, with their counts and first and last message ids."""
    return _get_duplicate_ids_table(spark, folder).read()
