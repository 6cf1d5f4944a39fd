"""Read the feed as a stream deduplicated by message id.

Messages can be redelivered at any time, and late messages must not be dropped. A watermark would either let
duplicates through or drop late data, so none is used and the state retains every message id. The state is therefore
stored in RocksDB (on executor disks and in the checkpoint) rather than on the heap.
"""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.sources.files import Location
from tillroll.sources.schemas import FEED_MESSAGE_SCHEMA
from tillroll.streaming.upserts import UpsertTable

MAX_BATCH_BYTES = 1024**3

# Returns the historical sales used to initialize a job. Called on the first start only, so restarts skip the read.
HistoryReader = Callable[[], DataFrame]

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options while a query starts and copies the session config."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition opens its own state store, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: int
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new Parquet files in a folder."""
    if Location(spark, path).is_file():
        # The file source takes a folder or a glob, but not a plain file.
        folder, filename = posixpath.split(path)
        path = posixpath.join(folder, f"{{{filename}}}")
    # By default, a file is skipped if it is a week older than the newest one already read.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **options)
        .parquet(path)
    )


def pre_deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Drop duplicate messages within each task, since streaming `dropDuplicates` only does so after the shuffle.

    To limit memory use, a task tracks an id across batches only if it occurs at least three times in one Arrow
    batch, so some duplicates may remain.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_ids = np.empty(0, np.int64)
        for batch in batches:
            ids, first_indices, counts = np.unique(
                batch["message_id"], return_index=True, return_counts=True
            )
            yield batch.take(first_indices[~np.isin(ids, frequent_ids)])
            frequent_ids = np.union1d(frequent_ids, ids[counts > 2])

    return messages_df.mapInArrow(deduplicate_partition, messages_df.schema)


@dataclass(frozen=True)
class Feed:
    """Source path and trigger settings for streaming the feed.

    With an `interval` such as '1 minute', a job runs until stopped. Without one, it processes the available data
    and exits. A micro-batch reads at most `max_batch_bytes`, or a single file if that file is larger.
    """

    spark: SparkSession
    path: str
    interval: str | None = None
    max_batch_bytes: int = MAX_BATCH_BYTES

    def messages(self, *columns: str) -> DataFrame:
        """Return the deduplicated message stream with `message_id` and `columns`, or all columns if none are given."""
        raw_df = stream_parquet(
            self.spark,
            self.path,
            FEED_MESSAGE_SCHEMA,
            maxBytesPerTrigger=self.max_batch_bytes,
        )
        selected_df = raw_df.select("message_id", *columns) if columns else raw_df
        return pre_deduplicate_messages(selected_df).dropDuplicates(["message_id"])

    def start(self, writer: DataStreamWriter, folder: str) -> StreamingQuery:
        """Start or resume a query over this feed, with its checkpoint in the job's `folder`."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _apply_state_store_defaults(self.spark):
            return (
                writer.option("checkpointLocation", f"{folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def start_upserts(
        self, updates_df: DataFrame, table: UpsertTable, folder: str
    ) -> StreamingQuery:
        """Start or resume a query that upserts the changed rows of a stateful stream into `table`."""
        table.create(updates_df.schema)
        return self.start(
            updates_df.writeStream.outputMode("update").foreachBatch(table.upsert),
            folder,
        )
