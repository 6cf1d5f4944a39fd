"""Tests that streaming output is independent of arrival order, batch size and restarts."""

import os
import time
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    rows_from_columns,
    physical_plan,
    raw_sales,
    settings,
    stop_before_commit,
    parquet_row_counts,
    collect_tuples,
    write_parquet,
)
from tillroll.queries import dataset
from tillroll.sources import tables
from tillroll.sources.id_index import IdIndex
from tillroll.sources.schemas import FEED_MESSAGE_SCHEMA
from tillroll.streaming import (
    cleaned_sales,
    customer_value,
    daily_sales,
    duplicate_transactions,
    suspicious_customers,
)
from tillroll.streaming.feed import Feed, pre_deduplicate_messages
from tillroll.streaming.upserts import UpsertTable

# Maps each job name to its module and the readers for its initial historical data.
JOBS = {
    "stream_clean_sales": (cleaned_sales, [dataset.raw_sales]),
    "stream_daily_sales": (daily_sales, []),
    "stream_customer_value": (customer_value, [dataset.cleaned_sales]),
    "stream_suspicious_customers": (suspicious_customers, []),
    "stream_duplicate_transactions": (duplicate_transactions, [dataset.raw_sales]),
}


def delete_checkpoint_commit(job_dir, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash just after its output was written."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (Path(job_dir) / "checkpoint" / "commits" / name).unlink()


def test_late_message_backdates_alert_after_restart(spark, tmp_path, monkeypatch):
    def write_messages(filename, message_ids):
        rows = rows_from_columns(
            message_id=message_ids,
            returned=["Yes"] * len(message_ids),
            customer_id=[None] * len(message_ids),
        )
        write_parquet(tmp_path / "inbox" / filename, rows, FEED_MESSAGE_SCHEMA)

    feed = Feed(spark, str(tmp_path / "inbox"))
    job_dir = str(tmp_path / "job")
    write_messages("first.parquet", [10, 20, 30, 40, 50, 60])
    suspicious_customers.start(feed, job_dir).awaitTermination()
    write_messages("late.parquet", [5, 60])
    with stop_before_commit(monkeypatch, "alerts"):
        suspicious_customers.start(feed, job_dir).awaitTermination()
    assert collect_tuples(suspicious_customers.read(spark, job_dir)) == [
        (None, 6, 0, 60)
    ]

    suspicious_customers.start(feed, job_dir).awaitTermination()
    assert collect_tuples(suspicious_customers.read(spark, job_dir)) == [
        (None, 7, 0, 50)
    ]


def test_running_stream_updates_daily_total_and_preserves_session_conf(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    inbox.mkdir()
    original_conf = spark.conf.getAll
    query = daily_sales.start(
        Feed(spark, str(inbox), interval="100 milliseconds"), job_dir
    )
    try:
        for message_id in (1, 2):
            staging_path = write_parquet(
                tmp_path / "draft.parquet",
                [{"message_id": message_id}],
                FEED_MESSAGE_SCHEMA,
            )
            Path(staging_path).rename(inbox / f"{message_id}.parquet")
            query.processAllAvailable()
            assert collect_tuples(
                daily_sales.read(spark, job_dir).select("daily_sales")
            ) == [(100 * message_id,)]
        assert (
            "rocksdbPutCount"
            in query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name", ["stream_clean_sales", "stream_daily_sales", "stream_suspicious_customers"]
)
def test_empty_inbox_produces_empty_table(spark, tmp_path, name):
    job, readers = JOBS[name]
    (tmp_path / "inbox").mkdir()
    history_readers = [partial(raw_sales, spark, []) for _ in readers]
    job.start(
        Feed(spark, str(tmp_path / "inbox")), *history_readers, str(tmp_path / "job")
    ).awaitTermination()
    assert job.read(spark, str(tmp_path / "job")).isEmpty()


def test_skewed_message_id_is_deduplicated_per_partition_without_shuffle(spark):
    messages = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS message_id"
    )
    deduplicated_df = pre_deduplicate_messages(messages)
    assert collect_tuples(
        deduplicated_df.selectExpr("count_if(message_id = 0)", "count(*)")
    ) == [(3, 60_003)]
    assert "Exchange" not in physical_plan(deduplicated_df)


def test_index_lookup_reads_only_matching_files(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        IdIndex.write(spark.range(8000), str(tmp_path), "id")
    index = IdIndex(spark, str(tmp_path), "id")
    matched_df = index.look_up(
        spark.sql("VALUES (-1L), (0L), (5L), (7999L), (9000L) AS wanted (id)")
    )
    assert sorted(collect_tuples(matched_df)) == [(0,), (5,), (7999,)]
    assert (
        len(matched_df.inputFiles()),
        len(parquet_row_counts(tmp_path / "rows")),
    ) == (2, 8)
    assert index.look_up(spark.range(0)).isEmpty()


def test_upsert_rewrites_table_only_after_large_changes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "key", max_changes=2)
    expected = {}

    def upsert_and_verify(batch_id, keys):
        changes = spark.createDataFrame(
            pa.table({"key": keys, "value": [batch_id] * len(keys)}),
            "key int, value int",
        )
        table.upsert(changes, batch_id)
        expected.update(dict.fromkeys(keys, batch_id))
        assert sorted(collect_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
        return [
            version.number for version in tables.get_live_versions(spark, table.path)
        ]

    batches = [[*range(20), None], [2, 30], [None, 30], [], [1], list(range(10, 25))]
    live_versions = [
        upsert_and_verify(batch_id, keys) for batch_id, keys in enumerate(batches)
    ]
    assert live_versions == [[1], [1, 2], [1, 2, 3], [1, 5], [1, 5, 6], [8]]
    assert (
        tables.list_superseded_folders(spark, table.path)
        == sorted(map(str, tmp_path.glob("v*")))[:7]
    )
    upsert_and_verify(6, [4])
    with pytest.raises(ValueError, match="updated by a stream"):
        tables.read_table(spark, table.path)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        upsert_and_verify(0, [])
