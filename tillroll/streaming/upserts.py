"""A Parquet table that supports keyed upserts from micro-batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.sources import tables
from tillroll.sources.changes import (
    MAX_CHANGES,
    find_compaction_start,
    get_latest_per_key,
    union_with_version_number,
)
from tillroll.sources.schemas import create_empty_df

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per `key`, where null is a valid key.

    Each micro-batch writes only its changed rows as a delta, so its cost does not grow with the table. Reads merge
    the deltas into the latest full snapshot. Once there are more than `max_changes` deltas, the smaller ones are
    compacted. The snapshot is rewritten only when the deltas reach half its size.
    """

    spark: SparkSession
    path: str
    key: str
    max_changes: int = MAX_CHANGES

    def create(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before the first batch arrives."""
        if not tables.find_latest_version(self.spark, self.path):
            tables.publish_version(
                create_empty_df(self.spark, schema),
                self.path,
                notes={"batch_id": _BEFORE_FIRST_BATCH},
            )

    def _overlay(self, versions: Sequence[tables.Version]) -> DataFrame:
        base_df = versions[0].read()
        if len(versions) == 1:
            return base_df
        changes_df = get_latest_per_key(
            union_with_version_number(versions[1:]), self.key
        )
        changed_keys_df = changes_df.select(col(self.key).alias("_key"))
        return base_df.join(
            changed_keys_df, col(self.key).eqNullSafe(col("_key")), "left_anti"
        ).unionByName(changes_df)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._overlay(tables.get_live_versions(self.spark, self.path))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert `changes_df` unless this batch is already committed. Can be passed to `foreachBatch`."""
        latest_version = tables.find_latest_version(self.spark, self.path)
        last_batch_id = (
            latest_version.notes["batch_id"] if latest_version else _BEFORE_FIRST_BATCH
        )
        if last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of batch {batch_id}: it belongs to another checkpoint"
            )
        if last_batch_id == batch_id:
            # A replayed batch must still run, or the query's state would not advance.
            changes_df.write.format("noop").mode("append").save()
            return
        live_versions = (
            []
            if last_batch_id == _BEFORE_FIRST_BATCH
            else tables.get_live_versions(self.spark, self.path)
        )
        live_versions.append(
            tables.publish_version(
                changes_df,
                self.path,
                notes={"batch_id": batch_id},
                builds_on=live_versions,
            )
        )
        if (
            start_index := find_compaction_start(live_versions, self.max_changes)
        ) is not None:
            tables.publish_version(
                self._overlay(live_versions[start_index:]),
                self.path,
                notes={"batch_id": batch_id},
                builds_on=live_versions[:start_index],
            )
