"""Merge-on-read and compaction planning for tables stored as a base snapshot plus incremental versions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from tillroll.sources.tables import ROWS, Version

# Maximum number of incremental versions that readers apply on top of the base snapshot.
MAX_CHANGES = 16


def union_versions(versions: Sequence[Version], part: str = ROWS) -> DataFrame:
    """Union the rows of `part` across all `versions`."""
    return reduce(DataFrame.unionByName, (version.read(part) for version in versions))


def union_with_version_number(
    versions: Sequence[Version], part: str = ROWS
) -> DataFrame:
    """Union the rows of `part` across all `versions`, adding a `_version` column."""
    version_dfs = (
        version.read(part).withColumn("_version", lit(version.number))
        for version in versions
    )
    return reduce(DataFrame.unionByName, version_dfs)


def get_latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key from `union_with_version_number` output. Null is treated as a regular key."""
    latest_row = max_by(struct(*df.drop("_version").columns), "_version")
    return df.groupBy(key).agg(latest_row.alias("_row")).select("_row.*")


def find_compaction_start(
    live_versions: Sequence[Version], max_changes: int = MAX_CHANGES
) -> int | None:
    """Return the index from which to compact `live_versions`, or None if `max_changes` is not exceeded.

    A version is rewritten only if the later versions combined have at least half as many rows. Each row is therefore
    rewritten a logarithmic number of times, and the base snapshot only after substantial changes.
    """
    if len(live_versions) - 1 <= max_changes:
        return None
    row_counts = [version.read().count() for version in live_versions]
    start = len(live_versions) - 2
    while start > 0 and 2 * sum(row_counts[start:]) >= row_counts[start - 1]:
        start -= 1
    return start
