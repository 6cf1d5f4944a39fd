"""Output tables that change whole or not at all.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Here each write goes to a new
folder inside the table's, and counts only once its manifest has been written::

    <table>/v00000002-5f0c9a1e/rows/*.parquet
    <table>/manifests/00000002.json

Readers take the highest manifest, so they never see a stopped or running write. Manifests are numbered without gaps
and name the earlier versions that they build on, so a reader never lists the table, however long its history. No
data is renamed or deleted, which makes this safe on object stores. A table has one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.sources.files import Location

ROWS = "rows"
# The note that lists columns which a writer keeps for itself, and which `read_table` leaves out.
HIDDEN_COLUMNS = "hidden_columns"
# The note that lists columns which a table's own reader joins from side tables, unless the rows hold them.
JOINED_COLUMNS = "joined_columns"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]{8}")


class TableNotFound(FileNotFoundError):
    """No write to the table has finished."""


@dataclass(frozen=True)
class Version:
    """One finished write: its rows, any side tables stored with them, and the writer's notes.

    A version that `builds_on` earlier ones, given by number, holds only what has changed since.
    """

    table: Location
    number: int
    name: str
    schemas: Mapping[str, Any]
    notes: Mapping[str, Any]
    builds_on: Sequence[int]

    def path(self, part: str = ROWS) -> str:
        """The plain Parquet folder of the rows or of a side table."""
        return (self.table / self.name / part).path

    def read(self, part: str = ROWS) -> DataFrame:
        return self.table.spark.read.schema(
            StructType.fromJson(self.schemas[part])
        ).parquet(self.path(part))


def _get_manifest_location(table: Location, number: int) -> Location:
    return table / "manifests" / f"{number:08d}.json"


def _load_version(table: Location, number: int) -> Version:
    return Version(
        table, number, **json.loads(_get_manifest_location(table, number).read_text())
    )


def _find_latest_version_number(table: Location) -> int:
    """The number of finished writes, found by doubling and halving."""
    missing = 1
    while _get_manifest_location(table, missing).exists():
        missing *= 2
    unknown = range(missing // 2 + 1, missing)
    return missing // 2 + bisect_left(
        unknown,
        True,
        key=lambda number: not _get_manifest_location(table, number).exists(),
    )


def publish_version(
    rows: DataFrame,
    table: str,
    *,
    sides: Mapping[str, DataFrame] | None = None,
    notes: Mapping[str, Any] | None = None,
    builds_on: Sequence[Version] = (),
    codec: str | None = None,
) -> Version:
    """Store `rows` as the table's next version. `sides` and `notes` become visible in the same step."""
    location = Location(rows.sparkSession, table)
    number = _find_latest_version_number(location) + 1
    parts = {ROWS: rows, **(sides or {})}
    manifest = {
        "name": f"v{number:08d}-{uuid.uuid4().hex[:8]}",
        "schemas": {part: frame.schema.jsonValue() for part, frame in parts.items()},
        "notes": dict(notes or {}),
        "builds_on": [version.number for version in builds_on],
    }
    version = Version(location, number, **manifest)
    writes = [
        partial(frame.write.parquet, version.path(part), compression=codec)
        for part, frame in parts.items()
    ]
    run_concurrently(rows.sparkSession, writes)
    if _get_manifest_location(location, number).exists():
        raise FileExistsError(f"another job has written to {table} meanwhile")
    _get_manifest_location(location, number).write_text(json.dumps(manifest))
    return version


def find_latest_version(spark: SparkSession, table: str) -> Version | None:
    """The table's current version, or None if no write has finished."""
    location = Location(spark, table)
    number = _find_latest_version_number(location)
    return _load_version(location, number) if number else None


def latest(spark: SparkSession, table: str) -> Version:
    """The table's current version."""
    version = find_latest_version(spark, table)
    if version is None:
        raise TableNotFound(table)
    return version


def get_live_versions(spark: SparkSession, table: str) -> list[Version]:
    """The versions that a reader needs, oldest first: a complete one, and any later ones with changes only."""
    current = latest(spark, table)
    return [
        *(_load_version(current.table, number) for number in current.builds_on),
        current,
    ]


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """The folders that no new reader will use. A retention job may delete them once the old readers are done."""
    live = get_live_versions(spark, table)
    location = live[-1].table
    in_use = {version.name for version in live}
    found = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, location.child_names()))
    return [
        (location / name[0]).path
        for name in found
        if int(name[1]) <= live[-1].number and name[0] not in in_use
    ]


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The table's current rows. The result keeps showing them after later writes."""
    version = latest(spark, table)
    if version.builds_on:
        raise ValueError(
            f"{table} is updated by a stream or by deliveries; use the `read` function of its job"
        )
    rows = version.read()
    if set(version.notes.get(JOINED_COLUMNS, ())) - set(rows.columns):
        raise ValueError(
            f"{table} keeps some columns in a side table; use the `read` function of its job"
        )
    return rows.drop(*version.notes.get(HIDDEN_COLUMNS, ()))
