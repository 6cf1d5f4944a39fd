from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col, raise_error, when

from tests.helpers import stop_before_commit, collect_tuples, write_parquet
from tillroll.concurrency import run_concurrently
from tillroll.queries import dataset
from tillroll.sources import scratch, tables
from tillroll.sources.catalog import (
    TableExistsError,
    create_named_table,
    query_named_table,
    register_named_table,
)
from tillroll.sources.files import Location


def test_publishing_new_version_preserves_reader_snapshot(spark, tmp_path):
    table_path = str(tmp_path / "figures")
    tables.publish_version(spark.range(3), table_path)
    snapshot_df = tables.read_table(spark, table_path)
    tables.publish_version(
        spark.range(5),
        table_path,
        sides={"extra": spark.range(1)},
        notes={"day": "Monday"},
    )
    latest_version = tables.latest(spark, table_path)
    assert (
        snapshot_df.count(),
        latest_version.read().count(),
        latest_version.read("extra").count(),
    ) == (3, 5, 1)
    assert latest_version.notes == {"day": "Monday"}


def test_uncommitted_write_is_not_visible(spark, tmp_path, monkeypatch):
    table_path = str(tmp_path / "figures")
    with stop_before_commit(monkeypatch, "figures"):
        tables.publish_version(spark.range(1), table_path)
    [uncommitted_dir] = Path(table_path).iterdir()
    with pytest.raises(tables.TableNotFound):
        tables.read_table(spark, table_path)

    tables.publish_version(spark.range(2), table_path)
    with stop_before_commit(monkeypatch, "figures"):
        tables.publish_version(spark.range(3), table_path)
    assert tables.read_table(spark, table_path).count() == 2
    assert tables.list_superseded_folders(spark, table_path) == [str(uncommitted_dir)]


def test_create_named_table_is_atomic_and_never_overwrites(spark, tmp_path):
    failing_df = spark.range(8).filter(
        when(col("id") == 7, raise_error("disk full")).isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        create_named_table(failing_df, "kept_once", str(tmp_path))
    assert not spark.catalog.tableExists("kept_once")

    create_named_table(spark.range(2), "kept_once", str(tmp_path))
    dirs_before = set(tmp_path.iterdir())
    with pytest.raises(TableExistsError):
        create_named_table(spark.range(9), "kept_once", str(tmp_path))
    assert set(tmp_path.iterdir()) == dirs_before
    assert collect_tuples(spark.sql("SELECT count(*) FROM kept_once")) == [(2,)]


def test_named_table_persists_after_catalog_entry_is_dropped(spark, tmp_path):
    warehouse_dir = str(tmp_path)
    create_named_table(spark.range(3), "lasting", warehouse_dir)
    spark.sql("DROP TABLE lasting")
    files_before = set(tmp_path.rglob("*"))

    with pytest.raises(TableExistsError):
        create_named_table(spark.range(9), "Lasting", warehouse_dir)
    with pytest.raises(ParseException):
        query_named_table(
            spark, "lasting", warehouse_dir, "INSERT INTO lasting VALUES (7)"
        )
    with pytest.raises(tables.TableNotFound):
        query_named_table(spark, "other", warehouse_dir, "SELECT 1")
    statement = "WITH even AS (SELECT * FROM lasting WHERE id % 2 = 0) SELECT id FROM even ORDER BY id DESC;"
    assert collect_tuples(
        query_named_table(spark, "lasting", warehouse_dir, statement)
    ) == [(2,), (0,)]
    assert register_named_table(spark, "lasting", warehouse_dir).count() == 3
    assert set(tmp_path.rglob("*")) == files_before


def test_finds_latest_version_without_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Location, "child_names")
    tables.publish_version(spark.range(1), str(tmp_path))
    manifest = (tmp_path / "manifests" / "00000001.json").read_text()
    for version_number in range(2, 19):
        (tmp_path / "manifests" / f"{version_number:08d}.json").write_text(manifest)
        assert tables.latest(spark, str(tmp_path)).number == version_number


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return Location(
            spark,
            scratch.materialize(
                spark.range(1, numPartitions=1), "numbers"
            ).inputFiles()[0],
        )

    existing_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = run_concurrently(spark, [write_scratch_file, write_scratch_file])
        assert all(file.exists() for file in scoped_files)
    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not any(file.exists() for file in scoped_files)
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = scratch.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)


def test_cleaned_sales_are_cached_until_raw_table_changes(spark, tmp_path):
    write_parquet(
        tmp_path / dataset.RAW_SALES / "monday.parquet", [{"transaction_id": 1}]
    )
    initial_df = dataset.cleaned_sales(spark, str(tmp_path))
    assert (
        dataset.cleaned_sales(spark, str(tmp_path)).inputFiles()
        == initial_df.inputFiles()
    )

    write_parquet(
        tmp_path / dataset.RAW_SALES / "tuesday.parquet", [{"transaction_id": 2}]
    )
    assert (
        initial_df.count(),
        dataset.cleaned_sales(spark, str(tmp_path)).count(),
    ) == (1, 2)
