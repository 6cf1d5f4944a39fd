"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are written to shared storage so they survive executor loss. Each application creates its
own folder, which is deleted on exit. A job that writes out its result can use `scratch_scope` to clean up its
intermediate tables earlier.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Compression codec for intermediate tables with one row per sale.
HIGH_COMPRESSION_CODEC = "zstd"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_roots_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch folder, creating it on first use."""
    shared_folder = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _scratch_roots_lock:
        if cache_key not in _scratch_roots:
            root = Location(spark, shared_folder) / f"tillroll-{uuid.uuid4().hex}"
            root.create_temporary_folder()
            _scratch_roots[cache_key] = root.path
        return _scratch_roots[cache_key]


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique scratch path."""
    return f"{_scope_folder.get() or get_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. DataFrames that read them must not be used afterwards."""
    with Location(spark, get_scratch_root(spark)).temporary_subfolder() as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, truncating the lineage.

    Unlike `checkpoint()`, Parquet supports column pruning in later scans and gives the planner size statistics.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, label)
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
