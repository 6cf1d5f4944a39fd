"""File utilities for any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

_LISTING_TASKS = 64


class Location:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def hidden_paths(self) -> Iterator[str]:
        """Recursively yield the files and folders that Spark readers skip: those named _* or .*."""
        parent_glob = self
        while self._matches(parent_glob / "*"):
            yield from (
                status.getPath().toString()
                for status in self._matches(parent_glob / "[_.]*")
            )
            parent_glob /= "[!_.]*"

    def _matches(self, pattern: Location):
        return self._file_system.globStatus(pattern._hadoop_path) or []

    def signature(self) -> str:
        """Return a fingerprint that changes whenever a file at this location is added, removed or rewritten."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        status = self._file_system.getFileStatus(self._hadoop_path)
        if status.isFile():
            return f"{status.getPath().toString()} bytes={status.getLen()} modified={status.getModificationTime()}"
        # Spark lists large folders in parallel and only opens files if the content column is selected.
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).coalesce(_LISTING_TASKS)
        [[count, digest]] = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).collect()
        return f"{status.getPath().toString()} files={count} digest={digest}"

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path.suffix(f".draft-{uuid.uuid4().hex[:8]}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path):
            raise OSError(f"could not create {self.path}")

    def create_temporary_folder(self) -> None:
        """Create this folder, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"could not create {self.path}")
        self._file_system.deleteOnExit(self._hadoop_path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[Location]:
        """Create a randomly named subfolder, and delete only that subfolder when the context exits."""
        folder = self / uuid.uuid4().hex
        folder.create_temporary_folder()
        try:
            yield folder
        finally:
            folder._file_system.delete(folder._hadoop_path, True)
            folder._file_system.cancelDeleteOnExit(folder._hadoop_path)
