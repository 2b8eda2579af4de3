"""Hadoop file system helpers for storage paths and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from functools import cached_property
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark writes this marker to the output folder once a write has committed.
SUCCESS_MARKER = "_SUCCESS"


class StoragePath:
    """A path on any Hadoop-compatible file system, with file operations that Spark's API lacks."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, child: str) -> StoragePath:
        path = StoragePath(self._spark, f"{self.uri}/{child}")
        path._file_system = self._file_system
        return path

    def __repr__(self) -> str:
        return self.uri

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._file_system.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether this folder contains Spark's ``_SUCCESS`` marker."""
        return (self / SUCCESS_MARKER).exists()

    def matches(self, pattern: str) -> list[PurePosixPath]:
        """List the files and folders under this path that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._path)
        return [PurePosixPath(status.getPath().toString()) for status in statuses or ()]

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file with ``text``. Intended for small files."""
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self) -> CreatedFolder | None:
        """Create this folder and return a handle for deleting it, or ``None`` if it already exists."""
        if self.exists():
            return None
        self._file_system.mkdirs(self._path)
        return CreatedFolder(self._spark, self.uri)


class CreatedFolder(StoragePath):
    """A folder created by the current run. Only these folders can be deleted."""

    def remove(self) -> None:
        """Recursively delete the folder immediately."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Recursively delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> CreatedFolder:
    """A new folder that every executor can reach, inside the one ``spark.checkpoint.dir`` names.

    Without that setting only a local session may fall back on the machine's temporary folder.
    """
    sc = spark.sparkContext
    base_path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not base_path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_path = tempfile.gettempdir()
    return (
        StoragePath(spark, base_path) / f"chartlake-{purpose}-{uuid.uuid4().hex}"
    ).create_folder()
