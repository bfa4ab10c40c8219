"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import os
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FolderUsage(NamedTuple):
    """The file count and total size of a folder, including subfolders."""

    files: int
    bytes: int


class Folder:
    """A file system path that supports inspection and marker files, but not deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def usage(self) -> FolderUsage:
        """Return the number of files under this path and their total size in bytes."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return FolderUsage(summary.getFileCount(), summary.getLength())

    def mark(self, marker: str) -> None:
        """Create an empty marker file with the given name in this folder."""
        self._file_system.createNewFile((self / marker)._hadoop_path)

    def children(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses or ())

    @cached_property
    def uri(self) -> str:
        """The canonical, fully qualified URI, with dot segments and local symlinks resolved."""
        qualified_path = self._file_system.makeQualified(self._hadoop_path)
        if qualified_path.toUri().getScheme() == "file":
            return f"file://{os.path.realpath(qualified_path.toUri().getPath())}"
        return qualified_path.toString()

    def holds(self, other: Folder) -> bool:
        """Return whether `other` is this path or a descendant, comparing canonical URIs."""
        return f"{other.uri}/".startswith(f"{self.uri}/")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Folder):
    """A folder with a unique random name. It has no pre-existing files, so it is safe to delete."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)
