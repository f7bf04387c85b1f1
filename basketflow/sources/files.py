"""File operations through the Hadoop FileSystem API, so that any path Spark can read is supported."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class FileEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool


class FileSystem:
    """A wrapper around the Hadoop file system for `location`. Not used to read or write table rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._hadoop = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._hadoop.exists(self._path(path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List the direct children of `folder`, sorted by name. A missing folder gives an empty list."""
        if not self.exists(folder):
            return []
        statuses = self._hadoop.listStatus(self._path(folder))
        return sorted(
            FileEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

    def has_entry_starting(self, folder: str, prefix: str) -> bool:
        """Return whether any entry in `folder` has a name that starts with `prefix`."""
        return bool(
            self._hadoop.globStatus(
                self._path(f"{literal_path(folder)}/{literal_path(prefix)}*")
            )
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and any missing parents."""
        self._hadoop.mkdirs(self._path(path))

    def make_empty_file(self, path: str) -> None:
        """Create a zero-byte file at `path` if none exists."""
        self._hadoop.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        if self.exists(target):
            raise FileExistsError(target)
        target_path = self._path(target)
        self._hadoop.mkdirs(target_path.getParent())
        if not self._hadoop.rename(self._path(source), target_path):
            raise OSError(f"cannot move {source} to {target}")

    def copy_from(self, source_fs: FileSystem, path: str, target: str) -> None:
        """Copy a file from `source_fs` to this file system. An existing target is never overwritten."""
        copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            source_fs._hadoop,
            self._path(path),
            self._hadoop,
            self._path(target),
            False,
            False,
            self._settings,
        )


class TemporaryFolder(FileSystem):
    """A uniquely named folder under `parent`, deleted when the application exits. Nothing else is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/table-{uuid.uuid4().hex}"
        self.make_folder(self.path)
        self._hadoop.deleteOnExit(self._path(self.path))

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._hadoop.cancelDeleteOnExit(self._path(self.path))
        self._hadoop.delete(self._path(self.path), True)


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers would treat '[1]' or '*' as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
