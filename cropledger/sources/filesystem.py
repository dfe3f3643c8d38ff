"""Basic file operations for any file system that Spark is configured to use."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem API for directory listings and small text files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def age(self, path: str) -> timedelta:
        """Return the time since a file was last modified."""
        modified_at = (
            self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000
        )
        return timedelta(seconds=max(time.time() - modified_at, 0))

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of ``folder``, including subfolders."""
        summary = self._fs.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller created."""
        self._fs.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique folder path under the root and delete only that folder on exit."""
        folder = f"{self._root}/{prefix}-{uuid4().hex}"
        try:
            yield folder
        finally:
            self.remove(folder)
