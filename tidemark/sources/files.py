"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._root).toString()

    def matching(self, pattern: str) -> set[str]:
        """Return the relative paths that match a glob pattern."""
        escaped_root = re.sub(r"([*?\[\]{}\\])", r"\\\1", self._root.toString())
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return {
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        }

    def holding(self, pattern: str) -> set[str]:
        """Return the relative parent directories of the paths that match a glob pattern."""
        return {posixpath.dirname(path) for path in self.matching(pattern)}

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of the files under a relative path."""
        return self._files.getContentSummary(
            self._hadoop_path(self._root, relative_path)
        ).getLength()

    def move(self, source: str, target: str) -> None:
        """Move a file from one relative path to another."""
        if not self._files.rename(
            *(self._hadoop_path(self._root, path) for path in (source, target))
        ):
            raise OSError(f"could not move {source} to {target} in {self.uri}")

    def write_note(self, relative_path: str, text: str) -> None:
        """Write a small text file at a relative path."""
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        stream = self._files.create(self._hadoop_path(self._root, relative_path))
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_note(self, relative_path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        path = self._hadoop_path(self._root, relative_path)
        if not self._files.exists(path):
            return ""
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
