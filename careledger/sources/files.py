"""Lightweight file operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop file system path, for marker files and directory listings. Use DataFrames for table data.

    Set ``escaped`` for a percent-encoded URI, the form in which Spark reports a DataFrame's input files.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, escaped: bool = False
    ) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
            unquote(path) if escaped else str(path)
        )
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def overlaps(self, other: SharedPath) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        return f"{self}/".startswith(f"{other}/") or f"{other}/".startswith(f"{self}/")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._text)
        statuses = self._system.globStatus(
            SharedPath(self._spark, f"{escaped_path}/{pattern}")._path
        )
        return [status.getPath().toString() for status in statuses or ()]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def version(self) -> str:
        """Return a fingerprint that changes when files under this path are added, removed or rewritten."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return f"{self} {summary.getFileCount()} {summary.getLength()} {modified_at}"

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        """Create or overwrite a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
