"""File utilities for any Hadoop file system accessible from the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._make_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._files.exists(self._locate(relative_path))

    def names_in(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.has(relative_path):
            return []
        entries = self._files.listStatus(self._locate(relative_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._locate(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if the path exists."""
        target_path = self._locate(relative_path)
        temp_path = self._make_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _locate(self, relative_path: str):
        return self._make_path(f"{self.path}/{relative_path}")
