"""Directory utilities for any file system that Spark can access (HDFS, object stores, local disks)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._new_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.uri: str = self._location.toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def make(self) -> None:
        self._files.mkdirs(self._location)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match the glob pattern, relative to this directory."""
        matches = self._files.globStatus(self._new_path(self._location, pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.uri) + 1 :] for match in matches
        )

    def size_of(self, relative_path: str) -> int:
        """Return the total size in bytes of all files under ``relative_path``."""
        return self._files.getContentSummary(
            self._new_path(self._location, relative_path)
        ).getLength()


class TemporaryFolder(Folder):
    """A new directory created for this run and deleted when Spark exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        super().__init__(spark, f"{parent}/{name}")
        if self.exists():
            raise FileExistsError(self.uri)
        self.make()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
