"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class RootedFileSystem:
    """Hadoop FileSystem wrapper that resolves paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def url(self, path: str) -> str:
        return f"{self.root}/{path}"

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, regardless of how the root was specified."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.url(path))

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def make_root(self) -> str:
        """Create the root directory if it is missing, and return its fully qualified URI."""
        self._fs.mkdirs(self._path(""))
        return self.uri("")

    def remove_at_exit(self, path: str) -> None:
        """Create a directory that is deleted recursively when the application exits."""
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))

    def _path(self, path: str):
        return self._path_class(self.url(path))
