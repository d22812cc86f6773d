"""File operations used by sinks, on any file system that Spark can write to."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for a given location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_settings = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._hadoop_settings)
        self._made_here: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of a path on any file system, including its scheme."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._hadoop_settings)
            .makeQualified(hadoop_path)
            .toString()
        )

    def names(self, folder: str, pattern: str) -> list[str]:
        """List the names in a directory that match a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(f"{folder}/{pattern}")) or []
        ]

    def last_number(self, path_fn: Callable[[int], str], last_known: int = 0) -> int:
        """Find the highest number among paths numbered consecutively from 1, without listing them; 0 if none."""
        stride = 1
        while stride:
            if self.exists(path_fn(last_known + stride)):
                last_known += stride
                stride *= 2
            else:
                stride //= 2
        return last_known

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path. Never overwrites an existing path."""
        if self.exists(path) or not self._fs.rename(
            self._path(staging_path), self._path(path)
        ):
            if self.exists(path):
                raise FileExistsError(f"Another writer has already published {path}")
            raise OSError(f"Could not rename {staging_path} to {path}")

    def fresh_path(self, folder: str) -> str:
        """Return a new unique path in a directory."""
        path = f"{folder}/{uuid.uuid4().hex}"
        self._made_here.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a path returned by this instance's `fresh_path`, or a direct child of one. Ignore other paths."""
        if path in self._made_here or path.rpartition("/")[0] in self._made_here:
            self._made_here.discard(path)
            self._fs.delete(self._path(path), True)
