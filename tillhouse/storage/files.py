"""Directory listing and small text file I/O on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for `location`, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` exists and is a file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they don't exist."""
        self._system.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on application exit. Raise `FileExistsError` if the path exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._system.deleteOnExit(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        qualified_path = self._system.makeQualified(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(qualified_path)
        )
        # Fetch the listing as a single "{a,b}" string: iterating over the JVM array takes several Py4J calls per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(f",{listing[1:-1]}".split(f",{qualified_path.toString()}/")[1:])

    def read_text(self, path: str) -> str:
        """Read the full contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if the path exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
