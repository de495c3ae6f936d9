"""File utilities for any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, path: str) -> bool:
        """Check whether `path` is inside this directory, comparing fully qualified URIs."""
        candidate = self._path_class(path)
        candidate = (
            candidate.getFileSystem(self._fs.getConf()).makeQualified(candidate).toUri()
        )
        root_uri = self._fs.makeQualified(self._root).toUri()
        return not root_uri.relativize(candidate).isAbsolute()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self.child(name)))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob."""
        matches = self._fs.globStatus(self._path_class(self.child(pattern)))
        return [match.getPath().getName() for match in matches or []]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob, without fetching the others from the JVM."""
        matches = self._fs.globStatus(self._path_class(self.child(pattern)))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path_class(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, or raise `FileExistsError` if it already exists."""
        temp_path = self._path_class(self.child(f".{uuid.uuid4().hex}.draft"))
        target_path = self._path_class(self.child(name))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.child(name))


class OwnedFolder(Folder):
    """A new, uniquely named directory. Only these are deleted, as this run owns their contents."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._fs.mkdirs(self._root)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._root)
        self._fs.delete(self._root, True)

    def remove_child(self, name: str) -> None:
        self._fs.delete(self._path_class(self.child(name)), True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._root)
