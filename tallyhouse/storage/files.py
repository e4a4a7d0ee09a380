"""Small-file I/O through the Hadoop FileSystem API, for any path Spark can write to (local, HDFS, object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, so that every process resolves it to the same location."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")


class ManagedFolder(Files):
    """A new, uniquely named directory under ``parent``. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.name = f"work-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Recursively delete this directory and its contents."""
        self._system.delete(self._path(self.path), True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._system.deleteOnExit(self._path(self.path))
