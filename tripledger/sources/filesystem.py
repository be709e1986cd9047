"""Basic file operations for any Hadoop-compatible file system accessible to Spark."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._fs.exists(self._child(relative_path))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names directly under ``subdir``, or ``[]`` if it is missing."""
        if not self.exists(subdir):
            return []
        entries = self._fs.listStatus(self._child(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it exists."""
        target_path = self._child(relative_path)
        temp_path = self._child(f"{relative_path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{relative_path}")

    def _child(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")


class TemporaryFolder(Folder):
    """A uniquely named directory under ``parent_dir``, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        super().__init__(spark, f"{parent_dir.rstrip('/')}/staging-{uuid4().hex}")

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._fs.delete(self._hadoop_path(self.path), True)
