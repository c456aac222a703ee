"""Basic file operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory, identified by a local path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def signature(self) -> tuple[str, int, int, int]:
        """Return the URI, size in bytes, file count and modification time, for change detection."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return self.uri, summary.getLength(), summary.getFileCount(), modified_at

    def create_folder(self) -> "Location":
        """Create this directory if it does not exist, and return it."""
        if not self.exists():
            self._system.mkdirs(self._path)
        return self

    @contextmanager
    def temporary_folder(self) -> Iterator["Location"]:
        """Yield a temporary subdirectory and delete it on exit. Nothing else is ever deleted."""
        temp_dir = self / f"scratch-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._system.delete(temp_dir._path, True)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with ``text``. Fails if it already exists."""
        parent_dir, name = self.uri.rsplit("/", 1)
        temp_file = Location(self._spark, f"{parent_dir}/_{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``. Fails if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
