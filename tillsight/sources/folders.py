"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def children(self, folder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._path(folder)
        entries = self._files.listStatus(path) if self._files.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small file. If it exists, return False without overwriting it."""
        target = self._path(name)
        temp_path = target.suffix(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target) and self._files.rename(temp_path, target)

    def put_in_place(self, staged: str, name: str, archive: str) -> bool:
        """Rename `staged` to `name`, first moving any existing target to `archive`."""
        target = self._path(name)
        is_available = not self._files.exists(target) or self._files.rename(
            target, self._path(archive)
        )
        return is_available and self._files.rename(self._path(staged), target)

    def _path(self, relative_path: str) -> JavaObject:
        return self._as_path(f"{self.location}/{relative_path}")


def get_file_status(spark: SparkSession, uri: str) -> tuple[str, int, int]:
    """Return a file's path, modification time in epoch milliseconds, and size in bytes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    return status.getPath().toString(), status.getModificationTime(), status.getLen()
