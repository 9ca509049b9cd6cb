"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class StoragePath:
    """A fully qualified path on a Hadoop file system. Intended for config and marker files, not for data."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def count_entries(self, prefixes: Sequence[str] = ("",)) -> int:
        """Count the entries in this directory whose names start with any of the prefixes."""
        return len(self._entries(prefixes))

    def last_name(self, prefix: str) -> str | None:
        """Return the lexicographically last entry name with this prefix, or None if nothing matches."""
        entries = self._entries([prefix])
        return entries[-1].getPath().getName() if entries else None

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8-sig")

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write. It must not already exist."""
        temp_path = self._path.getParent().suffix(f"/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another run")

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create this directory, which must not already exist, and return a callback that deletes it.

        If the callback is never called, the directory is deleted when the application exits.
        """
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

        def cleanup() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return cleanup

    def _entries(self, prefixes: Sequence[str]) -> Sequence:
        """Return matching entries sorted by name. They stay in the JVM because the listing can be very large."""
        pattern = f"{escape_glob(self._text)}/{{{','.join(prefixes)}}}*"
        return self._files.globStatus(self._hadoop_path(pattern)) or ()

    def _hadoop_path(self, location: str):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(location)
