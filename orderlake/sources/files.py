"""Helpers for marker files and run metadata on any file system configured for the session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def join(base: str | os.PathLike[str], *parts: str) -> str:
    """Append ``parts`` to a base path or URI."""
    return "/".join([os.fspath(base).rstrip("/"), *parts])


class Location:
    """A path on a Hadoop file system. Intended for a few small metadata files, not for data I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching the glob ``pattern``, or None."""
        statuses = self._system.globStatus(self._path.suffix(f"/{pattern}"))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def root(self) -> str:
        """Return the fully qualified root of this path's file system."""
        return self._system.makeQualified(self._hadoop.Path("/")).toString()

    def files_named(self, pattern: str) -> dict[str, int]:
        """Return sizes by path for files matching ``pattern`` at or directly under this glob."""
        name_filter = self._hadoop.GlobFilter(pattern)
        return {
            status.getPath().toString(): status.getLen()
            for glob in (self._path, self._path.suffix(f"/{pattern}"))
            for status in self._system.globStatus(glob, name_filter) or []
            if status.isFile()
        }

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path is missing."""
        if not self.exists():
            return None
        return self._system.getFileStatus(self._path).getModificationTime()

    def move_to(self, target: Location) -> None:
        """Move this file to ``target`` on the same file system."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.qualified()} to {target.qualified()}")

    def read_text(self) -> str:
        """Return the file's text, or an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A new, randomly named directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join(parent, uuid.uuid4().hex)
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
