"""File operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    size: int
    modified_ms: int


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, path: str) -> Iterator[str]:
        """List the names visible to Spark: the file itself, a folder's non-hidden children, or nothing if missing."""
        return (name for name, _ in self._visible(path))

    def entries(self, path: str) -> list[FileEntry]:
        """Return the same listing as ``names``, sorted by name, with sizes and modification times."""
        return sorted(
            FileEntry(name, item.getLen(), item.getModificationTime())
            for name, item in self._visible(path)
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def set_modified(self, path: str, modified_ms: int) -> None:
        self._fs.setTimes(self._path(path), modified_ms, -1)

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> bytes:
        """Return the first line of a file as bytes, without reading the rest."""
        stream = self._fs.open(self._path(path))
        try:
            return (stream.readLine() or "").encode("latin-1")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _visible(self, path: str) -> Iterator[tuple[str, JavaObject]]:
        for status in (
            self._fs.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status
