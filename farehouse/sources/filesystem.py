"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def children(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each direct child of a folder, keyed by name."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._files.listStatus(self._path(folder))
        }

    def first_file(self, path: str, prefix: str) -> str | None:
        """Return `path` if it is a file, otherwise any file directly under it with the name prefix, or None."""
        if self._files.getFileStatus(self._path(path)).isFile():
            return path
        entries = self._files.listStatusIterator(self._path(path))
        while entries.hasNext():
            entry = entries.next()
            if entry.isFile() and (name := entry.getPath().getName()).startswith(
                prefix
            ):
                return f"{path}/{name}"
        return None

    def url(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI, matching Spark's `_metadata.file_path`."""
        qualified = self._files.makeQualified(self._path(path))
        return self._path(qualified.toString()).toUri().toString().rstrip("/")

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def make_scratch_folder(self, parent: str) -> str:
        """Create a unique folder under `parent`, deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/farehouse-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a unique folder under `parent`, deleted when the `with` block exits."""
        folder = self.make_scratch_folder(parent)
        try:
            yield folder
        finally:
            self.delete(folder)

    def delete(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths the caller created during this run."""
        self._files.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        destination = self._path(target)
        if self._files.exists(destination):
            raise FileExistsError(target)
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def merge(self, source: str, target: str) -> None:
        """Move a file or folder, recursively merging contents if the target folder already exists."""
        if not self.exists(target):
            self.move(source, target)
            return
        for name in self.children(source):
            self.merge(f"{source}/{name}", f"{target}/{name}")

    def read_bytes(self, path: str, last: int | None = None) -> bytes:
        """Read a small file in full, or only the trailing `last` bytes of a file of any size."""
        hadoop_path = self._path(path)
        with closing(self._files.open(hadoop_path)) as stream:
            if last:
                stream.seek(
                    max(0, self._files.getFileStatus(hadoop_path).getLen() - last)
                )
            return bytes(stream.readAllBytes())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if the path already exists."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(content)

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        self.write_bytes(temp_path, text.encode())
        self.move(temp_path, path)
