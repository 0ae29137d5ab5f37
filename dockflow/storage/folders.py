"""Lightweight metadata operations on any file system that Spark can read."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


def glob_literal(text: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def is_workspace(path: str) -> bool:
    """Return whether a path is a `Folder.workspace`, which its writer may delete at any time."""
    return bool(re.fullmatch(r"\.[0-9a-f]{32}\.drafts", posixpath.basename(path)))


class FolderEntry(NamedTuple):
    """A relative path with, for files only, size in bytes and modification time in nanoseconds."""

    path: str
    length: int | None = None
    modified: int | None = None


class Folder:
    """A folder accessed through the same Hadoop FileSystem client as Spark's own I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._to_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._to_path(self.uri))

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists at the given relative path."""
        return self._files.exists(self._child(name))

    def names_in(self, subfolder: str) -> list[str]:
        """Return the sorted entry names of a subfolder."""
        statuses = self._files.listStatus(self._child(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def entries(self, name: str) -> list[FolderEntry]:
        """List a subfolder's entries, including hidden ones, or the single entry for a file."""

        def to_entry(path: str, status) -> FolderEntry:
            if status.isDirectory():
                return FolderEntry(path)
            return FolderEntry(
                path, status.getLen(), status.getModificationTime() * 1_000_000
            )

        path_status = self._files.getFileStatus(self._child(name))
        if not path_status.isDirectory():
            return [to_entry(name, path_status)]
        children = self._files.listStatus(self._child(name))
        return [
            to_entry(posixpath.join(name, s.getPath().getName()), s) for s in children
        ]

    def bytes_in(self, subfolder: str) -> int:
        """Return the total size in bytes of all files under a subfolder, recursively."""
        return self._files.getContentSummary(self._child(subfolder)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name} was created by another writer")

    @contextmanager
    def workspace(self) -> Iterator[str]:
        """Create a temporary staging subfolder, yield its name, and delete it on exit."""
        name = f".{uuid4().hex}.drafts"
        self._files.mkdirs(self._child(name))
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def publish_draft(self, staged_path: str, name: str) -> None:
        """Rename a staged file to its final path. If the store refuses, nothing is deleted."""
        self._files.mkdirs(self._child(name).getParent())
        if not self._files.rename(self._child(staged_path), self._child(name)):
            raise FileExistsError(f"{self.uri}/{name} is taken")

    def _child(self, name: str):
        return self._to_path(f"{self.uri}/{name}")
