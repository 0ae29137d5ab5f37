"""The interface for routes: storage backends that list, read and write the files in a folder.

Paths are always relative to the folder, so results do not depend on where it is mounted.
"""

import io
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# File size in bytes and modification time in nanoseconds. Both are null for a folder.
LISTING_SCHEMA = "path string, length long, modified long"

# Opens the file described by a listing row. Called inside a task.
Opener = Callable[[dict], AbstractContextManager[BinaryIO]]


class StorageError(RuntimeError):
    """A storage I/O failure. Unlike file corruption, it fails the task so that Spark retries it."""


class FileSizeStats(NamedTuple):
    """The file count and the total and maximum file sizes in bytes."""

    files: int
    total: int
    largest: int


@dataclass(frozen=True)
class Route(ABC):
    """A backend that lists, reads and writes files under ``root``, a qualified Hadoop path."""

    spark: SparkSession
    root: str

    @abstractmethod
    def entries(
        self, paths: DataFrame, suffix: str, recursive: bool
    ) -> Iterator[DataFrame]:
        """List each ``path``: the file itself, or the files ending in ``suffix`` if it is a folder.

        Yields one or more batches with `LISTING_SCHEMA`. If ``recursive`` is set, subfolders are
        either traversed or returned as rows for the caller to list.
        """

    @abstractmethod
    def for_tasks(self, listing: DataFrame, sizes: FileSizeStats) -> DataFrame:
        """Prepare every row of a listing for `opener`, in task-sized partitions."""

    @abstractmethod
    def opener(self) -> Opener:
        """Return a serializable function that opens a file as a seekable stream."""

    @abstractmethod
    def write(self, files: DataFrame) -> None:
        """Write rows of ``path`` and ``content`` as files, publishing each only once complete."""


def validate_relative_path(path: str) -> None:
    """Reject a relative path that could escape its root folder."""
    if ".." in path.split("/"):
        raise ValueError(f"{path!r} would lie outside the target folder")


def open_content(row: dict) -> BinaryIO:
    """Open a row's inline ``content`` as a stream. Implements `Opener`."""
    return io.BytesIO(row["content"])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, since each may hold a large file."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
