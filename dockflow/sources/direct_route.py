"""List, read and write files directly on the executors using PyArrow file systems.

Only file metadata is shuffled and contents are streamed, so there is no limit on file count or
size. However, PyArrow does not use Spark's Hadoop configuration: executors must be able to access
the storage with the credentials and settings in their own environment.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.session import small_arrow_batches
from dockflow.sources.routes import (
    LISTING_SCHEMA,
    Opener,
    Route,
    FileSizeStats,
    StorageError,
    validate_relative_path,
    rows_of,
)
from dockflow.storage.folders import is_workspace

# A task lists this many folders and returns any remaining ones for redistribution.
FOLDERS_PER_TASK = 500
# Compressed crawl data is expensive to process, so tasks get far fewer bytes than in a table scan.
BYTES_PER_TASK = 32 << 20
# Limits the number of paths that one task sorts when assigning files to partitions.
FILES_PER_LANE = 1_000_000

# Estimated cost of opening a file, expressed in bytes read.
_OPENING_BYTES = 4096
_READ_BYTES = 4 << 20


class DirectRoute(Route):
    """Direct file access for local and mounted folders, and for stores enabled in the session."""

    def entries(
        self, paths: DataFrame, suffix: str, recursive: bool
    ) -> Iterator[DataFrame]:
        root = self._arrow_uri()
        yield paths.mapInArrow(
            lambda batches: _walk(root, suffix, recursive, batches), LISTING_SCHEMA
        )

    def for_tasks(self, listing: DataFrame, sizes: FileSizeStats) -> DataFrame:
        """Repartition files so that tasks get roughly equal bytes, even if file sizes are skewed.

        Files are sorted by descending size and their cumulative size is split into equal ranges.
        Each file goes to the range containing its midpoint. Large listings are hash-bucketed first.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            min(sizes.files, max(parallelism, ceil(sizes.total / BYTES_PER_TASK))), 1
        )
        num_buckets = max(ceil(sizes.files / FILES_PER_LANE), 1)
        tasks_per_bucket = ceil(num_tasks / num_buckets)

        bucket = F.pmod(F.hash("path"), F.lit(num_buckets))
        cost = F.col("length") + _OPENING_BYTES
        window = Window.partitionBy(bucket).orderBy(F.desc("length"), "path")
        midpoint = (
            F.sum(cost).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - cost / 2
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        task_id = bucket * tasks_per_bucket + (
            midpoint / F.sum(cost).over(full_window) * tasks_per_bucket
        ).cast("int")
        partitioned = listing.withColumn("task", task_id).repartitionById(
            num_buckets * tasks_per_bucket, "task"
        )
        return partitioned.drop("task")

    def opener(self) -> Opener:
        root, fs_cache = self._arrow_uri(), []

        @contextmanager
        def open_file(row: dict) -> Iterator[BinaryIO]:
            try:
                if not fs_cache:
                    fs_cache.extend(FileSystem.from_uri(root))
                file_system, base_path = fs_cache
                file = file_system.open_input_file(
                    posixpath.join(base_path, row["path"])
                )
            except OSError as error:
                raise StorageError(str(error)) from error
            with file:
                yield io.BufferedReader(
                    _StorageFileWrapper(file), min(file.size() + 1, _READ_BYTES)
                )

        return open_file

    def write(self, files: DataFrame) -> None:
        """Write each row's ``content`` to its ``path`` from the executors."""
        root = self._arrow_uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, base_path = FileSystem.from_uri(root)
            for batch in batches:
                for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                    _write_file(file_system, base_path, path, content.as_buffer())
                yield batch.select(["path"])

        written_paths = files.select("path", "content").mapInArrow(
            write_partition, "path string"
        )
        with small_arrow_batches(files.sparkSession):
            written_paths.write.format("noop").mode("append").save()

    def _arrow_uri(self) -> str:
        # Hadoop uses the s3a and s3n schemes, while Arrow expects s3.
        return re.sub(r"\As3[an]:", "s3:", quote(self.root, safe="/:@"))


class _StorageFileWrapper(io.RawIOBase):
    """Raises `StorageError` on storage failures to distinguish them from corrupt-data errors."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("cannot seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(num_bytes, self._position) if num_bytes > 0 else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _walk(
    root: str, suffix: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the input paths breadth-first up to a limit. Unvisited folders have a null length."""
    file_system, base_path = FileSystem.from_uri(root)
    base_path = posixpath.join(base_path, "")
    entry_type = pa.struct(
        {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
    )

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        relative_rows = [
            (path.removeprefix(base_path), *metadata) for path, *metadata in rows
        ]
        return pa.RecordBatch.from_struct_array(pa.array(relative_rows, entry_type))

    input_entries = file_system.get_file_info(
        [base_path + row["path"] for row in rows_of(batches)]
    )
    yield to_batch(
        [
            (entry.path, entry.size, entry.mtime_ns)
            for entry in input_entries
            if entry.is_file
        ]
    )
    folders = [entry.path for entry in input_entries if not entry.is_file]
    max_folders = max(FOLDERS_PER_TASK, len(folders))
    for num_listed, folder in enumerate(folders):
        if num_listed == max_folders:
            break
        entries = file_system.get_file_info(FileSelector(folder))
        if recursive:
            subfolders = (
                entry.path for entry in entries if entry.type == FileType.Directory
            )
            folders += [path for path in subfolders if not is_workspace(path)]
        files = (
            entry for entry in entries if entry.is_file and entry.path.endswith(suffix)
        )
        yield to_batch([(entry.path, entry.size, entry.mtime_ns) for entry in files])
    yield to_batch([(folder, None, None) for folder in folders[max_folders:]])


def _write_file(
    file_system: FileSystem, base_path: str, path: str, content: pa.Buffer
) -> None:
    validate_relative_path(path)
    destination = posixpath.normpath(f"{base_path}/{path}")
    parent = posixpath.dirname(destination)
    temp_path = f"{parent}/.{uuid4().hex}.draft"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, destination)
