"""File access for any store Spark can read, using its configured mounts, endpoints and credentials.

File contents are read on the executors with Spark's ``binaryFile`` source. That source silently
skips empty files and files it considers hidden, so this module lists the folders itself, requests
each file by path, and validates the resulting row count. Contents are also written on the
executors, with Spark's text writer.

As with all Spark file sources, the paths pass through the driver. Each file is loaded fully into
memory by the task that reads it, which limits the file size to 2 GB.
"""

import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import batched, chain
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dockflow.sources.routes import (
    LISTING_SCHEMA,
    Opener,
    Route,
    FileSizeStats,
    StorageError,
    open_content,
    validate_relative_path,
)
from dockflow.sources.tables import create_local_dataframe
from dockflow.storage.folders import Folder, glob_literal, is_workspace
from dockflow.storage.scratch import new_scratch_path

# Maximum number of paths passed to Spark and broadcast in one batch.
FILES_PER_PORTION = 50_000
LARGEST_FILE = (1 << 31) - 1

_FOLDERS_AT_ONCE = 16
_HIDDEN_FROM_SPARK = re.compile(r"(?s)[._].*|.*\._COPYING_")


class HadoopRoute(Route):
    """The fallback route for folders that tasks cannot open directly."""

    def entries(
        self, paths: DataFrame, suffix: str, recursive: bool
    ) -> Iterator[DataFrame]:
        files = self._walk(
            (row.path for row in paths.toLocalIterator()), suffix, recursive
        )
        batches = batched(files, FILES_PER_PORTION)
        for batch in chain([next(batches, ())], batches):
            yield create_local_dataframe(self.spark, batch, LISTING_SCHEMA)

    def for_tasks(self, listing: DataFrame, sizes: FileSizeStats) -> DataFrame:
        """Add a ``content`` column. Spark bin-packs the files into tasks by size."""
        if sizes.largest > LARGEST_FILE:
            path = listing.where(F.col("length") == sizes.largest).first().path
            raise StorageError(
                f"{self.root}/{path} is too large for Hadoop; read it directly"
            )
        empty_files = listing.where("length = 0").withColumn("content", F.lit(b""))
        batches = batched(
            listing.where("length > 0").toLocalIterator(), FILES_PER_PORTION
        )
        scans = (
            self._with_contents(files, listing.schema.toDDL()) for files in batches
        )
        return reduce(DataFrame.unionByName, scans, empty_files)

    def opener(self) -> Opener:
        return open_content

    def write(self, files: DataFrame) -> None:
        """Write each file as a single-row text file, then validate its size and rename it.

        The text writer preserves a row's bytes but always appends a line separator. Files are
        therefore grouped by their last byte, which is stripped and used as the group's separator.
        """
        root = Folder(self.spark, self.root)
        partitioned = _partition_by_last_byte(files)
        last_bytes = partitioned.select("last_byte").dropna().distinct().collect()
        with root.workspace() as staging_dir, ThreadPoolExecutor(
            _FOLDERS_AT_ONCE
        ) as pool:
            for [last_byte] in last_bytes:
                group = partitioned.where(F.col("last_byte") == last_byte)
                writer = group.select(
                    "id", F.col("body").cast("string")
                ).write.partitionBy("id")
                writer.option("encoding", "ISO-8859-1").text(
                    f"{self.root}/{staging_dir}/{last_byte}",
                    compression="none",
                    lineSep=chr(last_byte),
                )
            for batch in batched(
                partitioned.drop("body").toLocalIterator(), FILES_PER_PORTION
            ):
                list(pool.map(partial(_publish, root, staging_dir), batch))

    def _walk(
        self, paths: Iterable[str], suffix: str, recursive: bool
    ) -> Iterator[tuple]:
        """Yield matching files, listing folders concurrently to hide storage latency."""
        root = Folder(self.spark, self.root)
        with ThreadPoolExecutor(_FOLDERS_AT_ONCE) as pool:
            for pending in map(list, batched(paths, _FOLDERS_AT_ONCE)):
                while requested_paths := pending[-_FOLDERS_AT_ONCE:]:
                    del pending[-_FOLDERS_AT_ONCE:]
                    for entry in chain.from_iterable(
                        pool.map(root.entries, requested_paths)
                    ):
                        if entry.length is None:
                            if recursive and not is_workspace(entry.path):
                                pending.append(entry.path)
                        elif (
                            entry.path.endswith(suffix) or entry.path in requested_paths
                        ):
                            yield entry

    def _with_contents(self, files: Sequence[Row], schema: str) -> DataFrame:
        """Add file contents, exposing hidden files through a ViewFs mount scoped to this scan."""
        mount = f"dockflow{uuid4().hex}"
        mount_links = {}
        uri_rows = []
        for index, file in enumerate(files):
            uri = posixpath.join(self.root, file.path)
            if _HIDDEN_FROM_SPARK.fullmatch(posixpath.basename(uri)):
                mount_links[f"fs.viewfs.mounttable.{mount}.link./{index}"] = quote(
                    uri, safe="/:@"
                )
                uri = f"viewfs://{mount}/{index}"
            uri_rows.append((uri, *file))

        strict_options = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
        reader = self.spark.read.options(
            recursiveFileLookup=True, **strict_options, **mount_links
        )
        scan = reader.load([glob_literal(uri) for uri, *_ in uri_rows], "binaryFile")
        metadata = F.broadcast(
            create_local_dataframe(self.spark, uri_rows, f"uri string, {schema}")
        )
        contents = scan.select(F.col("path").alias("uri"), "content").join(
            metadata, "uri"
        )
        # The count does not open any files.
        if (num_found := contents.count()) != len(files):
            raise StorageError(
                f"Spark reaches only {num_found} of {len(files)} files in {self.root}"
            )
        return contents.drop("uri")


def _partition_by_last_byte(files: DataFrame) -> DataFrame:
    """Materialize the files partitioned by ``last_byte`` to allow partition pruning."""
    length = F.length("content")
    split_df = files.select(
        "path",
        F.sha2("path", 256).alias("id"),
        length.alias("length"),
        F.substring("content", 1, length - 1).alias("body"),
        F.conv(F.hex(F.substring("content", -1, 1)), 16, 10)
        .try_cast("int")
        .alias("last_byte"),
    )
    scratch_path = new_scratch_path(files.sparkSession, "files")
    split_df.write.partitionBy("last_byte").parquet(scratch_path)
    return files.sparkSession.read.schema(split_df.schema).parquet(
        glob_literal(scratch_path)
    )


def _publish(root: Folder, drafts: str, file: Row) -> None:
    validate_relative_path(file.path)
    partition_dir = f"{drafts}/{file.last_byte}/id={file.id}"
    if file.length == 0:
        root.publish_text(f"{partition_dir}/empty", "")
    staged_files = root.entries(partition_dir)
    if [entry.length for entry in staged_files] != [file.length]:
        raise StorageError(
            f"{file.path} was not written as one file of {file.length} bytes"
        )
    root.publish_draft(staged_files[0].path, file.path)
