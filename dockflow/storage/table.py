"""Versioned tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a job that fails
in between loses data, and a job cannot overwrite a table that it reads. A `StoredTable` has Spark
write each change to a new folder, and then commits a numbered JSON manifest that lists the folders
in the table::

    table/data/<write id>/part=201908/part-0000.parquet
    table/versions/7.json

Folders that no version references, such as those of a failed job, are never read. Concurrent
writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockflow.storage.folders import Folder, glob_literal
from dockflow.storage.formats import PARQUET, FileFormat

# Values must be JSON-serializable.
TableMetadata = Mapping[str, Any]

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


@dataclass
class _TableVersion:
    number: int = 0
    schema: str = ""
    file_format: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned table at ``path``. Reads need only the path; the other arguments apply to writes.

    Args:
        partition_by: A low-cardinality expression, such as a row's month or day. Each partition
            can be read or overwritten independently.
        file_format: The format of the data files.
        rebalance: Whether to shuffle rows into evenly sized files before writing, splitting large
            partitions across several tasks. Disable it if the input is already clustered.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Column | None = None,
        file_format: FileFormat = PARQUET,
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format
        self._partitioned = partition_by is not None
        self._rebalance = rebalance and self._partitioned
        partition_key = partition_by if self._partitioned else F.lit(_DEFAULT_PARTITION)
        self._key = partition_key.cast("string").alias(_PARTITION_COLUMN)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has_version(1)

    def notes(self) -> TableMetadata:
        """Return the metadata that writers committed, such as the loads they applied."""
        return self._current().notes

    def partitions(self) -> list[str]:
        """Return all partitions written so far, including those overwritten with no rows."""
        return sorted(self._current().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return sorted(row[0] for row in df.select(self._key).distinct().collect())

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the data folders of the current version, for external readers."""
        return self._paths(self._current(), partitions)

    def superseded_folders(self) -> list[str]:
        """Return folders of overwritten data and failed writes, safe to expire while no job runs."""
        all_folders = {
            f"{self._folder.uri}/{folder}"
            for write_id in self._folder.names_in("data")
            for [folder] in self._partition_folders(f"data/{write_id}").values()
        }
        return sorted(all_folders - set(self.folders()))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all or some partitions of the current version, isolated from later writes."""
        version = self._current()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been stored at {self._folder.uri}")
        schema = StructType.fromJson(json.loads(version.schema))
        paths = list(map(glob_literal, self._paths(version, partitions)))
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        file_format = FileFormat(**version.file_format)
        return self._spark.read.load(
            paths, file_format.name, schema, **file_format.options
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        notes: TableMetadata | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, clearing any that get no rows."""
        version = self._current()
        new_folders = self._write(df)
        if partitions is None:
            self._publish(version, df, new_folders, notes)
            return
        cleared = {partition: [] for partition in partitions}
        if unexpected_partitions := sorted(new_folders.keys() - cleared.keys()):
            raise ValueError(
                f"rows fall outside the partitions being replaced: {unexpected_partitions}"
            )
        self._publish(version, df, version.folders | cleared | new_folders, notes)

    def append(self, df: DataFrame, notes: TableMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        version = self._current()
        updated_folders = {
            partition: version.folders.get(partition, []) + folders
            for partition, folders in self._write(df).items()
        }
        self._publish(version, df, version.folders | updated_folders, notes)

    def compact(self, max_folders: int) -> None:
        """Compact partitions that exceed ``max_folders``, except the last, which is still growing."""
        folders = self._current().folders
        if fragmented := [
            key for key in sorted(folders)[:-1] if len(folders[key]) > max_folders
        ]:
            self.replace(self.read(fragmented), fragmented)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        notes: TableMetadata | None = None,
    ) -> None:
        """Rewrite only the partitions in ``df``, applying ``merge_fn`` to existing and new rows."""
        if not self.exists():
            self.replace(merge_fn(df), notes=notes)
            return
        affected_partitions = self.partitions_of(df) if self._partitioned else None
        self.replace(
            merge_fn(self.read(affected_partitions).unionByName(df)),
            affected_partitions,
            notes,
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        write_dir = f"data/{uuid4().hex}"
        keyed_df = df.select("*", self._key)
        if self._rebalance:
            keyed_df = keyed_df.hint("rebalance", _PARTITION_COLUMN)
        writer = keyed_df.write.format(self._format.name).options(
            **self._format.options
        )
        writer.partitionBy(_PARTITION_COLUMN).save(f"{self._folder.uri}/{write_dir}")
        return self._partition_folders(write_dir)

    def _partition_folders(self, write_dir: str) -> dict[str, list[str]]:
        prefix = f"{_PARTITION_COLUMN}="
        return {
            unquote(name.removeprefix(prefix)): [f"{write_dir}/{name}"]
            for name in self._folder.names_in(write_dir)
            if name.startswith(prefix)
        }

    def _publish(
        self,
        base: _TableVersion,
        df: DataFrame,
        folders: dict[str, list[str]],
        notes: TableMetadata | None,
    ) -> None:
        version = _TableVersion(
            number=base.number + 1,
            schema=df.schema.json(),
            file_format=asdict(self._format),
            folders=folders,
            notes={**base.notes, **(notes or {})},
        )
        self._folder.publish_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )

    def _paths(
        self, version: _TableVersion, partitions: Iterable[str] | None
    ) -> list[str]:
        selected_partitions = (
            version.folders.keys() if partitions is None else set(partitions)
        )
        names = [
            name
            for key in sorted(selected_partitions)
            for name in version.folders.get(key, [])
        ]
        return [f"{self._folder.uri}/{name}" for name in names]

    def _current(self) -> _TableVersion:
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_version(n)
        )
        if latest == 0:
            return _TableVersion()
        return _TableVersion(
            **json.loads(self._folder.read_text(_version_file_path(latest)))
        )

    def _has_version(self, number: int) -> bool:
        return self._folder.has(_version_file_path(number))


def _version_file_path(number: int) -> str:
    return f"versions/{number}.json"


def overwrite_table(
    df: DataFrame, path: str, partition_by: Column | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, partition_by)
    table.replace(df)
    return table.read()


def read_or_compute(
    table: StoredTable, compute_fn: Callable[[], DataFrame], recompute: bool = False
) -> DataFrame:
    """Read a table, first populating it with ``compute_fn`` if it is missing or ``recompute`` is set.

    The source is not checked for changes, so the stored result may be stale.
    """
    if recompute or not table.exists():
        table.replace(compute_fn())
    return table.read()
