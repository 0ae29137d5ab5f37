"""Staging tables for corpus jobs, written to shared storage so that they survive executor loss."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockflow.storage.folders import glob_literal
from dockflow.storage.scratch import new_scratch_path

# Neither setting affects results, so they are safe for jobs that run concurrently with a write.
_WHILE_WRITING = {
    # Once a table is written, its upstream shuffle files are no longer needed, and they are about
    # as large as the corpus. Spark would otherwise keep them until a garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Lets a sort-merge join use the sort order of a bucketed table's files instead of re-sorting.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


def stage(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a DataFrame, truncate its lineage and clean up its shuffle files."""
    reader = rows.sparkSession.read.schema(rows.schema)
    return reader.parquet(glob_literal(write_staged(rows, folder)))


def write_staged(rows: DataFrame, folder: str | None = None) -> str:
    """Write a DataFrame as Parquet under ``folder`` or shared storage, and return the new path."""
    path = _new_staging_path(rows.sparkSession, folder)
    with _override_write_settings(rows.sparkSession):
        rows.write.parquet(path, compression="zstd")
    return path


def write_sharded(
    rows: DataFrame,
    key: Sequence[str],
    shards: int,
    folder: str | None = None,
    placed: bool = False,
) -> str:
    """Like `write_staged`, but bucketed by ``key`` with one sorted file per bucket.

    Args:
        placed: Whether each partition already corresponds to one bucket, for example after a join
            of bucketed tables. If so, the repartition is skipped.
    """
    spark = rows.sparkSession
    path = _new_staging_path(rows.sparkSession, folder)
    rows = rows if placed else rows.repartition(shards, *key)
    with _override_write_settings(spark), _temporary_table(spark) as table_name:
        writer = rows.write.bucketBy(shards, *key).sortBy(*key)
        writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
    return path


def read_sharded(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], shards: int
) -> DataFrame:
    """Read the output of `write_sharded` as a bucketed table, so joins on the key avoid a shuffle."""
    columns = ", ".join(key)
    bucket_spec = (
        f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {shards} BUCKETS"
    )
    with _temporary_table(spark) as table_name:
        statement = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION {{path}}"
        spark.sql(statement, path=path)
        return spark.table(table_name)


def _new_staging_path(spark: SparkSession, folder: str | None) -> str:
    return (
        f"{folder}/data/{uuid4().hex}" if folder else new_scratch_path(spark, "corpus")
    )


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from a catalog. Dropping an external table keeps its files.
    """
    table_name = f"corpus_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _override_write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the write settings on the first concurrent write and restore them after the last."""
    with _lock:
        if not _active_writes[spark]:
            _original_settings[spark] = _swap_settings(spark, _WHILE_WRITING)
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                _swap_settings(spark, _original_settings.pop(spark))


def _swap_settings(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_settings
