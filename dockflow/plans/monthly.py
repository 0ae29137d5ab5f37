"""Loads and publishes snapshots as monthly gzip CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.text import file_month, file_name, null_if_empty
from dockflow.functions.wallclock import month_key
from dockflow.operators.snapshots import with_types
from dockflow.parallelism import estimate_num_tasks
from dockflow.plans.ingest import MonthlyBatches
from dockflow.schemas import SNAPSHOT_COLUMNS
from dockflow.sources.files import FileScan
from dockflow.sources.monthly_csv import (
    MONTHLY_SUFFIX,
    monthly_file_name,
    read_monthly_files,
)
from dockflow.storage.scratch import materialize
from dockflow.storage.table import StoredTable

# When sizing tasks, a full snapshot row counts as this many narrow rows.
_ROW_WEIGHT = 2


@dataclass(frozen=True)
class MonthlyLoadResult:
    """The result of reading monthly files.

    Attributes:
        records: Each record's raw columns, with the ``path`` and ``month`` of its source file.
        unreadable: The ``path`` and ``error`` of each skipped file.
    """

    records: DataFrame
    unreadable: DataFrame

    @property
    def snapshots(self) -> DataFrame:
        """The records with their columns cast to the snapshot types."""
        return with_types(self.records)


def load_folder(
    spark: SparkSession, folder: str, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> MonthlyLoadResult:
    """Load every ``*.csv.gz`` under a folder. Other files, such as logs, are ignored.

    If the folder was written by `ingest` or `export_months`, only its current files are loaded.
    """
    if table := _find_published_table(spark, folder):
        return _load_published(table, None, columns)
    return _load_files(FileScan.of(spark, folder, MONTHLY_SUFFIX), columns)


def load_batch(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    *,
    year: int | None = None,
    month: int | None = None,
) -> MonthlyLoadResult:
    """Load a single batch without reading the others.

    Pass a relative path (``sector0003/201908.csv.gz``), a file name (``201908.csv.gz``), or a
    year and month. The last two select the matching file in every subfolder, or the matching
    month in the output of `ingest` or `export_months`.
    """
    if (name is None) == (year is None) or (year is None) != (month is None):
        raise ValueError("give either a name, or a year and a month")
    name = name or monthly_file_name(year, month)
    if "/" in name:
        return _load_files(
            FileScan.of(spark, folder, MONTHLY_SUFFIX, part=name), SNAPSHOT_COLUMNS
        )
    if table := _find_published_table(spark, folder):
        return _load_published(
            table, [name.removesuffix(MONTHLY_SUFFIX)], SNAPSHOT_COLUMNS
        )
    files = FileScan.of(spark, folder, name).where(file_name("path") == name)
    return _load_files(files, SNAPSHOT_COLUMNS)


def read_snapshots(
    spark: SparkSession, folder: str, columns: Sequence[str], once: bool = False
) -> DataFrame:
    """Read snapshots from the output of `ingest` or `export_months`, or else from raw files.

    ``bike_numbers`` is left as a string, as rental inference expects.

    Args:
        once: Whether the caller reads the result only once. If false, the decoded data is
            materialized in the shared folder so that repeated reads are cheap.
    """
    if table := _find_published_table(spark, folder):
        records = table.read().select(*columns)
        records = records if once else materialize(records)
    else:
        records = _load_files(
            FileScan.of(spark, folder, MONTHLY_SUFFIX), columns, once
        ).records
    return with_types(records.select(*columns), leave=["bike_numbers"])


def export_months(snapshots: DataFrame, output: str) -> DataFrame:
    """Write raw snapshots partitioned by the month of ``dt``, overwriting only those months.

    Returns all published months, read back with typed columns.
    """
    df = snapshots.select(month_key("dt").alias("month"), *SNAPSHOT_COLUMNS)
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    df = df.withColumns({name: null_if_empty(name) for name in string_columns})
    table = MonthlyBatches(snapshots.sparkSession, output).snapshots
    table.replace(_partition_by_month_and_station(df), table.partitions_of(df))
    return with_types(table.read())


def _partition_by_month_and_station(df: DataFrame) -> DataFrame:
    """Range-partition by month and station so each task can sort by month without spilling.

    Files with few stations also compress better, as repeated values fit in gzip's small window.
    """
    num_tasks = estimate_num_tasks(_ROW_WEIGHT * df.count())
    if num_tasks <= 1:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(num_tasks, num_cores), "month", "uid", "dt")


def _find_published_table(spark: SparkSession, folder: str) -> StoredTable | None:
    """Return the snapshots table if ``folder`` is a job's output or the table itself, else None."""
    candidates = MonthlyBatches(spark, folder).snapshots, StoredTable(spark, folder)
    return next((table for table in candidates if table.exists()), None)


def _load_published(
    table: StoredTable, months: list[str] | None, columns: Sequence[str]
) -> MonthlyLoadResult:
    df = table.read(months)
    null_string = F.lit(None).cast("string")
    path = F.substring_index(F.input_file_name(), "/", -4).alias("path")
    projection = (
        name if name in df.columns else null_string.alias(name) for name in columns
    )
    unreadable = df.select(path, null_string.alias("error")).limit(0)
    return MonthlyLoadResult(df.select(path, "month", *projection), unreadable)


def _load_files(
    files: FileScan, columns: Sequence[str], once: bool = False
) -> MonthlyLoadResult:
    records, unreadable = read_monthly_files(files, columns, once)
    month = file_month("path").alias("month")
    return MonthlyLoadResult(records.select("path", month, *columns), unreadable)
