"""Builds and reads the hourly rental and availability history tables."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.wallclock import month_key
from dockflow.operators.availability import availability_by_hour
from dockflow.operators.rentals import infer_hourly_rentals
from dockflow.plans.ingest import ingest
from dockflow.plans.monthly import read_snapshots
from dockflow.schemas import UNDOCKED_UID
from dockflow.settings import FeedConfig
from dockflow.storage.table import StoredTable, read_or_compute


def hourly_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the station-hour table at ``path``, partitioned by calendar month."""
    return StoredTable(spark, path, partition_by=month_key("dt"))


def build_rental_history(
    spark: SparkSession, source: str, path: str, recompute: bool = False
) -> DataFrame:
    """Read the hourly rentals table at ``path``, building it from ``source`` if needed."""

    def compute() -> DataFrame:
        return infer_hourly_rentals(
            read_snapshots(spark, source, ["uid", "dt", "bike_numbers"])
        )

    return read_or_compute(hourly_table(spark, path), compute, recompute)


def build_availability_history(
    spark: SparkSession, source: str, path: str, recompute: bool = False
) -> DataFrame:
    """Read the hourly availability table at ``path``, building it from ``source`` if needed."""

    def compute() -> DataFrame:
        columns = ["uid", "dt", "bikes", "bike_racks"]
        return availability_by_hour(read_snapshots(spark, source, columns, once=True))

    return read_or_compute(hourly_table(spark, path), compute, recompute)


def build_station_hours(
    spark: SparkSession, source: str, output: str, feed: FeedConfig = FeedConfig()
) -> DataFrame:
    """Ingest daily archives into monthly files and return hourly availability joined with rentals.

    A restart skips completed months and any hourly table built from exactly those months.
    ``rent_count`` is null for hours in which a station listed only invalid bike numbers.
    """
    batches = ingest(spark, source, f"{output}/monthly", feed, resume=True)
    lineage = {"months": batches.finished()}

    @cache
    def load_snapshots() -> DataFrame:
        columns = ["uid", "dt", "bikes", "bike_racks", "bike_numbers"]
        return read_snapshots(spark, f"{output}/monthly", columns)

    def read_or_rebuild(
        name: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        table = hourly_table(spark, f"{output}/{name}")
        if table.notes() != lineage:
            table.replace(aggregate(load_snapshots()), notes=lineage)
        return table.read()

    availability = read_or_rebuild("availability", availability_by_hour).where(
        F.col("uid") != UNDOCKED_UID
    )
    return availability.join(
        read_or_rebuild("rentals", infer_hourly_rentals), ["uid", "dt"], "left"
    )
