"""Queries that load and export monthly files, and build and incrementally update stored tables."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.parallelism import repartition_small_scan
from dockflow.plans import maintenance
from dockflow.plans.history import (
    build_availability_history,
    build_rental_history,
    hourly_table,
)
from dockflow.plans.monthly import export_months, load_batch, load_folder
from dockflow.queries.bikes import hourly_rentals
from dockflow.queries.inputs import history, restore_folder, snapshots
from dockflow.storage.scratch import new_scratch_path


def load_monthly_files(spark: SparkSession, tables: str) -> DataFrame:
    """Load all monthly CSV files into one typed DataFrame, allowing for schema drift."""
    folder = restore_folder(spark, tables, "monthly_files")
    return load_folder(spark, folder).snapshots.drop("path")


def load_one_month(
    spark: SparkSession, tables: str, year: int = 2019, month: int = 8
) -> DataFrame:
    """Load one monthly batch into a typed DataFrame without reading the other files."""
    folder = restore_folder(spark, tables, "monthly_files")
    return load_batch(spark, folder, year=year, month=month).snapshots.drop("month")


def export_monthly_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Export the snapshots as monthly gzip CSV files and read them back."""
    return export_months(
        repartition_small_scan(snapshots(spark, tables)),
        new_scratch_path(spark, "export"),
    )


def rental_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build and return the hourly rentals table from the monthly files."""
    source = restore_folder(spark, tables, "monthly_files")
    return build_rental_history(spark, source, new_scratch_path(spark, "rentals"))


def availability_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build and return the hourly availability table from the monthly files."""
    source = restore_folder(spark, tables, "monthly_files")
    return build_availability_history(
        spark, source, new_scratch_path(spark, "availability")
    )


def rental_history_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the rentals inferred from the snapshots into a stored copy of the rental history."""
    path = new_scratch_path(spark, "rentals")
    hourly_table(spark, path).replace(history(spark, tables))
    return maintenance.merge_rental_history(path, hourly_rentals(spark, tables))


def availability_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each load batch into the hourly availability table and return the result."""
    path = new_scratch_path(spark, "availability")
    return maintenance.upsert_availability(snapshots(spark, tables), path)


def station_registry_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert each load batch into the registry, keeping the latest record per station."""
    path = new_scratch_path(spark, "registry")
    return maintenance.upsert_station_registry(snapshots(spark, tables), path)
