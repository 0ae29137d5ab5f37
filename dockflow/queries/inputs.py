"""Input readers for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.parallelism import repartition_small_scan
from dockflow.sources.files import restore_files
from dockflow.sources.tables import read_table
from dockflow.storage.scratch import new_scratch_path


def snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw station snapshots."""
    return read_table(spark, tables, "station_snapshots")


def history(spark: SparkSession, tables: str) -> DataFrame:
    """Read the hourly rental history."""
    return read_table(spark, tables, "rental_hours")


def pages(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Read the crawled pages, selecting the given columns plus ``fname`` and ``html``."""
    return repartition_small_scan(
        read_table(spark, tables, "crawl_pages").select(*columns, "fname", "html")
    )


def restore_folder(spark: SparkSession, tables: str, table_name: str) -> str:
    """Extract a table of files to a new directory for file-based jobs, and return its path."""
    output_path = new_scratch_path(spark, table_name)
    restore_files(read_table(spark, tables, table_name), output_path)
    return output_path
