"""Queries over crawled pages and daily archives: parsing, ingestion and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import crawl_reports
from dockflow.operators.pages import (
    extract_payloads,
    validate_archive_pages,
    validate_pages,
)
from dockflow.parallelism import repartition_small_scan
from dockflow.plans.history import build_station_hours
from dockflow.plans.ingest import ingest, parse_page_table
from dockflow.plans.replay import replay_logged_pages
from dockflow.queries.inputs import pages, restore_folder
from dockflow.session import small_arrow_batches
from dockflow.settings import FeedConfig
from dockflow.sources.archives import scan_archives, unzip_pages
from dockflow.sources.tables import read_table
from dockflow.storage.scratch import materialize, new_scratch_path

# Decoding one field per place is enough when only the page's validation outcome is needed.
_FATE_ONLY = FeedConfig(fields=("uid",))
_ANY_ESCAPED_APOSTROPHE = FeedConfig(repairs=(*FeedConfig.repairs, ("\\'", "'")))


def page_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's repaired JSON payload and the number of repairs applied."""
    return extract_payloads(pages(spark, tables, "page_id")).drop("fname")


def page_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stage at which each page fails validation, or its place count if it passes."""
    validated_df = validate_pages(pages(spark, tables, "page_id"), _FATE_ONLY)
    return validated_df.select(
        "page_id", "stage", "dt", F.array_size("places").alias("places")
    )


def parse_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Parse valid pages into one row per station and fetch; write failed pages to an error log."""
    output_path = new_scratch_path(spark, "parsed_pages")
    snapshots_df, _ = parse_page_table(
        pages(spark, tables, "page_id"), output_path, ["page_id"]
    )
    return snapshots_df


def places_all_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Return every field in the feed for each station, including unexpected fields."""
    return crawl_reports.explode_place_fields(
        pages(spark, tables, "page_id"), "page_id"
    )


def feed_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report which station fields are present in the feed in each month."""
    return crawl_reports.detect_schema_drift(pages(spark, tables, "batch_month"))


def all_regions_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly statistics for every bike-share system listed in the pages."""
    return crawl_reports.summarize_regions_by_hour(pages(spark, tables))


def archive_months(spark: SparkSession, tables: str) -> DataFrame:
    """List the months that have archives, in order, without opening the archives."""
    archives = scan_archives(spark, restore_folder(spark, tables, "crawl_archives"))
    return crawl_reports.list_archive_months(archives.listing)


def archive_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Report each archive's coverage of the 144 fetches expected per day."""
    archives_df = read_table(spark, tables, "crawl_archives").where(
        F.col("path").endswith(".zip")
    )
    members_df = unzip_pages(
        repartition_small_scan(archives_df.select("path", "content"))
    )
    with small_arrow_batches(spark):
        return materialize(
            crawl_reports.compute_daily_coverage(
                validate_archive_pages(members_df, _FATE_ONLY)
            )
        )


def ingest_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all archives and read back the monthly snapshot files."""
    source_path = restore_folder(spark, tables, "crawl_archives")
    return ingest(
        spark, source_path, new_scratch_path(spark, "ingest")
    ).snapshots.read()


def ingest_error_log(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all archives and read back the monthly error logs."""
    source_path = restore_folder(spark, tables, "crawl_archives")
    return (
        ingest(spark, source_path, new_scratch_path(spark, "ingest"))
        .errors.read()
        .drop("member")
    )


def replay_failed_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest all archives, then replay the failed pages with an additional repair rule."""
    source_path = restore_folder(spark, tables, "crawl_archives")
    output_path = new_scratch_path(spark, "ingest")
    ingest(spark, source_path, output_path)
    return replay_logged_pages(spark, source_path, output_path, _ANY_ESCAPED_APOSTROPHE)


def archives_to_station_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly availability and rentals end to end from the raw archives."""
    source_path = restore_folder(spark, tables, "crawl_archives")
    return build_station_hours(
        spark, source_path, new_scratch_path(spark, "station_hours")
    )
