"""Queries that backfill a streaming job from a stored table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.plans.recommender import train
from dockflow.queries.inputs import history, pages, snapshots
from dockflow.schemas import SNAPSHOT_COLUMNS
from dockflow.sources.tables import read_table
from dockflow.storage.scratch import new_scratch_path
from dockflow.streaming.alerts import SupplyAlerts
from dockflow.streaming.ingest import ArchiveIngest, PageIngest
from dockflow.streaming.job import StreamJob
from dockflow.streaming.rentals import HourlyRentals
from dockflow.streaming.replay import replay_archives, replay_table
from dockflow.streaming.snapshots import (
    BikesLastSeen,
    DistinctSnapshots,
    EmptyStationAlerts,
    HourlyAvailability,
)


def stream_page_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Parse a stream of crawled pages into snapshots."""
    job = PageIngest(spark, new_scratch_path(spark, "page_stream"))
    pages_df = pages(spark, tables, "page_id", "batch_month", "arrived_at")
    return replay_table(job, "crawl_pages", pages_df, arrival="arrived_at")


def stream_archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest archives one at a time from a watched folder and return the ingestion ledger."""
    job = ArchiveIngest(
        spark,
        new_scratch_path(spark, "archive_stream"),
        new_scratch_path(spark, "crawl"),
    )
    return replay_archives(job, read_table(spark, tables, "crawl_archives"))


def stream_distinct_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the snapshot stream."""
    job = DistinctSnapshots(spark, new_scratch_path(spark, "distinct_stream"))
    return _replay_snapshots(job, tables, *SNAPSHOT_COLUMNS)


def stream_hourly_availability(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the snapshot stream into hourly bike and rack counts per station."""
    job = HourlyAvailability(spark, new_scratch_path(spark, "availability_stream"))
    return _replay_snapshots(job, tables, "uid", "dt", "bikes", "bike_racks")


def stream_hourly_rentals(spark: SparkSession, tables: str) -> DataFrame:
    """Infer hourly rentals per station from the snapshot stream."""
    job = HourlyRentals(spark, new_scratch_path(spark, "rental_stream"))
    return _replay_snapshots(job, tables, "uid", "dt", "bike_numbers")


def stream_bike_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Track where and when each bike was last seen, and flag missing bikes."""
    job = BikesLastSeen(spark, new_scratch_path(spark, "last_seen_stream"))
    return _replay_snapshots(job, tables, "uid", "dt", "bike_numbers")


def stream_empty_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Emit one alert per session window in which a station repeatedly reports no bikes."""
    job = EmptyStationAlerts(spark, new_scratch_path(spark, "empty_stream"))
    return _replay_snapshots(job, tables, "uid", "dt", "bikes")


def stream_supply_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Identify the station-days that need bikes from a stream of hourly rentals."""
    rentals = history(spark, tables)
    models_path = new_scratch_path(spark, "models")
    train(rentals, models_path)
    job = SupplyAlerts(spark, new_scratch_path(spark, "supply_stream"), models_path)
    return replay_table(job, "rental_hours", rentals, arrival="dt")


def _replay_snapshots(job: StreamJob, tables: str, *columns: str) -> DataFrame:
    snapshots_df = snapshots(job.spark, tables).select(*columns, "loaded_at")
    return replay_table(job, "station_snapshots", snapshots_df, arrival="loaded_at")
