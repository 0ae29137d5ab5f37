"""Bike-level queries: sightings, rentals, returns and fleet status."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import fleet, rentals, sketches, timelines
from dockflow.operators.presence import Presence
from dockflow.operators.snapshots import sightings
from dockflow.parallelism import repartition_small_scan
from dockflow.queries.inputs import snapshots
from dockflow.storage.scratch import new_scratch_path
from dockflow.storage.table import overwrite_table


def bike_sightings(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per listed bike, plus a placeholder row for each empty station."""
    return sightings(repartition_small_scan(snapshots(spark, tables)))


def bike_station_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return each bike-list token's station, or undocked status, at every fetch in its month."""
    return timelines.build_token_locations(snapshots(spark, tables))


def bike_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Return each bike's position and next station at every tick, in time order."""
    return timelines.build_ordered_positions(Presence.of(snapshots(spark, tables)))


def rental_events(spark: SparkSession, tables: str) -> DataFrame:
    """Return each inferred rental with its bike, station and timestamp."""
    return rentals.infer_departures(Presence.of(snapshots(spark, tables)))


def hourly_rentals(spark: SparkSession, tables: str) -> DataFrame:
    """Count rentals per station and hour, inferring each month independently."""
    return rentals.infer_hourly_rentals(snapshots(spark, tables))


def hourly_rentals_continuous(spark: SparkSession, tables: str) -> DataFrame:
    """Count rentals per station and hour, including departures across month boundaries."""
    return rentals.count_continuous_hourly_rentals(snapshots(spark, tables))


def hourly_net_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the net flow (returns minus rentals) per station and hour."""
    return rentals.net_flow(Presence.of(snapshots(spark, tables)))


def double_listed_bikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find bikes listed at multiple stations at once, which cause false rentals."""
    return fleet.find_double_listings(Presence.of(snapshots(spark, tables)))


def fleet_in_use(spark: SparkSession, tables: str) -> DataFrame:
    """Count docked and undocked bikes at every tick."""
    return fleet.count_fleet_by_tick(Presence.of(snapshots(spark, tables)))


def monthly_distinct_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Count distinct ticks, bikes and stations per month, along with new bikes and stations."""
    return fleet.count_distinct_keys_by_month(snapshots(spark, tables))


def approx_distinct_bikes(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct bikes per station from stored monthly sketches."""
    sketches_df = sketches.build_monthly_bike_sketches(snapshots(spark, tables))
    stored_df = overwrite_table(
        sketches_df, new_scratch_path(spark, "bike_sketches"), sketches_df["period"]
    )
    return sketches.estimate_distinct_bikes(stored_df)
