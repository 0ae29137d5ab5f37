"""Queries over rides between stations and the resulting station graph."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.functions.wallclock import month_key
from dockflow.graph.communities import detect_communities
from dockflow.graph.components import find_exchange_areas
from dockflow.graph.pagerank import page_rank
from dockflow.operators import rides, sketches
from dockflow.operators.movements import Movements
from dockflow.operators.presence import Presence
from dockflow.operators.stations import get_docking_station_ids
from dockflow.queries.inputs import snapshots
from dockflow.storage.scratch import new_scratch_path
from dockflow.storage.table import overwrite_table


def bike_rides(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return rides with origin, destination and duration, partitioned by month."""
    return overwrite_table(
        _rides(spark, tables), new_scratch_path(spark, "rides"), month_key("started")
    )


def bike_stays(spark: SparkSession, tables: str) -> DataFrame:
    """Return each continuous stay of a bike at a station and how it ended."""
    return rides.condense_stays(Presence.of(snapshots(spark, tables)))


def bulk_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of bikes that move together, which are likely staff moves counted as rentals."""
    return Movements(snapshots(spark, tables)).moves_beside_rentals()


def hourly_customer_rentals(spark: SparkSession, tables: str) -> DataFrame:
    """Split hourly rentals into customer rentals and false ones (double listings, staff moves)."""
    return Movements(snapshots(spark, tables)).rentals_by_cause()


def ride_graph_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the edges of the directed graph of rides between stations."""
    return overwrite_table(
        rides.compute_route_statistics(_rides(spark, tables)),
        new_scratch_path(spark, "ride_graph"),
    )


def approx_ride_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate ride duration percentiles per origin station."""
    return sketches.estimate_duration_percentiles(_rides(spark, tables))


def approx_frequent_routes(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the most frequent destinations per origin station."""
    return sketches.find_frequent_destinations(_rides(spark, tables))


def station_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's PageRank in the ride graph."""
    return page_rank(_count_routes(spark, tables))


def service_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of stations that regularly exchange bikes.

    Each component is a service area that can be supplied independently.
    """
    return find_exchange_areas(
        get_docking_station_ids(snapshots(spark, tables)), _count_routes(spark, tables)
    )


def ride_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities of stations that mostly exchange bikes among themselves."""
    return detect_communities(
        get_docking_station_ids(snapshots(spark, tables)), _count_routes(spark, tables)
    )


def _rides(spark: SparkSession, tables: str) -> DataFrame:
    return rides.reconstruct_rides(Presence.of(snapshots(spark, tables)))


def _count_routes(spark: SparkSession, tables: str) -> DataFrame:
    return rides.count_rides_by_route(_rides(spark, tables))
