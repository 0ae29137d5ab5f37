"""Finds nearby stations with an equi-join on grid cells, avoiding a cross join."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.geo import to_cartesian_metres, haversine_metres
from dockflow.operators.stations import filter_located_stations
from dockflow.storage.scratch import materialize

WALKING_METRES = 500.0
STATIONS_PER_PART = 500


def get_latest_positions(snapshots: DataFrame) -> DataFrame:
    """Return ``uid``, ``lat`` and ``lng`` from each station's latest row with valid coordinates."""
    has_valid_coordinates = F.col("lat").between(-90, 90) & F.col("lng").between(
        -180, 180
    )
    latest = F.max(F.struct("dt", "lat", "lng")).alias("latest")
    stations = (
        filter_located_stations(snapshots)
        .where(has_valid_coordinates)
        .groupBy("uid")
        .agg(latest)
    )
    return stations.select("uid", "latest.lat", "latest.lng")


def find_neighbours_within(
    positions: DataFrame, radius_metres: float = WALKING_METRES
) -> DataFrame:
    """Return each ``neighbour`` within a station's radius, ranked from ``position`` 1 (nearest)."""
    positions = materialize(positions)
    distance_window = Window.partitionBy("uid").orderBy(
        F.round("metres", 3), "neighbour"
    )
    pairs = find_pairs_within(positions, positions, radius_metres)
    return pairs.withColumn("position", F.row_number().over(distance_window))


def find_pairs_within(
    stations: DataFrame, other_stations: DataFrame, radius_metres: float
) -> DataFrame:
    """Return ``uid``, ``neighbour`` and ``metres`` for pairs within the radius, except self-pairs.

    Space is divided into cubic grid cells slightly wider than twice the radius. Every point within
    a station's radius then lies in the 2x2x2 cells around it.
    """
    grid_coordinates = [
        axis / (2.01 * radius_metres) for axis in to_cartesian_metres("lat", "lng")
    ]
    corner = [F.floor(axis - 0.5) for axis in grid_coordinates]
    search_cells = [
        _grid_cell([start + offset for start, offset in zip(corner, offsets)])
        for offsets in product((0, 1), repeat=3)
    ]
    probes = stations.select(
        "uid", "lat", "lng", F.explode(F.array(*search_cells)).alias("cell")
    )
    candidates = other_stations.select(
        "uid", "lat", "lng", _grid_cell([F.floor(axis) for axis in grid_coordinates])
    )
    pairs = _salted_join_by_cell(
        probes, candidates.toDF("neighbour", "other_lat", "other_lng", "cell")
    )

    distance = haversine_metres("lat", "lng", "other_lat", "other_lng")
    return pairs.select("uid", "neighbour", distance.alias("metres")).where(
        (F.col("uid") != F.col("neighbour")) & (F.col("metres") <= radius_metres)
    )


def _salted_join_by_cell(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join on cell, salting the candidates of skewed cells and replicating the probes per salt."""
    num_salts = F.ceil(F.count("*") / STATIONS_PER_PART).alias("parts")
    salt_counts = candidates.groupBy("cell").agg(num_salts)
    salt = F.pmod(F.xxhash64("neighbour"), "parts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    salted_candidates = (
        candidates.join(salt_counts, "cell").withColumn("part", salt).drop("parts")
    )
    return (
        probes.join(salt_counts, "cell")
        .withColumn("part", all_salts)
        .join(salted_candidates, ["cell", "part"])
    )


def _grid_cell(indexes: list[Column]) -> Column:
    return F.struct(*(index.alias(name) for index, name in zip(indexes, "xyz")))
