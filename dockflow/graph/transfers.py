"""Plans bike transfers from nearby stations to stations flagged with a shortage.

Each day's candidate transfers are split into connected components (areas), and every area is solved
by the same `auction` algorithm, regardless of size. Areas are partitioned into districts, the cells
of a few mutually offset grids. Small areas are not partitioned, because every bidding conflict
across a district boundary costs a pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.functions.geo import EARTH_RADIUS_METRES
from dockflow.graph.auction import TOLERANCE, cheapest_transport
from dockflow.graph.components import find_connected_components
from dockflow.operators.proximity import find_pairs_within
from dockflow.parallelism import join_on_skewed_key
from dockflow.schemas import FREE_FLOATING_UID
from dockflow.storage.scratch import materialize

MAX_METRES = 2000.0
LENDABLE_SHARE = 0.5
ROUTES_PER_DISTRICT = 200_000

_GRIDS = 3
_REACHES_PER_SQUARE = 6
# One task solves this many routes in the time of a few passes. Split into grid cells, they take dozens.
_SMALL_AREA_ROUTES = 20_000


def plan_transfers(
    shortages: DataFrame,
    supply: DataFrame,
    positions: DataFrame,
    max_metres: float = MAX_METRES,
    lendable_share: float = LENDABLE_SHARE,
    tolerance: float = TOLERANCE,
    routes_per_district: int = ROUTES_PER_DISTRICT,
) -> DataFrame:
    """Return each day's transfers as ``d``, ``from_uid``, ``to_uid``, ``bikes`` and ``metres``.

    Each daily plan maximises the number of bikes moved. Their total distance is at most
    ``tolerance`` above the optimum.

    Args:
        shortages: ``d``, ``uid`` and ``bikes_to_supply``. These stations lend nothing on that day.
        supply: Station-days with their ``morning_bikes``.
        positions: ``uid``, ``lat`` and ``lng``. Unlisted stations and free-floating bikes are excluded.
        lendable_share: The fraction of its mean morning stock that a station can lend, rounded down.
        routes_per_district: A grid cell with more routes than this is split into several districts.
    """
    positions = positions.where(F.col("uid") != FREE_FLOATING_UID)
    shortages = materialize(
        shortages.select("d", "uid", F.col("bikes_to_supply").alias("wanted"))
    )
    spare_bikes = F.floor(lendable_share * F.avg("morning_bikes")).alias("spare")
    lenders = supply.groupBy("uid").agg(spare_bikes).where("spare > 0")
    stations = materialize(positions.join(lenders, "uid", "left"))

    lenders = stations.where("spare IS NOT NULL")
    nearby_pairs = find_pairs_within(
        stations.join(shortages, "uid", "left_semi"), lenders, max_metres
    )
    nearby_pairs = nearby_pairs.join(
        lenders.select(F.col("uid").alias("neighbour"), "spare"), "neighbour"
    )
    flagged = shortages.select("d", F.col("uid").alias("neighbour"))
    candidates = materialize(
        shortages.join(nearby_pairs, "uid").join(
            flagged, ["d", "neighbour"], "left_anti"
        )
    )

    receiver_id = F.xxhash64("d", "uid")
    lender_id = F.xxhash64("d", "neighbour")
    edges = candidates.select(
        F.greatest(receiver_id, lender_id), F.least(receiver_id, lender_id)
    ).toDF("high", "low")
    areas = candidates.join(
        find_connected_components(edges), receiver_id == F.col("high"), "left"
    )
    candidates = materialize(
        areas.select(*candidates.columns, F.coalesce("low", receiver_id).alias("area"))
    )

    cell_metres = _REACHES_PER_SQUARE * max_metres
    endpoints = materialize(
        _assign_districts(candidates, stations, cell_metres, routes_per_district)
    )
    receivers = endpoints.toDF("area", "uid", "taker")
    lenders = endpoints.toDF("area", "neighbour", "lender")
    routes = candidates.join(receivers, ["area", "uid"]).join(
        lenders, ["area", "neighbour"]
    )
    cost_micrometres = F.round(F.col("metres") * 1e6).cast("long").alias("cost")
    routes = materialize(
        routes.select("area", "taker", "lender", cost_micrometres, "d", "metres")
    )
    uid_cols = F.col("lender.uid").alias("from_uid"), F.col("taker.uid").alias("to_uid")
    return cheapest_transport(routes, tolerance).select(
        "d", *uid_cols, "bikes", "metres"
    )


def _assign_districts(
    candidates: DataFrame, positions: DataFrame, cell_metres: float, max_routes: int
) -> DataFrame:
    """Build the station struct that `cheapest_transport` expects, per ``area`` and ``uid``."""
    endpoints = explode_rows(
        {"uid": "uid", "capacity": F.col("wanted").cast("long")},
        {"uid": "neighbour", "capacity": "spare"},
    )
    stations = (
        candidates.select("area", endpoints).groupBy("area", "uid", "capacity").count()
    )
    areas = candidates.groupBy("area").agg(
        (F.count("*") > _SMALL_AREA_ROUTES).alias("large")
    )
    stations = join_on_skewed_key(stations, areas, "area")
    cells = F.posexplode(
        F.array(*(_grid_cell_id(cell_metres, grid / _GRIDS) for grid in range(_GRIDS)))
    )
    station_cells = stations.join(positions, "uid").select(
        "*", cells.alias("grid", "square")
    )
    num_splits = F.ceil(F.sum("count") / max_routes)
    cell_splits = station_cells.groupBy("square").agg(num_splits.alias("parts"))

    district = F.xxhash64("square", F.pmod(F.xxhash64("uid", "grid"), "parts")).alias(
        "district"
    )
    districts = F.sort_array(F.collect_list(F.struct("grid", district)))["district"]
    station = F.struct("uid", "capacity", districts.alias("districts")).alias("station")
    grouped = join_on_skewed_key(station_cells, cell_splits, "square").groupBy(
        "area", "uid", "capacity"
    )
    return grouped.agg(station).drop("capacity")


def _grid_cell_id(cell_metres: float, offset: float) -> Column:
    cell_radians = cell_metres / EARTH_RADIUS_METRES
    row = F.floor(F.radians("lat") / cell_radians + offset)
    column = F.floor(
        F.radians("lng") * F.cos(row * cell_radians) / cell_radians + offset
    )
    return F.xxhash64(
        "area", F.lit(offset), F.when(F.col("large"), F.array(row, column))
    )
