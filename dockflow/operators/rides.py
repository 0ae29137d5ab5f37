"""Reconstruct station stays, the rides between them and the resulting ride graph.

If several stations list a bike at the same tick, the bike is assigned to the lowest uid. Each bike
therefore has at most one spell per tick, so a window partition for one bike and month is bounded
by the number of ticks in that month.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockflow.functions.wallclock import seconds_between
from dockflow.operators.presence import Presence
from dockflow.operators.spells import build_docking_spells
from dockflow.parallelism import join_on_skewed_key
from dockflow.storage.scratch import materialize

MIN_BULK_BIKES = 5


def reconstruct_rides(presence: Presence) -> DataFrame:
    """Return one row per ride.

    A ride occurs when a bike disappears or changes station and is seen again in the same month.
    """
    return rides_from_spells(build_docking_spells(presence))


def rides_from_spells(spells_df: DataFrame) -> DataFrame:
    """Reconstruct rides from precomputed spells. See `reconstruct_rides`."""
    transitions_df = spells_df.where("lowest").select(
        "bike",
        F.col("last_dt").alias("started"),
        F.lead("first_dt").over(_bike_month_window()).alias("ended"),
        F.col("uid").alias("from_uid"),
        F.lead("uid").over(_bike_month_window()).alias("to_uid"),
        _is_stay_continued().alias("stays_on"),
    )
    rides_df = transitions_df.where(
        F.col("ended").isNotNull() & ~F.col("stays_on")
    ).drop("stays_on")
    return rides_df.withColumn("seconds", seconds_between("started", "ended"))


def condense_stays(presence: Presence) -> DataFrame:
    """Merge consecutive spells into one row per continuous stay, with its length and ``ending``.

    ``ending`` is ``open`` if the stay lasts until the month's last tick, ``vanished`` if the bike
    is not seen again that month, and ``ride`` otherwise.
    """
    ending = (
        F.when(F.col("next_tick").isNull(), "open")
        .when(F.lead("first_dt").over(_bike_month_window()).isNull(), "vanished")
        .when(~_is_stay_continued(), "ride")
    )
    preceding_window = _bike_month_window().rowsBetween(Window.unboundedPreceding, -1)
    spells_df = (
        build_docking_spells(presence).where("lowest").withColumn("ending", ending)
    )
    stays_df = (
        spells_df.withColumn("stay", F.count("ending").over(preceding_window))
        .groupBy("month", "bike", "stay", "uid")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.sum("ticks").alias("ticks"),
            F.max("ending").alias("ending"),
        )
    )
    return stays_df.select("bike", "first_dt", "last_dt", "uid", "ticks", "ending")


def count_rides_by_route(rides_df: DataFrame) -> DataFrame:
    """Return the ride graph as a weighted edge list of ``from_uid``, ``to_uid`` and ``rides``."""
    return rides_df.groupBy("from_uid", "to_uid").agg(F.count("*").alias("rides"))


def compute_route_statistics(rides_df: DataFrame) -> DataFrame:
    """Compute each route's rides, distinct bikes, mean duration and ``share`` of its origin's rides.

    Origin totals are aggregated and joined back to avoid skew. A window would send all routes of
    a hot key, such as the uid shared by free-floating bikes, to a single task.
    """
    routes_df = rides_df.groupBy("from_uid", "to_uid").agg(
        F.count("*").alias("rides"),
        F.count_distinct("bike").alias("bikes"),
        F.avg("seconds").alias("mean_seconds"),
    )
    routes_df = materialize(routes_df)
    origin_totals_df = routes_df.groupBy("from_uid").agg(
        F.sum("rides").alias("leaving")
    )
    share = F.col("rides") / F.col("leaving")
    return (
        join_on_skewed_key(routes_df, origin_totals_df, "from_uid")
        .withColumn("share", share)
        .drop("leaving")
    )


def detect_bulk_moves(
    rides_df: DataFrame, min_bikes: int = MIN_BULK_BIKES
) -> DataFrame:
    """Find groups of ``bikes`` that move between two stations at the same time, probably by van."""
    return (
        rides_df.where(F.col("from_uid") != F.col("to_uid"))
        .groupBy("from_uid", "to_uid", "started", "ended")
        .agg(F.count("*").alias("bikes"))
        .where(F.col("bikes") >= min_bikes)
    )


def _bike_month_window() -> WindowSpec:
    return Window.partitionBy("month", "bike").orderBy("first_dt")


def _is_stay_continued() -> Column:
    """Check whether the bike's next spell is at the same station and starts at the next tick."""
    is_same_station = F.lead("uid").over(_bike_month_window()) == F.col("uid")
    return is_same_station & (
        F.lead("first_dt").over(_bike_month_window()) == F.col("next_tick")
    )
