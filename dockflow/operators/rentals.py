"""Infer rentals and returns from bikes departing from and arriving at stations between ticks.

The feed does not report rentals. If a bike is listed at a station and is elsewhere or unlisted at
the next observed tick, it counts as a rental from that station in the hour of the earlier tick.
Staff moves are indistinguishable from rentals, and a crawler outage is treated as one long
interval between ticks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.functions.wallclock import to_calendar_day, floor_hour, month_key
from dockflow.operators.presence import Presence
from dockflow.operators.spells import build_docking_spells
from dockflow.schemas import UNDOCKED_UID


def infer_departures(presence: Presence) -> DataFrame:
    """Return one row per rental with ``bike``, ``dt``, ``uid``, ``next_uid`` and ``next_dt``."""
    departures_df = build_docking_spells(presence).where(
        F.col("next_uid") != F.col("uid")
    )
    return departures_df.select(
        "bike", F.col("last_dt").alias("dt"), "uid", "next_uid", "next_dt"
    )


def count_station_rentals(presence: Presence) -> DataFrame:
    """Compute ``rent_count`` for each ``uid`` and hour ``dt`` in which the station was observed."""
    return count_in_observed_hours(presence, infer_departures(presence))


def count_in_observed_hours(
    presence: Presence, events_df: DataFrame, **counts: Column
) -> DataFrame:
    """Count the events matching each condition for every observed ``uid`` and hour ``dt``.

    ``rent_count`` counts all events unless a condition is passed for it.
    """
    return _count_by_hour(
        events_df, presence.hours_with(presence.observed_slots), **counts
    )


def infer_hourly_rentals(snapshots: DataFrame) -> DataFrame:
    """Count hourly rentals like `count_station_rentals`, with additional `UNDOCKED_UID` rows.

    A zero-count `UNDOCKED_UID` row is added for each hour in which any bike is undocked.

    Each calendar month is a separate batch. This allows months to be recomputed independently,
    but misses departures between the last tick of one month and the first tick of the next.
    """
    presence = Presence.of(snapshots)
    slots_df = presence.observed_slots.unionByName(_find_undocked_slots(presence))
    return _count_by_hour(infer_departures(presence), presence.hours_with(slots_df))


def count_continuous_hourly_rentals(snapshots: DataFrame) -> DataFrame:
    """Count hourly rentals like `count_station_rentals`, treating all months as one batch.

    ``recovered`` counts the rentals that per-month inference misses.
    """
    presence = Presence.of(snapshots, across_months=True)
    crosses_months = month_key("dt") != month_key("next_dt")
    return count_in_observed_hours(
        presence, infer_departures(presence), recovered=crosses_months
    )


def net_flow(presence: Presence) -> DataFrame:
    """Apply `compute_hourly_balance` to all departures and arrivals, regardless of cause."""
    spell_endpoints = explode_rows(
        {"dt": "first_dt", "other_uid": "previous_uid", "leaving": F.lit(False)},
        {"dt": "last_dt", "other_uid": "next_uid", "leaving": F.lit(True)},
    )
    events_df = (
        build_docking_spells(presence)
        .select("uid", spell_endpoints)
        .where("other_uid <> uid")
    )
    return compute_hourly_balance(presence, events_df)


def compute_hourly_balance(presence: Presence, events_df: DataFrame) -> DataFrame:
    """Compute rentals, returns, net flow and the running ``day_balance`` per station and hour.

    Each event is a departure from ``uid`` at ``dt`` if ``leaving`` is true, or an arrival if false.
    """
    is_departure = F.col("leaving")
    hourly_df = count_in_observed_hours(
        presence, events_df, rent_count=is_departure, return_count=~is_departure
    )
    station_day_window = Window.partitionBy("uid", to_calendar_day("dt")).orderBy("dt")
    flow_df = hourly_df.withColumn(
        "net_flow", F.col("return_count") - F.col("rent_count")
    )
    return flow_df.withColumn("day_balance", F.sum("net_flow").over(station_day_window))


def _count_by_hour(
    events_df: DataFrame, hours: DataFrame, **counts: Column
) -> DataFrame:
    counts = {"rent_count": F.lit(1)} | {
        name: condition.cast("int") for name, condition in counts.items()
    }
    event_counts_df = events_df.withColumns(counts).select(
        "uid", floor_hour("dt").alias("dt"), *counts
    )
    zero_counts_df = hours.withColumns(dict.fromkeys(counts, F.lit(0)))
    sum_exprs = (F.sum(name).alias(name) for name in counts)
    return (
        event_counts_df.unionByName(zero_counts_df).groupBy("uid", "dt").agg(*sum_exprs)
    )


def _find_undocked_slots(presence: Presence) -> DataFrame:
    """Return a bitmask per block of the slots in which any bike seen that month is unlisted.

    A bike that is missing from a block is undocked in all of that block's slots.
    """
    docked_df = presence.bikes.groupBy("block", "bike").agg(
        F.bit_or("listed").alias("listed")
    )
    first_block = F.min("block").over(Window.partitionBy(month_key("block"), "bike"))
    block_stats_df = (
        docked_df.withColumn("enters", F.col("block") == first_block)
        .unionByName(presence.blocks.select("block"), allowMissingColumns=True)
        .groupBy("block")
        .agg(
            F.count("bike").alias("bikes"),
            F.count_if("enters").alias("entering"),
            F.bit_and("listed").alias("all_listed"),
        )
        .withColumn(
            "fleet", F.sum("entering").over(Window.partitionBy(month_key("block")))
        )
    )
    all_docked_mask = F.when(
        F.col("bikes") == F.col("fleet"), F.col("all_listed")
    ).otherwise(0)
    undocked_mask = F.bitwise_not(all_docked_mask).alias("slots")
    return block_stats_df.where(F.col("fleet") > 0).select(
        "block", F.lit(UNDOCKED_UID).alias("uid"), undocked_mask
    )
