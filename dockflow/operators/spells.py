"""Run-length encoding of bike locations, used to derive rentals, returns and rides.

A bike's *positions* are the stations that list it, ordered by tick and then by uid, with
`UNDOCKED_UID` at ticks where it is unlisted. A *spell* is a run of consecutive positions at the
same station. Spells are split at block boundaries. If several stations list a bike at the same
tick, each of them gets a separate single-tick spell.

The stations that list a bike in a block normally form one window partition. Skewed keys
(`Presence.crowded`) are split into uid ranges, and per-range aggregates provide each range with
the information it needs about the others.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.bits import first_slot_from, has_slot, clear_slots
from dockflow.operators.numbering import with_lag_and_lead
from dockflow.operators.presence import Presence
from dockflow.parallelism import shuffle_by
from dockflow.schemas import UNDOCKED_UID
from dockflow.storage.scratch import materialize

_BLOCK_BIKE_KEY = ["block", "bike"]
# Shuffle size multiplier: each compacted sighting is aggregated, sorted, and sorted again as one
# or more runs.
_TIMES_HELD = 4


def build_docking_spells(presence: Presence) -> DataFrame:
    """Return one row per spell, with the following columns.

    - ``month``, ``bike``, ``uid``, ``first_dt``, ``last_dt``, ``ticks``: the spell itself.
    - ``next_tick``: the first tick after the spell.
    - ``previous_uid``, ``next_uid``, ``next_dt``: the adjacent positions, null at batch boundaries.
    - ``contested``: whether another station also lists the bike.
    - ``lowest``: whether this is the lowest uid that lists the bike.
    - ``held_before``, ``held_after``: whether any one station lists the bike on both sides of the
      spell's start or end, respectively.
    """
    start = F.col("start")
    end = F.col("end")
    block_size = F.col("size")
    tick_times = F.col("times")
    runs_df = (
        _build_runs_with_neighbours(presence)
        .join(presence.as_lookup(presence.blocks), "block")
        .where((end >= 1) & (start <= block_size))
    )

    first_slot = F.greatest(start, F.lit(1))
    last_slot = F.least(end, block_size)
    previous_uid = (
        F.when(start < 1, F.col("uid"))
        .when(F.col("previous_end") >= start - 1, F.col("previous_uid"))
        .when(tick_times[first_slot - 1].isNotNull(), UNDOCKED_UID)
    )
    next_uid = (
        F.when(end > block_size, F.col("uid"))
        .when(F.col("next_start") <= end + 1, F.col("next_uid"))
        .when(tick_times[last_slot + 1].isNotNull(), UNDOCKED_UID)
    )
    next_slot = F.when(F.col("next_start") == last_slot, last_slot).otherwise(
        last_slot + 1
    )
    return runs_df.select(
        *presence.batch,
        "bike",
        "uid",
        tick_times[first_slot].alias("first_dt"),
        tick_times[last_slot].alias("last_dt"),
        (last_slot - first_slot + 1).alias("ticks"),
        tick_times[last_slot + 1].alias("next_tick"),
        previous_uid.alias("previous_uid"),
        next_uid.alias("next_uid"),
        tick_times[next_slot].alias("next_dt"),
        "contested",
        "lowest",
        has_slot("held", first_slot - 1).alias("held_before"),
        has_slot("held", last_slot).alias("held_after"),
    )


def _build_runs_with_neighbours(presence: Presence) -> DataFrame:
    def build_runs(stations_df: DataFrame, *bucket_cols: str) -> DataFrame:
        runs_df = _split_slots_into_runs(stations_df)
        return with_lag_and_lead(
            runs_df,
            ["start", "end", "uid"],
            _BLOCK_BIKE_KEY,
            bucket_cols,
            ["start", "uid"],
        )

    def build_unbucketed_runs(bikes_df: DataFrame) -> DataFrame:
        return build_runs(
            _with_competing_listings(
                _stations_as_parts(bikes_df, _BLOCK_BIKE_KEY), _BLOCK_BIKE_KEY, "uid"
            )
        )

    if presence.crowded is None:
        return build_unbucketed_runs(presence.bikes)
    regular_df, skewed_df = (
        presence.bikes.join(presence.crowded, _BLOCK_BIKE_KEY, how)
        for how in ("anti", "semi")
    )
    bucketed_df = _with_competing_listings_by_range(
        skewed_df.withColumn("range", presence.station_range)
    )
    return build_unbucketed_runs(regular_df).unionByName(
        build_runs(bucketed_df, "start", "range").drop("range")
    )


def _stations_as_parts(bikes_df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Aggregate each station's slot bitmasks into the input for `_with_competing_listings`."""
    by_station = shuffle_by(
        bikes_df, *partition_cols, size=_TIMES_HELD * bikes_df.count()
    ).groupBy(*partition_cols, "uid")
    listed_mask = F.bit_or("listed")
    held_mask = listed_mask.bitwiseAND(F.shiftright(listed_mask, 1))
    return by_station.agg(
        listed_mask.alias("listed"), F.lit(0).alias("shared"), held_mask.alias("held")
    )


def _with_competing_listings(
    masks_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Combine each row's slot bitmasks with those of the other rows in its window partition.

    Each row represents a station or a range of stations and has three bitmasks: ``listed`` (the
    bike is listed), ``shared`` (multiple stations list it) and ``held`` (the same station also
    lists it in the next slot). ``shared`` and ``held`` are replaced with partition-wide values,
    and ``lower`` is added as the bitwise OR of ``listed`` over the preceding rows.
    """
    ordered_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_mask = F.coalesce(F.bit_or("listed").over(preceding_window), F.lit(0))
    shared_mask = F.col("listed").bitwiseAND(F.col("lower")).bitwiseOR(F.col("shared"))
    partition_masks = {
        "shared": F.bit_or(shared_mask).over(full_window),
        "held": F.bit_or("held").over(full_window),
    }
    return masks_df.withColumn("lower", lower_mask).withColumns(partition_masks)


def _with_competing_listings_by_range(bikes_df: DataFrame) -> DataFrame:
    """Apply `_with_competing_listings` within each ``range``, then across each bike's ranges."""
    range_key = [*_BLOCK_BIKE_KEY, "range"]
    stations_df = materialize(
        _with_competing_listings(
            _stations_as_parts(bikes_df, range_key), range_key, "uid"
        )
    )
    mask_aggs = (F.bit_or(name).alias(name) for name in ("listed", "shared", "held"))
    ranges_df = _with_competing_listings(
        stations_df.groupBy(*range_key).agg(*mask_aggs), _BLOCK_BIKE_KEY, "range"
    )
    ranges_df = ranges_df.select(
        *range_key, "shared", "held", F.col("lower").alias("before")
    )
    lower_mask = F.col("lower").bitwiseOR(F.col("before"))
    stations_df = stations_df.drop("shared", "held").join(ranges_df, range_key)
    return stations_df.withColumn("lower", lower_mask).drop("before")


def _split_slots_into_runs(bikes_df: DataFrame) -> DataFrame:
    """Split each slot bitmask into runs from ``start`` to ``end``. A shared slot is its own run."""
    exclusive_mask = clear_slots("listed", "shared")
    boundaries_df = bikes_df.withColumns(
        {
            "starts": clear_slots(
                "listed", exclusive_mask.bitwiseAND(F.shiftleft(exclusive_mask, 1))
            ),
            "ends": clear_slots(
                "listed", exclusive_mask.bitwiseAND(F.shiftright(exclusive_mask, 1))
            ),
        }
    )
    highest_start = F.length(F.bin("starts")) - 1
    candidate_starts = F.sequence(first_slot_from("starts", F.lit(0)), highest_start)
    return (
        boundaries_df.withColumn("start", F.explode(candidate_starts))
        .where(has_slot("starts", "start"))
        .select(
            *bikes_df.drop("listed", "shared", "lower").columns,
            "start",
            first_slot_from("ends", "start").alias("end"),
            has_slot("shared", "start").alias("contested"),
            (~has_slot("lower", "start")).alias("lowest"),
        )
    )
