"""Point-in-time rental history, reconstructed for many daily runs in a single job.

A late-arriving snapshot affects more than its own hour. Until it arrives its bikes appear to have
left, and a fetch with no rows loaded yet produces no tick. Each run therefore gets its own blocks,
built from the ticks loaded by then, but only for the few days that its lag features need.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dockflow.functions.wallclock import to_calendar_day, floor_hour, month_key
from dockflow.operators.presence import Presence, split_into_blocks
from dockflow.operators.snapshots import select_valid_listings
from dockflow.operators.spells import build_docking_spells
from dockflow.parallelism import shuffle_by


def infer_point_in_time_rentals(
    snapshots: DataFrame,
    days: DataFrame,
    run_time: timedelta,
    day_offsets: Sequence[int],
) -> DataFrame:
    """Return the hourly rentals that a run on each day ``d`` of ``days`` would have inferred.

    Args:
        run_time: The time of day of the run. Only rows loaded strictly before it are visible.
        day_offsets: The days to return hours for, as numbers of days before ``d``.
    """
    presence = _PointInTimePresence(
        snapshots, days.select("d").distinct(), run_time, list(day_offsets)
    )
    departures = build_docking_spells(presence).where(F.col("next_uid") != F.col("uid"))
    rentals = departures.select("d", "uid", floor_hour("last_dt").alias("dt"), "bike")
    observed_hours = presence.hours_with(presence.observed_slots, "d")
    by_hour = rentals.unionByName(observed_hours, allowMissingColumns=True).groupBy(
        "d", "uid", "dt"
    )
    return by_hour.agg(F.count("bike").alias("rent_count"))


class _PointInTimePresence(Presence):
    """A `Presence` with blocks per run date ``d``, limited to the lists loaded before that run."""

    batch = ("month", "d")

    def __init__(
        self,
        snapshots: DataFrame,
        days: DataFrame,
        run_time: timedelta,
        day_offsets: list[int],
    ) -> None:
        self._days, self._days_back = days, day_offsets
        self._in_time: Column = (
            F.col("loaded_at") < F.col("d").cast("timestamp_ntz") + run_time
        )
        super().__init__(select_valid_listings(snapshots, "loaded_at"))

    def _cut_blocks(self, across_months: bool) -> DataFrame:
        ticks = self.lists.groupBy("dt").agg(F.min("loaded_at").alias("loaded_at"))
        months = F.array_distinct(
            F.array(*(month_key(F.col("d") - n) for n in self._days_back))
        )
        runs = self._days.withColumn("month", F.explode(months))
        visible_ticks = (
            ticks.withColumn("month", month_key("dt"))
            .join(runs, "month")
            .where(self._in_time)
        )
        visible_ticks = visible_ticks.withColumn(
            "days_back", F.datediff("d", to_calendar_day("dt"))
        )
        blocks = split_into_blocks(
            visible_ticks, [*self.batch, "days_back"], self.batch
        )
        required_blocks = blocks.where(F.col("days_back").isin(self._days_back))
        return required_blocks.withColumn("block", F.struct("d", "block"))

    def _equal_lists(self) -> GroupedData:
        """Co-locate a day's identical lists before the per-run fan-out, to aggregate them locally."""
        group_keys = ["day", "uid", "bike_numbers"]
        required_lists = self.lists.join(
            self.as_lookup(self.slots.select("dt")), "dt", "left_semi"
        )
        estimated_rows = required_lists.count() * len(self._days_back)
        partitioned_lists = shuffle_by(
            required_lists.withColumn("day", to_calendar_day("dt")),
            *group_keys,
            size=estimated_rows
        )
        slotted_lists = partitioned_lists.join(self.as_lookup(self.slots), "dt").where(
            self._in_time
        )
        return slotted_lists.groupBy("block", *group_keys)
