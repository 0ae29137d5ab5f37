"""Infers hourly rentals incrementally from the snapshot feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import to_calendar_day, floor_hour, month_key
from dockflow.operators.presence import Presence
from dockflow.operators.rentals import count_station_rentals
from dockflow.operators.snapshots import select_valid_listings
from dockflow.storage.scratch import cached
from dockflow.storage.table import StoredTable
from dockflow.streaming.job import MicroBatch, StreamJob
from dockflow.streaming.ranges import TouchedTimes


class HourlyRentals(StreamJob):
    """Maintains ``rent_count`` per station and hour, consistent with batch inference.

    An hour's rentals depend only on its own ticks (snapshot timestamps) and the next tick. A row
    therefore affects the hours of its tick and the previous tick, however late it arrives. Only those
    hours are recomputed from the stored bike lists, so counts can decrease as well as increase.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = StoredTable(spark, f"{folder}/hours", to_calendar_day("dt"))
        self._lists = StoredTable(spark, f"{folder}/lists", to_calendar_day("dt"))
        self._ticks = StoredTable(spark, f"{folder}/ticks", month_key("dt"))

    def process(self, batch: MicroBatch) -> None:
        listings_df = select_valid_listings(batch.rows)
        batch.append(listings_df, self._lists)
        with cached(
            listings_df.select("dt", F.lit(batch.number).alias("batch")).distinct()
        ) as ticks:
            if batch.is_new_to(self._ticks):
                self._ticks.merge(ticks, _latest_batch_per_tick, batch.stamp)
            months = self._ticks.partitions_of(ticks)
        if batch.is_new_to(self.hours):
            with cached(
                _find_ticks_to_recompute(self._ticks.read(months), batch.number)
            ) as affected_ticks:
                self._infer_again(affected_ticks, batch)

    def result(self) -> DataFrame:
        """Return the hourly rentals with columns ``uid``, ``dt`` and ``rent_count``."""
        return self.hours.read()

    def _infer_again(self, ticks: DataFrame, batch: MicroBatch) -> None:
        time_ranges = TouchedTimes.of(ticks)
        days = time_ranges.days
        listings_df = time_ranges.read(self._lists).join(ticks, "dt", "left_semi")
        stale_hours_df = ticks.where("outdated").select(floor_hour("dt").alias("dt"))
        hourly_df = count_station_rentals(Presence(listings_df)).join(
            stale_hours_df, "dt", "left_semi"
        )
        if self.hours.exists():
            hourly_df = hourly_df.unionByName(
                self.hours.read(days).join(stale_hours_df, "dt", "left_anti")
            )
        self.hours.replace(
            hourly_df.select("uid", "dt", "rent_count"), days, batch.stamp
        )


def _latest_batch_per_tick(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy("dt").agg(F.max("batch").alias("batch"))


def _find_ticks_to_recompute(ticks: DataFrame, batch_id: int) -> DataFrame:
    """Return the ticks in each ``outdated`` hour, plus the first tick after each of those hours."""
    month = month_key("dt")
    month_window = Window.partitionBy(month).orderBy("dt")
    is_changed = (F.col("batch") == batch_id) | F.lead("batch").over(
        month_window
    ).eqNullSafe(batch_id)
    return (
        ticks.withColumn("changed", is_changed)
        .withColumn(
            "outdated",
            F.some("changed").over(Window.partitionBy(month, floor_hour("dt"))),
        )
        .withColumn("follows", F.lag("outdated").over(month_window))
        .where(F.col("outdated") | F.col("follows"))
        .select("dt", "outdated")
    )
