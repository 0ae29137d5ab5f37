"""Jobs on the snapshot feed: deduplication, availability, last-seen bikes and empty station alerts."""

from datetime import date, datetime, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import (
    to_calendar_day,
    gap_exceeds,
    wall_clock_literal,
)
from dockflow.operators.availability import (
    combine_summaries,
    finalize_summaries,
    summarize_hours,
)
from dockflow.operators.fleet import combine_last_sightings, get_last_sightings
from dockflow.operators.snapshots import with_types
from dockflow.parallelism import estimate_num_tasks
from dockflow.schemas import SNAPSHOT_COLUMNS
from dockflow.sources.tables import create_local_dataframe
from dockflow.storage.scratch import cached, materialize
from dockflow.storage.table import StoredTable
from dockflow.streaming.job import MicroBatch, StreamJob
from dockflow.streaming.ranges import TouchedTimes

# The number of fetch timestamps grows with time, not station count. This covers over seven years.
_MAX_BROADCAST_FETCHES = 400_000
# For task sizing, a full snapshot row counts as this many narrow rows.
_ROW_WEIGHT = 2
# Spread small batches over this many tasks per core, provided each has enough rows for a file.
_TASKS_PER_CORE, _MIN_ROWS_PER_TASK = 2, 10_000
# Station hash buckets (cells) per day, so the number of buckets is also bounded by the time span.
_CELLS_PER_DAY = 32


def filter_new_rows(rows: DataFrame, table: StoredTable) -> DataFrame:
    """Return the distinct rows not yet in a table partitioned by ``dt``, using null-safe equality.

    Duplicates share the same ``dt``, so only stored rows with matching timestamps are shuffled, and
    the scan skips files outside those times. The single shuffle range-partitions by day and station
    bucket, so the result can be written without repartitioning and compresses well.
    """
    grouped = rows.select("dt", _cell_id()).groupingSets(
        [["dt"], ["cell"]], "dt", "cell"
    )
    counts_df = materialize(grouped.count())
    is_fetch = F.col("cell").isNull()
    fetch_times_df = counts_df.where(is_fetch).select("dt")
    bucket_counts_df = counts_df.where(~is_fetch).drop("dt")
    combined_df = rows.withColumn("known", F.lit(False))
    if table.exists():
        lookup_df = (
            F.broadcast(fetch_times_df)
            if fetch_times_df.count() <= _MAX_BROADCAST_FETCHES
            else fetch_times_df
        )
        existing_df = (
            TouchedTimes.of(fetch_times_df)
            .read(table)
            .join(lookup_df, "dt", "left_semi")
        )
        combined_df = combined_df.unionByName(
            existing_df.withColumn("known", F.lit(True))
        )
        bucket_counts_df = bucket_counts_df.unionByName(
            existing_df.groupBy(_cell_id()).count()
        )
    repartitioned_df = _repartition_by_station_day(combined_df, bucket_counts_df)
    deduplicated_df = repartitioned_df.groupBy("task", *rows.columns).agg(
        F.some("known").alias("known")
    )
    return deduplicated_df.where(~F.col("known")).drop("task", "known")


def _cell_id() -> Column:
    """Return a non-null bucket ID, ordered by day and then by station hash."""
    epoch_day = F.zeroifnull(F.unix_date(to_calendar_day("dt"))).cast("long")
    return (
        epoch_day * _CELLS_PER_DAY + F.pmod(F.hash("uid"), F.lit(_CELLS_PER_DAY))
    ).alias("cell")


def _repartition_by_station_day(
    rows: DataFrame, bucket_counts_df: DataFrame
) -> DataFrame:
    """Repartition rows evenly by a new ``task`` column, given the ``count`` of each ``cell`` bucket.

    Cumulative counts give each bucket an offset range, and the full range is split evenly into tasks.
    A hash of station and time sets a row's offset within its bucket, so duplicates are co-located and
    a skewed bucket spans several tasks. ``repartitionByRange`` would need an extra pass over the data
    to sample the range boundaries.
    """
    spark = rows.sparkSession
    bucket_ranges = []
    total_rows = 0
    for bucket_id, row_count in sorted(
        bucket_counts_df.groupBy("cell").sum("count").collect()
    ):
        bucket_ranges.append((bucket_id, total_rows, row_count))
        total_rows += row_count
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    num_tasks = max(
        estimate_num_tasks(_ROW_WEIGHT * total_rows),
        min(target_tasks, ceil(total_rows / _MIN_ROWS_PER_TASK)),
        1,
    )

    ranges_df = F.broadcast(
        create_local_dataframe(
            spark, bucket_ranges, "cell long, start long, length long"
        )
    )
    row_offset = F.col("start") + F.pmod(F.xxhash64("uid", "dt"), "length")
    task_id = (row_offset * num_tasks / total_rows).cast("int").alias("task")
    assigned_df = (
        rows.select("*", _cell_id())
        .join(ranges_df, "cell", "left")
        .select(*rows.columns, task_id)
    )
    return assigned_df.repartitionById(num_tasks, "task")


class DistinctSnapshots(StreamJob):
    """Deduplicates snapshots across batches, regardless of how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.snapshots = StoredTable(
            spark, f"{folder}/snapshots", to_calendar_day("dt"), rebalance=False
        )

    def process(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.snapshots):
            snapshots_df = batch.rows.select(*SNAPSHOT_COLUMNS)
            batch.append(filter_new_rows(snapshots_df, self.snapshots), self.snapshots)

    def result(self) -> DataFrame:
        """Return the deduplicated raw snapshots."""
        return self.snapshots.read()


class HourlyAvailability(StreamJob):
    """Maintains bike and rack availability per station and hour. Late rows update their own hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = StoredTable(spark, f"{folder}/hours", to_calendar_day("dt"))

    def process(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.hours):
            self.hours.merge(
                summarize_hours(batch.rows), combine_summaries, batch.stamp
            )

    def result(self) -> DataFrame:
        """Return hourly availability with columns ``uid``, ``dt``, ``bike_racks`` and ``bikes``."""
        return finalize_summaries(self.hours.read()).drop("readings")


class BikesLastSeen(StreamJob):
    """Maintains one row per bike with the location and time it was last seen."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        missing_after: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        self.missing_after = missing_after
        self.bikes = StoredTable(spark, f"{folder}/bikes")

    def process(self, batch: MicroBatch) -> None:
        if batch.is_new_to(self.bikes):
            self.bikes.merge(
                get_last_sightings(batch.rows), combine_last_sightings, batch.stamp
            )

    def result(self) -> DataFrame:
        """Return all bikes, flagged ``missing`` if unseen for over ``missing_after`` in event time."""
        bikes_df = self.bikes.read()
        max_event_time = bikes_df.agg(F.max("last_seen")).first()[0] or date.min
        return bikes_df.withColumn(
            "missing",
            gap_exceeds(
                "last_seen", wall_clock_literal(max_event_time), self.missing_after
            ),
        )


class EmptyStationAlerts(StreamJob):
    """Sessionizes readings of stations with no bikes and raises one alert per qualifying session.

    Sessions below ``min_readings`` are stored too, since a late reading can extend or merge them.
    A batch re-merges only the sessions near new readings from the same station, and rewrites only
    the partitions for the days on which those sessions end.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=25),
        min_readings: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.min_readings = min_readings
        self.sessions = StoredTable(
            spark, f"{folder}/sessions", to_calendar_day("ended")
        )
        self._readings = StoredTable(spark, f"{folder}/readings", to_calendar_day("dt"))

    def process(self, batch: MicroBatch) -> None:
        # Readings are committed last, so a retried batch identifies the same readings as new.
        if not batch.is_new_to(self._readings):
            return
        bike_counts_df = with_types(batch.rows.select("uid", "dt", "bikes"))
        zero_bikes_df = bike_counts_df.where(
            F.col("uid").isNotNull() & (F.col("bikes") == 0)
        ).drop("bikes")
        with cached(filter_new_rows(zero_bikes_df, self._readings)) as readings:
            if batch.is_new_to(self.sessions):
                self._extend_sessions(readings, batch)
            batch.append(readings, self._readings)

    def result(self) -> DataFrame:
        """Return ``uid``, ``started``, ``ended`` and ``readings`` for sessions that raise an alert."""
        return self.sessions.read().where("alert").drop("alert")

    def _extend_sessions(self, readings: DataFrame, batch: MicroBatch) -> None:
        intervals_df = readings.select("uid", "dt", "dt", F.lit(1).cast("bigint"))
        intervals_df = intervals_df.toDF("uid", "started", "ended", "readings")
        if not self.sessions.exists():
            self.sessions.replace(self._joined(intervals_df), notes=batch.stamp)
            return
        with cached(self._sessions_near(readings)) as nearby_sessions_df:
            intervals_df = intervals_df.unionByName(nearby_sessions_df.drop("alert"))
            days = self.sessions.partitions_of(intervals_df)
            unchanged_df = self.sessions.read(days).join(
                nearby_sessions_df, ["uid", "started"], "left_anti"
            )
            self.sessions.replace(
                self._joined(intervals_df).unionByName(unchanged_df), days, batch.stamp
            )

    def _sessions_near(self, readings: DataFrame) -> DataFrame:
        """Return stored sessions within ``gap`` of the time range of any station-day's readings."""
        gap = F.lit(self.gap)
        bound_exprs = (F.min("dt") - gap).alias("since"), (F.max("dt") + gap).alias(
            "until"
        )
        since, until = (
            bound or datetime.max for bound in readings.agg(*bound_exprs).first()
        )
        days = [
            day for day in self.sessions.partitions() if day >= since.date().isoformat()
        ]
        in_range = (F.col("ended") > wall_clock_literal(since)) & (
            F.col("started") < wall_clock_literal(until)
        )
        bounds_df = readings.groupBy(
            F.col("uid").alias("station"), to_calendar_day("dt")
        ).agg(*bound_exprs)
        join_condition = F.expr("uid = station AND ended > since AND started < until")
        return (
            self.sessions.read(days)
            .where(in_range)
            .join(bounds_df, join_condition, "left_semi")
        )

    def _joined(self, pieces: DataFrame) -> DataFrame:
        sessions_df = _join_pieces(pieces, self.gap)
        return sessions_df.withColumn("alert", F.col("readings") >= self.min_readings)


def _join_pieces(pieces: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each station's intervals that overlap or are less than ``gap`` apart."""
    station_window = Window.partitionBy("uid").orderBy("started")
    prev_max_end = F.max("ended").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn("apart", F.col("started") - prev_max_end >= F.lit(gap))
        .withColumn("session", F.count_if("apart").over(station_window))
        .groupBy("uid", "session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("readings").alias("readings"),
        )
        .drop("session")
    )
