"""Hourly and daily bike availability per station, and stockout episodes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import (
    to_calendar_day,
    floor_hour,
    month_key,
    seconds_between,
)
from dockflow.operators.snapshots import with_types
from dockflow.parallelism import count_rows, shuffle_by
from dockflow.schemas import UNDOCKED_UID

MORNING_HOUR = 6

_SUMMARY_COLUMNS = ("first_racks", "bikes_sum", "bikes_known")


def summarize_hours(snapshots: DataFrame) -> DataFrame:
    """Compute partial aggregates per ``uid`` and hour ``dt`` that can be merged exactly.

    Each summary holds the earliest rack count with its timestamp, the sum and number of valid bike
    counts, and the number of ``readings``.
    """
    typed_df = with_types(snapshots.select("uid", "dt", "bikes", "bike_racks")).dropna(
        subset=["uid", "dt"]
    )
    timestamped_racks = F.when(
        F.col("bike_racks").isNotNull(), F.struct("dt", "bike_racks")
    )
    return typed_df.groupBy("uid", floor_hour("dt").alias("dt")).agg(
        F.min(timestamped_racks).alias("first_racks"),
        F.sum("bikes").alias("bikes_sum"),
        F.count("bikes").alias("bikes_known"),
        F.count("*").alias("readings"),
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries for the same station and hour, taking the maximum of any extra columns."""
    agg_fns = {
        "first_racks": F.min,
        "bikes_sum": F.sum,
        "bikes_known": F.sum,
        "readings": F.sum,
    }
    value_cols = summaries.drop("uid", "dt").columns
    return summaries.groupBy("uid", "dt").agg(
        *(agg_fns.get(name, F.max)(name).alias(name) for name in value_cols)
    )


def finalize_summaries(summaries: DataFrame) -> DataFrame:
    """Return each hour's first ``bike_racks`` and mean ``bikes``, rounded half to even."""
    return summaries.select(
        "uid",
        "dt",
        F.col("first_racks.bike_racks").alias("bike_racks"),
        F.bround(F.try_divide("bikes_sum", "bikes_known")).alias("bikes"),
        *summaries.drop("uid", "dt", *_SUMMARY_COLUMNS).columns,
    )


def availability_by_hour(snapshots: DataFrame) -> DataFrame:
    """Return ``bike_racks`` and ``bikes`` for every ``uid`` and hour ``dt`` that has a snapshot."""
    return finalize_summaries(summarize_hours(snapshots)).drop("readings")


def compute_daily_supply(availability: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate bike availability per station and day ``d``, along with any ``extra_aggs``."""
    stations = availability.where(F.col("uid") != UNDOCKED_UID)
    return stations.groupBy("uid", to_calendar_day("dt").alias("d")).agg(
        *extra_aggs,
        F.count("bikes").cast("int").alias("known_hours"),
        F.count_if(F.col("bikes") == 0).cast("int").alias("empty_hours"),
        F.avg("bikes").alias("mean_bikes"),
        F.max(F.when(F.hour("dt") == MORNING_HOUR, F.col("bikes"))).alias(
            "morning_bikes"
        ),
    )


def compute_daily_supply_and_demand(
    availability: DataFrame, rentals: DataFrame
) -> DataFrame:
    """Extend `compute_daily_supply` with daily ``rentals`` and ``rentals_per_bike``."""
    hourly = availability.unionByName(rentals, allowMissingColumns=True)
    daily = compute_daily_supply(hourly, F.sum("rent_count").alias("rentals"))
    return daily.withColumn("rentals_per_bike", F.try_divide("rentals", "mean_bikes"))


def stockouts(snapshots: DataFrame, column: str = "bikes") -> DataFrame:
    """Return one row per run of zeros in a station's ``column`` within a month, with its end time.

    Invalid counts and missed fetches neither end nor extend a run. Rows are first deduplicated to
    one reading per station and fetch, so a window partition holds at most a month of fetches.
    Duplicates are rare, so this is done after a shuffle rather than by map-side aggregation.
    """
    typed_df = with_types(snapshots.select("uid", "dt", column)).dropna(
        subset=["uid", "dt"]
    )
    size, largest = count_rows(snapshots)
    by_fetch = shuffle_by(typed_df, "uid", "dt", size=size, largest=largest).groupBy(
        "uid", "dt"
    )
    readings = by_fetch.agg(F.max(column).alias("stock")).dropna(subset="stock")
    window = Window.partitionBy("uid", "month").orderBy("dt")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    is_empty = F.col("stock") == 0
    # Gaps and islands: a run and the reading that ends it share a count of prior non-zero readings.
    runs = (
        shuffle_by(
            readings.withColumn("month", month_key("dt")), "uid", "month", size=size
        )
        .withColumn("run", F.count_if(~is_empty).over(preceding))
        .groupBy("uid", "month", "run")
        .agg(
            F.min("dt").alias("started"),
            F.max(F.when(is_empty, F.col("dt"))).alias("last_empty"),
            F.count_if(is_empty).alias("readings"),
            F.max(F.when(~is_empty, F.col("dt"))).alias("refilled"),
        )
    )
    episodes = runs.where(F.col("readings") > 0).drop("month", "run")
    return episodes.withColumn("seconds", seconds_between("started", "refilled"))
