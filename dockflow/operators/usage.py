"""Station usage statistics and hourly usage profiles."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.numeric import snap_to_zero
from dockflow.functions.wallclock import to_calendar_day, is_weekend, month_key
from dockflow.operators.features import select_station_history

PROFILE_CELLS = 48

# An offset of whole weeks aligns each row with the same weekday and hour of the previous year.
YEAR_OVER_YEAR_OFFSET = timedelta(weeks=52)

# Smoothing weight of a station's overall mean in each baseline cell, in observed hours.
_PRIOR_HOURS = 0.5


def profile_cell() -> Column:
    """Return the profile cell index of an hourly row: 0-23 on weekdays, 24-47 on weekends."""
    return is_weekend("dt").cast("int") * 24 + F.hour("dt")


def summarize_daily_rentals_by_year(history: DataFrame) -> DataFrame:
    """Compute the mean, median and max daily rentals and the busiest day per station and year."""
    by_day = select_station_history(history).groupBy(
        "uid", to_calendar_day("dt").alias("d")
    )
    daily_totals = by_day.agg(F.sum("rent_count").alias("total"))
    return daily_totals.groupBy("uid", F.year("d").alias("year")).agg(
        F.count("*").alias("days"),
        F.sum("total").alias("rentals"),
        F.avg("total").alias("mean_daily"),
        F.median("total").alias("median_daily"),
        F.max("total").alias("max_daily"),
        F.min_by("d", F.struct(-F.col("total"), "d")).alias("busiest_day"),
    )


def compute_year_over_year_change(history: DataFrame) -> DataFrame:
    """Compare rentals with the previous year, per station and month.

    Only ``hours`` observed in both years are included. ``ratio`` is ``rentals`` divided by
    ``rentals_before``. ``pattern_shift`` is the share of rentals that would have to move to
    another `profile_cell` to match the previous year's distribution.
    """
    hourly = select_station_history(history)
    shifted_dt = (F.col("dt") + F.lit(YEAR_OVER_YEAR_OFFSET)).alias("dt")
    previous_year = hourly.select(
        "uid", shifted_dt, F.col("rent_count").alias("before")
    )
    cell_totals = (
        hourly.join(previous_year, ["uid", "dt"])
        .groupBy("uid", month_key("dt").alias("month"), profile_cell())
        .agg(
            F.count("*").alias("n"),
            F.sum("rent_count").alias("now"),
            F.sum("before").alias("then"),
        )
    )
    month_window = Window.partitionBy("uid", "month")
    share, prev_share = (
        F.try_divide(name, F.sum(name).over(month_window)) for name in ("now", "then")
    )
    by_month = cell_totals.withColumn("moved", F.abs(share - prev_share)).groupBy(
        "uid", "month"
    )
    return by_month.agg(
        F.sum("n").alias("hours"),
        F.sum("now").alias("rentals"),
        F.sum("then").alias("rentals_before"),
        snap_to_zero(F.try_divide(F.sum("now"), F.sum("then"))).alias("ratio"),
        snap_to_zero(F.sum("moved") / 2).alias("pattern_shift"),
    )


def build_usage_profiles(history: DataFrame) -> DataFrame:
    """Return 48 rows per station, by ``weekend`` and ``hour``, with mean rentals and ``share``.

    Unobserved hours are excluded from the mean, not counted as zero. ``rentals`` is the cell total.
    """
    station_stats = (
        select_station_history(history)
        .groupBy("uid", profile_cell().alias("cell"))
        .agg(
            F.struct(F.count("*").alias("n"), F.sum("rent_count").alias("total")).alias(
                "seen"
            )
        )
        .groupBy("uid")
        .agg(F.map_from_entries(F.collect_list(F.struct("cell", "seen"))).alias("seen"))
    )
    cell_stats = F.try_element_at("seen", F.col("cell"))
    all_cells = F.explode(F.sequence(F.lit(0), F.lit(PROFILE_CELLS - 1)))
    profiles = station_stats.withColumn("cell", all_cells).select(
        "uid",
        (F.col("cell") >= 24).alias("weekend"),
        (F.col("cell") % 24).alias("hour"),
        F.coalesce(cell_stats["n"], F.lit(0)).alias("observed"),
        F.coalesce(cell_stats["total"], F.lit(0)).alias("rentals"),
        F.coalesce(cell_stats["total"] / cell_stats["n"], F.lit(0.0)).alias(
            "mean_rentals"
        ),
    )
    station_total = F.sum("mean_rentals").over(Window.partitionBy("uid"))
    return profiles.withColumn("share", F.try_divide("mean_rentals", station_total))


def build_usage_patterns(history: DataFrame, min_rentals: int) -> DataFrame:
    """Return ``uid``, total ``rentals`` and the 48 profile shares as the array ``pattern``.

    Stations with no rentals or fewer than ``min_rentals`` are dropped.
    """
    sorted_cells = F.sort_array(F.collect_list(F.struct("weekend", "hour", "share")))
    patterns = (
        build_usage_profiles(history)
        .groupBy("uid")
        .agg(F.sum("rentals").alias("rentals"), sorted_cells["share"].alias("pattern"))
    )
    return patterns.where(
        (F.col("rentals") >= min_rentals) & F.get("pattern", 0).isNotNull()
    )


def compute_station_baselines(history: DataFrame) -> DataFrame:
    """Compute each station's hourly ``station_mean`` and ``usual`` rentals per `profile_cell`.

    Cells with few observations are smoothed towards the station mean.
    """
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("weekend", "hour", "rentals", "observed"))
    )
    station_mean = F.sum("rentals") / F.sum("observed")
    stations = build_usage_profiles(history).groupBy("uid")
    stations = stations.agg(
        station_mean.alias("station_mean"), sorted_cells.alias("usual")
    )

    def smooth_cell_mean(cell: Column) -> Column:
        prior = _PRIOR_HOURS * F.col("station_mean")
        return (cell["rentals"] + prior) / (cell["observed"] + _PRIOR_HOURS)

    return stations.withColumn("usual", F.transform("usual", smooth_cell_mean))
