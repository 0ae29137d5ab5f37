"""Imputes hours that are missing from the rental history because of crawler outages.

A rolling sum treats a missing hour as zero rentals, so an outage looks like a drop in demand and
can cause a station to be falsely flagged.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import (
    to_calendar_day,
    floor_hour,
    gap_exceeds,
    is_weekend,
)
from dockflow.operators.features import select_station_history
from dockflow.parallelism import shuffle_by

MAX_GAP = timedelta(hours=48)
LOOKBACK_DAYS = 28


def fill_short_gaps(
    history: DataFrame, max_gap: timedelta = MAX_GAP, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each station's observed hourly ``rentals``, plus ``filled`` rows for its short gaps.

    A filled hour is imputed with the mean of its ``donors``: the observed hours with the same time
    of day and day type (weekday or weekend) in the preceding ``lookback_days``. Without donors, its
    rentals are null. Imputation never uses later hours or other imputed values.

    Args:
        max_gap: Longer gaps between rows are treated as station closures and are not filled.
    """
    next_dt = F.lead("dt").over(Window.partitionBy("uid").orderBy("dt"))
    observed = shuffle_by(select_station_history(history), "uid").withColumn(
        "following", next_dt
    )
    gap_hours = (
        (F.col("following") - floor_hour("dt")).cast("interval hour").cast("int")
    )
    last_step = F.when(~gap_exceeds("dt", "following", max_gap), gap_hours).otherwise(0)
    expanded = observed.withColumn("step", F.explode(F.sequence(F.lit(0), last_step)))

    is_filled = F.col("step") > 0
    filled_dt = F.timestamp_add("HOUR", "step", floor_hour("dt"))
    hourly_df = expanded.where(~is_filled | (filled_dt < F.col("following"))).select(
        "uid",
        F.when(is_filled, filled_dt).otherwise(F.col("dt")).alias("dt"),
        is_filled.alias("filled"),
        F.when(~is_filled, F.col("rent_count")).alias("rent_count"),
    )
    seasonal_window = Window.partitionBy(
        "uid", F.col("dt") - to_calendar_day("dt"), is_weekend("dt")
    )
    donor_window = seasonal_window.orderBy(
        F.unix_date(to_calendar_day("dt"))
    ).rangeBetween(-lookback_days, -1)
    return hourly_df.select(
        "uid",
        "dt",
        "filled",
        F.when(F.col("filled"), F.count("rent_count").over(donor_window))
        .cast("int")
        .alias("donors"),
        F.coalesce("rent_count", F.avg("rent_count").over(donor_window)).alias(
            "rentals"
        ),
    )
