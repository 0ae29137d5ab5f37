"""Calendar features, rolling sums and the time-based train/test split for station-hour tables.

Such a table has at most 8,784 rows per station and year, however busy the station is. A single
shuffle by ``uid`` therefore covers all window functions and any later aggregation by station.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dockflow.functions.numeric import is_finite
from dockflow.functions.wallclock import (
    MICROS_PER_HOUR,
    to_calendar_day,
    epoch_micros,
    timestamp_at_hour,
    wall_clock_literal,
)
from dockflow.parallelism import count_rows, shuffle_by
from dockflow.schemas import UNDOCKED_UID
from dockflow.settings import SplitDates

# A window (a, b) spans from a hours ago (exclusive) to b hours ago (inclusive).
HoursAgo = tuple[int, int]

# The 24 hours up to this hour yesterday, this hour yesterday, and the 24 hours starting a week ago.
# All lag by at least 24 hours, which leaves time to act on a prediction.
LAGGED_WINDOWS: tuple[HoursAgo, ...] = ((48, 24), (25, 24), (168, 144))
LOOKBACK = timedelta(hours=max(older for older, _ in LAGGED_WINDOWS))
# Offsets, in days before the target day, of the days that its lag features depend on.
LAG_DAY_OFFSETS = frozenset(
    n
    for older, newer in LAGGED_WINDOWS
    for n in range(newer // 24, (older + 22) // 24 + 1)
)

SEASONAL_FEATURES = ("weeknum", "dayofweek", "hour")
RECENT_FEATURES = tuple(
    f"rent_count_{older}_{newer}" for older, newer in LAGGED_WINDOWS
)

TRAIN, TEST, NEITHER = "train", "test", "neither"


def with_calendar(hourly_df: DataFrame) -> DataFrame:
    """Add the day ``d``, ``month``, ``dayofweek`` (Monday is 0), ``hour`` and ISO ``weeknum``."""
    return hourly_df.withColumns(
        {
            "d": to_calendar_day("dt"),
            "month": F.month("dt"),
            "dayofweek": F.weekday("dt"),
            "hour": F.hour("dt"),
            "weeknum": F.weekofyear("dt"),
        }
    )


def with_window_sums(
    hourly_df: DataFrame,
    column: str,
    windows: dict[str, HoursAgo],
    keys: Sequence[str] = ("uid",),
) -> DataFrame:
    """Add a per-station rolling sum of ``column`` for each named window of wall-clock time.

    Missing hours and nulls are ignored, and an empty window sums to 0.
    """
    time_window = Window.partitionBy(*keys).orderBy("_micros")
    is_integral = isinstance(hourly_df.schema[column].dataType, IntegralType)

    def range_sum(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum(column).over(time_window.rangeBetween(start, end)), F.lit(0)
        )

    def window_sum(older: int, newer: int) -> Column:
        if not older > newer >= 0:
            raise ValueError(
                f"a window must run from more to fewer hours ago: ({older}, {newer})"
            )
        start = -older * MICROS_PER_HOUR
        end = -newer * MICROS_PER_HOUR
        if is_integral:
            # Spark recomputes a sliding frame per row, but updates a running total incrementally.
            # The difference of two running totals is exact only for integers.
            return range_sum(Window.unboundedPreceding, end) - range_sum(
                Window.unboundedPreceding, start
            )
        return range_sum(start + 1, end)

    sums = {name: window_sum(*window) for name, window in windows.items()}
    return (
        hourly_df.withColumn("_micros", epoch_micros("dt"))
        .withColumns(sums)
        .drop("_micros")
    )


def with_lagged_sums(
    hourly_df: DataFrame,
    column: str,
    windows: Sequence[HoursAgo] = LAGGED_WINDOWS,
    keys: Sequence[str] = ("uid",),
) -> DataFrame:
    """Add a model feature ``<column>_<a>_<b>`` for each window, as a double."""
    named_windows = {
        f"{column}_{older}_{newer}": (older, newer) for older, newer in windows
    }
    double_casts = {name: F.col(name).cast("double") for name in named_windows}
    return with_window_sums(hourly_df, column, named_windows, keys).withColumns(
        double_casts
    )


def with_trailing_sums(
    hourly_df: DataFrame, column: str, lengths: Sequence[int]
) -> DataFrame:
    """Add ``last_<n>h``, the sum over the n hours up to and including each row, for each length."""
    return with_window_sums(
        hourly_df, column, {f"last_{length}h": (length, 0) for length in lengths}
    )


def select_station_history(history: DataFrame) -> DataFrame:
    """Select ``uid``, ``dt`` and ``rent_count``, excluding the rows for undocked bikes."""
    return history.where(F.col("uid") != UNDOCKED_UID).select("uid", "dt", "rent_count")


def build_demand_features(history: DataFrame) -> DataFrame:
    """Build the demand models' training and scoring input: rentals, calendar and lagged sums."""
    hourly_df = select_station_history(history)
    size, largest = count_rows(hourly_df)
    by_station = shuffle_by(hourly_df, "uid", size=size, largest=largest)
    return with_lagged_sums(with_calendar(by_station), "rent_count")


def build_next_day_features(
    history: DataFrame, split_dates: SplitDates = SplitDates()
) -> DataFrame:
    """Build features for the 24 hours of the day after each station's last row.

    Stations with no rows since the end of the training period are excluded.
    """
    recent_history = select_station_history(history).where(
        F.col("dt") > wall_clock_literal(split_dates.train_end - LOOKBACK)
    )
    next_days = (
        recent_history.where(F.col("dt") >= wall_clock_literal(split_dates.train_end))
        .groupBy("uid")
        .agg(F.date_add(to_calendar_day(F.max("dt")), 1).alias("d"))
    )
    return build_full_day_features(recent_history, next_days)


def build_full_day_features(
    history: DataFrame, target_days: DataFrame, keys: Sequence[str] = ("uid",)
) -> DataFrame:
    """Build features for all 24 hours of each ``uid`` and day ``d``, whether observed or not.

    If ``keys`` includes ``d``, each day uses only the history rows with the same ``d``.
    """
    target_hours = target_days.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    ).select(
        *keys, timestamp_at_hour("d", "hour").alias("dt"), F.lit(True).alias("coming")
    )
    hourly_df = history.unionByName(target_hours, allowMissingColumns=True)
    lagged_df = with_lagged_sums(
        shuffle_by(hourly_df, "uid", size=hourly_df.count()), "rent_count", keys=keys
    )
    return with_calendar(lagged_df.where("coming").drop("coming"))


def with_split(
    features: DataFrame, split_dates: SplitDates = SplitDates()
) -> DataFrame:
    """Add ``split``. Apply after computing features, so that test rows use the earlier history."""
    dt = F.col("dt")
    in_test = (dt > wall_clock_literal(split_dates.test_start)) & (
        dt < wall_clock_literal(split_dates.test_end)
    )
    split = (
        F.when(dt < wall_clock_literal(split_dates.train_end), TRAIN)
        .when(in_test, TEST)
        .otherwise(NEITHER)
    )
    return features.withColumn("split", split)


def build_training_features(
    history: DataFrame, split_dates: SplitDates = SplitDates()
) -> DataFrame:
    """Build the training rows. Features only look back, so later history is filtered out first."""
    train_history = history.where(
        F.col("dt") < wall_clock_literal(split_dates.train_end)
    )
    return with_split(build_demand_features(train_history), split_dates)


def filter_test_period_with_lookback(
    history: DataFrame, split_dates: SplitDates = SplitDates()
) -> DataFrame:
    """Filter the history to the test period plus the lookback that its features need."""
    after_start = F.col("dt") > wall_clock_literal(split_dates.test_start - LOOKBACK)
    return history.where(
        after_start & (F.col("dt") < wall_clock_literal(split_dates.test_end))
    )


def build_test_features(
    history: DataFrame, split_dates: SplitDates = SplitDates()
) -> DataFrame:
    """Build the test rows, with lag features that include history from before the test period."""
    features = with_split(
        build_demand_features(filter_test_period_with_lookback(history, split_dates)),
        split_dates,
    )
    return features.where(F.col("split") == TEST)


def summarize_splits(features: DataFrame) -> DataFrame:
    """Summarize hours, rentals and time span per station and split.

    ``has_model`` is true for stations that have training rows.
    """
    summary = features.groupBy("uid", "split").agg(
        F.count("*").alias("hours"),
        F.sum("rent_count").alias("rentals"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    has_training_rows = F.some(F.col("split") == TRAIN).over(Window.partitionBy("uid"))
    return summary.withColumn("has_model", has_training_rows)


def get_day_ahead_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return ``temp_c`` and ``rain_mm`` from the last valid forecast issued before each day ``d``."""
    issued_before_day = to_calendar_day("issued_at") < F.col("forecast_day")
    valid_forecasts = forecasts.where(
        is_finite("temp_c") & is_finite("rain_mm") & issued_before_day
    )
    latest = F.max(F.struct("issued_at", "temp_c", "rain_mm")).alias("latest")
    daily_forecasts = valid_forecasts.groupBy(F.col("forecast_day").alias("d")).agg(
        latest
    )
    return daily_forecasts.select("d", "latest.temp_c", "latest.rain_mm")
