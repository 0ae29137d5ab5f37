"""Backtests the morning runs of the test period to measure the impact of late-arriving data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.wallclock import to_calendar_day, month_key, wall_clock_literal
from dockflow.operators.features import (
    LAG_DAY_OFFSETS,
    TEST,
    select_station_history,
    build_full_day_features,
    with_split,
)
from dockflow.operators.hindsight import infer_point_in_time_rentals
from dockflow.operators.presence import Presence
from dockflow.operators.rentals import count_station_rentals
from dockflow.parallelism import run_concurrently
from dockflow.plans.recommender import flag_days, train
from dockflow.settings import SplitDates, Thresholds
from dockflow.storage.scratch import materialize
from dockflow.storage.table import overwrite_table

RUN_TIME = timedelta(hours=6)


def backtest_morning_runs(
    snapshots: DataFrame,
    output: str,
    run_time: timedelta = RUN_TIME,
    dates: SplitDates = SplitDates(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Write the ``models`` and ``backtest`` outputs and return the backtest table.

    Models are trained on snapshots loaded before the test period. Each test day of their stations
    is then scored twice over all 24 hours: once from the snapshots loaded before that day's
    ``run_time``, and once from all snapshots, which produces the two ``final_`` columns.
    ``known_hours`` is the number of hours of the previous day that had data at run time.
    """

    def train_point_in_time_models():
        loaded_before_test = F.col("loaded_at") < wall_clock_literal(dates.test_start)
        in_training_months = month_key("dt") <= month_key(
            wall_clock_literal(dates.train_end)
        )
        rentals = materialize(
            count_station_rentals(
                Presence.of(snapshots.where(loaded_before_test & in_training_months))
            )
        )
        return train(rentals, f"{output}/models", dates)

    def infer_history() -> DataFrame:
        return materialize(
            select_station_history(count_station_rentals(Presence.of(snapshots)))
        )

    models, history = run_concurrently(
        snapshots.sparkSession, train_point_in_time_models, infer_history
    )
    test_hours = with_split(history, dates).where(F.col("split") == TEST)
    test_days = materialize(
        test_hours.select("uid", to_calendar_day("dt").alias("d")).distinct()
    )
    final_flags = flag_days(
        build_full_day_features(history, test_days), models, thresholds
    ).select(
        "uid",
        "d",
        *(F.col(c).alias(f"final_{c}") for c in ("unmet_demand", "recommendation")),
    )

    as_of_rentals = materialize(
        infer_point_in_time_rentals(
            snapshots, test_days, run_time, sorted({1, *LAG_DAY_OFFSETS})
        )
    )
    as_of_flags = flag_days(
        build_full_day_features(as_of_rentals, test_days, ["uid", "d"]),
        models,
        thresholds,
    )
    previous_day = as_of_rentals.where(
        F.datediff("d", to_calendar_day("dt")) == 1
    ).groupBy("uid", "d")
    coverage = previous_day.agg(F.count("*").cast("int").alias("known_hours"))
    flags_with_coverage = coverage.join(
        as_of_flags.drop("rent_count", "pct"), ["uid", "d"], "right"
    )
    result = flags_with_coverage.join(final_flags, ["uid", "d"]).fillna(
        {"known_hours": 0}
    )
    return overwrite_table(result, f"{output}/backtest", month_key("d"))
