"""Day-ahead forecast of the hourly stockout probability for each station.

Features are stockout rates over several windows of the station's history, all excluding the last
24 hours. Rates based on few observations are smoothed towards a broader prior. A single linear
model for all stations is fitted by least squares, which minimises the Brier score used to evaluate
it.

At prediction time the full training period is available as history, but early training rows have
little of it. Long-term features for training rows are therefore computed leave-one-day-out, from
all other training days, earlier or later.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.wallclock import (
    MICROS_PER_HOUR,
    to_calendar_day,
    epoch_micros,
    is_weekend,
)
from dockflow.models.linear import LinearModels
from dockflow.operators.features import TEST, TRAIN, with_split
from dockflow.parallelism import shuffle_by
from dockflow.schemas import FREE_FLOATING_UID, UNDOCKED_UID
from dockflow.settings import SplitDates
from dockflow.storage.scratch import materialize

LEAD_HOURS = 24
FEATURES = ("ever", "at_daytime", "at_hour", "last_day", "yesterday", "low_yesterday")

# Weight of the prior in a smoothed mean, as a pseudo-count of hours.
_PRIOR_HOURS = 6
_HOURS_PER_DAYPART = 4
# Approximate number of sorts the window functions require per task.
_SORTS = 8


def build_stockout_features(
    availability: DataFrame, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Return ``is_empty``, the `FEATURES`, ``split`` and ``baseline`` for each station-hour with a
    known bike count. The baseline is the station's stockout rate over the training period.
    """
    hourly = availability.dropna(subset="bikes").where(
        ~F.col("uid").isin(UNDOCKED_UID, FREE_FLOATING_UID)
    )
    hourly = materialize(hourly.select("uid", "dt", "bikes"))
    # Windows share a sort only when keyed on the same columns; equal expressions are not enough.
    calendar_cols = {
        "number": F.floor(epoch_micros("dt") / MICROS_PER_HOUR),
        "d": to_calendar_day("dt"),
        "hour": F.hour("dt"),
        "daytime": F.floor(F.hour("dt") / _HOURS_PER_DAYPART),
        "weekend": is_weekend("dt"),
    }
    hourly = with_split(
        shuffle_by(hourly, "uid", size=_SORTS * hourly.count()), dates
    ).withColumns(
        {
            "is_empty": F.col("bikes") == 0,
            "empty": (F.col("bikes") == 0).cast("int"),
            **calendar_cols,
        }
    )
    is_train = F.col("split") == TRAIN
    empty = F.col("empty")
    one = F.lit(1)

    def rolling_sum(value: Column, window_hours: int) -> Column:
        window = Window.partitionBy("uid").orderBy("number")
        return F.sum(value).over(
            window.rangeBetween(1 - LEAD_HOURS - window_hours, -LEAD_HOURS)
        )

    def long_term_sum(value: Column, *group_cols: str) -> Column:
        window = Window.partitionBy("uid", *group_cols)
        train_sum = F.sum(F.when(is_train, value))
        same_day_sum = train_sum.over(Window.partitionBy("uid", *group_cols, "d"))
        history = window.orderBy("number").rangeBetween(
            Window.unboundedPreceding, -LEAD_HOURS
        )
        return F.when(is_train, train_sum.over(window) - same_day_sum).otherwise(
            F.sum(value).over(history)
        )

    def smoothed_mean(
        sum_fn: Callable[..., Column], value: Column, prior: Column | int, *args
    ) -> Column:
        total, count = (F.zeroifnull(sum_fn(term, *args)) for term in (value, one))
        return (total + _PRIOR_HOURS * prior) / (count + _PRIOR_HOURS)

    hourly = hourly.withColumn("ever", smoothed_mean(long_term_sum, empty, 0))
    overall_rate = F.col("ever")
    scarcity = 1 / (1 + F.abs("bikes"))
    features = {
        "at_daytime": smoothed_mean(
            long_term_sum, empty, overall_rate, "daytime", "weekend"
        ),
        "at_hour": smoothed_mean(long_term_sum, empty, overall_rate, "hour"),
        "last_day": smoothed_mean(rolling_sum, empty, overall_rate, 24),
        "yesterday": F.coalesce(rolling_sum(empty, 1), overall_rate),
        "low_yesterday": F.coalesce(
            rolling_sum(scarcity, 1), smoothed_mean(long_term_sum, scarcity, 0)
        ),
        "baseline": F.avg(F.when(is_train, empty)).over(Window.partitionBy("uid")),
    }
    return hourly.withColumns(features).drop("bikes", *calendar_cols)


def fit_risk_model(features: DataFrame) -> LinearModels:
    """Fit a single linear model for all stations on the training split."""
    return LinearModels.fit(
        features.where(F.col("split") == TRAIN), FEATURES, "empty", keys=()
    )


def forecast_risk(features: DataFrame, model: LinearModels) -> DataFrame:
    """Return ``risk`` and ``baseline`` for each test hour of stations that have training data."""
    test_df = features.where((F.col("split") == TEST) & F.col("baseline").isNotNull())
    risk = F.greatest(F.lit(0.0), F.least("risk", F.lit(1.0))).alias("risk")
    return model.predict(test_df, "risk").select(
        "uid", "dt", "is_empty", "baseline", risk
    )


def compute_brier_scores(forecast: DataFrame) -> DataFrame:
    """Return the number of forecast ``hours`` and the Brier scores of the risk and the baseline."""
    scores = (
        F.avg((F.col(name) - F.col("is_empty").cast("int")) ** 2).alias(f"{name}_error")
        for name in ("risk", "baseline")
    )
    return forecast.agg(F.count("*").alias("hours"), *scores)
