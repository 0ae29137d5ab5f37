"""Evaluates the global and local model predictions against actual rentals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.functions.metrics import Metric, explained_variance, mean_absolute_error
from dockflow.functions.numeric import snap_to_zero
from dockflow.operators.recommendations import DAILY_COLUMNS, PREDICTION_COLUMNS

STANDARD_METRICS: Mapping[str, Metric] = {
    "mean_absolute_error": mean_absolute_error,
    "explained_variance": explained_variance,
}


def score_models(
    predictions: DataFrame,
    by: Sequence[str],
    metrics: Mapping[str, Metric] = STANDARD_METRICS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the row count ``n`` and one column per metric for each group and ``model``.

    Pass additional aggregates over the same groups in ``also``.
    """
    model_cols = [
        F.col(name).alias(name.removesuffix("_prediction"))
        for name in PREDICTION_COLUMNS
    ]
    id_cols = predictions.drop(*PREDICTION_COLUMNS).columns
    unpivoted = predictions.unpivot(id_cols, model_cols, "model", "prediction")
    actual = F.col("rent_count")
    predicted = F.col("prediction")
    scores = (
        snap_to_zero(metric(actual, predicted)).alias(name)
        for name, metric in metrics.items()
    )
    return unpivoted.groupBy(*by, "model").agg(F.count("*").alias("n"), *scores, *also)


def build_quality_report(
    hourly: DataFrame, metrics: Mapping[str, Metric] = STANDARD_METRICS
) -> DataFrame:
    """Return one ``value`` per ``grain`` (hourly or daily), ``split``, ``model`` and ``metric``."""
    keys = ["grain", "split", "model"]
    scores = score_models(_with_daily_totals(hourly), ["grain", "split"], metrics)
    report = scores.unpivot([*keys, "n"], list(metrics), "metric", "value")
    return report.select(*keys, "metric", "n", "value")


def _with_daily_totals(hourly: DataFrame) -> DataFrame:
    """Append daily totals to the hourly rows. A union would compute the predictions twice."""
    day_window = Window.partitionBy("uid", "d", "split").orderBy("rent_count")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        f"daily_{name}": F.sum(name).over(full_day_window) for name in DAILY_COLUMNS
    }
    daily_grain = F.when(F.row_number().over(day_window) == 1, "daily")
    grain_rows = explode_rows(
        {"grain": F.lit("hourly"), **{name: name for name in DAILY_COLUMNS}},
        {name: f"daily_{name}" for name in ("grain", *DAILY_COLUMNS)},
    )
    exploded = hourly.withColumns({**totals, "daily_grain": daily_grain}).select(
        "split", grain_rows
    )
    return exploded.where(F.col("grain").isNotNull())
