"""Forecast jobs for demand (with weather features or per-cluster models) and stockout risk."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.metrics import mean_absolute_error
from dockflow.models.boosted import BoostedModels, BoostingSettings
from dockflow.models.clusters import Clustering, cluster_stations
from dockflow.models.linear import LinearModels
from dockflow.models.sequence import SequenceModels, TrainingSettings
from dockflow.models.stockouts import (
    compute_brier_scores,
    fit_risk_model,
    forecast_risk,
    build_stockout_features,
)
from dockflow.operators.features import (
    RECENT_FEATURES,
    TEST,
    get_day_ahead_forecasts,
    build_test_features,
    build_training_features,
    select_station_history,
    with_calendar,
    with_split,
)
from dockflow.operators.recommendations import compute_daily_totals
from dockflow.operators.usage import compute_station_baselines
from dockflow.settings import SplitDates
from dockflow.storage.scratch import materialize
from dockflow.storage.table import overwrite_table

log = logging.getLogger(__name__)

WEATHER_FEATURES: Sequence[str] = ("temp_c", "rain_mm")

# Cluster id for stations with too few rentals to have a usage pattern.
UNCLUSTERED = -1


def forecast_with_weather(
    history: DataFrame,
    weather_forecasts: DataFrame,
    path: str,
    dates: SplitDates = SplitDates(),
) -> DataFrame:
    """Fit and save linear models that include weather features, then score the test days.

    Only weather forecasts issued before the start of a day are used. Days without one are dropped.
    """
    weather = get_day_ahead_forecasts(weather_forecasts)
    training = build_training_features(history, dates).join(weather, "d")
    models = LinearModels.fit(
        training, [*RECENT_FEATURES, *WEATHER_FEATURES]
    ).stored_at(path)
    hourly = models.predict(
        build_test_features(history, dates).join(weather, "d"), "prediction"
    )
    return compute_daily_totals(
        hourly, ["rent_count", "prediction"], by=WEATHER_FEATURES
    ).drop("hours")


def write_clusters(
    history: DataFrame,
    folder: str,
    num_clusters: int = 4,
    dates: SplitDates = SplitDates(),
) -> Clustering:
    """Cluster the stations and write the ``centres`` and ``assignment`` tables."""
    clustering = cluster_stations(history, num_clusters, dates)
    return Clustering(
        overwrite_table(clustering.centres, f"{folder}/centres"),
        overwrite_table(clustering.stations, f"{folder}/assignment"),
    )


def forecast_with_boosting(
    history: DataFrame,
    output: str,
    dates: SplitDates = SplitDates(),
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train boosted trees per cluster and write ``models``, ``forecast`` and ``errors``."""
    training = build_training_features(history, dates)
    models = BoostedModels.fit(
        training, _build_station_features(history, dates), settings
    )
    forecast = models.stored_at(f"{output}/models").predict(
        build_test_features(history, dates)
    )
    return _publish(forecast, output)


def forecast_with_sequences(
    history: DataFrame,
    output: str,
    dates: SplitDates = SplitDates(),
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a recurrent network per cluster and write ``models``, ``forecast`` and ``errors``."""
    training = build_training_features(history, dates)
    models = SequenceModels.fit(
        training, _build_station_features(history, dates), settings
    )
    hourly = with_calendar(select_station_history(history))
    forecast = models.stored_at(f"{output}/models").predict(
        hourly, since=dates.test_start.date()
    )
    return _publish(with_split(forecast, dates).where(F.col("split") == TEST), output)


def forecast_stockouts(
    availability: DataFrame, output: str, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Fit the stockout risk model and write ``models``, the test ``forecast`` and ``errors``."""
    features = materialize(build_stockout_features(availability, dates))
    model = fit_risk_model(features).stored_at(f"{output}/models")
    forecast = overwrite_table(forecast_risk(features, model), f"{output}/forecast")
    if (
        errors := overwrite_table(
            compute_brier_scores(forecast), f"{output}/errors"
        ).first()
    ).hours:
        log.info(
            "Brier score %.4f, baseline %.4f", errors.risk_error, errors.baseline_error
        )
    return forecast


def _build_station_features(history: DataFrame, dates: SplitDates) -> DataFrame:
    """Compute the baselines and cluster of each training station, using training rows only."""
    clusters = cluster_stations(history, dates=dates).stations.select("uid", "cluster")
    baselines = compute_station_baselines(build_training_features(history, dates))
    return materialize(
        baselines.join(clusters, "uid", "left").fillna({"cluster": UNCLUSTERED})
    )


def _publish(forecast: DataFrame, output: str) -> DataFrame:
    """Write the forecast and its MAE, with each station's training mean as the baseline."""
    columns = ["uid", "dt", "rent_count", "cluster", "prediction"]
    forecast = overwrite_table(
        forecast.select(*columns, "station_mean"), f"{output}/forecast"
    )
    actual = F.col("rent_count")
    errors = forecast.rollup("cluster").agg(
        F.count("*").alias("hours"),
        mean_absolute_error(actual, F.col("prediction")).alias("model_mae"),
        mean_absolute_error(actual, F.col("station_mean")).alias("baseline_mae"),
    )
    if (
        overall := overwrite_table(errors, f"{output}/errors")
        .where(F.col("cluster").isNull())
        .first()
    ):
        log.info(
            "test error %.4f, baseline %.4f", overall.model_mae, overall.baseline_mae
        )
    return forecast.select(*columns)
