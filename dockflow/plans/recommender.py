"""Supply recommender: fits demand models, scores station-days and flags those that need bikes."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.wallclock import month_key
from dockflow.models.demand import DemandModels, ModelSettings, seasonal_tree_spec
from dockflow.models.validation import select_best_tree_settings
from dockflow.operators.features import (
    NEITHER,
    build_demand_features,
    build_test_features,
    build_training_features,
    build_next_day_features,
    with_split,
)
from dockflow.operators.recommendations import (
    compute_daily_totals,
    build_delivery_list,
    flag_shortages,
)
from dockflow.operators.rentals import infer_hourly_rentals
from dockflow.plans.history import hourly_table
from dockflow.settings import SplitDates, Thresholds
from dockflow.storage.scratch import cached
from dockflow.storage.table import overwrite_table, read_or_compute


def write_feature_tables(
    history: DataFrame, path: str, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Write the demand features partitioned by split and return them."""
    return overwrite_table(
        with_split(build_demand_features(history), dates), path, F.col("split")
    )


def train(
    history: DataFrame,
    folder: str,
    dates: SplitDates = SplitDates(),
    settings: ModelSettings = ModelSettings(),
    training: DataFrame | None = None,
) -> DemandModels:
    """Fit and save both models for each station, plus any fallback, computing features only once.

    Pass ``training`` to reuse an already cached result of `build_training_features`.
    """
    if training is None:
        training_context = _cache_training_features(history, dates, settings.features)
    else:
        training_context = nullcontext(training)
    with training_context as training_df:
        if settings.fallback:
            DemandModels.fit(training_df, (), settings).stored_at(f"{folder}/system")
        return DemandModels.fit(training_df, settings=settings).stored_at(folder)


def score_test_hours(
    history: DataFrame,
    folder: str,
    dates: SplitDates = SplitDates(),
    settings: ModelSettings = ModelSettings(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Run `train` and score the test hours. If a fallback is enabled, mark the rows that use it."""
    models = train(history, folder, dates, settings, training)
    test_features = build_test_features(history, dates)
    if not settings.fallback:
        return models.predict(test_features)
    fallback_models = DemandModels.load(
        history.sparkSession, f"{folder}/system", (), settings
    )
    return models.predict_or_fall_back(test_features, fallback_models)


def tune_settings(
    history: DataFrame,
    validation_start: datetime,
    dates: SplitDates = SplitDates(),
    training: DataFrame | None = None,
) -> ModelSettings:
    """Return settings with the best tree hyperparameters and the fallback enabled.

    Candidates are validated on the end of the training period. See `train` for ``training``.
    """
    training_df = (
        build_training_features(history, dates) if training is None else training
    )
    best_params = select_best_tree_settings(training_df, validation_start)
    return ModelSettings(seasonal_tree_spec(**best_params), fallback=True)


def score_hours(
    history: DataFrame, models: DemandModels, dates: SplitDates = SplitDates()
) -> DataFrame:
    """Return both predictions for every training and test hour of the stations that have models."""
    features = with_split(build_demand_features(history), dates)
    return models.predict(features.where(F.col("split") != NEITHER))


def flag_days(
    features: DataFrame, models: DemandModels, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Score feature rows, sum them by station and day, and flag the days that need bikes."""
    return flag_shortages(
        compute_daily_totals(models.predict(features)).drop("hours"), thresholds
    )


def recommend(
    history: DataFrame,
    output: str,
    dates: SplitDates = SplitDates(),
    thresholds: Thresholds = Thresholds(),
    models: ModelSettings = ModelSettings(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Write ``models`` and the test period's ``recommendations``, and return the recommendations.

    If a fallback is enabled, new stations are included and marked in the ``fallback`` column.
    See `train` for ``training``.
    """
    predictions = score_test_hours(history, f"{output}/models", dates, models, training)
    if models.fallback:
        daily_totals = compute_daily_totals(
            predictions.dropna(subset="local_prediction"), by=["fallback"]
        )
    else:
        daily_totals = compute_daily_totals(predictions)
    flagged = flag_shortages(daily_totals.drop("hours"), thresholds)
    return overwrite_table(flagged, f"{output}/recommendations", month_key("d"))


def tune_and_recommend(
    history: DataFrame,
    output: str,
    validation_start: datetime,
    dates: SplitDates = SplitDates(),
    thresholds: Thresholds = Thresholds(),
) -> tuple[ModelSettings, DataFrame]:
    """Run `tune_settings` and `recommend` on shared training features and return both results."""
    with _cache_training_features(
        history, dates, ["dt", "d", *ModelSettings().features]
    ) as training:
        settings = tune_settings(history, validation_start, dates, training)
        return settings, recommend(
            history, output, dates, thresholds, settings, training
        )


def recommend_from_snapshots(
    snapshots: DataFrame,
    output: str,
    dates: SplitDates = SplitDates(),
    thresholds: Thresholds = Thresholds(),
    models: ModelSettings = ModelSettings(),
    recompute: bool = False,
) -> DataFrame:
    """Run `recommend` on the stored rental history, inferring and writing it first if needed."""
    table = hourly_table(snapshots.sparkSession, f"{output}/rentals")
    history = read_or_compute(table, lambda: infer_hourly_rentals(snapshots), recompute)
    return recommend(history, output, dates, thresholds, models)


def write_delivery_lists(flagged: DataFrame, path: str) -> DataFrame:
    """Write the recommended stations and their bike counts, partitioned by day."""
    return overwrite_table(build_delivery_list(flagged), path, F.col("d"))


def forecast_next_day(
    history: DataFrame,
    models_folder: str,
    path: str,
    dates: SplitDates = SplitDates(),
    thresholds: Thresholds = Thresholds(),
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Flag the day after each station's latest row using saved models, and write the forecast."""
    models = DemandModels.load(history.sparkSession, models_folder, settings=settings)
    flagged = flag_days(build_next_day_features(history, dates), models, thresholds)
    return overwrite_table(flagged.drop("rent_count"), path)


def _cache_training_features(
    history: DataFrame, dates: SplitDates, columns: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    return cached(
        build_training_features(history, dates).select("uid", "rent_count", *columns)
    )
