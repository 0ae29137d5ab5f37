"""Queries over the hourly rental history: features, usage, demand models and model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from dockflow.functions.metrics import bias
from dockflow.models.demand import DemandModels, ModelSettings
from dockflow.models.estimators import EstimatorModels, SmoothedMean
from dockflow.models.validation import compare_tree_settings, validate_by_quarter
from dockflow.operators import features, usage
from dockflow.operators.evaluation import (
    STANDARD_METRICS,
    build_quality_report,
    score_models,
)
from dockflow.operators.gaps import fill_short_gaps
from dockflow.operators.recommendations import PREDICTION_COLUMNS, compute_daily_totals
from dockflow.plans import forecasts, recommender
from dockflow.queries.inputs import history
from dockflow.sources.tables import read_table
from dockflow.storage.scratch import new_scratch_path


def demand_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly rentals with the calendar features and lagged sums used by the models."""
    return features.build_demand_features(history(spark, tables))


def trailing_rental_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Compute trailing 24-hour and 7-day rental sums per station and hour."""
    history_df = features.select_station_history(history(spark, tables))
    return features.with_trailing_sums(history_df, "rent_count", lengths=(24, 168))


def rental_history_gap_fill(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly rentals with imputed values for hours missing due to short outages."""
    return fill_short_gaps(history(spark, tables))


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Write the features by split and return a summary per station and split."""
    features_df = recommender.write_feature_tables(
        history(spark, tables), new_scratch_path(spark, "features")
    )
    return features.summarize_splits(features_df)


def average_daily_rentals(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize daily rentals per station and year, as a baseline for the supply thresholds."""
    return usage.summarize_daily_rentals_by_year(history(spark, tables))


def year_over_year_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the year-over-year change in rental volume and pattern per station and month."""
    return usage.compute_year_over_year_change(history(spark, tables))


def station_usage_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's hourly usage profile for weekdays and weekends."""
    return usage.build_usage_profiles(history(spark, tables)).drop("rentals")


def station_usage_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group stations into four clusters by usage profile."""
    return forecasts.write_clusters(
        history(spark, tables), new_scratch_path(spark, "clusters")
    ).stations


def seasonal_tree_models(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a decision tree per station on week, day of week and hour; return the stored leaves."""
    tree_models = DemandModels.fit(_build_training_features(spark, tables)).seasonal
    return tree_models.stored_at(new_scratch_path(spark, "seasonal_models")).table


def recent_linear_models(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear model per station on recent rentals; return the stored coefficients."""
    linear_models = DemandModels.fit(_build_training_features(spark, tables)).recent
    coefficients_df = linear_models.stored_at(
        new_scratch_path(spark, "recent_models")
    ).table
    return coefficients_df.toDF(
        *(name.replace("rent_count_", "") for name in coefficients_df.columns)
    )


def custom_estimator_per_station(spark: SparkSession, tables: str) -> DataFrame:
    """Score the test hours with a custom estimator, a smoothed mean by day of week and hour."""
    models = EstimatorModels.fit(
        _build_training_features(spark, tables),
        ["dayofweek", "hour"],
        SmoothedMean,
        {"weight": 2},
    ).stored_at(new_scratch_path(spark, "estimators"))
    test_df = _build_test_features(spark, tables).select(
        "uid", "dt", "rent_count", *models.features
    )
    return models.predict(test_df, "pred").drop(*models.features)


def hourly_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Score every training and test hour with both of the station's stored models."""
    return _train_and_score_hours(spark, tables).select(
        "uid", "dt", "split", "rent_count", *PREDICTION_COLUMNS
    )


def daily_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return actual rentals, predictions and unmet demand per station and day.

    Unmet demand is the difference between the two models' predictions.
    """
    return compute_daily_totals(_train_and_score_hours(spark, tables), by=["split"])


def prediction_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate both models on the training and test splits at hourly and daily grain."""
    return build_quality_report(_train_and_score_hours(spark, tables))


def station_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate both models per station on daily totals to show where they are reliable."""
    metrics = {"bias": bias, **STANDARD_METRICS}
    scores_df = score_models(
        daily_predictions(spark, tables), ["uid", "split"], metrics
    )
    return scores_df.withColumnRenamed("n", "days")


def fallback_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Score all test hours, falling back to system-wide models for stations without their own."""
    history_df = history(spark, tables)
    model_path = new_scratch_path(spark, "models")
    scored_df = recommender.score_test_hours(
        history_df, model_path, settings=ModelSettings(fallback=True)
    )
    return scored_df.select("uid", "dt", "rent_count", "fallback", *PREDICTION_COLUMNS)


def rolling_origin_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest both models by refitting before each quarter and evaluating on that quarter."""
    return validate_by_quarter(demand_features(spark, tables))


def tree_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the seasonal trees' training and test errors across depths and both split criteria."""
    return compare_tree_settings(features.with_split(demand_features(spark, tables)))


def weather_demand_models(spark: SparkSession, tables: str) -> DataFrame:
    """Score the test days with linear models that include the previous evening's weather forecast."""
    weather_df = read_table(spark, tables, "weather_forecasts")
    model_path = new_scratch_path(spark, "weather_models")
    return forecasts.forecast_with_weather(
        history(spark, tables), weather_df, model_path
    )


def cluster_boosted_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Score the test hours with one boosted tree model per station cluster."""
    return forecasts.forecast_with_boosting(
        history(spark, tables), new_scratch_path(spark, "boosted")
    )


def cluster_sequence_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast the test hours one day ahead with one recurrent network per station cluster."""
    return forecasts.forecast_with_sequences(
        history(spark, tables), new_scratch_path(spark, "sequence")
    )


def _build_training_features(spark: SparkSession, tables: str) -> DataFrame:
    return features.build_training_features(history(spark, tables))


def _build_test_features(spark: SparkSession, tables: str) -> DataFrame:
    return features.build_test_features(history(spark, tables))


def _train_and_score_hours(spark: SparkSession, tables: str) -> DataFrame:
    history_df = history(spark, tables)
    return recommender.score_hours(
        history_df, recommender.train(history_df, new_scratch_path(spark, "models"))
    )
