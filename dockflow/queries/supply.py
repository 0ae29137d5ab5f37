"""Queries that recommend which stations need more bikes on which days."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators.features import build_test_features
from dockflow.operators.recommendations import (
    compute_daily_totals,
    get_station_day_series,
    find_peak_unmet_demand_day,
    sweep_thresholds,
)
from dockflow.plans import follow_up, recommender
from dockflow.plans.backtest import backtest_morning_runs
from dockflow.queries.inputs import history, snapshots
from dockflow.settings import Thresholds
from dockflow.storage.scratch import new_scratch_path


def supply_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Return every station-day in the test period, flagged if it needs more bikes."""
    return recommender.recommend(
        history(spark, tables), new_scratch_path(spark, "recommender")
    )


def tuned_supply_recommendations(
    spark: SparkSession, tables: str, held_out_from: datetime = datetime(2019, 7, 1)
) -> DataFrame:
    """Return recommendations from tree models tuned on a holdout set, including new stations."""
    rentals = history(spark, tables)
    output_path = new_scratch_path(spark, "recommender")
    settings, flagged_days = recommender.tune_and_recommend(
        rentals, output_path, held_out_from
    )
    param_cols = (
        F.lit(value).alias(name) for name, value in settings.seasonal.options.items()
    )
    return flagged_days.select(
        "uid", "d", *param_cols, *flagged_days.drop("uid", "d").columns
    )


def snapshots_to_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute supply recommendations using rentals inferred from the raw snapshots."""
    output_path = new_scratch_path(spark, "recommender")
    return recommender.recommend_from_snapshots(snapshots(spark, tables), output_path)


def shortage_station_days(
    spark: SparkSession, tables: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Write the supply teams' daily lists of flagged stations and bikes to deliver."""
    flagged_days = _compute_flagged_days(spark, tables, thresholds)
    return recommender.write_delivery_lists(
        flagged_days, new_scratch_path(spark, "deliveries")
    )


def supply_transfer_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Plan bike transfers from nearby stations to flagged stations, minimizing distance."""
    flagged_days = _compute_flagged_days(spark, tables, Thresholds())
    path = new_scratch_path(spark, "transfers")
    return follow_up.write_transfer_plan(flagged_days, snapshots(spark, tables), path)


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count the deliveries and bikes required under each pair of thresholds."""
    return sweep_thresholds(_compute_flagged_days(spark, tables, Thresholds()))


def next_day_supply_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return the recommendation for the day after each station's last observed hour."""
    rentals = history(spark, tables)
    folder = new_scratch_path(spark, "next_day")
    recommender.train(rentals, f"{folder}/models")
    return recommender.forecast_next_day(
        rentals, f"{folder}/models", f"{folder}/forecast"
    )


def station_day_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return hourly actual and predicted rentals for the station-day with peak unmet demand."""
    rentals = history(spark, tables)
    models = recommender.train(rentals, new_scratch_path(spark, "models"))
    hourly_predictions = models.predict(build_test_features(rentals))
    uid, day = find_peak_unmet_demand_day(compute_daily_totals(hourly_predictions)) or (
        None,
        None,
    )
    return get_station_day_series(hourly_predictions, uid, day)


def delivered_vs_recommended(
    spark: SparkSession, tables: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compare delivered and recommended bike counts for each station and morning."""
    output_path = new_scratch_path(spark, "recommender")
    return follow_up.compare_deliveries(
        snapshots(spark, tables), output_path, thresholds=thresholds
    )


def recommendation_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate each station's recommendations against its observed stockout days."""
    output_path = new_scratch_path(spark, "recommender")
    return follow_up.validate_recommendations(snapshots(spark, tables), output_path)


def morning_run_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each test morning's run on point-in-time snapshots with a run on all snapshots."""
    return backtest_morning_runs(
        snapshots(spark, tables), new_scratch_path(spark, "backtest")
    )


def supply_experiment_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Randomize flagged stations to no, recommended or extra bikes. Neighbours share an arm."""
    flagged_days = _compute_flagged_days(spark, tables, Thresholds())
    path = new_scratch_path(spark, "trial")
    return follow_up.write_trial_plan(flagged_days, snapshots(spark, tables), path)


def supply_experiment_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the rental uplift from fully or partially supplying the recommended bikes."""
    rentals = history(spark, tables)
    models = recommender.train(rentals, new_scratch_path(spark, "models"))
    return follow_up.measure_supply_effect(rentals, snapshots(spark, tables), models)


def _compute_flagged_days(
    spark: SparkSession, tables: str, thresholds: Thresholds
) -> DataFrame:
    rentals = history(spark, tables)
    models = recommender.train(rentals, new_scratch_path(spark, "models"))
    return recommender.flag_days(build_test_features(rentals), models, thresholds)
