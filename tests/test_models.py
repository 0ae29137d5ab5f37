"""Tests for features, models and recommendations against hand-computed results."""

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.models import sequence
from dockflow.models.base import apply_model_sets
from dockflow.models.boosted import BoostedModels, BoostingSettings
from dockflow.models.clusters import cluster_patterns
from dockflow.models.demand import (
    DemandModels,
    ModelSpec,
    ModelSettings,
    seasonal_tree_spec,
)
from dockflow.models.estimators import EstimatorModels
from dockflow.models.linear import LinearModels
from dockflow.models.recurrent_cell import SMOOTHING, RecurrentNetwork
from dockflow.models.sequence import SequenceModels, TrainingSettings
from dockflow.models.trees import TreeModels
from dockflow.operators import features
from dockflow.operators.evaluation import build_quality_report
from dockflow.operators.experiment import estimate_delivery_effect
from dockflow.operators.recommendations import compute_daily_totals, flag_shortages
from dockflow.operators.usage import compute_station_baselines
from dockflow.plans.recommender import recommend
from dockflow.settings import SplitDates
from tests.helpers import assert_same_rows, at, make_df, rows_of

HOURLY_SCHEMA = "uid bigint, d date, rent_count bigint, global_prediction double, local_prediction double"


class QuantileEstimator:
    """Custom estimator that predicts a fixed quantile of the training target."""

    def __init__(self, level):
        self.level = level
        self.value = None

    def fit(self, rows, target):
        self.value = target.quantile(self.level)

    def predict(self, rows):
        return [self.value] * len(rows)


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_lagged_sums_use_time_ranges_not_row_offsets(spark, kind):
    hours = [0, 1, 24, 25, 48, 144, 168, 169]
    rows = [
        (1, at("2020-03-28 02") + timedelta(hours=hour), 2**n)
        for n, hour in enumerate(hours)
    ]
    counts_df = make_df(spark, f"uid bigint, dt timestamp_ntz, n {kind}", rows)
    sums_df = features.with_lagged_sums(counts_df, "n")
    assert list(
        zip(*rows_of(sums_df.orderBy("dt").select("n_48_24", "n_25_24", "n_168_144")))
    ) == [
        (0, 0, 1, 3, 6, 0, 32, 32),
        (0, 0, 1, 2, 4, 0, 32, 0),
        (0, 0, 0, 0, 0, 1, 6, 12),
    ]


def test_split_bounds_are_exclusive(spark):
    expected = [
        (at("2019-12-30 00:00"), 0, 1, "train"),
        (at("2020-01-01 00:00"), 2, 1, "neither"),
        (at("2020-06-15 00:00"), 0, 25, "neither"),
        (at("2020-06-15 01:00"), 0, 25, "test"),
        (at("2021-01-01 00:00"), 4, 53, "neither"),
    ]
    history = make_df(spark, "rental_hours", [(1, row[0], 0) for row in expected])
    features_df = features.with_split(features.build_demand_features(history))
    assert_same_rows(
        features_df.select("dt", "dayofweek", "weeknum", "split"), expected
    )
    with pytest.raises(ValueError):
        SplitDates(train_end=at("2020-07-01"))


@pytest.mark.parametrize(
    ("criterion", "leaves"),
    [
        ("absolute", [("TL", None, 2.5, 3, 0.0), ("TR", 2.5, None, 3, 5.0)]),
        ("squared", [("TL", None, 4.5, 5, 2.0), ("TR", 4.5, None, 1, 14.0)]),
    ],
)
def test_criterion_determines_tree_split(spark, criterion, leaves):
    training_df = make_df(
        spark, "hour int, rent_count bigint", enumerate([0, 0, 0, 5, 5, 14])
    )
    tree = TreeModels.fit(
        training_df, ["hour"], keys=(), max_depth=1, criterion=criterion
    )
    assert_same_rows(tree.table, leaves)


def test_singular_fit_returns_minimum_norm_coefficients(spark):
    collinear = [(1, x, 2 * x, 20.1, 1 + 5 * x) for x in range(30)]
    badly_scaled = [(2, x * 1e6, x % 3 * 1e-3, 0, x + x % 3) for x in range(30)]
    rows = [*collinear, *badly_scaled, (3, 4, 5, 6, 7), (3, None, 1, 1, 1)]
    training_df = make_df(
        spark, "uid bigint, a double, b double, c double, rent_count bigint", rows
    )
    expected = [
        (1, 30, 1.0, 1.0, 2.0, 0.0),
        (2, 30, 0.0, 1e-6, 1e3, 0.0),
        (3, 1, 7.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        LinearModels.fit(training_df.repartition(7), ["a", "b", "c"]).table, expected
    )


def test_apply_model_sets_supports_mixed_model_types(spark):
    df = make_df(
        spark, "uid bigint, x int, rent_count bigint", [(1, 0, 2), (1, 1, 4), (2, 0, 9)]
    )
    training_df = df.where("uid = 1")
    model_sets = {
        "tree": TreeModels.fit(training_df, ["x"]),
        "line": LinearModels.fit(df, ["x"]),
        "own": EstimatorModels.fit(df, ["x"], QuantileEstimator, {"level": 0.75}),
    }
    expected = [(1, 0, 2, 2.0, 2.0, 3.5), (1, 1, 4, 4.0, 4.0, 3.5)]
    assert_same_rows(apply_model_sets(df, model_sets), expected)
    assert model_sets["own"].predict(df, "own").count() == 3
    for models in model_sets.values():
        with pytest.raises(ValueError, match="lack the columns"):
            models.predict(df.drop("x"), "prediction")


def test_fallback_predictions_are_null_without_training_rows(spark):
    history = make_df(spark, "rental_hours", [(1, at("2020-07-01"), 3)])
    training_df = features.build_training_features(history)
    scored_df = DemandModels.fit(training_df).predict_or_fall_back(
        features.build_test_features(history), DemandModels.fit(training_df, keys=())
    )
    predictions = scored_df.select("fallback", "global_prediction", "local_prediction")
    assert rows_of(predictions) == [(True, None, None)]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (ModelSettings(), [(1, 9.0)]),
        (
            ModelSettings(seasonal_tree_spec(max_depth=1), fallback=True),
            [(1, 6.0), (2, 6.0)],
        ),
        (
            ModelSettings(ModelSpec(QuantileEstimator, ["hour"], {"level": 0.5})),
            [(1, 3.0)],
        ),
    ],
)
def test_recommender_models_are_configurable(spark, tmp_path, settings, expected):
    rows = [
        (1, at(f"2019-07-01 0{hour}"), n) for hour, n in enumerate([0, 0, 0, 6, 6, 9])
    ]
    rows += [(uid, at("2020-07-01 05"), 0) for uid in (1, 2)]
    flagged_df = recommend(
        make_df(spark, "rental_hours", rows), str(tmp_path), models=settings
    )
    assert_same_rows(flagged_df.select("uid", "global_prediction"), expected)
    if settings.fallback:
        assert_same_rows(flagged_df.select("uid", "fallback"), [(1, False), (2, True)])


def test_shortage_thresholds_are_exclusive(spark):
    expected = [
        (100.0, 60.0, 0.4, 1),
        (100.0, 70.0 - 1e-8, 0.3, 0),
        (100.0, 69.5, 0.31, 1),
        (50.0, 25.0, 0.5, 0),
        (10.0, 20.0, -1.0, 0),
        (0.0, -30.0, math.inf, 1),
        (0.0, 30.0, -math.inf, 0),
        (0.0, 0.5, None, 0),
    ]
    hourly_rows = [
        (uid, date(2020, 7, 1), 0, *case[:2]) for uid, case in enumerate(expected)
    ]
    flagged_df = flag_shortages(
        compute_daily_totals(make_df(spark, HOURLY_SCHEMA, hourly_rows))
    )
    columns = "global_prediction", "local_prediction", "pct", "recommendation"
    assert_same_rows(flagged_df.select(*columns), expected)


def test_summed_columns_and_metrics_are_configurable(spark):
    hourly_df = make_df(
        spark,
        HOURLY_SCHEMA,
        [(1, date(2020, 7, 1), 5, 1, 2), (1, date(2020, 7, 1), 1, 1, 0)],
    )
    assert (
        "unmet_demand"
        not in compute_daily_totals(hourly_df, ["global_prediction"]).columns
    )
    custom_metrics = {"worst": lambda actual, predicted: F.max(actual - predicted)}
    report = build_quality_report(
        hourly_df.withColumn("split", F.lit("test")), custom_metrics
    )
    local_report = report.where("model = 'local'").select("grain", "n", "value")
    assert_same_rows(local_report, [("hourly", 2, 3.0), ("daily", 1, 4.0)])


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_cluster_count_does_not_exceed_distinct_patterns(spark, distinct):
    rows = [(uid, [float(uid % distinct), 0.1]) for uid in range(3 * distinct)]
    clusters = cluster_patterns(
        spark.createDataFrame(rows, "uid long, pattern array<double>"), 4
    )
    assert_same_rows(clusters.stations, [(uid, uid % distinct, 0.0) for uid, _ in rows])


def test_network_gradient_matches_finite_differences():
    network = RecurrentNetwork(inputs=3, hidden=4, outputs=2)
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.5, len(network.initial_weights(0)))
    sequences, counts, baseline = rng.normal(size=(5, 6, 3)), *rng.uniform(
        0, 3, (2, 5, 2)
    )

    def loss(weights):
        residuals = network.factors(weights, sequences) * baseline - counts
        return np.hypot(residuals, SMOOTHING).sum() / len(sequences)

    numerical_grad = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, sequences, counts, baseline) == pytest.approx(
        numerical_grad, abs=1e-6
    )


@pytest.fixture
def three_weeks(spark):
    rows = [
        (
            uid,
            at("2019-06-01") + timedelta(days=day, hours=hour),
            uid * (hour // 6) * (1 + day % 2),
        )
        for uid in (1, 2)
        for day in range(21)
        for hour in range(24)
    ]
    hourly_df = features.build_demand_features(make_df(spark, "rental_hours", rows))
    return hourly_df, compute_station_baselines(hourly_df).withColumn(
        "cluster", F.col("uid")
    )


def test_saved_sequence_models_learn_periodic_pattern_without_target_leakage(
    spark, three_weeks, tmp_path
):
    hourly_df, stations_df = three_weeks
    settings = TrainingSettings(
        passes=10, batch_size=1, learning_rate=0.006, days_per_shard=12
    )
    fitted = SequenceModels.fit(hourly_df, stations_df, settings)
    fitted.stored_at(str(tmp_path))
    models = SequenceModels.load(spark, str(tmp_path))
    last_day = date(2019, 6, 21)
    forecast = models.predict(hourly_df, last_day)
    assert (
        forecast.agg(F.avg(F.abs(forecast.rent_count - forecast.prediction))).first()[0]
        < 0.5
    )
    perturbed_counts = F.when(hourly_df.d == last_day, 99).otherwise(
        hourly_df.rent_count
    )
    perturbed_forecast = models.predict(
        hourly_df.withColumn("rent_count", perturbed_counts), last_day
    )
    assert_same_rows(perturbed_forecast.drop("rent_count"), forecast.drop("rent_count"))


def test_epoch_trains_on_each_station_day_once(three_weeks, monkeypatch):
    hourly_df, stations_df = three_weeks
    daily_pdf = (
        sequence._build_daily_sequences(hourly_df).join(stations_df, "uid").toPandas()
    )
    daily_pdf["counts"], seen_ids = [
        np.full(24, float(row_id)) for row_id in range(len(daily_pdf))
    ], []

    def fake_gradient(_, weights, sequences, counts, baseline):
        seen_ids.extend(counts[:, 0])
        return np.zeros_like(weights)

    monkeypatch.setattr(RecurrentNetwork, "gradient", fake_gradient)
    sequence._train_shard(
        np.zeros(1), daily_pdf, TrainingSettings(batch_size=5), np.random.default_rng(0)
    )
    assert seen_ids != sorted(seen_ids) == list(range(42))


def test_boosted_predictions_match_after_save_and_load(spark, three_weeks, tmp_path):
    hourly_df, stations_df = three_weeks
    fitted = BoostedModels.fit(
        hourly_df, stations_df, BoostingSettings(trees=2)
    ).stored_at(str(tmp_path))
    assert_same_rows(
        BoostedModels.load(spark, str(tmp_path)).predict(hourly_df),
        fitted.predict(hourly_df),
    )


def test_recovers_known_delivery_effect_despite_date_and_station_confounding(spark):
    # Synthetic experiment: ten bikes add six rentals where they were recommended, and none elsewhere.
    rng, daily_rows, deliveries = Random(3), [], []
    for offset in range(60):
        day = date(2020, 7, 1) + timedelta(offset)
        weather = rng.randrange(40)
        for uid in range(200):
            has_shortage, demand_level = uid < 100, uid % 5
            is_treated = rng.random() < 0.05 + weather / 200 + demand_level / 20
            rentals = (
                50
                + weather
                + 3 * demand_level
                + 6 * has_shortage * is_treated
                + rng.randrange(-9, 10)
            )
            daily_rows.append(
                (uid, day, rentals, 100.0 if has_shortage else 40.0, 50.0)
            )
            deliveries += [(uid, day, 10)] * is_treated
    flagged_df = flag_shortages(
        compute_daily_totals(make_df(spark, HOURLY_SCHEMA, daily_rows))
    )
    deliveries_df = make_df(spark, "uid bigint, d date, delivered bigint", deliveries)
    effects = {
        row.status: row
        for row in estimate_delivery_effect(flagged_df, deliveries_df).collect()
    }
    for status, true_effect in {"partial": 6, "unrequested": 0}.items():
        assert effects[status].lower_95 < true_effect < effects[status].upper_95
        assert effects[status].standard_error < 0.3
        assert effects[status].mean_delivered == 10
