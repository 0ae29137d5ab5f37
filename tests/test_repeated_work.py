"""Test that jobs avoid redundant input scans and recomputation.

All test data is synthetic.
"""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dockflow import parallelism
from dockflow.models.demand import ModelSettings
from dockflow.models.tree_growth import CRITERIA
from dockflow.models.trees import TreeModels, grow_nodes
from dockflow.operators.features import SEASONAL_FEATURES, build_training_features
from dockflow.plans import recommender
from dockflow.queries.supply import tuned_supply_recommendations
from dockflow.sources.tables import read_table
from dockflow.streaming.job import MicroBatch
from dockflow.streaming.snapshots import DistinctSnapshots, filter_new_rows
from tests.helpers import assert_same_rows, at, make_df, make_snapshot


@pytest.fixture
def counted(spark):
    """Provide a function that returns an instrumented DataFrame and an accumulator of rows read."""

    def track_reads(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return track_reads


def hours(uid: int | None, start: str, num_hours: int) -> list[tuple]:
    return [
        (uid, at(start) + timedelta(hours=n), (n * n + n // 24) % 7)
        for n in range(num_hours)
    ]


@pytest.fixture
def tables(spark, tmp_path) -> str:
    """Write hourly rentals with duplicates and nulls. Station 1 has training data; 2 is new."""
    rows = (
        hours(1, "2019-06-28", 120)
        + hours(1, "2020-07-01", 48)
        + hours(2, "2020-07-01", 48)
    )
    rows_with_nulls = [
        (1, None, 3),
        (1, at("2019-06-27"), None),
        (2, at("2020-07-05"), None),
    ]
    rows += (
        rows[::9]
        + rows_with_nulls
        + hours(None, "2019-06-30", 48)
        + hours(None, "2020-07-01", 3)
    )
    make_df(spark, "rental_hours", rows).write.parquet(
        f"{tmp_path}/rental_hours.parquet"
    )
    return str(tmp_path)


def test_tuning_adds_no_extra_history_scan(spark, tables, counted, monkeypatch):
    history_df, rows_read = counted(read_table(spark, tables, "rental_hours"))
    monkeypatch.setattr("dockflow.queries.supply.history", lambda *_: history_df)
    tuned_supply_recommendations(spark, tables).collect()
    # The training and test periods are each scanned twice: once to count and once to shuffle.
    assert rows_read.value <= 4 * read_table(spark, tables, "rental_hours").count()


@pytest.mark.parametrize("rows", ["true", "dt >= '2020-01-01'", "false"])
def test_tune_and_recommend_matches_separate_steps_on_dirty_data(
    spark, tables, tmp_path, rows
):
    history_df = read_table(spark, tables, "rental_hours").where(rows)
    holdout_start = at("2019-07-01")
    settings, flagged_df = recommender.tune_and_recommend(
        history_df, f"{tmp_path}/one", holdout_start
    )
    assert settings == recommender.tune_settings(history_df, holdout_start)
    assert_same_rows(
        flagged_df,
        recommender.recommend(history_df, f"{tmp_path}/two", models=settings),
    )
    expected_stations = [(1, False), (2, True)] if rows == "true" else []
    assert_same_rows(flagged_df.select("uid", "fallback").distinct(), expected_stations)


def test_scoring_reuses_exchange_for_known_and_new_stations(spark, tables, tmp_path):
    history_df = read_table(spark, tables, "rental_hours")
    settings = ModelSettings(fallback=True)
    scored_df = recommender.score_test_hours(
        history_df, f"{tmp_path}/models", settings=settings
    )
    scored_df.collect()
    plan = scored_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    assert "ReusedExchange [uid" in plan


def test_split_criteria_share_one_histogram(spark, tables):
    training_df = build_training_features(read_table(spark, tables, "rental_hours"))

    def build_nodes(criterion):
        return grow_nodes(
            training_df, SEASONAL_FEATURES, "rent_count", ["uid"], 3, criterion
        )

    combined_df = build_nodes(CRITERIA)
    assert (
        combined_df._jdf.queryExecution().executedPlan().toString().count("InArrow")
        == 1
    )
    assert_same_rows(combined_df, build_nodes("absolute").union(build_nodes("squared")))


def test_global_tree_without_valid_training_rows_returns_no_predictions(spark):
    df = make_df(spark, "hour int, rent_count bigint", [(1, None), (None, 2)])
    scored_df = TreeModels.fit(df, ["hour"], keys=()).predict(df, "prediction")
    assert scored_df.dtypes[-1] == ("prediction", "double") and scored_df.isEmpty()


def test_snapshot_batch_is_not_rescanned_to_compute_ranges(spark, tmp_path, counted):
    job = DistinctSnapshots(spark, str(tmp_path))
    for batch_id, uids in enumerate([range(20), range(10, 30)]):
        rows = [make_snapshot(uid, f"2019-08-0{day}") for uid in uids for day in (1, 2)]
        batch_df, rows_read = counted(make_df(spark, "station_snapshots", rows))
        job.process(MicroBatch(batch_df, batch_id))
        # One scan counts the fetches and one shuffles the rows.
        assert rows_read.value == 2 * len(rows)
    assert job.result().count() == 60


def test_edge_case_snapshots_are_deduplicated(spark, tmp_path):
    edge_cases = [
        make_snapshot(None, "2019-08-01"),
        make_snapshot(1, "2019-08-01"),
        make_snapshot(1, "2019-08-01", ""),
        make_snapshot(1, "1969-12-31 23:59"),
    ]
    null_dt_row = {"uid": 1}
    job = DistinctSnapshots(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [[], [*edge_cases, null_dt_row] * 2, [], edge_cases]
    ):
        job.process(MicroBatch(make_df(spark, "station_snapshots", rows), batch_id))
    expected_df = make_df(spark, "station_snapshots", [*edge_cases, null_dt_row]).drop(
        "loaded_at"
    )
    assert_same_rows(job.result(), expected_df)


@pytest.mark.parametrize("crowd", ["station", "fetch", "stored"])
def test_skewed_snapshots_are_partitioned_evenly(spark, tmp_path, monkeypatch, crowd):
    times = [
        str(at("2019-08-01") + timedelta(minutes=minute)) for minute in range(2000)
    ]
    skewed_keys = [
        (1, time) if crowd == "station" else (n, times[0])
        for n, time in enumerate(times)
    ]
    rows = [make_snapshot(*key) for key in skewed_keys + [(-2, time) for time in times]]
    job = DistinctSnapshots(spark, str(tmp_path))
    batch_df = make_df(spark, "station_snapshots", rows)
    if crowd == "stored":
        job.process(MicroBatch(batch_df.where("uid >= 0"), 0))
        batch_df = batch_df.where("uid < 0")
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 500)
    new_df = filter_new_rows(batch_df.drop("loaded_at"), job.snapshots)
    partition_sizes = [
        row["count"] for row in new_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert new_df.rdd.getNumPartitions() == 16
    assert sum(partition_sizes) == batch_df.count() and max(partition_sizes) < 375
