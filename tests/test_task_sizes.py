"""Test that larger inputs increase the task count, not the task size. All data is synthetic."""

import re
from datetime import timedelta
from random import Random
from zipfile import ZIP_DEFLATED, ZipFile

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from dockflow import parallelism
from dockflow.models.boosted import BoostedModels, BoostingSettings
from dockflow.models.stockouts import build_stockout_features
from dockflow.models.trees import TreeModels
from dockflow.models.validation import compare_tree_settings
from dockflow.operators import features
from dockflow.operators.availability import stockouts
from dockflow.operators.evaluation import build_quality_report
from dockflow.operators.hindsight import infer_point_in_time_rentals
from dockflow.operators.movements import Movements
from dockflow.operators.presence import Presence
from dockflow.operators.timelines import build_ordered_positions
from dockflow.plans import recommender
from dockflow.plans.history import build_station_hours
from dockflow.plans.ingest import ingest, parse_page_table
from dockflow.plans.monthly import export_months
from dockflow.queries import bikes_sql, crawl
from dockflow.session import small_arrow_batches
from dockflow.sources.files import restore_files
from dockflow.streaming.job import MicroBatch
from dockflow.streaming.snapshots import DistinctSnapshots
from tests import helpers
from tests.helpers import assert_same_rows, at, make_df, make_snapshot


@pytest.fixture
def shrink_tasks(spark, monkeypatch):
    """Return a function that sizes tasks to two per core for a row count and returns the total."""

    def set_rows_per_task(row_count: int) -> int:
        num_tasks = 2 * spark.sparkContext.defaultParallelism
        monkeypatch.setattr(
            parallelism, "ROWS_PER_TASK", row_count / num_tasks, raising=False
        )
        return num_tasks

    return set_rows_per_task


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def min_shuffle_partitions(plan: str, *keys: str) -> int:
    """Return the lowest partition count among shuffles on exactly these keys, or 0 if none."""
    key_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return min(
        map(int, re.findall(rf"hashpartitioning\({key_pattern}(\d+)\)", plan)),
        default=0,
    )


def hourly_timestamps(start: str, hours: int) -> list:
    return [at(start) + timedelta(hours=hour) for hour in range(hours)]


@pytest.fixture
def feed(spark):
    """Two days of snapshots for eight stations.

    Includes empty stations, malformed bike numbers, bikes listed twice and duplicate rows.
    """
    rng, rows = Random(0), []
    for time in hourly_timestamps("2019-08-01", 48):
        for uid in range(1, 9):
            bike_ids = rng.choices(
                [*map(str, range(12)), "3.0", "?"], k=rng.randrange(4)
            )
            counts = {"bikes": str(len(bike_ids)), "free_racks": str(3 - len(bike_ids))}
            rows.append(make_snapshot(uid, str(time), ",".join(bike_ids), **counts))
    return make_df(spark, "station_snapshots", rows + rows[::6])


def test_stockout_features_reuse_sorts_and_scale_partitions(feed, shrink_tasks):
    hourly_df = feed.selectExpr("uid", "dt", "double(bikes) AS bikes").distinct()
    expected = build_stockout_features(hourly_df).toArrow()
    num_tasks = shrink_tasks(8 * hourly_df.count())
    features_df = build_stockout_features(hourly_df)
    assert min_shuffle_partitions(get_executed_plan(features_df), "uid") >= num_tasks
    assert get_executed_plan(features_df).count("Sort [") <= 12
    assert_same_rows(features_df, expected)


@pytest.fixture
def history(spark):
    times = hourly_timestamps("2019-06-28", 120) + hourly_timestamps("2020-07-01", 48)
    rows = [
        (uid, time, (uid * time.hour + time.day) % 7)
        for uid in (1, 2, 3)
        for time in times
    ]
    return make_df(spark, "rental_hours", rows)


def test_compare_tree_settings_does_not_explode_rows(history, shrink_tasks):
    num_tasks = shrink_tasks(history.count())
    features_df = features.with_split(features.build_demand_features(history))
    assert features_df.rdd.getNumPartitions() >= num_tasks
    errors = compare_tree_settings(features_df, depths=(1, 2), criteria=["absolute"])
    assert "explode" not in get_executed_plan(errors)
    shallow, deep = (
        errors.where(F.col("split") == "train").orderBy("max_depth").collect()
    )
    assert deep.hourly_mae <= shallow.hourly_mae


@pytest.fixture
def only_small_batches(monkeypatch):
    """Fail any task whose mapInArrow function receives a batch larger than 4 MB."""
    map_in_arrow = ClassicDataFrame.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def check_size(batch):
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return batch

        return map_in_arrow(df, lambda batches: func(map(check_size, batches)), schema)

    monkeypatch.setattr(ClassicDataFrame, "mapInArrow", checked_map_in_arrow)


def make_large_page_archive(payload: list | str) -> bytes:
    """Build a ZIP archive with one page for each hour of a day."""
    names = (f"20190601_{hour:02d}0000.html" for hour in range(24))
    return helpers.make_zip((name, helpers.page(payload)) for name in names)


LARGE_PLACES = [{"uid": 1, "bikes": 1, "bike_numbers": "7", "note": "x" * 400_000}]


def test_restore_files_uses_small_batches(spark, tmp_path, only_small_batches):
    contents = {f"{number}.zip": bytes([number]) * 500_000 for number in range(20)}
    files = make_df(spark, "path string, content binary", contents.items())
    restore_files(files.coalesce(1), str(tmp_path))
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == contents


def test_monthly_ingest_uses_small_batches(spark, tmp_path, only_small_batches):
    source = helpers.write_files(
        tmp_path / "in", {"20190601.zip": make_large_page_archive(LARGE_PLACES)}
    )
    batches = ingest(spark, source, f"{tmp_path}/out", months=["201906"])
    assert batches.snapshots.read().count() == 24


def test_nested_small_arrow_batches_restores_config_on_last_exit(session):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original = session.conf.get(config_key)
    with pytest.raises(KeyError), small_arrow_batches(session):
        with small_arrow_batches(session):
            pass
        assert session.conf.get(config_key) != original
        raise KeyError
    assert session.conf.get(config_key) == original


def test_build_station_hours_uses_small_batches(spark, tmp_path, only_small_batches):
    source = helpers.write_files(
        tmp_path / "in", {"20190601.zip": make_large_page_archive(LARGE_PLACES)}
    )
    assert build_station_hours(spark, source, f"{tmp_path}/out").count() == 24


def test_reingesting_replaced_archives_uses_small_batches(
    spark, tmp_path, only_small_batches
):
    source = helpers.write_files(tmp_path / "in", {"20190601.zip": b""})
    ingest(spark, source, f"{tmp_path}/out")
    helpers.write_files(
        tmp_path / "in", {"20190601.zip": make_large_page_archive(LARGE_PLACES)}
    )
    assert (
        ingest(spark, source, f"{tmp_path}/out", resume=True).snapshots.read().count()
        == 24
    )


def assert_episodes_match_feed(feed, shrink_tasks, column: str) -> None:
    expected = stockouts(feed, column).toArrow()
    num_tasks = shrink_tasks(feed.count())
    episodes = stockouts(feed, column)
    assert min_shuffle_partitions(get_executed_plan(episodes), "uid", "dt") >= num_tasks
    assert (
        min_shuffle_partitions(get_executed_plan(episodes), "uid", "month") >= num_tasks
    )
    assert len(expected) > 0
    assert_same_rows(episodes, expected)


def test_full_station_partitions_scale_with_input(feed, shrink_tasks):
    assert_episodes_match_feed(feed, shrink_tasks, "free_racks")


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written during the test."""
    plans = []
    original_write = ClassicDataFrame.write.fget

    def write_spy(df):
        plans.append(get_executed_plan(df))
        return original_write(df)

    monkeypatch.setattr(ClassicDataFrame, "write", property(write_spy))
    return plans


def test_tuning_partitions_scale_with_input(history, shrink_tasks, written_plans):
    num_tasks = shrink_tasks(history.where(F.year("dt") < 2020).count())
    recommender.tune_settings(history, at("2019-07-01"))
    assert min_shuffle_partitions(written_plans[0], "uid") >= num_tasks


def test_empty_station_partitions_scale_with_input(feed, shrink_tasks):
    assert_episodes_match_feed(feed, shrink_tasks, "bikes")


def test_point_in_time_rental_partitions_scale_with_input(
    feed, shrink_tasks, written_plans
):
    days = feed.select(
        "uid", F.date_add(F.col("dt").cast("date"), 1).alias("d")
    ).distinct()
    expected = infer_point_in_time_rentals(
        feed, days, timedelta(hours=6), [1, 2]
    ).toArrow()
    num_tasks = shrink_tasks(feed.count())
    rentals = infer_point_in_time_rentals(feed, days, timedelta(hours=6), [1, 2])
    assert (
        min_shuffle_partitions(written_plans[-1], "day", "uid", "bike_numbers")
        >= num_tasks
    )
    assert (
        min_shuffle_partitions(get_executed_plan(rentals), "block", "bike") >= num_tasks
    )
    assert_same_rows(rentals, expected)


def test_snapshot_deduplication_shuffles_once(session, feed, tmp_path, written_plans):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.createDataFrame(feed.toArrow(), feed.schema)
    job = DistinctSnapshots(session, f"{tmp_path}/job")
    job.process(MicroBatch(df.where("uid < 5"), 0))
    job.process(MicroBatch(df.where("uid > 2"), 1))
    assert len(re.findall(r"\bExchange ", written_plans[-1])) == 1
    assert_same_rows(job.result(), df.drop("loaded_at").distinct())


def test_monthly_export_partitions_scale_with_input(feed, shrink_tasks, tmp_path):
    expected = export_months(feed, f"{tmp_path}/whole").toArrow()
    num_tasks = shrink_tasks(feed.count())
    exported = export_months(feed.coalesce(1), f"{tmp_path}/ranged")
    assert len(list((tmp_path / "ranged").rglob("*.csv.gz"))) >= num_tasks
    assert_same_rows(exported, expected)


def test_parse_error_logging_uses_small_batches(spark, tmp_path, only_small_batches):
    # The JSON payload is deliberately truncated.
    archive = make_large_page_archive('["' + "x" * 400_000)
    source = helpers.write_files(tmp_path / "in", {"20190601.zip": archive})
    errors = ingest(spark, source, f"{tmp_path}/out").errors.read()
    assert_same_rows(errors.select("stage"), [("process_json",)] * 24)


def test_positions_are_exploded_after_shuffle(feed, shrink_tasks, monkeypatch):
    # Lower the threshold so every station is a hot key and is split across buckets.
    monkeypatch.setattr("dockflow.operators.timelines.ROWS_PER_TASK", 20, raising=False)
    expected = helpers.sql(bikes_sql.BIKE_TIMELINE, station_snapshots=feed.toArrow())
    num_tasks = shrink_tasks(len(expected))
    timeline = build_ordered_positions(Presence.of(feed))
    downstream, shuffle, _ = get_executed_plan(timeline).partition(
        f", {num_tasks}), REPARTITION_BY_NUM"
    )
    assert shuffle and "getbit" in downstream
    assert_same_rows(timeline, expected)


def test_quality_report_partitions_scale_with_input(history, shrink_tasks, tmp_path):
    models = recommender.train(history, str(tmp_path))
    expected = build_quality_report(recommender.score_hours(history, models)).toArrow()
    num_tasks = shrink_tasks(history.count())
    report = build_quality_report(recommender.score_hours(history, models))
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(report)) == [
        str(num_tasks)
    ]
    assert_same_rows(report, expected)


def test_ride_detection_partitions_scale_with_input(feed, shrink_tasks, written_plans):
    expected = Movements(feed).rentals_by_cause().toArrow()
    num_tasks = shrink_tasks(feed.count())
    rentals = Movements(feed).rentals_by_cause()
    assert min_shuffle_partitions(written_plans[-1], "month", "bike") >= num_tasks
    assert_same_rows(rentals, expected)


def test_boosting_partitions_scale_with_input(history, shrink_tasks, monkeypatch):
    training_df = features.build_training_features(history)
    partitions = []
    baselines = {
        "cluster": F.lit(0),
        "station_mean": F.lit(3.0),
        "usual": F.lit([3.0] * 48),
    }
    stations = history.select("uid").distinct().withColumns(baselines)
    num_tasks = shrink_tasks(training_df.count())
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda _, df: partitions.append(df.rdd.glom())
    )
    BoostedModels.fit(training_df, stations, BoostingSettings(trees=1))
    sizes = partitions[0].map(len).collect()
    assert len(sizes) >= num_tasks and sum(sizes) == training_df.count()


def test_archive_completeness_uses_small_batches(spark, tmp_path, only_small_batches):
    with ZipFile(tmp_path / "day.zip", "w", ZIP_DEFLATED) as archive:
        for hour in range(24):
            archive.writestr(
                f"20190601_{hour:02d}0000.html", helpers.page(LARGE_PLACES)
            )
    rows = [
        (
            "sector0000/20190601.zip",
            (tmp_path / "day.zip").read_bytes(),
            at("2019-06-02"),
        )
    ]
    make_df(spark, "crawl_archives", rows).write.parquet(
        f"{tmp_path}/crawl_archives.parquet"
    )
    assert len(crawl.archive_completeness(spark, str(tmp_path)).collect()) == 1


def test_parse_page_table_uses_small_batches(spark, tmp_path, only_small_batches):
    rows = [
        (f"20190601_{hour:02d}0000.html", helpers.page(LARGE_PLACES))
        for hour in range(24)
    ]
    pages = make_df(spark, "fname string, html string", rows).coalesce(1)
    snapshots, errors = parse_page_table(pages, str(tmp_path), [])
    assert (snapshots.count(), errors.count()) == (24, 0)


@pytest.fixture
def wide_history(session, history):
    """The history in a session with excess shuffle partitions and auto-broadcast disabled."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * session.sparkContext.defaultParallelism
    )
    return session.createDataFrame(history.toArrow(), history.schema)


def test_predict_preserves_partition_count_without_broadcast(
    wide_history, shrink_tasks, tmp_path
):
    num_tasks = shrink_tasks(wide_history.count())
    features_df = features.build_demand_features(wide_history)
    trees = TreeModels.fit(features_df, features.SEASONAL_FEATURES).stored_at(
        f"{tmp_path}/trees"
    )
    scored = trees.predict(features_df, "prediction")
    assert scored.rdd.getNumPartitions() == num_tasks
    assert scored.where("prediction IS NOT NULL").count() == wide_history.count()


def test_quality_report_shuffles_history_once(wide_history, shrink_tasks, tmp_path):
    models = recommender.train(wide_history, f"{tmp_path}/models")
    shrink_tasks(wide_history.count())
    report = build_quality_report(recommender.score_hours(wide_history, models))
    downstream, shuffle, _ = get_executed_plan(report).partition(
        "), REPARTITION_BY_NUM"
    )
    assert shuffle and min_shuffle_partitions(downstream, "uid") == 0
    assert len(report.collect()) == 16


def shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each explicitly sized shuffle, from the scan onwards."""
    return [
        int(n)
        for n in reversed(
            re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_executed_plan(df))
        )
    ]


def test_large_feed_partition_is_split_before_wide_shuffle(feed, monkeypatch):
    coalesced_df = feed.coalesce(1)
    expected = stockouts(feed).toArrow()
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 2)
    episodes = stockouts(coalesced_df)
    first_count, *later_counts = shuffle_partition_counts(episodes)
    assert first_count == 200 and len(later_counts) == 2 and min(later_counts) > 200
    assert_same_rows(episodes, expected)


@pytest.mark.parametrize(
    "size, splits, shuffles", [(600, 2, 2), (600, 150, 1), (100, 2, 1)]
)
def test_only_wide_shuffles_of_large_splits_are_staged(
    spark, monkeypatch, size, splits, shuffles
):
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 1)
    df = spark.range(size, numPartitions=splits)
    assert parallelism.count_rows(df) == (size, size // splits)
    shuffled = parallelism.shuffle_by(df, "id", size=size, largest=size // splits)
    assert len(shuffle_partition_counts(shuffled)) == shuffles


def test_large_history_partition_is_split_before_wide_shuffle(
    history, monkeypatch, tmp_path
):
    coalesced_df = history.coalesce(1)
    models = recommender.train(history, str(tmp_path))
    expected = build_quality_report(recommender.score_hours(history, models)).toArrow()
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 2)
    report = build_quality_report(recommender.score_hours(coalesced_df, models))
    first_count, *later_counts = shuffle_partition_counts(report)
    assert first_count == 200 and len(later_counts) == 1 and min(later_counts) > 200
    assert_same_rows(report, expected)
