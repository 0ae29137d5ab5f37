"""Test streaming jobs with late-arriving data and with failures between writes of a micro-batch."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dockflow.plans.recommender import flag_days, train
from dockflow.queries import streams_sql
from dockflow.sources.tables import read_table, stream_table
from dockflow.streaming import alerts, snapshots
from dockflow.streaming.alerts import SupplyAlerts
from dockflow.streaming.ingest import ArchiveIngest, PageIngest
from dockflow.streaming.job import MicroBatch
from dockflow.streaming.ranges import TouchedTimes
from dockflow.streaming.rentals import HourlyRentals
from dockflow.streaming.snapshots import (
    DistinctSnapshots,
    EmptyStationAlerts,
    HourlyAvailability,
)
from tests.helpers import (
    EDGE_CASE_PATHS,
    assert_same_rows,
    at,
    make_df,
    page,
    rows_of,
    make_snapshot,
    sql,
    write_files,
    make_zip,
)


def feed_and_run(job, rows, table_name="station_snapshots"):
    """Append any given rows to the job's input folder, then process all available input."""
    if rows:
        make_df(job.spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            f"{job.folder}/inbox"
        )
    return job.drain(stream_table(job.spark, f"{job.folder}/inbox", table_name))


def test_late_rows_increase_and_decrease_rental_counts_across_days(
    spark, tmp_path, stop_at_write
):
    job = HourlyRentals(spark, str(tmp_path))
    first_hour = at("2019-08-01 23")
    later_hour = at("2019-08-04")
    assert_same_rows(
        feed_and_run(job, [make_snapshot(1, "2019-08-01 23:50", "7")]),
        [(1, first_hour, 0)],
    )
    assert_same_rows(
        feed_and_run(job, [make_snapshot(2, "2019-08-04")]),
        [(1, first_hour, 1), (2, later_hour, 0)],
    )
    with stop_at_write(2):
        feed_and_run(job, [make_snapshot(1, "2019-08-04", "7")])
    expected = [(1, first_hour, 0), (1, later_hour, 0), (2, later_hour, 0)]
    assert_same_rows(feed_and_run(job, []), expected)
    assert_same_rows(
        feed_and_run(job, [make_snapshot(None, "2019-08-02", "7")]), expected
    )


def test_late_reading_merges_sessions_across_month_boundary(
    spark, tmp_path, stop_at_write
):
    def make_empty_readings(*times):
        return [make_snapshot(1, time, bikes="0") for time in times]

    job = EmptyStationAlerts(spark, str(tmp_path))
    assert feed_and_run(
        job,
        make_empty_readings("2019-08-31 23:30", "2019-09-01 00:10", "2019-09-01 00:35"),
    ).isEmpty()
    with stop_at_write(2):
        feed_and_run(job, make_empty_readings("2019-08-31 23:50", "2019-08-31 23:30"))
    assert_same_rows(
        feed_and_run(job, []), [(1, at("2019-08-31 23:30"), at("2019-09-01 00:10"), 3)]
    )


def test_batch_replay_is_idempotent(spark, tmp_path):
    job = HourlyAvailability(spark, str(tmp_path))
    for batch_id, bikes in [(0, "0"), (1, "12"), (1, "12")]:
        batch_df = make_df(
            spark, "station_snapshots", [make_snapshot(1, "2019-08-01", bikes=bikes)]
        )
        job.process(MicroBatch(batch_df, batch_id))
    assert_same_rows(job.result(), [(1, at("2019-08-01"), None, 6.0)])


def test_page_ingest_writes_snapshots_and_errors_exactly_once(
    spark, tmp_path, stop_at_write
):
    job = PageIngest(spark, str(tmp_path))
    html_docs = [page([{"uid": 1}]), "made-up broken page"]
    pages = [
        (page_id, "s", "201908", "20190801_000000", html)
        for page_id, html in enumerate(html_docs)
    ]
    with stop_at_write(2):
        feed_and_run(job, pages, "crawl_pages")
    assert feed_and_run(job, [], "crawl_pages").count() == 1
    assert_same_rows(
        job.errors.read().select("page_id", "stage"), [(1, "extract_json")]
    )


def test_empty_archives_are_recorded_once_even_if_added_during_downtime(
    spark, tmp_path, stop_at_write
):
    valid_zip = make_zip([("20190801_000000.html", page([{"uid": 1}]))])
    job = ArchiveIngest(
        spark, f"{tmp_path}/out", write_files(tmp_path / "in", {"x.zip.tmp": b""})
    )
    assert job.drain(job.polls()).isEmpty()
    write_files(tmp_path / "in", {"20190801.zip": valid_zip, "20190802.zip": b""})
    with stop_at_write(4):
        job.drain(job.polls())
    write_files(tmp_path / "in", {"20190701.zip": b""})
    old_mtime = at("2019-07-02").timestamp()
    os.utime(tmp_path / "in" / "20190701.zip", (old_mtime, old_mtime))
    for _ in range(2):
        job.drain(job.polls())
    expected = [("20190801.zip", 1, 0), ("20190802.zip", 0, 1), ("20190701.zip", 0, 1)]
    assert_same_rows(job.result().drop("month"), expected)
    assert (
        job.batches.snapshots.read().count(),
        job.batches.errors.read().count(),
    ) == (1, 2)


def test_stream_ingests_archives_with_edge_case_paths(spark, tmp_path):
    valid_zip = make_zip([("20190630_000000.html", page([{"uid": 1}]))])
    source_dir = write_files(
        tmp_path / "in", {f"{name}.zip": valid_zip for name in EDGE_CASE_PATHS}
    )
    job = ArchiveIngest(spark, f"{tmp_path}/out", source_dir)
    assert_same_rows(
        job.drain(job.polls()).drop("month"),
        [(f"{n}.zip", 1, 0) for n in EDGE_CASE_PATHS],
    )


def test_time_filters_are_pushed_down_and_completed_day_is_compacted(
    spark, tmp_path, capsys
):
    job = DistinctSnapshots(spark, str(tmp_path))
    times = [
        str(at("2019-08-01 22:30") + timedelta(minutes=10 * tick)) for tick in range(10)
    ]
    for batch_id, time in enumerate(times):
        job.process(
            MicroBatch(
                make_df(spark, "station_snapshots", [make_snapshot(1, time)]), batch_id
            )
        )
    assert len(job.snapshots.folders(["2019-08-01"])) == 1

    late_df = make_df(
        spark,
        "station_snapshots",
        [make_snapshot(1, times[1]), make_snapshot(2, times[7])],
    )
    stored_df = TouchedTimes.of(late_df).read(job.snapshots)
    stored_df.explain("formatted")
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(dt" in capsys.readouterr().out
    assert_same_rows(stored_df.select("dt"), [(at(times[1]),), (at(times[7]),)])
    job.process(MicroBatch(late_df, len(times)))
    assert job.result().count() == len(times) + 1


def test_late_reading_recomputes_only_adjacent_sessions(spark, tmp_path, monkeypatch):
    def make_empty_readings(uid, day, *minutes):
        return [
            make_snapshot(uid, f"2019-08-{day} 08:{minute}", bikes="0")
            for minute in minutes
        ]

    job = EmptyStationAlerts(spark, str(tmp_path))
    original_join = snapshots._join_pieces
    captured_rows = []
    feed_and_run(
        job,
        [
            row
            for uid in (1, 2)
            for day in (10, 20)
            for row in make_empty_readings(uid, day, 10, 20, 30)
        ],
    )
    later_day_folders = job.sessions.folders(["2019-08-20"])
    monkeypatch.setattr(
        snapshots,
        "_join_pieces",
        lambda df, gap: captured_rows.extend(rows_of(df)) or original_join(df, gap),
    )
    sessions_df = feed_and_run(job, make_empty_readings(1, 10, 40)).select(
        "uid", F.day("started"), "readings"
    )
    assert_same_rows(sessions_df, [(1, 10, 4), (1, 20, 3), (2, 10, 3), (2, 20, 3)])
    assert {(uid, started.day) for uid, started, *_ in captured_rows} == {(1, 10)}
    assert job.sessions.folders(["2019-08-20"]) == later_day_folders


def test_late_rows_retract_alert_and_rescore_only_affected_station(
    spark, tmp_path, monkeypatch
):
    def make_hourly_rows(start, num_days, rent_count, uids=(1, 2)):
        times = [at(start) + timedelta(hours=hour) for hour in range(24 * num_days)]
        return [(uid, time, rent_count) for uid in uids for time in times]

    def spy_flag_days(features_df, *args):
        scored_uids.update(row.uid for row in features_df.collect())
        return flag_days(features_df, *args)

    history = make_hourly_rows("2019-05-27", 7, 0) + make_hourly_rows(
        "2019-06-03", 42, 10
    )
    train(make_df(spark, "rental_hours", history), f"{tmp_path}/models")
    job = SupplyAlerts(spark, f"{tmp_path}/out", f"{tmp_path}/models")
    scored_uids = set()
    alerts_df = feed_and_run(job, make_hourly_rows("2020-07-01", 1, 10), "rental_hours")
    assert_same_rows(alerts_df.select("d", "rent_count"), [(date(2020, 7, 1), 240)] * 2)
    monkeypatch.setattr(alerts, "flag_days", spy_flag_days)
    alerts_df = feed_and_run(
        job, make_hourly_rows("2020-06-08", 24, 10, uids=[1]), "rental_hours"
    )
    assert (rows_of(alerts_df.select("uid")), scored_uids) == ([(2,)], {1})


def feed_out_of_order(job, df):
    """Split rows into two batches by hashed hour, holding back a few for a late third batch."""
    hour_bucket = F.pmod(F.xxhash64(F.to_date("dt"), F.hour("dt")), F.lit(2))
    batch_col = F.when(F.pmod(F.xxhash64("uid", "dt"), F.lit(150)) == 0, 2).otherwise(
        hour_bucket
    )
    for batch_id in range(3):
        job.process(MicroBatch(df.where(batch_col == batch_id), batch_id))
    return job.result()


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        pytest.param(HourlyRentals, streams_sql.STREAM_HOURLY_RENTALS, id="rentals"),
        pytest.param(
            EmptyStationAlerts, streams_sql.STREAM_EMPTY_SESSIONS, id="sessions"
        ),
    ],
)
def test_out_of_order_snapshots_match_reference_sql(
    spark, odd_tables, tmp_path, kind, statement
):
    snapshots_df = read_table(spark, odd_tables, "station_snapshots")
    result_df = feed_out_of_order(kind(spark, str(tmp_path)), snapshots_df)
    assert_same_rows(result_df, sql(statement, odd_tables))


def test_out_of_order_hourly_rentals_match_reference_sql(spark, odd_tables, tmp_path):
    rentals_df = read_table(spark, odd_tables, "rental_hours")
    train(rentals_df, f"{tmp_path}/models")
    result_df = feed_out_of_order(
        SupplyAlerts(spark, f"{tmp_path}/out", f"{tmp_path}/models"), rentals_df
    )
    assert_same_rows(result_df, sql(streams_sql.STREAM_SUPPLY_ALERTS, odd_tables))
