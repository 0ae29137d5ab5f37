"""End-to-end tests that chain the CLI commands as they would run in production."""

from datetime import date, timedelta

import pytest

from dockflow.cli import main
from dockflow.storage.table import StoredTable
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    page,
    make_snapshot,
    write_files,
    make_zip,
)


@pytest.fixture
def run(session, tmp_path):
    def run_command(command_line: str):
        main(command_line.replace("~", str(tmp_path)).split(), session)

    return run_command


def test_pipeline_from_archive_ingestion_to_next_day_forecast(spark, tmp_path, run):
    archives = {
        f"{day}.zip": make_zip(
            (
                f"{day}_08{tick}000.html",
                page([{"uid": 1, "bike_numbers": bike_numbers}], "Hilltown"),
            )
            for tick, bike_numbers in enumerate(["7,8", ""])
        )
        for day in ("20220301", "20220401")
    }
    write_files(tmp_path / "crawl", archives)
    date_args = "--train-end 2022-03-15 --test-start 2022-03-15 --test-end 2023-01-01"
    run("ingest ~/crawl ~/monthly --region Hilltown")
    run("replay ~/crawl ~/monthly --region Hilltown")
    run("rental-history ~/monthly ~/rentals")
    run(
        f"recommend ~/rentals ~/supply {date_args} --max-depth 2 --criterion squared --fallback"
    )
    run(f"forecast ~/rentals ~/tomorrow --models ~/supply/models {date_args}")

    recommendations_df = StoredTable(spark, f"{tmp_path}/supply/recommendations").read()
    assert_same_rows(
        recommendations_df, [(1, date(2022, 4, 1), False, 2, 2.0, 2.0, 0.0, 0.0, 0)]
    )
    forecast_df = StoredTable(spark, f"{tmp_path}/tomorrow").read()
    assert_same_rows(
        forecast_df.select("d", "global_prediction"), [(date(2022, 4, 2), 48.0)]
    )


def test_streaming_and_named_query_commands(spark, tmp_path, run, capsys):
    snapshots_df = make_df(
        spark,
        "station_snapshots",
        [make_snapshot(4711, "2019-08-01", "815", bikes="1")],
    )
    snapshots_df.write.parquet(f"{tmp_path}/station_snapshots.parquet")
    run("watch-snapshots ~/station_snapshots.parquet ~/seen --keep last-seen")
    assert "815" in capsys.readouterr().out
    run("query ~ ~/hours --name hourly_availability")
    assert "4711" in capsys.readouterr().out
    run("query ~ ~/hours --name hourly_availability")
    run("folders ~/hours ~/listing")
    listing_df = spark.read.csv(f"{tmp_path}/listing", header=True)
    assert_same_rows(listing_df.select("current"), [("true",), ("false",)])


def test_backtest_writes_results_and_leaves_expirable_scratch_directory(
    spark, tmp_path, run
):
    days = "2019-08-01", "2020-08-01", "2020-08-02"
    rows = [
        make_snapshot(1, f"{day} 08:00", "7", loaded_at=at(day) + timedelta(1.25))
        for day in days
    ]
    make_df(spark, "station_snapshots", rows).write.parquet(f"{tmp_path}/snapshots")
    run("backtest ~/snapshots ~/out --run-hour 6.5")
    backtest_df = (
        StoredTable(spark, f"{tmp_path}/out/backtest").read().select("d", "known_hours")
    )
    assert_same_rows(backtest_df, [(date(2020, 8, 1), 0), (date(2020, 8, 2), 1)])

    run("scratch ~/shared ~/listing")
    [job] = spark.read.csv(f"{tmp_path}/listing", header=True).collect()
    assert "backtest" in job.folder and (job.state, job.can_expire) == (
        "finished",
        "true",
    )
