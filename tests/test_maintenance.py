"""Tests that table maintenance jobs are idempotent and lose no data when interrupted."""

import pytest
from pyspark import TaskContext

from dockflow.operators.rentals import infer_hourly_rentals
from dockflow.plans import maintenance
from dockflow.plans.history import hourly_table
from dockflow.plans.monthly import export_months
from dockflow.plans.recommender import recommend_from_snapshots
from dockflow.queries import bikes_sql, inputs, stores_sql
from tests.helpers import assert_same_rows, at, make_df, make_snapshot, sql

JULY = at("2019-07-31 23:00")
AUGUST = at("2019-08-01 00:00")


@pytest.fixture
def two_loads(spark):
    late_fields = {
        "loaded_at": at("2019-08-09"),
        "bikes": "9",
        "bike_racks": "5",
        "name": "old",
    }
    rows = [
        make_snapshot(
            1, "2019-07-31 23:10", "7", bikes="0", bike_racks="8", name="new"
        ),
        make_snapshot(
            1, "2019-07-31 23:30", "7", bikes="0", bike_racks="8", name="new"
        ),
        make_snapshot(1, "2019-07-31 23:00", "7,8", **late_fields),
        make_snapshot(2, "2019-08-01 00:00", "7", bikes="1"),
    ]
    return make_df(spark, "station_snapshots", rows)


def test_availability_upsert_is_idempotent_after_failure(
    two_loads, tmp_path, stop_at_write
):
    with stop_at_write(2):
        maintenance.upsert_availability(two_loads, str(tmp_path))
    expected = [(1, JULY, 5.0, 3.0, 3, "201908"), (2, AUGUST, None, 1.0, 1, "201908")]
    for _ in range(2):
        assert_same_rows(
            maintenance.upsert_availability(two_loads, str(tmp_path)), expected
        )


def test_late_row_does_not_overwrite_newer_record(two_loads, tmp_path):
    maintenance.upsert_station_registry(
        two_loads.where("month(loaded_at) = 8"), str(tmp_path)
    )
    registry = maintenance.upsert_station_registry(two_loads, str(tmp_path))
    expected = [(1, "new", JULY), (2, None, AUGUST)]
    assert_same_rows(registry.select("uid", "name", "first_seen"), expected)


def test_refresh_overwrites_only_months_with_late_rows(
    spark, two_loads, tmp_path, stop_at_write
):
    late_df = two_loads.where("name = 'old'")
    table = hourly_table(spark, str(tmp_path))
    table.replace(infer_hourly_rentals(two_loads.exceptAll(late_df)))
    august_folders = table.folders(["201908"])
    with stop_at_write(1):
        maintenance.refresh_rental_history(str(tmp_path), two_loads, late_df)
    assert_same_rows(table.read(), [(1, JULY, 0), (2, AUGUST, 0)])
    assert maintenance.refresh_rental_history(str(tmp_path), two_loads, late_df) == [
        "201907"
    ]
    assert_same_rows(table.read(), [(1, JULY, 1), (-1, JULY, 0), (2, AUGUST, 0)])
    assert table.folders(["201908"]) == august_folders


def test_merge_overwrites_counts_instead_of_summing(spark, tmp_path):
    existing_rows = [(1, JULY, 4), (1, AUGUST, 5), (3, AUGUST, 6)]
    hourly_table(spark, str(tmp_path)).replace(
        make_df(spark, "rental_hours", existing_rows)
    )
    updates_df = make_df(spark, "rental_hours", [(1, AUGUST, 0), (2, AUGUST, 7)])
    expected = [(1, JULY, 4, "kept"), (3, AUGUST, 6, "kept"), (1, AUGUST, 0, "updated")]
    for outcome in ("inserted", "updated"):
        merged_df = maintenance.merge_rental_history(str(tmp_path), updates_df)
        assert_same_rows(merged_df, [*expected, (2, AUGUST, 7, outcome)])
    assert hourly_table(spark, str(tmp_path)).read().columns == [
        "uid",
        "dt",
        "rent_count",
    ]
    with pytest.raises(ValueError, match="more than one"):
        maintenance.merge_rental_history(str(tmp_path), updates_df.union(updates_df))


def test_restarted_recommender_reuses_stored_history(spark, tmp_path, stop_at_write):
    rows = [
        make_snapshot(1, "2019-07-01 08:00", "7"),
        make_snapshot(1, "2020-07-01 08:00", "7"),
    ]
    snapshots = make_df(spark, "station_snapshots", rows)
    with stop_at_write(2):
        recommend_from_snapshots(snapshots, str(tmp_path))
    assert recommend_from_snapshots(snapshots.limit(0), str(tmp_path)).count() == 1


def test_task_retry_after_last_row_does_not_drop_or_duplicate_rows(
    spark, odd_tables, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("stopped by the test")

    snapshots = inputs.snapshots(spark, odd_tables)
    flaky_df = snapshots.repartition(2).mapInArrow(fail_first_attempt, snapshots.schema)
    assert_same_rows(
        infer_hourly_rentals(flaky_df), sql(bikes_sql.HOURLY_RENTALS, odd_tables)
    )
    exported_df = export_months(flaky_df, str(tmp_path))
    assert_same_rows(exported_df, sql(stores_sql.EXPORT_MONTHLY_SNAPSHOTS, odd_tables))
