"""Test rental inference on hand-computed cases and against full-grid reference SQL on random data."""

from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.operators import presence as presence_module
from dockflow.operators import rentals, rides, timelines
from dockflow.operators.availability import availability_by_hour
from dockflow.operators.presence import Presence
from dockflow.operators.snapshots import with_types
from dockflow.queries import bikes_sql, network_sql
from tests.helpers import assert_same_rows, at, make_df, make_snapshot, sql

MORNING_BIKE_LISTS = {
    "08:40": ("11,12,13", "21", ""),
    "08:50": ("11,13", "21,?", ""),
    "09:00": ("11", "21,13", None),
    "09:10": ("11,12", "13", "?"),
    "10:30": ("12", "13,11", "?"),
}


@pytest.fixture
def morning(spark):
    rows = [
        make_snapshot(uid, f"2019-08-22 {time}", bike_numbers)
        for time, bike_lists in MORNING_BIKE_LISTS.items()
        for uid, bike_numbers in enumerate(bike_lists, 1)
    ]
    return make_df(spark, "station_snapshots", rows)


@pytest.mark.parametrize(
    "form", [lambda df: df.union(df), with_types], ids=["twice", "typed"]
)
def test_hourly_rentals_handle_outage_and_invalid_tokens(morning, form):
    counts_by_hour = {8: {1: 2, 2: 0, 3: 0}, 9: {1: 1, 2: 1, 3: 0}, 10: {1: 0, 2: 0}}
    expected = [
        (uid, at(f"2019-08-22 {hour:02d}:00"), count)
        for hour, counts in counts_by_hour.items()
        for uid, count in (counts | {-1: 0}).items()
    ]
    assert_same_rows(rentals.infer_hourly_rentals(form(morning)), expected)


def test_token_locations_and_ordered_positions_per_tick(morning):
    locations = timelines.build_token_locations(morning).collect()
    assert len(locations) == 30
    assert sum(row.bike is None for row in locations) == 10
    assert sum(row.uid == -1 for row in locations) == 8
    timeline = timelines.build_ordered_positions(Presence.of(morning)).collect()
    assert sorted(row.seq for row in timeline) == list(range(1, 24))


def test_heavily_duplicated_row_gets_contiguous_sequence_numbers(morning):
    repeat_col = F.explode(F.array_repeat("uid", 140_000))
    duplicates_df = morning.where("bike_numbers = '11'").select("*", repeat_col)
    timeline_df = timelines.build_ordered_positions(
        Presence.of(morning.union(duplicates_df.drop("col")))
    )
    stats_df = timeline_df.agg(
        F.count("*"), F.count_distinct("seq"), F.min("seq"), F.max("seq")
    )
    assert tuple(stats_df.first()) == (140_023, 140_023, 1, 140_023)


def test_only_continuous_rentals_count_departure_across_month_boundary(spark):
    rows = [
        make_snapshot(1, "2019-08-31 23:50", "7"),
        make_snapshot(2, "2019-09-01 00:00", "7"),
    ]
    snapshots_df = make_df(spark, "station_snapshots", rows)
    hours = at("2019-08-31 23:00"), at("2019-09-01 00:00")
    assert_same_rows(
        rentals.infer_hourly_rentals(snapshots_df), [(1, hours[0], 0), (2, hours[1], 0)]
    )
    continuous_df = rentals.count_continuous_hourly_rentals(snapshots_df)
    assert_same_rows(continuous_df, [(1, hours[0], 1, 1), (2, hours[1], 0, 0)])


def test_availability_uses_first_rack_count_and_rounds_half_to_even(spark):
    readings_by_uid = {
        1: [("2", "12"), ("3", "10")],
        2: [("3", None), ("?", "7"), ("4", "9")],
        3: [(None, "")],
    }
    rows = [
        make_snapshot(uid, f"2020-03-29 02:{tick}0", bikes=bikes, bike_racks=racks)
        for uid, readings in readings_by_uid.items()
        for tick, (bikes, racks) in enumerate(readings)
    ]
    hour = at("2020-03-29 02:00")
    expected = [(1, hour, 12.0, 2.0), (2, hour, 7.0, 4.0), (3, hour, None, None)]
    assert_same_rows(
        availability_by_hour(make_df(spark, "station_snapshots", rows[::-1])), expected
    )


TOKENS = st.lists(st.sampled_from(["1", "01", "2", "3", "?"]))
LISTING = st.tuples(st.integers(1, 3), st.integers(0, 11), TOKENS)
LISTINGS = st.lists(LISTING, min_size=20, max_size=40)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(listings=LISTINGS, ticks_per_block=st.integers(1, 4), broadcast=st.booleans())
def test_matches_full_grid_sql_for_any_block_size(
    spark, listings, ticks_per_block, broadcast
):
    start = at("2019-08-31 22:00")
    rows = [
        make_snapshot(uid, str(start + timedelta(minutes=17 * tick)), ",".join(tokens))
        for uid, tick, tokens in listings
    ]
    snapshots_df = make_df(spark, "station_snapshots", rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(presence_module, "TICKS_PER_BLOCK", ticks_per_block)
        patch.setattr(presence_module, "MAX_BROADCAST_BLOCKS", 100 * broadcast)
        presence = Presence.of(snapshots_df)
        results = {
            bikes_sql.HOURLY_RENTALS: rentals.infer_hourly_rentals(snapshots_df),
            bikes_sql.RENTAL_EVENTS: rentals.infer_departures(presence),
            bikes_sql.HOURLY_NET_FLOW: rentals.net_flow(presence),
            network_sql.BIKE_STAYS: rides.condense_stays(presence),
        }
    for statement, result_df in results.items():
        assert_same_rows(
            result_df, sql(statement, station_snapshots=snapshots_df.toArrow())
        )
