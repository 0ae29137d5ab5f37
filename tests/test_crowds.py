"""Data skew tests on synthetic stations.

Groups that span the whole network must produce complete results from small window partitions.
"""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from dockflow.operators import fleet, numbering, rentals, rides, timelines
from dockflow.operators import presence as presence_module
from dockflow.operators.presence import Presence
from dockflow.operators.recommendations import build_delivery_list
from dockflow.operators.spells import build_docking_spells
from dockflow.queries import bikes_sql, network_sql
from tests.helpers import assert_same_rows, at, make_df, make_snapshot, sql

UIDS = [*range(1, 500), *(n**6 for n in range(10, 511))]
IDS_PER_RANGE = 50


@pytest.fixture
def small_ranges(monkeypatch):
    monkeypatch.setattr(numbering, "IDS_PER_RANGE", IDS_PER_RANGE)
    monkeypatch.setattr(presence_module, "TICKS_PER_BLOCK", 3)


@pytest.fixture
def snapshots(spark):
    """Build snapshots with bike 0 as a hot key.

    Most stations list it at some ticks; two, one or none list it at the others.
    """
    rng, rows = Random(0), []
    for tick, num_stations in enumerate([900, 600, 2, 1, 0, 700, 700, 1]):
        timestamp = str(at("2019-08-01 08:30") + timedelta(minutes=10 * tick))
        hot_bike_stations = set(rng.sample(UIDS, num_stations))
        for station_index, uid in enumerate(UIDS):
            regular_bikes = [str(1 + (station_index + tick // 3) % 40)] * (
                station_index < 30
            )
            rows.append(
                make_snapshot(
                    uid,
                    timestamp,
                    ",".join(regular_bikes + ["0"] * (uid in hot_bike_stations)),
                )
            )
    return make_df(spark, "station_snapshots", rows + rows[::7])


def test_id_range_buckets_are_ordered_and_balanced(spark, small_ranges):
    ids_df = make_df(spark, "uid bigint", zip(UIDS + [7] * 5000))
    rows = (
        ids_df.distinct()
        .select("uid", numbering.id_range_bucket(ids_df, "uid"))
        .orderBy("uid")
        .collect()
    )
    buckets = [bucket for _, bucket in rows]
    assert buckets == sorted(buckets)
    assert all(
        0.8 < buckets.count(bucket) / IDS_PER_RANGE < 1.2 for bucket in set(buckets)
    )


def test_operators_handle_skewed_bike_id(
    snapshots, small_ranges, largest_window, monkeypatch
):
    presence = Presence.of(snapshots)
    snapshots_table = snapshots.toArrow()
    spells = build_docking_spells(presence).toArrow()
    assert 0 < largest_window() <= 2 * IDS_PER_RANGE
    results_by_query = {
        bikes_sql.RENTAL_EVENTS: rentals.infer_departures(presence),
        bikes_sql.HOURLY_NET_FLOW: rentals.net_flow(presence),
        bikes_sql.DOUBLE_LISTED_BIKES: fleet.find_double_listings(presence),
        network_sql.BIKE_STAYS: rides.condense_stays(presence),
    }
    for query, result_df in results_by_query.items():
        assert_same_rows(result_df, sql(query, station_snapshots=snapshots_table))

    monkeypatch.setattr(numbering, "IDS_PER_RANGE", 10**6)
    assert_same_rows(build_docking_spells(Presence.of(snapshots)), spells)


def test_timeline_handles_skewed_bike_id_and_empty_stations(
    snapshots, small_ranges, largest_window
):
    timeline_df = timelines.build_ordered_positions(Presence.of(snapshots))
    assert 0 < largest_window() <= 2 * IDS_PER_RANGE
    assert_same_rows(
        timeline_df, sql(bikes_sql.BIKE_TIMELINE, station_snapshots=snapshots.toArrow())
    )


def test_delivery_list_breaks_demand_ties_by_uid(spark, small_ranges, largest_window):
    demand_by_uid = {uid: 30.0 + (uid % 11 == 0) for uid in UIDS}
    recommendations_df = make_df(
        spark, "uid bigint, unmet_demand double", demand_by_uid.items()
    ).withColumns(
        {"d": F.lit(date(2020, 7, 1)), "pct": F.lit(1.0), "recommendation": F.lit(1)}
    )
    priorities_df = build_delivery_list(recommendations_df).select("priority", "uid")
    assert 0 < largest_window() <= 2 * IDS_PER_RANGE
    assert_same_rows(
        priorities_df,
        enumerate(sorted(UIDS, key=lambda uid: (-demand_by_uid[uid], uid)), 1),
    )
