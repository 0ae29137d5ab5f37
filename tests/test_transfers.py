"""Test transfer plans for synthetic station networks against an exact solver."""

from collections import Counter
from datetime import date
from functools import partial
from itertools import product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockflow.graph import auction, transfers
from dockflow.operators.proximity import find_pairs_within
from dockflow.parallelism import run_concurrently
from tests.exact_transport import assert_near_optimal, solve_min_cost_transfers
from tests.helpers import make_df, rows_of

DEGREES_PER_KM = 1 / 111.195


def city() -> list[tuple]:
    rng = Random(0)
    balances = (
        -rng.randint(26, 60) if n % 5 == 0 else rng.randint(1, 11) for n in range(3000)
    )
    return [(rng.uniform(0, 27), rng.uniform(0, 27), bikes) for bikes in balances]


def towns() -> list[tuple]:
    rng = Random(1)
    return [
        (
            0.9 * rng.randrange(town % 4 + 1),
            11.5 * town + rng.randrange(town % 3 + 1),
            bikes,
        )
        for town in range(60)
        for bikes in rng.choices([-9, -4, -1, 1, 2, 5], k=8)
    ]


def chain() -> list[tuple]:
    """Build a line of stations where matching each taker to its nearest lender is suboptimal.

    Every taker but the first has a co-located lender, which it must skip to meet all demand.
    """
    return [(0, 1.9 * (n + (bikes > 0)), bikes) for bikes in (-1, 1) for n in range(12)]


def plan_and_offers(spark, stations: list[tuple], **options) -> tuple[dict, dict]:
    """Return the transfer plan and the candidate routes for the given stations.

    Each station is (km north, km east, surplus bikes). A negative surplus represents demand.
    """
    rows = [
        (
            uid,
            north * DEGREES_PER_KM,
            east * DEGREES_PER_KM,
            float(bikes),
            -bikes,
            date(2020, 7, 1),
        )
        for uid, (north, east, bikes) in enumerate(stations, 2000)
    ]
    stock_schema = "morning_bikes double, bikes_to_supply bigint, d date"
    df = make_df(spark, f"uid bigint, lat double, lng double, {stock_schema}", rows)
    shortages = df.where("morning_bikes < 0")
    positions = df.select("uid", "lat", "lng")
    plan = transfers.plan_transfers(
        shortages, df, positions, lendable_share=1, **options
    )
    pairs = rows_of(
        find_pairs_within(
            df.where("morning_bikes > 0"), shortages, transfers.MAX_METRES
        )
    )
    offers = {
        (a, b): (m, stations[a - 2000][2], -stations[b - 2000][2]) for a, b, m in pairs
    }
    return {(row.from_uid, row.to_uid): row.bikes for row in plan.collect()}, offers


@pytest.fixture(scope="module")
def solved(spark) -> dict:
    """Solve all scenarios concurrently, since Spark is mostly idle on inputs this small."""
    options = {
        city: {},
        chain: {},
        towns: {"tolerance": 1e-4, "routes_per_district": 8},
    }
    jobs = [
        partial(plan_and_offers, spark, scenario(), **options[scenario])
        for scenario in options
    ]
    solve = transfers.cheapest_transport
    route_dfs = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            transfers,
            "cheapest_transport",
            lambda *a: route_dfs.append(a[0]) or solve(*a),
        )
        plans = dict(zip(options, run_concurrently(spark, *jobs)))
    return plans | {"city routes": max(route_dfs, key=lambda df: df.count())}


def test_large_area_is_partitioned_into_districts(solved):
    assert_near_optimal(*solved[city])
    routes_df = solved["city routes"]
    assert routes_df.select("area").distinct().count() == 1
    for side in ("taker", "lender"):
        sizes = routes_df.select(F.explode(f"{side}.districts")).groupBy("col").count()
        assert sizes.agg(F.max("count")).first()[0] < routes_df.count() / 4


def test_small_towns_with_ties_are_near_optimal_with_subdivided_grid_cells(solved):
    plan, offers = solved[towns]
    for town in range(60):
        uids = range(2000 + 8 * town, 2008 + 8 * town)
        subsets = (
            {key: v for key, v in rows.items() if key[0] in uids}
            for rows in (plan, offers)
        )
        assert_near_optimal(*subsets, tolerance=1e-4)


def test_maximizes_bikes_moved_before_minimizing_distance_across_districts(solved):
    plan, offers = solved[chain]
    assert_near_optimal(plan, offers)
    assert plan == {(2012 + n, 2000 + n): 1 for n in range(12)}


def test_small_area_is_solved_in_one_pass_regardless_of_extent(spark, monkeypatch):
    original_bids, calls = auction._bids, []

    def bid_once(*args):
        assert not calls
        calls.append(args)
        return original_bids(*args)

    monkeypatch.setattr(auction, "_bids", bid_once)
    strip_stations = [station for station in city() if station[0] < 3]
    assert_near_optimal(*plan_and_offers(spark, strip_stations))


def test_augmenting_path_crosses_district_boundary(spark):
    def make_station(uid: int) -> dict:
        return {
            "uid": uid,
            "capacity": 1,
            "districts": [uid % 10 // 2, (uid % 10 + 1) // 2],
        }

    long_routes = [(0, make_station(n), make_station(10 + n), 19) for n in range(3)]
    short_routes = [(0, make_station(n + 1), make_station(10 + n), 0) for n in range(2)]
    station_type = "struct<uid: bigint, capacity: bigint, districts: array<bigint>>"
    schema = f"area bigint, taker {station_type}, lender {station_type}, cost bigint"
    plan = auction.cheapest_transport(
        spark.createDataFrame(long_routes + short_routes, schema)
    )
    actual = rows_of(
        plan.selectExpr("taker.uid AS taker", "lender.uid AS lender", "bikes")
    )
    assert sorted(actual) == [(n, 10 + n, 1) for n in range(3)]


def test_out_of_range_stations_produce_empty_plan(spark):
    assert plan_and_offers(spark, [(0, 0, -30), (0, 3, 30)]) == ({}, {})


amounts = st.lists(st.integers(1, 3), min_size=3, max_size=3).map(
    lambda v: dict(enumerate(v))
)
routes = st.dictionaries(
    st.tuples(*[st.integers(0, 2)] * 2), st.integers(0, 9), max_size=6
)


@given(amounts, amounts, routes)
def test_exact_solver_finds_min_cost_max_flow(demand, supply, routes):
    def score_plan(plan: dict) -> tuple | None:
        inflow, outflow = Counter(), Counter()
        for (taker, lender), bikes in plan.items():
            inflow[taker] += bikes
            outflow[lender] += bikes
        cost = sum(bikes * routes[route] for route, bikes in plan.items())
        is_feasible = inflow <= Counter(demand) and outflow <= Counter(supply)
        return (inflow.total(), -cost) if is_feasible else None

    costs = {
        uid: {b: cost for (a, b), cost in routes.items() if a == uid}
        for uid, _ in routes
    }
    flows = solve_min_cost_transfers(
        {taker: demand[taker] for taker in costs}, supply, costs
    )
    plans = product(
        *(range(min(demand[taker], supply[lender]) + 1) for taker, lender in routes)
    )
    best = max(filter(None, (score_plan(dict(zip(routes, plan))) for plan in plans)))
    assert (
        score_plan({(taker, lender): flows[lender][taker] for taker, lender in routes})
        == best
    )
