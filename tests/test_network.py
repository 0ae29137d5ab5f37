"""Tests for graph algorithms, neighbour search and sketches on cases that are rare in real data."""

import math
from itertools import pairwise, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from dockflow.graph.communities import detect_communities
from dockflow.graph.components import find_exchange_areas
from dockflow.graph.pagerank import page_rank
from dockflow.operators import proximity
from dockflow.operators.sketches import (
    estimate_distinct_bikes,
    find_frequent_destinations,
    build_monthly_bike_sketches,
)
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, rows_of, make_snapshot

ROUTES_SCHEMA = "from_uid bigint, to_uid bigint, rides bigint"


def stations(spark, count):
    return spark.range(count).toDF("uid")


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 5), (2, 1, 5), (2, 2, 9)],
        [(a, b, 1) for a, b in pairwise(range(20))],
        [(n, (n + 1) % 5, 3) for n in range(5)]
        + [(9, 0, 1), (2, 7, 1), (20, 21, 1), (21, 20, 8)],
    ],
    ids=["already solved", "chain with a dead end", "cycles"],
)
def test_page_rank_matches_linear_system_solution(spark, edges):
    scores = page_rank(make_df(spark, ROUTES_SCHEMA, edges)).select("uid", "score")
    assert_same_rows(scores, brute_force.page_rank(edges).items(), tolerance=1e-9)


def test_exchange_areas_span_long_chains_and_ignore_one_way_edges(spark):
    shuffled_uids = Random(1).sample(range(100), 100)
    links = [*pairwise(shuffled_uids), *pairwise(range(100, 200))]
    edges = [(a, b, 10) for link in links for a, b in (link, link[::-1])]
    edges += [
        (0, 100, 50),
        (100, 0, 9),
        (200, 999, 10),
        (999, 200, 10),
        (999, 0, 10),
        (0, 999, 10),
    ]
    expected = [(uid, uid // 100 * 100, 100) for uid in range(200)] + [(200, 200, 1)]
    assert_same_rows(
        find_exchange_areas(stations(spark, 201), make_df(spark, ROUTES_SCHEMA, edges)),
        expected,
    )


def test_detects_planted_communities(spark):
    rng = Random(2)
    edges = [
        (a, b, rng.randint(1, 9))
        for a, b in permutations(range(48), 2)
        if rng.random() < (0.5 if a % 4 == b % 4 else 0.02)
    ]
    communities_df = detect_communities(
        stations(spark, 49), make_df(spark, ROUTES_SCHEMA, edges)
    )
    expected = [(uid, uid % 4, 12) for uid in range(48)] + [(48, 48, 1)]
    assert_same_rows(communities_df.select("uid", "community", "stations"), expected)


def test_finds_neighbours_at_pole_and_across_antimeridian(spark, monkeypatch):
    monkeypatch.setattr(proximity, "STATIONS_PER_PART", 3)
    rng = Random(3)
    coords = [(90 - rng.uniform(0, 0.01), rng.uniform(-180, 180)) for _ in range(60)]
    offsets = [(rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01)) for _ in range(60)]
    coords += [
        (lat_offset, lng_offset % 360 - 180) for lat_offset, lng_offset in offsets
    ]
    unit_vectors = [
        (math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat))
        for lat, lng in (map(math.radians, coord) for coord in coords)
    ]
    pairs = [
        (
            a,
            b,
            2 * 6_371_000 * math.asin(math.dist(unit_vectors[a], unit_vectors[b]) / 2),
        )
        for a, b in permutations(range(len(coords)), 2)
    ]
    rows = [(uid, *coord) for uid, coord in enumerate(coords)]
    positions_df = make_df(spark, "uid bigint, lat double, lng double", rows)
    neighbours_df = proximity.find_neighbours_within(positions_df, 400)
    assert_same_rows(
        neighbours_df.drop("position"), [pair for pair in pairs if pair[2] <= 400]
    )


def test_finds_frequent_destinations_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 100
    to_uid = F.when(bucket < 10, -1).when(bucket < 17, -2).otherwise(F.col("id"))
    rides = spark.range(100_000).select(
        F.lit(1).alias("from_uid"), to_uid.alias("to_uid")
    )
    [(_, to_uid, origin_rides, estimate)] = rows_of(find_frequent_destinations(rides))
    assert (to_uid, origin_rides) == (-1, 100_000)
    assert abs(estimate - 10_000) < 1000


def test_merges_monthly_sketches_of_large_fleet(spark):
    fleets = {"2019-07-01": range(60_000), "2019-08-01": range(40_000, 100_000)}
    rows = [
        make_snapshot(1, day, ",".join(map(str, bikes)))
        for day, bikes in fleets.items()
    ]
    sketches = build_monthly_bike_sketches(make_df(spark, "station_snapshots", rows))
    estimates = estimate_distinct_bikes(sketches)
    expected = {"201907": 60_000, "201908": 60_000, "all": 100_000}
    assert dict(rows_of(estimates.select("period", "bikes"))) == pytest.approx(
        expected, rel=0.05
    )
