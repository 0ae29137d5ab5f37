"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from dockflow.functions.wallclock import in_months
from dockflow.models.linear import LinearModels
from dockflow.models.trees import TreeModels
from dockflow.operators import presence
from dockflow.operators.features import SEASONAL_FEATURES, build_training_features
from dockflow.operators.pages import extract_page_snapshots, validate_pages
from dockflow.parallelism import join_on_skewed_key
from dockflow.queries import bikes, demand, inputs, network, stations
from dockflow.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        bikes.hourly_rentals,
        bikes.bike_station_pairs,
        bikes.bike_timeline,
        bikes.fleet_in_use,
        network.bike_stays,
        stations.nearby_stations,
        demand.hourly_predictions,
    ],
)
def test_no_cross_join_single_partition_or_python_udf(
    at_scale, odd_tables, plan_of, query
):
    plan = plan_of(query(at_scale, odd_tables))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", plan
    )


def test_ticks_are_broadcast_only_within_block_limit(
    at_scale, odd_tables, plan_of, monkeypatch
):
    assert "Broadcast" in plan_of(bikes.rental_events(at_scale, odd_tables))
    monkeypatch.setattr(presence, "MAX_BROADCAST_BLOCKS", 1)
    assert "Broadcast" not in plan_of(bikes.rental_events(at_scale, odd_tables))


def test_skewed_key_is_split_when_joined_to_its_aggregate(at_scale, plan_of):
    at_scale.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    at_scale.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).alias("uid")
    df = at_scale.range(0, 100_000, numPartitions=8).select(
        skewed_key, F.xxhash64("id").alias("value")
    )
    joined_df = join_on_skewed_key(df, df.groupBy("uid").count(), "uid")
    assert len(joined_df.toArrow()) == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_all_features_share_one_shuffle_and_one_window(spark, odd_tables, plan_of):
    plan = plan_of(build_training_features(inputs.history(spark, odd_tables)))
    assert (steps(plan, "Exchange"), steps(plan, "Sort"), steps(plan, "Window")) == (
        1,
        1,
        1,
    )
    assert re.search(r"PushedFilters:.*LessThan\(dt", plan)


@pytest.mark.parametrize("kind", [TreeModels, LinearModels])
def test_quarterly_refit_does_not_replicate_rows(spark, odd_tables, plan_of, kind):
    features_df = demand.demand_features(spark, odd_tables).withColumn(
        "quarter", F.trunc("d", "quarter")
    )
    plan = plan_of(
        kind.fit(features_df, SEASONAL_FEATURES, before_each="quarter").table
    )
    assert not re.search("Join|Generate", plan)
    assert steps(plan, "Exchange") == 1


def test_tree_scoring_uses_equi_join_without_fan_out(
    at_scale, odd_tables, tmp_path, plan_of
):
    features_df = build_training_features(inputs.history(at_scale, odd_tables))
    trees = TreeModels.fit(features_df, SEASONAL_FEATURES).stored_at(str(tmp_path))
    scored_df = trees.predict(features_df, "prediction")
    assert re.findall("Join condition: (.*)", plan_of(scored_df)) == ["None"]
    assert scored_df.count() == features_df.count()


def test_availability_prunes_columns_and_pushes_down_month_filter(
    spark, odd_tables, plan_of
):
    plan = plan_of(stations.hourly_availability(spark, odd_tables))
    assert "struct<uid:bigint,bikes:string,bike_racks:string,dt:timestamp_ntz>" in plan
    assert steps(plan, "Exchange") == 1
    month_df = inputs.snapshots(spark, odd_tables).where(in_months("dt", ["201910"]))
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(dt", plan_of(month_df))


def test_pages_are_decoded_once_without_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(
        extract_page_snapshots(
            validate_pages(read_table(spark, odd_tables, "crawl_pages"))
        )
    )
    assert (steps(plan, "MapInArrow"), steps(plan, "Exchange")) == (1, 0)
