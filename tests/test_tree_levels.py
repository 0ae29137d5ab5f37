"""Test that distributed level-wise trees match a brute-force split search over the raw rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockflow.models import tree_levels
from dockflow.models.tree_growth import CRITERIA
from dockflow.models.trees import TreeModels, grow_nodes
from dockflow.operators.features import RECENT_FEATURES, build_training_features
from dockflow.queries import inputs
from tests.brute_force import tree_predictions
from tests.helpers import assert_same_rows


@pytest.fixture
def rows(spark):
    """Synthetic data with a continuous feature, its copy, a near-constant feature and many ties."""
    rng = np.random.default_rng(0)
    a = rng.normal(size=400).round(2)
    c = rng.integers(0, 9, 400) // 7
    target = np.where(a < -1, 0, rng.poisson(2 + 3 * c))
    groups = {"cluster": np.minimum(np.arange(400), 2), "year": rng.integers(0, 3, 400)}
    return spark.createDataFrame(
        pd.DataFrame({"a": a, "b": a, "c": c, "y": target, **groups})
    )


def test_global_tree_on_rolling_sums_avoids_single_partition(
    spark, sample_tables, monkeypatch
):
    original_materialize = tree_levels.materialize
    materialized_dfs = []

    def materialize_spy(df):
        assert (
            "SinglePartition" not in df._jdf.queryExecution().executedPlan().toString()
        )
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(tree_levels, "materialize", materialize_spy)
    monkeypatch.setattr(tree_levels, "TALLIES_PER_PART", 2000)
    training_df = build_training_features(inputs.history(spark, sample_tables))
    tree = TreeModels.fit(training_df, RECENT_FEATURES, keys=(), max_depth=3)
    scored = tree.predict(training_df, "predicted").toPandas()
    expected = tree_predictions(scored, scored, 3, features=RECENT_FEATURES)
    assert scored["predicted"].tolist() == expected.tolist()
    for histogram_df in (df for df in materialized_dfs if "part" in df.columns):
        assert (
            histogram_df.groupBy("part").count().agg(F.max("count")).first()[0] < 2000
        )


@pytest.mark.parametrize("criterion", CRITERIA)
def test_level_wise_nodes_match_single_task_nodes(rows, monkeypatch, criterion):
    monkeypatch.setattr(tree_levels, "TALLIES_PER_PART", 50)
    monkeypatch.setattr(tree_levels, "_CELLS_AT_ONCE", 40)
    level_wise_df = grow_nodes(rows, ["a", "b", "c"], "y", ["cluster"], 3, criterion)
    stations = rows.withColumnRenamed("cluster", "uid")
    single_task_df = grow_nodes(stations, ["a", "b", "c"], "y", ["uid"], 3, criterion)
    assert level_wise_df.dtypes[1:] == single_task_df.dtypes[1:]
    assert_same_rows(level_wise_df, single_task_df)


def test_each_period_is_trained_on_prior_periods(rows):
    options = {
        "features": ["a", "c"],
        "target": "y",
        "max_depth": 1,
        "before_each": "year",
    }
    single_task_df = TreeModels.fit(rows.withColumn("uid", F.lit(1)), **options).table
    assert_same_rows(
        TreeModels.fit(rows, keys=(), **options).table, single_task_df.drop("uid")
    )


def test_empty_input_yields_no_tree_and_constant_target_yields_one_leaf(rows):
    assert TreeModels.fit(rows.limit(0), ["a"], "y", keys=()).table.isEmpty()
    leaves = TreeModels.fit(rows.withColumn("y", F.lit(3)), ["a"], "y", keys=()).table
    assert_same_rows(leaves, [("T", None, None, 400, 3.0)])
