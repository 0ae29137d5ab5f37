"""Distributed, level-wise growth of regression trees whose histograms do not fit in one task.

At each level, rows are counted per node, feature, value and target. The counts are
range-partitioned by value, so a single (node, feature) pair, called an *axis*, can span many tasks.
A prefix sum gives each partition the per-target counts of the preceding partitions. From these it
computes the exact cost of each of its splits, and an aggregation selects the best split per node.

Values are not binned, so the trees match those that `tree_growth` grows in a single task. Features
may have any cardinality. The target should be a count, as each partition needs one row per distinct
target value.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockflow.models.tree_growth import RELATIVE_TIE_TOLERANCE, compute_split_costs
from dockflow.storage.scratch import materialize

TALLIES_PER_PART = 500_000

_CELLS_AT_ONCE = 1 << 20


def grow_by_level(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    keys: Sequence[str],
    max_depth: int,
    criterion: str,
) -> DataFrame:
    """Grow nodes like `trees.grow_nodes` from a histogram of keys, features, target, ``count``."""
    node = [*keys, "leaf"]
    values = F.array(*(F.col(name).cast("double") for name in features))
    columns = (
        F.lit("T").alias("leaf"),
        values.alias("x"),
        F.col(target).cast("double").alias("y"),
    )
    entries = materialize(rows.select(*keys, *columns, "count"))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, ceil(entries.count() * len(features) / TALLIES_PER_PART)
    )

    bound_cols = [f"{name}_{side}" for name in features for side in ("lo", "hi")]
    unbounded = dict.fromkeys(bound_cols, F.lit(None).cast("double"))
    bounds = entries.select(*node).distinct().withColumns(unbounded)
    levels = []
    for _ in range(max_depth):
        splits = materialize(
            _find_best_splits(entries, node, num_partitions, criterion).join(
                bounds, node
            )
        )
        if splits.isEmpty():
            break
        internal_nodes = splits.select(*node, F.lit(False).alias("is_leaf"))
        levels.append(
            _join_node_summaries(bounds, entries, node, criterion).join(
                internal_nodes, node, "left"
            )
        )
        bounds = _build_child_bounds(splits, features).select(*node, *bound_cols)
        side = F.when(
            F.col("x")[F.col("feature")] <= F.col("threshold"), "L"
        ).otherwise("R")
        child_entries = entries.join(splits, node).withColumn(
            "leaf", F.concat("leaf", side)
        )
        entries = materialize(child_entries.select(entries.columns))
    levels.append(
        _join_node_summaries(bounds, entries, node, criterion).withColumn(
            "is_leaf", F.lit(True)
        )
    )
    return reduce(DataFrame.unionByName, levels).fillna({"is_leaf": True})


def _join_node_summaries(
    bounds: DataFrame, entries: DataFrame, node: list[str], criterion: str
) -> DataFrame:
    mean = F.sum(F.col("y") * F.col("count")) / F.sum("count")
    value = mean if criterion == "squared" else F.percentile("y", 0.5, F.col("count"))
    summaries = entries.groupBy(*node).agg(
        F.sum("count").alias("n"), value.alias("value")
    )
    return bounds.join(summaries, node)


def _build_child_bounds(splits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the feature bounds of the left and right child of each split."""
    child_cols = {"leaf": F.concat("leaf", "side")}
    for index, name in enumerate(features):
        for side, bound in (("L", f"{name}_hi"), ("R", f"{name}_lo")):
            is_split_bound = (F.col("feature") == index) & (F.col("side") == side)
            child_cols[bound] = F.when(is_split_bound, F.col("threshold")).otherwise(
                F.col(bound)
            )
    return splits.withColumn("side", F.explode(F.lit(["L", "R"]))).withColumns(
        child_cols
    )


def _find_best_splits(
    entries: DataFrame, node: list[str], num_partitions: int, criterion: str
) -> DataFrame:
    """Return the best ``feature`` and ``threshold`` for each node that can be split."""
    axis = [*node, "feature"]
    counts = _build_partitioned_counts(entries, axis, num_partitions)
    split_schema = StructType.fromDDL("threshold double, cost double")

    def find_candidates(counts: pa.Table, context: pa.Table) -> pa.Table:
        thresholds, costs = _compute_partition_costs(
            counts, context.sort_by("y"), criterion
        )
        # Ties go to the first split, so only one that improves on all earlier splits can be chosen.
        is_new_min = costs < np.minimum.accumulate(np.append(np.inf, costs))[:-1]
        is_near_min = costs <= costs.min(initial=np.inf) * (
            1 + RELATIVE_TIE_TOLERANCE[criterion]
        )
        best = np.flatnonzero(is_new_min & is_near_min)
        group_keys = counts.select(axis).take(np.zeros_like(best))
        return pa.table(
            [*group_keys.columns, thresholds[best], costs[best]],
            [*axis, *split_schema.names],
        )

    grouped_context = materialize(_compute_partition_context(counts, axis)).groupBy(
        *axis, "part"
    )
    schema = StructType([*counts.select(axis).schema, *split_schema])
    candidates = (
        counts.groupBy(*axis, "part")
        .cogroup(grouped_context)
        .applyInArrow(find_candidates, schema)
    )
    cost_limit = F.min("cost").over(Window.partitionBy(*node)) * (
        1 + RELATIVE_TIE_TOLERANCE[criterion]
    )
    best_splits = candidates.withColumn("limit", cost_limit).where("cost <= limit")
    first_split = F.min(F.struct("feature", "threshold")).alias("split")
    return best_splits.groupBy(*node).agg(first_split).select(*node, "split.*")


def _build_partitioned_counts(
    entries: DataFrame, axis: list[str], num_partitions: int
) -> DataFrame:
    """Range-partition the counts, materializing them because the range boundaries are sampled."""
    exploded = entries.select("*", F.posexplode("x").alias("feature", "value"))
    counts = exploded.groupBy(*axis, "value", "y").agg(F.sum("count").alias("count"))
    partitioned = counts.repartitionByRange(num_partitions, *axis, "value")
    return materialize(partitioned.withColumn("part", F.spark_partition_id()))


def _compute_partition_context(counts: DataFrame, axis: list[str]) -> DataFrame:
    """Return, per partition and target, the row count of earlier partitions (``before``), the axis
    total (``whole``) and the next partition's lowest value (``following``).
    """
    window = Window.partitionBy(*axis).orderBy("part")
    partitions = counts.groupBy(*axis, "part").agg(F.min("value").alias("lowest"))
    partitions = partitions.select(
        *axis, "part", F.lead("lowest").over(window).alias("following")
    )
    totals = counts.groupBy(*axis, "y").agg(F.sum("count").alias("whole"))
    partition_counts = counts.groupBy(*axis, "y", "part").agg(
        F.sum("count").alias("own")
    )
    preceding = window.partitionBy(*axis, "y").rowsBetween(
        Window.unboundedPreceding, -1
    )
    joined = partitions.join(totals, axis).join(
        partition_counts, [*axis, "y", "part"], "left"
    )
    return joined.withColumn("before", F.zeroifnull(F.sum("own").over(preceding)))


def _compute_partition_costs(
    counts: pa.Table, context: pa.Table, criterion: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's candidate thresholds in ascending order, and their split costs."""
    targets, prefix, totals = (
        context[name].to_numpy() for name in ("y", "before", "whole")
    )
    counts = counts.sort_by("value")
    values, positions = np.unique(counts["value"].to_numpy(), return_inverse=True)
    values = np.append(values, context["following"].drop_null()[:1].to_numpy())
    costs = np.empty(len(values) - 1 if len(targets) > 1 else 0)
    cells = positions * len(targets) + np.searchsorted(targets, counts["y"].to_numpy())
    weights = counts["count"].to_numpy()
    batch_size = max(_CELLS_AT_ONCE // len(targets), 1)
    for start in range(0, len(costs), batch_size):
        num_splits = min(batch_size, len(costs) - start)
        batch = slice(*np.searchsorted(positions, [start, start + num_splits]))
        cell_counts = np.bincount(
            cells[batch] - start * len(targets),
            weights[batch],
            num_splits * len(targets),
        )
        left = prefix + cell_counts.reshape(num_splits, -1).cumsum(axis=0)
        costs[start : start + num_splits], prefix = (
            compute_split_costs(left, totals, targets, criterion),
            left[-1],
        )
    return (values[:-1] + values[1:]) / 2, costs
