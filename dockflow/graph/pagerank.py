"""Weighted PageRank.

The scores are proportional to the solution of ``y = 1 + damping * P.T @ y``, where ``P`` is the
transition matrix. In this form dangling nodes need no special handling: redistributing their score
uniformly only rescales the solution.

A ride graph consists of areas that hardly exchange bikes, so plain power iteration needs well over
a hundred steps. To speed up convergence, every few steps the iterates are combined into a better
estimate (reduced rank extrapolation; Sidi, 2008).
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.parallelism import join_on_skewed_key
from dockflow.storage.scratch import materialize

_STEPS_PER_PASS = 8
_MAX_PASSES = 200


def page_rank(
    routes: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``uid``, ``score``, ``rides_in`` and ``rides_out`` per station, ignoring round trips.

    Iteration stops when the relative change of every score in a step is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    routes = materialize(routes.where(F.col("from_uid") != F.col("to_uid")))
    zero = F.lit(0).cast("bigint")
    endpoints = explode_rows(
        {"uid": "to_uid", "rides_in": "rides", "rides_out": zero},
        {"uid": "from_uid", "rides_in": zero, "rides_out": "rides"},
    )
    nodes = (
        routes.select(endpoints)
        .groupBy("uid")
        .agg(F.sum("rides_in").alias("rides_in"), F.sum("rides_out").alias("rides_out"))
    )
    edge_weight = damping * F.col("rides") / F.col("rides_out")
    edges = join_on_skewed_key(
        routes, nodes.withColumnRenamed("uid", "from_uid"), "from_uid"
    )
    # Zero-weight self-loops keep every node in each step and carry its earlier iterates forward.
    self_loops = nodes.select("uid", "uid", F.lit(0.0))
    edges = materialize(
        edges.select("from_uid", "to_uid", edge_weight.alias("weight")).union(
            self_loops
        )
    )

    raw_scores, total = _solve_scores(edges, damping, tolerance)
    score = (F.col("y0") / total).alias("score")
    return raw_scores.join(nodes, "uid").select("uid", score, "rides_in", "rides_out")


def _solve_scores(
    edges: DataFrame, damping: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Return the unnormalised scores as ``uid`` and ``y0``, along with their sum."""
    nodes = edges.where(F.col("from_uid") == F.col("to_uid"))
    estimate = nodes.select(
        F.col("to_uid").alias("uid"), F.lit(1 / (1 - damping)).alias("y0")
    )
    y_cols = [F.col(f"y{step}") for step in range(_STEPS_PER_PASS + 1)]
    deltas = [after - before for before, after in zip(y_cols, y_cols[1:])]
    dot_products = (
        F.sum(left * right) for left, right in combinations_with_replacement(deltas, 2)
    )
    convergence_aggs = [
        F.max(F.abs(F.try_divide(deltas[-1], y_cols[-1]))),
        F.sum(F.abs(deltas[-1])),
        F.sum(y_cols[-1]),
        F.array(*dot_products),
    ]
    extrapolate, prev_residual = True, math.inf
    for _ in range(_MAX_PASSES):
        iterates = materialize(_run_power_iterations(edges, estimate))
        max_relative_delta, residual, total, gram = iterates.agg(
            *convergence_aggs
        ).first()
        if total is None or max_relative_delta <= tolerance:
            return iterates.select("uid", y_cols[-1].alias("y0")), total or 1.0
        # Power iteration guarantees this convergence rate, so fall back to it if extrapolation is slower.
        extrapolate = (
            extrapolate and residual <= prev_residual * damping**_STEPS_PER_PASS
        )
        prev_residual = residual
        extrapolated = sum(
            weight * y for weight, y in zip(_compute_mixing_weights(gram), y_cols[1:])
        )
        estimate = iterates.select(
            "uid", (extrapolated if extrapolate else y_cols[-1]).alias("y0")
        )
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _run_power_iterations(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Iterate from ``y0``, adding one column per step: ``y1``, ``y2`` and so on."""
    is_self_loop = F.col("from_uid") == F.col("to_uid")
    previous_iterates = []
    for step in range(_STEPS_PER_PASS):
        previous_iterates.append(
            F.max(F.when(is_self_loop, F.col(f"y{step}"))).alias(f"y{step}")
        )
        incoming_score = F.sum(F.col("weight") * F.col(f"y{step}"))
        scores = (
            join_on_skewed_key(
                edges, scores.withColumnRenamed("uid", "from_uid"), "from_uid"
            )
            .groupBy(F.col("to_uid").alias("uid"))
            .agg(*previous_iterates, (1 + incoming_score).alias(f"y{step + 1}"))
        )
    return scores


def _compute_mixing_weights(dot_products: list[float]) -> list[float]:
    """Return the weights, summing to 1, that minimise the norm of the weighted sum of step deltas."""
    gram = np.empty((_STEPS_PER_PASS, _STEPS_PER_PASS))
    row, column = np.triu_indices(_STEPS_PER_PASS)
    gram[row, column] = gram[column, row] = dot_products
    ridge = 1e-13 * np.diag(np.diag(gram))
    weights = np.linalg.solve(gram + ridge, np.ones(_STEPS_PER_PASS))
    return (weights / weights.sum()).tolist()
