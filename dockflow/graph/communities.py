"""Modularity-based community detection using the Louvain method (Blondel et al., 2008).

All nodes evaluate their moves in parallel. To prevent neighbours from oscillating, sweeps alternate
between allowing moves only to lower and only to higher community ids. When modularity stops
improving, each community is collapsed into one node and the search repeats on the coarsened graph.
"""

from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dockflow.functions.columns import explode_rows
from dockflow.functions.numeric import EPSILON
from dockflow.graph.components import label_stations, filter_routes_by_stations
from dockflow.parallelism import join_on_skewed_key
from dockflow.storage.scratch import materialize

_MIN_MODULARITY_GAIN = 1e-3


def detect_communities(
    stations: DataFrame, routes: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Cluster stations into communities by maximizing ride-weighted modularity.

    Returns ``uid``, ``community`` (lowest member uid), ``stations`` (community size), ``rides`` (to
    and from other stations) and ``inside_share`` (fraction of those rides within the community).
    A higher ``resolution`` produces smaller communities.
    """
    stations = materialize(stations)
    symmetric_edges = explode_rows(
        {"node": "from_uid", "other": "to_uid"}, {"node": "to_uid", "other": "from_uid"}
    )
    graph = _sum_edge_weights(
        filter_routes_by_stations(stations, routes).select(symmetric_edges, "rides")
    )
    total_weight = graph.agg(F.sum("rides")).first()[0]

    membership = graph.select(F.col("node").alias("uid"), "node").distinct()
    coarse_graph = graph
    while (
        total_weight
        and (assignments := _move_nodes(coarse_graph, total_weight, resolution))
        is not None
    ):
        membership = _relabel(membership, assignments, "node")
        coarse_graph = _sum_edge_weights(
            _relabel(_relabel(coarse_graph, assignments, "node"), assignments, "other")
        )

    community_ids = membership.groupBy("node").agg(F.min("uid").alias("community"))
    labels = materialize(
        join_on_skewed_key(membership, community_ids, "node").select("uid", "community")
    )
    internal_rides = F.when(F.col("node") == F.col("other"), F.col("rides")).otherwise(
        0
    )
    ride_stats = (
        _relabel(
            _relabel(graph.withColumn("uid", F.col("node")), labels, "node"),
            labels,
            "other",
        )
        .groupBy("uid")
        .agg(
            F.sum("rides").alias("rides"),
            (F.sum(internal_rides) / F.sum("rides")).alias("inside_share"),
        )
    )
    communities = label_stations(stations, labels, "community")
    return communities.join(ride_stats, "uid", "left").fillna({"rides": 0})


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node", "other").agg(F.sum("rides").alias("rides"))
    )


def _relabel(df: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace a column's values by joining to a two-column (old, new) mapping."""
    joined = df.join(mapping.toDF(column, "_new"), column)
    return joined.drop(column).withColumnRenamed("_new", column)


def _move_nodes(
    graph: DataFrame, total_weight: int, resolution: float
) -> DataFrame | None:
    """Return the best ``node`` to ``community`` mapping found, or None if modularity is unimproved.

    Stops when no node has an improving move, or when one sweep in each direction yields a
    negligible gain.
    """
    degrees = graph.groupBy("node").agg(F.sum("rides").cast("double").alias("degree"))
    singletons = degrees.withColumn("community", F.col("node"))
    sweep = _run_sweep(graph, singletons, total_weight, resolution, downward=True)
    best_assignments = None
    best_modularity = sweep.modularity
    stalled_sweeps = 0
    directions = cycle([False, True])
    while sweep.restless and stalled_sweeps < 2:
        state = sweep.moved
        sweep = _run_sweep(
            graph, state, total_weight, resolution, downward=next(directions)
        )
        gain = sweep.modularity - best_modularity
        stalled_sweeps = 0 if gain > _MIN_MODULARITY_GAIN else stalled_sweeps + 1
        if gain > EPSILON:
            best_assignments = state.select("node", "community")
            best_modularity = sweep.modularity
    return best_assignments


class _SweepResult(NamedTuple):
    """Result of one sweep.

    Attributes:
        modularity: Modularity before the sweep.
        restless: Number of nodes that had an improving move before the sweep.
        moved: State after applying the allowed moves.
    """

    modularity: float
    restless: int
    moved: DataFrame


def _run_sweep(
    graph: DataFrame,
    state: DataFrame,
    total_weight: int,
    resolution: float,
    downward: bool,
) -> _SweepResult:
    has_improving_move = F.col("best.gain") > F.col("gain_at_home")
    observation = Observation()
    gains = _compute_modularity_gains(graph, state, resolution / total_weight).observe(
        observation,
        (F.sum("contribution") / total_weight).alias("modularity"),
        F.count_if(has_improving_move).alias("restless"),
    )
    is_allowed = (F.col("best.community") < F.col("community")) == downward
    next_community = F.coalesce(
        F.when(has_improving_move & is_allowed, F.col("best.community")), "community"
    )
    next_state = materialize(
        gains.select("node", "degree", next_community.alias("community"))
    )
    return _SweepResult(**observation.get, moved=next_state)


def _compute_modularity_gains(
    graph: DataFrame, state: DataFrame, penalty: float
) -> DataFrame:
    """Compute each node's gain from staying, best other community and modularity contribution."""
    neighbour_communities = state.select(
        F.col("node").alias("other"), F.col("community").alias("option")
    )
    is_self_loop = F.col("node") == F.col("other")
    community_weights = (
        graph.join(neighbour_communities, "other")
        .groupBy("node", "option")
        .agg(
            F.sum(F.when(is_self_loop, 0).otherwise(F.col("rides"))).alias("tie"),
            F.sum("rides").alias("rides"),
        )
    )
    volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
    is_own_community = F.col("option") == F.col("community")
    degree_penalty = penalty * F.col("degree")
    gain = F.col("tie") - degree_penalty * F.col("option_volume")
    candidate_move = F.struct(gain.alias("gain"), F.col("option").alias("community"))

    def sum_in_own_community(column: str) -> Column:
        return F.sum(F.when(is_own_community, F.col(column)).otherwise(0))

    candidates = join_on_skewed_key(
        community_weights, volumes.toDF("option", "option_volume"), "option"
    )
    return (
        join_on_skewed_key(
            candidates, join_on_skewed_key(state, volumes, "community"), "node"
        )
        .groupBy("node", "degree", "community", "volume")
        .agg(
            F.max(F.when(~is_own_community, candidate_move)).alias("best"),
            (
                sum_in_own_community("tie")
                - degree_penalty * (F.col("volume") - F.col("degree"))
            ).alias("gain_at_home"),
            (sum_in_own_community("rides") - degree_penalty * F.col("volume")).alias(
                "contribution"
            ),
        )
    )
