"""K-means clustering of stations by usage pattern.

MLlib's k-means may return fewer clusters than requested, and its result depends on partitioning.
This implementation samples k-means++ seeds using a hash of the uid, reseeds empty clusters, and
iterates until the centres converge. Only the centres are collected to the driver.
"""

import json
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.wallclock import wall_clock_literal
from dockflow.operators.usage import build_usage_patterns
from dockflow.settings import SplitDates
from dockflow.sources.tables import create_local_dataframe
from dockflow.storage.scratch import checkpoint

MIN_RENTALS = 100

_DISTANCE_TOLERANCE = 1e-12
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000
_HASH_RANGE = 2**53


@dataclass(frozen=True)
class Clustering:
    """A clustering result. Each cluster's id is the lowest uid among its members.

    Attributes:
        centres: The ``cluster`` id and its mean pattern, ``centre``.
        stations: The input columns other than ``pattern``, plus the assigned ``cluster`` and the
            ``distance`` to its centre.
    """

    centres: DataFrame
    stations: DataFrame


def cluster_stations(
    history: DataFrame, num_clusters: int = 4, dates: SplitDates = SplitDates()
) -> Clustering:
    """Cluster the stations with at least `MIN_RENTALS` by their usage in the training period."""
    train_df = history.where(F.col("dt") < wall_clock_literal(dates.train_end))
    return cluster_patterns(build_usage_patterns(train_df, MIN_RENTALS), num_clusters)


class _ClusterSummary(NamedTuple):
    """Statistics of a non-empty cluster, including a candidate seed for a new cluster."""

    number: int
    lowest_uid: int
    mean: np.ndarray
    seed: np.ndarray
    chance: float


def cluster_patterns(patterns: DataFrame, num_clusters: int) -> Clustering:
    """Run k-means on ``uid`` and ``pattern`` rows, with at most one cluster per unique pattern."""
    patterns = checkpoint(patterns)
    first_seed = patterns.agg(F.min_by("pattern", F.xxhash64("uid"))).first()[0]
    centres = [np.array(first_seed or [0.0])]
    for iteration in range(_MAX_ITERATIONS):
        assigned_df = _assign_clusters(patterns, centres)
        summaries = _summarize_clusters(assigned_df, iteration)
        previous, centres = centres, [cluster.mean for cluster in summaries]
        candidates = [cluster for cluster in summaries if cluster.chance > 0]
        if candidates and len(summaries) < num_clusters:
            centres.append(max(candidates, key=lambda cluster: cluster.chance).seed)
        elif all(
            np.linalg.norm(cluster.mean - previous[cluster.number])
            < _CONVERGENCE_TOLERANCE
            for cluster in summaries
        ):
            return _build_clustering(assigned_df, summaries)
    raise RuntimeError(f"k-means did not settle within {_MAX_ITERATIONS} passes")


def _distance_to(centre: Column) -> Column:
    squared_diffs = F.zip_with("pattern", centre, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _assign_clusters(patterns: DataFrame, centres: list[np.ndarray]) -> DataFrame:
    """Add the index of the nearest centre as ``number``, and the ``distance`` to it."""
    centres_col = F.from_json(
        F.lit(json.dumps(np.stack(centres).tolist())), "array<array<double>>"
    )
    min_distance = F.array_min("distances")
    return (
        patterns.withColumn("distances", F.transform(centres_col, _distance_to))
        .withColumns(
            {
                "number": F.array_position("distances", min_distance) - 1,
                "distance": min_distance,
            }
        )
        .drop("distances")
    )


def _summarize_clusters(
    assigned_df: DataFrame, iteration: int
) -> list[_ClusterSummary]:
    """Compute the mean and a candidate seed for each cluster.

    Taking the seed with the highest ``chance`` is a random sample weighted by squared distance.
    """
    uniform = (
        F.pmod(F.xxhash64("uid", F.lit(iteration)), F.lit(_HASH_RANGE - 1)) + 1
    ) / _HASH_RANGE
    distance = F.col("distance")
    sampling_key = F.when(
        distance > _DISTANCE_TOLERANCE, distance * distance / -F.ln(uniform)
    ).otherwise(0.0)
    stats_df = (
        assigned_df.select(
            "number", "uid", sampling_key.alias("chance"), F.posexplode("pattern")
        )
        .groupBy("number", "pos")
        .agg(F.min("uid"), F.avg("col"), F.max_by("col", "chance"), F.max("chance"))
    )
    summaries = []
    for cluster_index, rows in groupby(
        sorted(stats_df.collect()), key=lambda row: row.number
    ):
        _, _, uids, means, seeds, sampling_keys = zip(*rows)
        summaries.append(
            _ClusterSummary(
                cluster_index,
                uids[0],
                np.array(means),
                np.array(seeds),
                sampling_keys[0],
            )
        )
    return summaries


def _build_clustering(
    assigned_df: DataFrame, summaries: list[_ClusterSummary]
) -> Clustering:
    centres = create_local_dataframe(
        assigned_df.sparkSession,
        [
            (cluster.number, cluster.lowest_uid, cluster.mean.tolist())
            for cluster in summaries
        ],
        "number long, cluster long, centre array<double>",
    )
    stations = assigned_df.drop("distance").join(F.broadcast(centres), "number")
    stations = stations.withColumn("distance", _distance_to(F.col("centre")))
    return Clustering(
        centres.drop("number"), stations.drop("number", "pattern", "centre")
    )
