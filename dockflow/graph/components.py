"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter, and
the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.parallelism import join_on_skewed_key
from dockflow.storage.scratch import materialize

MIN_RIDES_EACH_WAY = 10


def find_exchange_areas(
    stations: DataFrame, routes: DataFrame, min_rides: int = MIN_RIDES_EACH_WAY
) -> DataFrame:
    """Return each station's ``area`` (its component's lowest uid) and the area's ``stations`` count.

    Two stations are connected if there are at least ``min_rides`` rides in each direction.
    """
    stations = materialize(stations)
    busy_routes = filter_routes_by_stations(
        stations, routes.where(F.col("rides") >= min_rides)
    )
    pairs = busy_routes.select(
        F.greatest("from_uid", "to_uid"), F.least("from_uid", "to_uid")
    )
    direction_counts = pairs.toDF("high", "low").groupBy("high", "low").count()
    edges = direction_counts.where(F.col("count") == 2).drop("count")
    return label_stations(
        stations, find_connected_components(edges).toDF("uid", "area"), "area"
    )


def filter_routes_by_stations(stations: DataFrame, routes: DataFrame) -> DataFrame:
    """Keep the routes with both endpoints in ``stations``, excluding self-loops."""
    for endpoint_col in ("from_uid", "to_uid"):
        routes = routes.join(
            stations.select(F.col("uid").alias(endpoint_col)), endpoint_col
        )
    return routes.where(F.col("from_uid") != F.col("to_uid"))


def label_stations(stations: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return each ``uid``, its label (defaulting to the uid) and the label's ``stations`` count."""
    labelled = stations.join(labels, "uid", "left").withColumn(
        label_col, F.coalesce(label_col, "uid")
    )
    label_counts = labelled.groupBy(label_col).agg(F.count("*").alias("stations"))
    return join_on_skewed_key(labelled, label_counts, label_col).select(
        "uid", label_col, "stations"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewire edges with ``high`` > ``low`` until each ``low`` is its component's minimum node."""
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = join_on_skewed_key(
        edges, _find_min_neighbours(edges, "low"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = join_on_skewed_key(edges, _find_min_neighbours(edges, "high"), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other edge."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("end", "node"))
    violates_star = F.some(F.col("end") == 0) & (F.count("*") > 1)
    nodes = endpoints.groupBy("node").agg(violates_star.alias("tangled"))
    return nodes.where("tangled").isEmpty()
