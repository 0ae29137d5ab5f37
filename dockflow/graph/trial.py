"""Plans a field test of the recommendations, as a cluster-randomised trial.

Riders walk to nearby stations, so bikes supplied to one station spill over to its neighbours.
Flagged stations that are near each other therefore form one randomisation unit and share an arm.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.graph.components import find_connected_components
from dockflow.operators.numbering import with_running_total
from dockflow.operators.proximity import WALKING_METRES, find_pairs_within
from dockflow.parallelism import join_on_skewed_key
from dockflow.schemas import FREE_FLOATING_UID
from dockflow.storage.scratch import materialize

ARMS = ("control", "recommended", "extra")
EXTRA_FACTOR = 2.0

# Each day's units are range-partitioned by their random hash into 1,024 buckets for ranking.
_BITS_WITHIN_RANGE = 54


def plan_trial(
    shortages: DataFrame,
    positions: DataFrame,
    seed: int = 0,
    max_metres: float = WALKING_METRES,
    extra_factor: float = EXTRA_FACTOR,
) -> DataFrame:
    """Add ``unit``, ``arm`` and ``bikes`` to each shortage (``d``, ``uid``, ``bikes_to_supply``).

    Each day's units are put in random order and assigned round-robin to the `ARMS`, starting from a
    random arm. Every unit is therefore equally likely to get any arm, and arm sizes differ by at
    most one unit. The assignment depends only on the seed and that day's units. Free-floating bikes
    are excluded.

    Args:
        positions: ``uid``, ``lat`` and ``lng``. A station without a position forms its own unit.
        max_metres: The maximum distance at which two stations flagged on the same day are connected.
            A unit is a connected component, identified by its lowest uid.
        extra_factor: The multiple of the recommended bikes that the third arm gets, rounded up.
    """
    flagged = shortages.where(F.col("uid") != FREE_FLOATING_UID).select(
        "d", "uid", "bikes_to_supply"
    )
    flagged = materialize(flagged.withColumn("node", F.monotonically_increasing_id()))
    flagged = materialize(_with_component_id(flagged, positions, max_metres))

    units = flagged.groupBy("d", "component").agg(F.min("uid").alias("unit"))
    random_key = F.xxhash64(F.lit(seed), "d", "unit")
    bucketed = units.withColumns(
        {"draw": random_key, "range": F.shiftright(random_key, _BITS_WITHIN_RANGE)}
    )
    ranked = with_running_total(
        bucketed, "turn", F.lit(1), ["d"], ["range"], ["draw", "unit"]
    )
    first_arm = F.pmod(F.xxhash64(F.lit(seed), "d"), F.lit(len(ARMS)))
    arm_index = ((first_arm + F.col("turn")) % len(ARMS)).cast("int")

    factor = F.lit([0.0, 1.0, float(extra_factor)])[arm_index]
    return join_on_skewed_key(
        flagged, ranked.select("component", "unit", "turn"), "component"
    ).select(
        "d",
        "uid",
        "unit",
        "bikes_to_supply",
        F.lit(list(ARMS))[arm_index].alias("arm"),
        F.ceil(F.round(factor * F.col("bikes_to_supply"), 6)).alias("bikes"),
    )


def _with_component_id(
    flagged: DataFrame, positions: DataFrame, max_metres: float
) -> DataFrame:
    located = materialize(positions.join(flagged, "uid", "left_semi"))
    left = flagged.select("d", "uid", "node").toDF("d", "uid", "high")
    right = flagged.select("d", "uid", "node").toDF("d", "neighbour", "low")
    edges = left.join(find_pairs_within(located, located, max_metres), "uid").join(
        right, ["d", "neighbour"]
    )
    components = find_connected_components(
        edges.where("high > low").select("high", "low")
    ).toDF("node", "low")
    return flagged.join(components, "node", "left").withColumn(
        "component", F.coalesce("low", "node")
    )
