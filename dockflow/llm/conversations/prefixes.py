"""Computes a hash key for every prefix of every conversation, so that equal prefixes share a key.

Each turn is hashed together with its depth, and a prefix's key is the XOR of its turns' hashes
(Zobrist, 1970). Unlike a chained hash, this can be computed in chunks, so each conversation is
bucketed by turn number (the ``cell`` column) and no task needs more of it than one bucket.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.operators.numbering import with_running_total

# The two 64-bit columns that make up a 128-bit prefix key.
HALVES = ("high", "low")

CELL_BITS = 12


def with_depth(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add each turn's 1-based ``depth``, ordered by ``turn`` (nulls first), and its ``cell`` bucket."""
    bucket = F.coalesce(
        F.shiftright(F.col("turn").cast("long"), CELL_BITS), F.lit(-(1 << 63))
    )
    bucketed = turns.withColumn("cell", bucket)
    order_cols = ["turn", *tie_breakers]
    return with_running_total(
        bucketed, "depth", F.lit(1), ["conv_id"], ["cell"], order_cols
    )


def compute_prefix_keys(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the key, last turn's ``tokens`` and ``is_whole`` per ``conv_id`` and ``depth`` (from 0).

    Args:
        turns: ``conv_id``, ``turn``, and the ``digest`` and ``tokens`` of the turn's content.
        conversations: The ``conv_id`` of additional conversations, which may have no turns.
    """
    hashes = {half: F.xxhash64(F.lit(half), "depth", "digest") for half in HALVES}
    hashed = with_depth(turns, "digest").withColumns(hashes)
    bucket_hashes = hashed.groupBy("conv_id", "cell").agg(
        F.max("depth").alias("last"), *(F.bit_xor(half).alias(half) for half in HALVES)
    )
    conv_window = Window.partitionBy("conv_id")
    preceding_window = conv_window.orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_hashes = bucket_hashes.select(
        "conv_id",
        "cell",
        F.max("last").over(conv_window).alias("last"),
        *(
            F.zeroifnull(F.bit_xor(half).over(preceding_window)).alias(f"{half}_before")
            for half in HALVES
        ),
    )
    running_window = Window.partitionBy("conv_id", "cell").orderBy("depth")
    keys = {
        h: F.bit_xor(h).over(running_window).bitwiseXOR(F.col(f"{h}_before"))
        for h in HALVES
    }
    turn_prefixes = hashed.join(preceding_hashes, ["conv_id", "cell"]).withColumns(keys)

    all_conversations = turns.unionByName(conversations, allowMissingColumns=True)
    empty_prefixes = all_conversations.groupBy("conv_id").agg(
        F.count("digest").alias("last")
    )
    prefixes = turn_prefixes.unionByName(
        empty_prefixes, allowMissingColumns=True
    ).fillna(0)
    is_whole = (F.col("depth") == F.col("last")).alias("is_whole")
    return prefixes.select("conv_id", "depth", *HALVES, "tokens", is_whole)
