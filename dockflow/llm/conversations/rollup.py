"""Computes sums over all subtrees of a trie, using depth bands.

Propagating totals from child to parent would take one pass per level, and exploding each node to
all its ancestors would multiply the row count by the trie's depth. Instead, the depths are split
into bands of a fixed height, and a node is exploded only to its ancestors within its band.

The band roots form a trie of their own, shallower by a factor of that height, which is summed
recursively. Each root's final total is then added to its ancestors in the band above. No row is
replicated more than ``height`` times, and the number of passes is logarithmic in the depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.staging import stage

BAND_HEIGHT = 32

# A node is keyed by its depth and by one conversation that passes through it.
NODE = ["conv_id", "depth"]


def subtree_sums(
    values: DataFrame, paths: DataFrame, deepest: int, height: int = BAND_HEIGHT
) -> DataFrame:
    """Sum each node's values over the node itself and all its descendants.

    Args:
        values: One row per node, with the `NODE` key and the columns to sum.
        paths: For each ``conv_id`` and ``depth``, the conversation that identifies the ``node`` there.
        deepest: The maximum depth of the trie.
    """
    if height < 2:
        raise ValueError("a band must be at least two depths high")
    path_nodes = F.sort_array(
        F.collect_list(F.struct("depth", F.col("node").alias("conv_id")))
    )
    band = F.expr(f"depth DIV {height}").alias("band")
    band_paths = paths.groupBy("conv_id", band).agg(path_nodes.alias("line"))
    value_cols = values.drop(*NODE).columns

    def explode_to_band_ancestors(df: DataFrame) -> DataFrame:
        ancestors = F.slice("line", 1, (F.col("depth") % height + 1).cast("int"))
        joined = df.select("*", band).join(band_paths, ["conv_id", "band"])
        return joined.select(F.inline(ancestors), *value_cols)

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(*NODE).agg(*(F.sum(name).alias(name) for name in value_cols))

    def select_band_roots(df: DataFrame) -> DataFrame:
        return df.where(F.col("depth") % height == 0).withColumn("depth", band)

    band_sums = sum_by_node(explode_to_band_ancestors(values))
    if deepest < height:
        return band_sums
    band_sums = stage(band_sums)
    root_totals = subtree_sums(
        select_band_roots(band_sums),
        select_band_roots(paths),
        deepest // height,
        height,
    )
    totals_at_parents = root_totals.where("depth > 0").withColumn(
        "depth", F.col("depth") * height - 1
    )
    return sum_by_node(
        band_sums.unionByName(explode_to_band_ancestors(totals_at_parents))
    )
