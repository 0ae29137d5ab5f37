"""Chosen-path trees (Christiani, Pagh and Sivertsen, 2018), built level by level with joins.

A node is identified by the hash of its path. It samples one or more signature positions, and each
member is assigned to the child keyed by its MinHash value there. Similar documents tend to stay in
the same node, while others separate within a few steps. All trees are built at the same time.

Clusters of thousands of near duplicates would never separate. So the members of a large node that
resemble its pivot (the lowest ``doc_id``) are emitted as one dense group, labelled ``crowd``, and
only the rest keep branching. Any of those that could match a member of the dense group are also
added to it, so the split loses no pairs.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.kernels import arrays
from dockflow.llm.near_dedup.settings import SIGNATURE_LENGTH, SimilaritySettings
from dockflow.llm.staging import stage
from dockflow.parallelism import join_on_skewed_key

# Branching needs no shuffle, but counting a node's members does.
_STEPS_PER_COUNT = 4


def find_candidate_groups(
    signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return groups of candidate near duplicates, as rows of ``lowest`` and a member ``doc_id``.

    Args:
        signatures: One row per distinct shingle set: ``doc_id``, ``n_shingles`` and ``signature``.
    """
    signatures = signatures.select("doc_id", "n_shingles", "signature")
    roots = F.transform(
        F.sequence(F.lit(1), F.lit(similarity.trees)),
        lambda tree: F.xxhash64(tree, F.lit(similarity.seed)),
    )
    members = signatures.withColumn("node", F.explode(roots))
    levels = []
    while not levels or not members.isEmpty():
        for _ in range(_STEPS_PER_COUNT):
            members = _assign_child_nodes(members, similarity.fan_out)
        levels.append(
            stage(
                _classify_members(
                    members.select("node", "doc_id"), signatures, similarity
                )
            )
        )
        members = levels[-1].where("fate = 'branch'")

    classified = reduce(DataFrame.unionByName, levels)
    dense_groups = _expand_dense_groups(classified.where("fate != 'leaf'"), similarity)
    return dense_groups.unionByName(
        _compare_leaves(classified.where("fate = 'leaf'"), similarity)
    )


def _signature_token(signature_col: str, position: Column) -> Column:
    return F.substring(signature_col, (2 * position + 1).cast("int"), F.lit(2))


def _assign_child_nodes(members: DataFrame, fan_out: float) -> DataFrame:
    uniform_sample = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    branch_ids = F.sequence(F.lit(1), F.floor(fan_out + uniform_sample).cast("int"))
    branches = members.select(
        "doc_id", "signature", "node", F.explode(branch_ids).alias("choice")
    )
    edge_hash = F.xxhash64("node", "choice")
    child = F.xxhash64(
        edge_hash,
        _signature_token("signature", F.pmod(edge_hash, F.lit(SIGNATURE_LENGTH))),
    )
    return branches.select("doc_id", "signature", child.alias("node"))


def _classify_members(
    members: DataFrame, signatures: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Label members as leaf, crowd or branch. Singletons are dropped before rejoining signatures."""
    nodes = members.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("lowest")
    )
    is_leaf = F.col("size") <= similarity.leaf_size
    pivots = signatures.select(F.col("doc_id").alias("lowest"), "signature")
    node_pivots = nodes.where("size > 1").join(pivots, "lowest")
    node_pivots = node_pivots.select(
        "node", "lowest", F.when(~is_leaf, F.col("signature")).alias("pivot")
    )

    positions = F.sequence(F.lit(0), F.lit(SIGNATURE_LENGTH - 1))
    equal_positions = F.filter(
        positions,
        lambda i: _signature_token("signature", i) == _signature_token("pivot", i),
    )
    label = (
        F.when(F.col("pivot").isNull(), "leaf")
        .when(F.col("agreement") >= similarity.min_agreement, "crowd")
        .otherwise("branch")
    )
    joined = join_on_skewed_key(members, node_pivots, "node").join(signatures, "doc_id")
    return (
        joined.withColumn("agreement", F.size(equal_positions))
        .withColumn("fate", label)
        .drop("pivot")
    )


def _expand_dense_groups(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each large node's dense group, plus any members that a leaf might pair with one in it.

    By the triangle inequality, such a member's Hamming distance from the pivot is at most that of
    its match in the dense group, plus the maximum distance allowed between the two signatures.
    """
    dense_groups = (
        members.where("fate = 'crowd'")
        .groupBy("node")
        .agg(F.min("agreement").alias("edge"))
    )
    is_candidate = F.col("agreement") >= F.col("edge") - (
        SIGNATURE_LENGTH - similarity.min_agreement
    )
    return (
        join_on_skewed_key(members, dense_groups, "node")
        .where(is_candidate)
        .select("lowest", "doc_id")
    )


def _compare_leaves(leaves: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compare signatures pairwise within each leaf and return the connected components."""
    percent = similarity.percent
    min_agreement = similarity.min_agreement

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(batches, "node"):
            nodes, doc_ids, set_sizes = (
                column.to_numpy() for column in batch.columns[:3]
            )
            signatures = (
                arrays.binary_to_ragged(batch["signature"])[0]
                .view("<u2")
                .reshape(-1, SIGNATURE_LENGTH)
            )
            edges = [np.empty((2, 0), np.int64)]
            for lag in range(1, np.diff(arrays.find_run_offsets(nodes)).max()):
                left_indices = np.flatnonzero(nodes[:-lag] == nodes[lag:])
                pairs = np.stack([left_indices, left_indices + lag])
                pairs = pairs[
                    :,
                    100 * set_sizes[pairs].min(0) >= percent * set_sizes[pairs].max(0),
                ]
                agreement = (signatures[pairs[0]] == signatures[pairs[1]]).sum(axis=1)
                edges.append(pairs[:, agreement >= min_agreement])
            labels = arrays.label_components(len(doc_ids), *np.hstack(edges))
            has_match = np.bincount(labels)[labels] > 1
            yield pa.record_batch(
                {"lowest": doc_ids[labels[has_match]], "doc_id": doc_ids[has_match]}
            )

    partitioned = leaves.select(
        "node", "doc_id", "n_shingles", "signature"
    ).repartition("node")
    sorted_leaves = partitioned.sortWithinPartitions("node", "doc_id")
    return sorted_leaves.mapInArrow(compare_batches, "lowest long, doc_id long")
