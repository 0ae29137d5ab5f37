"""Verifies candidates against full shingle sets, shuffling each candidate's text about once.

The trees generate largely the same candidate groups, so overlapping groups are first merged into
clusters (``site``). Each task compares all pairs of sets in a block and emits only a spanning
forest rather than every similar pair.

A cluster too large for one block is split into several, and its most representative member, the
centre, is replicated to each. Members connected to the centre need no further comparison with each
other, so every missing edge has at least one endpoint not connected to the centre (``outside``).
Every missing edge also has a host (``is_host``) as an endpoint: initially all members are hosts,
but `regrouping` splits a cluster into smaller ones with few hosts. Once either the unconnected
members or the hosts are few enough, they are replicated to every block as the probe side, so no
edge is missed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.documents import DOC_KEY
from dockflow.llm.kernels import arrays
from dockflow.llm.near_dedup.regrouping import regroup_candidates
from dockflow.llm.near_dedup.settings import SimilaritySettings
from dockflow.llm.near_dedup.signatures import build_shingle_sets
from dockflow.llm.staging import stage
from dockflow.parallelism import join_on_skewed_key

_MAX_MATRIX_CELLS = 1 << 21

# Up to this many probe blocks, replicating a cluster for each is cheaper than regrouping it.
_SMALL_PROBE_BLOCK_COUNT = 8


def verify_candidates(
    candidate_groups: DataFrame,
    unique_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return (``high``, ``low``) id edges with the same connectivity as the groups' similar pairs."""
    clusters, forests = _merged(candidate_groups), []
    for regroupings_left in range(similarity.regroupings, -1, -1):
        members = stage(
            _prepare_members(clusters, unique_sets, similarity).join(texts, DOC_KEY)
        )
        members = members.withColumn("block", _hash_block_id("blocks"))
        forests.append(
            stage(_find_local_components(_build_block_partitions(members), similarity))
        )

        members = members.where("blocks > 1")
        unconnected = forests[-1].where("NOT with_centre").select("site", "doc_id")
        flagged = members.join(
            unconnected.withColumn("outside", F.lit(True)), ["site", "doc_id"], "left"
        )
        probe_plan = stage(_plan_probe_blocks(flagged))
        should_probe = (
            F.col("parties") <= _SMALL_PROBE_BLOCK_COUNT
            if regroupings_left
            else F.lit(True)
        )
        num_to_probe, num_to_regroup = probe_plan.agg(
            F.count_if(should_probe), F.count_if(~should_probe)
        ).first()
        if num_to_probe:
            forests.append(
                _find_local_components(
                    _build_tile_partitions(
                        flagged.join(probe_plan.where(should_probe), "site")
                    ),
                    similarity,
                )
            )
        if not num_to_regroup:
            break
        clusters = regroup_candidates(
            _build_block_partitions(
                members.join(probe_plan.where(~should_probe), "site")
            ),
            similarity,
        )

    edges = reduce(DataFrame.unionByName, forests).where("doc_id != lowest")
    return edges.select("doc_id", "lowest").toDF("high", "low").distinct()


def find_similar_pairs(
    shingle_sets: list[np.ndarray], threshold_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose exact Jaccard similarity is at least ``threshold_percent``.

    Intersection sizes are computed by multiplying the incidence matrix by its transpose.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.find_run_offsets(shingles[order]))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    offsets = arrays.lengths_to_offsets(doc_freqs[doc_freqs > 1])

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_size = max(_MAX_MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(chunk_offsets) - 1, len(shingle_sets)), np.float32)
        incidence[
            arrays.offsets_to_row_indices(chunk_offsets),
            set_indices[chunk_offsets[0] : chunk_offsets[-1]],
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    unions = sizes[:, None] + sizes - intersections
    return np.nonzero(np.triu(100 * intersections >= threshold_percent * unions, 1))


def _hash_block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(count_col)), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _merged(candidate_groups: DataFrame) -> DataFrame:
    """Merge overlapping candidate groups into clusters.

    A group's cluster id (``site``) is the lowest id of any group containing its lowest member.
    """
    member_counts = stage(
        candidate_groups.groupBy("lowest", "doc_id").agg(F.count("*").alias("times"))
    )
    cluster_ids = (
        member_counts.groupBy("doc_id").agg(F.min("lowest")).toDF("lowest", "site")
    )
    merged = join_on_skewed_key(member_counts, cluster_ids, "lowest").groupBy(
        "site", "doc_id"
    )
    return merged.agg(F.sum("times").alias("times"), F.lit(True).alias("is_host"))


def _prepare_members(
    clusters: DataFrame, unique_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add each cluster's number of ``blocks`` and flag its most frequent member as the centre."""
    shingle_load = F.least(F.col("n_shingles") / similarity.block_shingles, F.lit(0.5))
    load = F.greatest(shingle_load, F.lit(1 / similarity.block_documents)).alias("load")
    members = clusters.join(unique_sets.select(*DOC_KEY, load), "doc_id")
    cluster_stats = members.groupBy("site").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("load")).alias("blocks"),
        F.max(F.struct("times", "doc_id"))["doc_id"].alias("centre"),
    )
    enriched = join_on_skewed_key(members, cluster_stats.where("size > 1"), "site")
    is_centre = (F.col("doc_id") == F.col("centre")).alias("is_centre")
    return enriched.select("site", *DOC_KEY, "load", "blocks", "is_host", is_centre)


def _build_block_partitions(members: DataFrame) -> DataFrame:
    """Build one ``part`` per block, replicating the cluster's centre to each."""
    block_ids = F.when(F.col("is_centre"), _all_block_ids("blocks")).otherwise(
        F.array("block")
    )
    return _colocate_partitions(
        members.withColumn("block", F.explode(block_ids)), "block"
    )


def _plan_probe_blocks(members: DataFrame) -> DataFrame:
    """Choose the smaller probe side for each cluster with members not connected to its centre.

    ``fewer_hosts`` is true if that side is the hosts, and ``parties`` is its number of blocks.
    """
    unconnected_load, host_load = (
        F.sum(F.when(F.col(flag), F.col("load"))) for flag in ("outside", "is_host")
    )
    loads = members.groupBy("site").agg(
        unconnected_load.alias("outsiders"), host_load.alias("hosts")
    )
    return loads.where("outsiders > 0").select(
        "site",
        F.expr("hosts < outsiders").alias("fewer_hosts"),
        F.ceil(F.least("hosts", "outsiders")).alias("parties"),
    )


def _build_tile_partitions(members: DataFrame) -> DataFrame:
    """Build one ``part`` per pair of probe block (``party``) and member block in a cluster."""
    probe_side = (
        members.where("IF(fewer_hosts, is_host, outside)")
        .withColumn("party", _hash_block_id("parties"))
        .withColumn("block", F.explode(_all_block_ids("blocks")))
    )
    build_side = members.withColumn("party", F.explode(_all_block_ids("parties")))
    return _colocate_partitions(probe_side.unionByName(build_side), "block", "party")


def _colocate_partitions(members: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition by ``part``, a hash of ``site`` and ``partition_cols``, and sort each by id."""
    partition_key = F.xxhash64("site", *partition_cols).alias("part")
    partitioned = members.select(
        partition_key, "site", "doc_id", "is_centre", "text"
    ).repartition("part")
    return partitioned.sortWithinPartitions("part", "doc_id")


def _find_local_components(
    partitioned: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find the connected components within each ``part`` of a cluster.

    Each member gets its component's ``lowest`` id and whether that component contains the centre.
    """
    threshold_percent = similarity.percent
    shingle_words = similarity.shingle_words

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(arrays.rebatch_by_bytes(batches), "part"):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            labels = np.arange(len(batch))
            for start, end in pairwise(
                arrays.find_run_offsets(batch["part"].to_numpy())
            ):
                pairs = find_similar_pairs(shingle_sets[start:end], threshold_percent)
                labels[start:end] = start + arrays.label_components(end - start, *pairs)
            centre_labels = labels[batch["is_centre"].to_numpy(zero_copy_only=False)]
            columns = {
                "site": batch["site"],
                "doc_id": batch["doc_id"],
                "lowest": batch["doc_id"].take(labels),
                "with_centre": np.isin(labels, centre_labels),
            }
            yield pa.record_batch(columns)

    return partitioned.mapInArrow(
        label_partition, "site long, doc_id long, lowest long, with_centre boolean"
    )
