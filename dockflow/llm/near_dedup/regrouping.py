"""Splits a large candidate group whose texts are similar but mostly below the match threshold.

Pages generated from one template are a typical case. MinHash values cannot separate them, because
most come from the template. They are distinguished by their *differences*: the symmetric difference
between their shingle set and that of the group's centre. With ``p`` as the threshold in percent::

    excess = (100 + p) * differences - (100 - p) * shingles

Two members match if and only if their excesses sum to at most ``2 * (100 + p)`` times the number of
differences they share. The centre has the minimum excess, so two matching members either share a
difference or both match the centre. The rarest shared difference bounds how many more they can
share (the positional filter of Xiao et al., 2008), which prunes nearly all pairs before comparison.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.kernels import arrays
from dockflow.llm.near_dedup.settings import SimilaritySettings
from dockflow.llm.near_dedup.signatures import build_shingle_sets
from dockflow.llm.staging import stage
from dockflow.parallelism import join_on_skewed_key


def regroup_candidates(blocks: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Split each candidate group (``site``) into smaller groups.

    Every matching pair is preserved, unless both documents match the group's centre.

    Args:
        blocks: Rows of ``site``, ``doc_id``, ``is_centre`` and ``text``, contiguous by ``part``.
            Every ``part`` includes its group's centre.

    Returns:
        One row per new ``site`` and ``doc_id``, with ``times`` (the number of differences that
        assigned the document to the group) and ``is_host``. Each preserved pair shares a group in
        which at least one of the two is a host.
    """
    shared_diffs = _find_shared_differences(
        stage(_diff_against_centre(blocks, similarity)), similarity.percent
    )

    # In a matching pair, the host is the document with the lower excess and the guest is the other.
    excess = F.col("excess")
    slack = F.col("slack")
    centre_threshold = -F.col("centre_excess")
    is_host = (slack >= excess) & (slack > centre_threshold)
    is_guest = (excess > centre_threshold) & (slack >= -centre_threshold)
    shared_diffs = stage(shared_diffs.where(is_host | is_guest))
    diff_stats = shared_diffs.groupBy("difference").agg(
        F.min(F.when(is_host, F.col("doc_id"))).alias("lowest"),
        F.max(F.when(is_host, slack)).alias("host_slack"),
        F.min(F.when(is_host, excess)).alias("host_excess"),
        F.min(F.when(is_guest, excess)).alias("guest_excess"),
    )
    candidates = join_on_skewed_key(
        shared_diffs, diff_stats.where("guest_excess <= host_slack"), "difference"
    )
    has_guest = is_host & (slack >= F.col("guest_excess"))
    has_host = (
        is_guest & (slack >= F.col("host_excess")) & (excess <= F.col("host_slack"))
    )
    members = candidates.where(has_guest | has_host).groupBy(
        F.col("lowest").alias("site"), "doc_id"
    )
    return stage(
        members.agg(F.count("*").alias("times"), F.some(has_guest).alias("is_host"))
    )


def _diff_against_centre(
    blocks: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute each member's ``differences`` from its centre, ``excess`` and ``centre_excess``."""
    percent = similarity.percent
    shingle_words = similarity.shingle_words

    def diff_block(block: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(block["text"], shingle_words)
        centre = shingle_sets[block["is_centre"].index(True).as_py()]
        differences = [
            np.setxor1d(shingles, centre, assume_unique=True).view(np.int64)
            for shingles in shingle_sets
        ]
        diff_counts, set_sizes = (
            np.array([len(row) for row in rows]) for rows in (differences, shingle_sets)
        )
        columns = {
            "site": block["site"],
            "doc_id": block["doc_id"],
            "excess": (100 + percent) * diff_counts - (100 - percent) * set_sizes,
            "centre_excess": np.full(len(block), -(100 - percent) * len(centre)),
            "differences": pa.array(differences, pa.list_(pa.int64())),
        }
        return pa.record_batch(columns)

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_key(arrays.rebatch_by_bytes(batches), "part"):
            for start, end in pairwise(
                arrays.find_run_offsets(batch["part"].to_numpy())
            ):
                yield diff_block(batch.slice(start, end - start))

    schema = "site long, doc_id long, excess long, centre_excess long, differences array<long>"
    return blocks.mapInArrow(diff_batches, schema)


def _find_shared_differences(members: DataFrame, percent: int) -> DataFrame:
    """Return one row per member and ``difference`` shared with another member of its group.

    ``slack`` is the maximum excess of a matching document, if this is their rarest shared difference.
    """
    exploded = members.withColumn("difference", F.explode("differences")).drop(
        "differences"
    )
    exploded = exploded.withColumn("difference", F.xxhash64("site", "difference"))
    doc_frequencies = (
        exploded.groupBy("difference")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    by_frequency_desc = Window.partitionBy("site", "doc_id").orderBy(
        F.desc("holders"), "difference"
    )
    max_overlap = F.row_number().over(by_frequency_desc).cast("long")
    slack = 2 * (100 + percent) * max_overlap - F.col("excess")
    return (
        join_on_skewed_key(exploded, doc_frequencies, "difference")
        .withColumn("slack", slack)
        .drop("holders")
    )
