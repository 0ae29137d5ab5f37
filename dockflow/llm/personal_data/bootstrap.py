"""Learns which contexts indicate personal data, based on Snowball (Agichtein and Gravano, 2000).

Context patterns and the values they surround form a bipartite graph. A pattern's confidence weighs
the scores of its distinct values (1 for a seed) against its negative examples: matches that fail
validation for their kind, such as years, amounts or card numbers with a wrong check digit. The
penalty for unlabelled values shrinks as the pattern's support grows. A high-confidence pattern
propagates its confidence to its unlabelled values, which may raise that of other patterns.

Each pass is two joins and two aggregations over the edges. Values are never collected per pattern,
so a pattern shared by most values is only a skewed join key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.staging import stage
from dockflow.parallelism import join_on_skewed_key


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for bootstrapping context patterns.

    Attributes:
        passes: Number of iterations that alternately score patterns and values.
        min_confidence: Minimum confidence (inclusive) for a pattern to discover values.
        doubt: Pseudocount of negative examples per pattern, which lowers confidence in rare ones.
        decay: Factor applied to the best pattern's confidence to score a discovered value, which
            limits semantic drift.
    """

    passes: int = 3
    min_confidence: float = 0.8
    doubt: float = 2.0
    decay: float = 0.95


def instance_key(value: Column) -> Column:
    """Return the case-insensitive hash that identifies a value's node in the graph."""
    return F.xxhash64(F.lower(value)).alias("instance")


def score_instances(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the ``instance`` and ``score`` of all ``seeds`` and the values discovered from them."""
    patterns = F.explode(_hash_context_patterns()).alias("pattern")
    edges = stage(
        mentions.select(instance_key(F.col("value")), "valid", patterns).distinct()
    )
    seeds = seeds.select(instance_key(F.col("value")), F.lit(1.0).alias("score"))
    scores = seeds.distinct()
    confidence = _pattern_confidence(settings.doubt).alias("confidence")
    for _ in range(settings.passes):
        scored_patterns = (
            join_on_skewed_key(edges, scores, "instance", "left")
            .groupBy("pattern")
            .agg(confidence)
        )
        confident_patterns = scored_patterns.where(
            F.col("confidence") >= settings.min_confidence
        )
        discovered = join_on_skewed_key(
            edges.where("valid"), confident_patterns, "pattern"
        ).select("instance", (settings.decay * F.col("confidence")).alias("score"))
        scores = (
            seeds.unionByName(discovered)
            .groupBy("instance")
            .agg(F.max("score").alias("score"))
        )
    return stage(scores)


def _pattern_confidence(pseudocount: float) -> Column:
    """Aggregate a pattern's edges into its confidence, or null if no valid value has a score."""
    is_valid, score = F.col("valid"), F.col("score")
    # Decimal sums are order-independent, so a pattern on the threshold is classified deterministically.
    support = F.sum(F.when(is_valid, score).cast("decimal(10, 9)")).cast("double")
    unlabelled = F.count_if(is_valid) - support
    negatives = F.count_if(~is_valid & score.isNull()) + unlabelled * pseudocount / (
        support + pseudocount
    )
    return support / (support + negatives + pseudocount)


def _hash_context_patterns() -> Column:
    """Hash a mention's context for several combinations of left and right word counts."""
    context_sizes = ((1, 0), (2, 0), (1, 1), (0, 2))
    hashes = (
        F.xxhash64(
            F.lit(index),
            F.substring_index("left", " ", -n_left),
            F.substring_index("right", " ", n_right),
        )
        for index, (n_left, n_right) in enumerate(context_sizes)
    )
    return F.array(*hashes)
