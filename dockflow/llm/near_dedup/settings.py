"""Similarity threshold and search parameters for near-duplicate detection."""

from dataclasses import dataclass
from math import ceil, comb, floor, log

# Number of MinHash values in a document's signature. Each takes two bytes.
SIGNATURE_LENGTH = 128


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for the similarity join.

    Attributes:
        percent: Minimum Jaccard similarity, in percent, for two documents to match.
        shingle_words: Number of words per shingle.
        recall: Probability of finding a pair at the threshold, even if its nodes only reach leaf
            size after ``depth`` branching steps. Nearly all nodes do so after four.
        depth: Tree depth assumed for ``recall``. This does not limit the actual depth.
        leaf_size: Maximum size of a node whose members are compared pairwise.
        block_documents, block_shingles: Approximate limits on the full shingle sets that a task
            compares at once.
        regroupings: Number of times a large group of texts just below the threshold is split before
            the remainder is compared block by block. Affects performance only, never the result.
        seed: Random seed for the trees.
    """

    percent: int = 80
    shingle_words: int = 5
    recall: float = 0.999
    depth: int = 16
    leaf_size: int = 64
    block_documents: int = 200
    block_shingles: int = 500_000
    regroupings: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            50 <= self.percent <= 100 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "expected 50 <= percent <= 100, 0 < recall < 1 and shingle_words > 0"
            )
        if self.regroupings < 0:
            raise ValueError("regroupings must not be negative")

    @property
    def fan_out(self) -> float:
        """Mean signature positions sampled per node, so a pair at the threshold shares one on average."""
        return 100 / self.percent

    @property
    def trees(self) -> int:
        """Number of independent trees needed to reach the target recall."""
        min_branches = floor(self.fan_out)
        extra_branch_prob = self.fan_out - min_branches
        survival_prob = 1.0
        for _ in range(self.depth):
            miss_prob = 1 - survival_prob * self.percent / 100
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return (
            1
            if survival_prob == 1
            else ceil(log(1 - self.recall) / log(1 - survival_prob))
        )

    @property
    def min_agreement(self) -> int:
        """Minimum number of equal MinHash values, for a false negative rate of at most 1e-6."""
        p, cdf = self.percent / 100, 0.0
        for k in range(SIGNATURE_LENGTH):
            cdf += comb(SIGNATURE_LENGTH, k) * p**k * (1 - p) ** (SIGNATURE_LENGTH - k)
            if cdf > 1e-6:
                return k
        return SIGNATURE_LENGTH
