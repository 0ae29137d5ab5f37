"""Term-at-a-time evaluation with accumulator pruning, in the safe form of Moffat and Zobel (1996).

A query's posting lists are processed rarest term first. An unseen document can score at most the
sum of the remaining lists' upper bounds. Once that sum is below the k-th best partial score, no new
accumulators are created, and the long lists of common terms are only probed for existing candidates.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class PostingList(NamedTuple):
    """A term's ascending ``documents``, their positive scores (``gains``) and the max (``bound``)."""

    documents: np.ndarray
    gains: np.ndarray
    bound: int


class QueryEvaluator:
    """Evaluates queries sequentially against a shard of ``size`` documents.

    Attributes:
        created: Total number of accumulators created across all queries so far.
    """

    def __init__(self, size: int) -> None:
        self.created = 0
        self._scores = np.zeros(size, np.int64)

    def contenders(
        self, posting_lists: Sequence[PostingList], k: int, floor: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate documents and their exact scores, including the top k and any ties.

        Args:
            floor: A score that k documents in other shards are known to reach. Documents scoring
                below it are not returned.
        """
        remaining_bounds = np.cumsum(
            [postings.bound for postings in reversed(posting_lists)]
        )[::-1]
        candidates, scores, n_read = self._create(
            posting_lists, remaining_bounds, k, floor
        )
        for postings, remaining_bound in zip(
            posting_lists[n_read:], remaining_bounds[n_read:]
        ):
            # Keep documents that can at best tie the threshold, since they may win the tie-break.
            is_competitive = scores + remaining_bound >= _top_k_threshold(
                scores, k, floor
            )
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
            indices = np.searchsorted(postings.documents[:-1], candidates)
            scores += np.where(
                postings.documents[indices] == candidates, postings.gains[indices], 0
            )
        return candidates[scores >= floor], scores[scores >= floor]

    def _create(
        self,
        posting_lists: Sequence[PostingList],
        remaining_bounds: np.ndarray,
        k: int,
        floor: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Accumulate full posting lists while an unseen document could still reach the top k.

        Returns:
            The candidates, their partial scores and the number of lists read.
        """
        candidates, n_read = np.empty(0, np.int64), 0
        while n_read < len(posting_lists) and remaining_bounds[
            n_read
        ] >= _top_k_threshold(self._scores[candidates], k, floor):
            documents, term_scores, _ = posting_lists[n_read]
            candidates = np.append(candidates, documents[self._scores[documents] == 0])
            self._scores[documents] += term_scores
            n_read += 1
        scores = self._scores[candidates]
        self._scores[candidates] = 0
        self.created += len(candidates)
        return candidates, scores, n_read


def _top_k_threshold(scores: np.ndarray, k: int, floor: int) -> int:
    return max(np.partition(scores, -k)[-k], floor) if len(scores) >= k else floor
