"""Grows a small regression tree from a histogram within a single Spark task.

The histogram holds a row count for each distinct combination of feature values and target. The
algorithm is CART (Breiman et al., 1984).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CRITERIA = ("absolute", "squared")

# Absolute costs are exact. Squared costs carry floating-point error, so near-equal ones tie.
RELATIVE_TIE_TOLERANCE = {"absolute": 0.0, "squared": 1e-9}


class Node(NamedTuple):
    """A tree node: path from root ``T``, bounds ``low < x <= high``, row count and prediction."""

    path: str
    low: np.ndarray
    high: np.ndarray
    rows: int
    value: float
    is_leaf: bool


class Histogram:
    """Row counts by feature values and target, index-encoded up front for fast aggregation.

    The distinct values of all features are concatenated into one array: position ``i`` represents
    value ``values[i]`` of feature ``owners[i]``.
    """

    def __init__(
        self, features: np.ndarray, targets: np.ndarray, counts: np.ndarray
    ) -> None:
        self.features, self.counts = features, counts
        self.targets, target_codes = np.unique(targets, return_inverse=True)
        values, codes = zip(
            *(np.unique(column, return_inverse=True) for column in features.T)
        )
        sizes = [len(distinct) for distinct in values]
        self.values = np.concatenate(values)
        self.owners = np.repeat(range(len(sizes)), sizes)
        positions = np.column_stack(codes) + np.cumsum([0, *sizes[:-1]])
        self._cells = positions * len(self.targets) + target_codes[:, None]

    def tally(self, indices: np.ndarray) -> np.ndarray:
        """Return row counts by value position and target for the entries at ``indices``."""
        weights = np.repeat(self.counts[indices], self._cells.shape[1])
        num_cells = len(self.values) * len(self.targets)
        cell_counts = np.bincount(self._cells[indices].ravel(), weights, num_cells)
        return cell_counts.reshape(len(self.values), -1)


def grow_tree(histogram: Histogram, max_depth: int, criterion: str) -> Iterator[Node]:
    """Yield every node of the tree, including internal nodes. Missing bounds are NaN."""
    unbounded = np.full(histogram.features.shape[1], np.nan)
    stack = [("T", unbounded, unbounded, np.arange(len(histogram.counts)))]
    while stack:
        path, low, high, indices = stack.pop()
        counts = histogram.tally(indices)
        split = (
            _find_best_split(histogram, counts, criterion)
            if len(path) <= max_depth
            else None
        )
        target_counts = counts[histogram.owners == 0].sum(axis=0)
        value = _compute_node_value(histogram.targets, target_counts, criterion)
        yield Node(path, low, high, int(target_counts.sum()), value, split is None)
        if split is not None:
            feature, threshold = split
            is_left = histogram.features[indices, feature] <= threshold
            feature_mask = np.arange(len(low)) == feature
            stack.append(
                (
                    path + "L",
                    low,
                    np.where(feature_mask, threshold, high),
                    indices[is_left],
                )
            )
            stack.append(
                (
                    path + "R",
                    np.where(feature_mask, threshold, low),
                    high,
                    indices[~is_left],
                )
            )


def _compute_node_value(
    targets: np.ndarray, counts: np.ndarray, criterion: str
) -> float:
    if criterion == "squared":
        return float(counts @ targets / counts.sum())
    cumulative = counts.cumsum()
    lower, upper = cumulative.searchsorted(
        [(cumulative[-1] + 1) // 2, cumulative[-1] // 2 + 1]
    )
    return float(targets[lower] + targets[upper]) / 2


def _find_best_split(
    histogram: Histogram, counts: np.ndarray, criterion: str
) -> tuple[int, float] | None:
    """Return the lowest-cost ``(feature, threshold)``; ties go to the first in that sort order."""
    has_value = counts.any(axis=1)
    has_target = counts.any(axis=0)
    feature_ids = histogram.owners[has_value]
    values = histogram.values[has_value]
    targets = histogram.targets[has_target]
    candidates = np.flatnonzero(feature_ids[:-1] == feature_ids[1:])
    if len(targets) == 1 or len(candidates) == 0:
        return None
    # The cumulative sum counts each of the node's rows once per feature.
    cumulative = counts[has_value][:, has_target].cumsum(axis=0)
    total_counts = cumulative[-1] / (feature_ids[-1] + 1)
    left_counts = cumulative[candidates] - feature_ids[candidates, None] * total_counts
    costs = compute_split_costs(left_counts, total_counts, targets, criterion)
    best = candidates[
        np.argmax(costs <= costs.min() * (1 + RELATIVE_TIE_TOLERANCE[criterion]))
    ]
    return feature_ids[best], (values[best] + values[best + 1]) / 2


def compute_split_costs(
    left_counts: np.ndarray,
    total_counts: np.ndarray,
    targets: np.ndarray,
    criterion: str,
) -> np.ndarray:
    """Compute each split's cost from the per-target row counts of its left child and parent."""
    cost_fn = _absolute_cost if criterion == "absolute" else _squared_cost
    return cost_fn(left_counts, targets) + cost_fn(total_counts - left_counts, targets)


def _absolute_cost(sides: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the sum of absolute deviations from the median for each row of target counts.

    Each gap between adjacent targets is weighted by the smaller of the counts below and above it.
    """
    cumulative = sides.cumsum(axis=1)
    return np.minimum(cumulative, cumulative[:, -1:] - cumulative)[:, :-1] @ np.diff(
        targets
    )


def _squared_cost(sides: np.ndarray, targets: np.ndarray) -> np.ndarray:
    means = sides @ targets / sides.sum(axis=1)
    return (sides * (targets - means[:, None]) ** 2).sum(axis=1)
