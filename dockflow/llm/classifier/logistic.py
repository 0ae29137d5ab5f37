"""Ridge logistic regression on a bounded sample, by Newton's method."""

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Logistic:
    """A linear model of log-odds that clips each feature to the range ``seen`` in training."""

    weights: np.ndarray
    bias: float
    seen: tuple[np.ndarray | float, np.ndarray | float] = (-np.inf, np.inf)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        return features.clip(*self.seen) @ self.weights + self.bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return this model calibrated on held-out rows by Platt scaling (Platt, 1999)."""
        calibrator = fit_logistic(
            self.log_odds(features)[:, None], smooth_labels(labels)
        )
        [slope] = calibrator.weights
        return Logistic(
            slope * self.weights, slope * self.bias + calibrator.bias, self.seen
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Convert binary labels to soft targets, smoothed by class size to avoid overconfidence."""
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float = 0.01
) -> Logistic:
    """Fit a model to targets between 0 and 1. Features are not rescaled, to avoid amplifying noise."""
    feature_means = features.mean(axis=0)
    design = np.column_stack(
        [features - feature_means, np.ones(len(features), features.dtype)]
    )
    ridge = np.append(np.full(len(feature_means), penalty), 1e-3)
    coefs = np.zeros(len(ridge))

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + ridge @ candidate**2 / 2
        )

    for _ in range(_MAX_STEPS):
        probabilities = sigmoid(design @ coefs)
        weighted = (
            design
            * np.sqrt(probabilities * (1 - probabilities)).astype(design.dtype)[:, None]
        )
        gradient = (probabilities - targets) @ design + ridge * coefs
        step = np.linalg.solve(weighted.T @ weighted + np.diag(ridge), gradient)
        current_loss = loss(coefs)
        # Backtracking line search: a full step can overshoot when the classes are almost separable.
        while np.abs(step).max() >= _TOLERANCE and loss(coefs - step) > current_loss:
            step /= 2
        coefs -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    else:
        raise ArithmeticError(f"the fit has not converged after {_MAX_STEPS} steps")
    weights = coefs[:-1]
    feature_range = features.min(axis=0), features.max(axis=0)
    return Logistic(weights, coefs[-1] - weights @ feature_means, feature_range)
