"""Weak supervision: learn from the votes of noisy labelers, without hand-labeled data.

Both models are fitted on counts of distinct vote or feature patterns. Spark aggregates these over all candidates, and
the number of patterns is bounded by the number of labelers and features rather than by corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.85, 20.0
# The probability that a candidate is positive when every labeler abstains.
NO_VOTE_PROBABILITY = 0.1

_ACCURACY_RANGE = (0.5, 0.995)
_MAX_ITERATIONS = 500
_L2_PENALTY = 0.1


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on the votes it casts, using expectation-maximization (Dawid and Skene, 1979).

    `votes` has one row per pattern, with values 1, -1 or 0 (abstain), and `counts` holds each pattern's frequency.
    Labelers are assumed to make independent errors and to be no worse than chance. Patterns with a single vote carry
    no information about accuracy and are ignored.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        soft_labels = compute_soft_labels(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * soft_labels + (votes < 0) * (1 - soft_labels)
        )
        estimates = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(estimates, *_ACCURACY_RANGE)
        if np.allclose(previous, accuracies, rtol=0, atol=1e-9):
            break
    return accuracies


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability of the positive class for each vote pattern."""
    probabilities = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
    return np.where(votes.any(axis=1), probabilities, NO_VOTE_PROBABILITY)


def fit_classifier(
    patterns: Sequence[Sequence[str]], labels: np.ndarray, counts: np.ndarray
) -> dict[str, float]:
    """Fit a logistic regression to soft labels using Newton's method and return the weights by feature name."""
    feature_names = sorted({name for pattern in patterns for name in pattern})
    design = np.array(
        [[name in pattern for name in feature_names] for pattern in patterns], float
    )
    design = design.reshape(len(patterns), len(feature_names))
    weights = np.zeros(len(feature_names))
    for _ in range(_MAX_ITERATIONS):
        probabilities = _sigmoid(design @ weights)
        gradient = (
            design.T @ (counts * (probabilities - labels)) + _L2_PENALTY * weights
        )
        hessian = (
            design.T * (counts * probabilities * (1 - probabilities))
        ) @ design + _L2_PENALTY * np.eye(len(feature_names))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.allclose(step, 0, atol=1e-9):
            break
    return dict(zip(feature_names, weights.tolist(), strict=True))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
