"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO span tagging.

Sequences are concatenated into one array, and each step is vectorized over the same position in all sequences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
FEATURE_BITS = 18

_FORBIDDEN_SCORE = -1e4
# INSIDE can neither start a sequence nor follow OUTSIDE.
_START_CONSTRAINTS = np.array([0, 0, _FORBIDDEN_SCORE], np.float32)
_TRANSITION_CONSTRAINTS = np.array(
    [_START_CONSTRAINTS, [0, 0, 0], [0, 0, 0]], np.float32
)


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated token sequences.

    `features` has one row of hashed features per template. `continues` marks the tokens that belong to the same
    sequence as the previous token.
    """

    features: np.ndarray
    continues: np.ndarray

    def levels(self) -> list[np.ndarray]:
        """Group token indices by position: the first tokens of all sequences, then the second tokens, and so on."""
        has_next = np.append(self.continues[1:], False)
        levels = [np.flatnonzero(~self.continues)]
        while len(next_level := levels[-1][has_next[levels[-1]]] + 1):
            levels.append(next_level)
        return levels


@dataclass(frozen=True)
class Crf:
    """CRF parameters: emission weights per hashed feature and tag, and transition weights per pair of tags."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: TokenSequences) -> np.ndarray:
        """Return the most likely tags, using the Viterbi algorithm."""
        first_level, *later_levels = sequences.levels()
        scores = self._emissions(sequences)
        transitions = self.transitions + _TRANSITION_CONSTRAINTS
        scores[first_level, INSIDE] = _FORBIDDEN_SCORE
        for level in later_levels:
            scores[level] += (scores[level - 1][:, :, None] + transitions).max(axis=1)
        tags = scores.argmax(axis=1)
        for level in reversed(later_levels):
            tags[level - 1] = (scores[level - 1] + transitions.T[tags[level]]).argmax(
                axis=1
            )
        return tags

    def expectations(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return per-token tag marginals and expected transition counts, using the forward-backward algorithm."""
        first_level, *later_levels = sequences.levels()
        emissions = self._emissions(sequences).astype(float)
        exp_transitions = np.exp(
            self.transitions + _TRANSITION_CONSTRAINTS, dtype=float
        )
        emissions[first_level] += _START_CONSTRAINTS
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        for level in later_levels:
            forward[level] = _normalize_rows(
                exp_emissions[level] * (forward[level - 1] @ exp_transitions)
            )
        transition_counts = np.zeros((3, 3))
        for level in reversed(later_levels):
            weighted_backward = exp_emissions[level] * backward[level]
            backward[level - 1] = _normalize_rows(weighted_backward @ exp_transitions.T)
            normalizers = (
                (forward[level - 1] @ exp_transitions) * weighted_backward
            ).sum(axis=1, keepdims=True)
            transition_counts += exp_transitions * (
                (forward[level - 1] / normalizers).T @ weighted_backward
            )
        return _normalize_rows(forward * backward), transition_counts

    def _emissions(self, sequences: TokenSequences) -> np.ndarray:
        return sum(
            self.weights.take(template, axis=0) for template in sequences.features
        )


def fit_crf(
    sequences: TokenSequences,
    tags: np.ndarray,
    epochs: int = 50,
    learning_rate: float = 0.7,
    l2_penalty: float = 1.0,
) -> Crf:
    """Maximize the L2-regularized log-likelihood with AdaGrad. A model fit on no tokens tags everything as OUTSIDE."""
    active_features, dense_indices = np.unique(sequences.features, return_inverse=True)
    dense_sequences = TokenSequences(
        dense_indices.reshape(sequences.features.shape), sequences.continues
    )
    transition_indices = np.flatnonzero(sequences.continues)
    observed_counts = np.bincount(
        3 * tags[transition_indices - 1] + tags[transition_indices], minlength=9
    ).reshape(3, 3)
    model = Crf(
        np.zeros((len(active_features), 3), np.float32), np.zeros((3, 3), np.float32)
    )
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    for _ in range(epochs):
        marginals, expected_counts = model.expectations(dense_sequences)
        errors = np.tile((marginals - np.eye(3)[tags]).T, len(dense_sequences.features))
        weight_grad = np.stack(
            [
                np.bincount(
                    dense_sequences.features.ravel(), tag_errors, len(active_features)
                )
                for tag_errors in errors
            ],
            axis=1,
        )
        grads = (weight_grad, expected_counts - observed_counts)
        for param, grad, accumulator in zip(
            (model.weights, model.transitions), grads, accumulators, strict=True
        ):
            grad = grad + l2_penalty * param
            accumulator += grad**2
            param -= learning_rate * grad / np.sqrt(accumulator)
    weights = np.zeros((1 << FEATURE_BITS, 3), np.float32)
    weights[active_features] = model.weights
    return Crf(weights, model.transitions)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
