"""A second-order factorization machine (Rendle, "Factorization machines", 2010) on multisets of features.

A sample's logit is the sum of a bias, a weight per feature and the dot product of the latent factors of each feature
pair. This takes time linear in the number of features and captures interactions that individual weights cannot.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.words import RaggedArray


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with Adam on class-balanced mini-batches, with linear learning rate decay."""

    factors: int = 4
    steps: int = 500
    batch: int = 192
    rate: float = 0.25
    factor_rate: float = 0.02
    weight_penalty: float = 0.02
    factor_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus a weight and a row of latent factors for each feature index."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def chances(self, samples: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each sample, given as a multiset of feature indices."""
        return self._forward(samples)[0]

    def gradients(
        self, samples: RaggedArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the sample-weighted log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(samples)
        errors = (probabilities - labels) * sample_weights

        def sum_by_feature(sample_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                samples.values,
                np.repeat(sample_values, samples.sizes()),
                len(self.weights),
            )

        weight_grad = sum_by_feature(errors)
        factor_sum_grad = np.stack(
            [sum_by_feature(errors * column) for column in factor_sums.T], axis=1
        )
        return [
            errors.sum(),
            weight_grad,
            factor_sum_grad - weight_grad[:, None] * self.factors,
        ]

    def _forward(self, samples: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = samples.sums(self.factors.take(samples.values, axis=0))
        unary_terms = self.weights - (self.factors**2).sum(axis=1) / 2
        logits = (
            self.bias
            + samples.sums(unary_terms[samples.values])
            + (factor_sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_factorization_machine(
    samples: RaggedArray,
    labels: np.ndarray,
    feature_scales: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model to binary labels. `feature_scales` range from 0 to 1; lower values regularize a feature more.

    Unless both classes are present, the model always predicts the smoothed positive rate, which is 0.01 for no samples.
    """
    rng = np.random.default_rng(config.seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    bias = np.log((len(class_indices[1]) + 0.01) / (len(class_indices[0]) + 0.99))
    if not all(map(len, class_indices)):
        return FactorizationMachine(
            bias,
            np.zeros(len(feature_scales)),
            np.zeros((len(feature_scales), config.factors)),
        )

    half_batch = config.batch // 2
    sample_weights = np.repeat(
        [len(indices) / len(labels) / half_batch for indices in class_indices],
        half_batch,
    )
    param_scales = [1.0, feature_scales, np.sqrt(feature_scales)[:, None]]
    learning_rates = [config.rate / 4, config.rate, config.factor_rate]
    l2_penalties = [
        0.0,
        config.weight_penalty / len(labels),
        config.factor_penalty / len(labels),
    ]
    params = [
        np.array(bias),
        np.zeros(len(feature_scales)),
        rng.normal(0, 0.05, (len(feature_scales), config.factors)),
    ]
    first_moments = [0.0] * 3
    second_moments = [0.0] * 3

    def build_model() -> FactorizationMachine:
        return FactorizationMachine(
            *(param * scale for param, scale in zip(params, param_scales, strict=True))
        )

    for step in range(1, config.steps + 1):
        batch_indices = np.concatenate(
            [rng.choice(indices, half_batch) for indices in class_indices]
        )
        for i, grad in enumerate(
            build_model().gradients(
                samples.take(batch_indices), labels[batch_indices], sample_weights
            )
        ):
            grad = grad * param_scales[i] + l2_penalties[i] * params[i]
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * grad
            second_moments[i] = 0.99 * second_moments[i] + 0.01 * grad**2
            update = (
                first_moments[i]
                / (1 - 0.9**step)
                / (np.sqrt(second_moments[i] / (1 - 0.99**step)) + 1e-6)
            )
            params[i] = (
                params[i] - learning_rates[i] * (1 - step / config.steps) * update
            )
    return build_model()
