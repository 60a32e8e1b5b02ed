"""A second-order factorization machine for sparse rows (Rendle, 2010).

Each feature has a linear weight and a latent vector, and each pair of features in a row interacts through the dot
product of their vectors. The sum of pairwise interactions is computed in a single pass over the row.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from weighbridge.llm.crf import sigmoid

_STEPS = 150
_LEARNING_RATE = 0.25
_FACTOR_RATE = 0.05
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.95


class SparseRows(NamedTuple):
    """A sparse matrix with `n_rows` rows in COO format: the row, feature and value of each non-zero entry."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        return np.bincount(self.rows, entry_values, self.n_rows)


@dataclass
class FactorizationMachine:
    """Model parameters, with one entry in `weights` and one column in `factors` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, data: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self.forward(data)[0]

    def forward(self, data: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and the per-row weighted sums of each latent factor."""
        factor_sums = [
            data.row_sums(factor[data.features] * data.values)
            for factor in self.factors
        ]
        self_interactions = (
            np.sum(self.factors**2, axis=0)[data.features] * data.values / 2
        )
        unary_terms = data.row_sums(
            (self.weights[data.features] - self_interactions) * data.values
        )
        return (
            sigmoid(
                self.bias + unary_terms + sum(total**2 for total in factor_sums) / 2
            ),
            factor_sums,
        )


def fit_factorization_machine(
    data: SparseRows, labels: np.ndarray, penalties: np.ndarray, rank: int
) -> tuple[FactorizationMachine, float]:
    """Minimise log loss with per-feature `penalties`: L1 on the weights and group lasso on the latent vectors.

    This regularisation sets most features to exactly zero, which matters when only a few out of thousands are
    informative. Training uses full-batch Adam with a proximal shrinkage step after each update. All components of a
    feature's latent vector share one step size. Returns the fitted model and the final objective value.
    """
    n_features = len(penalties)
    bias = np.array(
        [[np.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9))]]
    )
    weights = np.zeros((1, n_features))
    factors = np.random.default_rng(0).normal(0, 0.05, (rank, n_features))
    optimisers = [
        _ProximalAdam(bias, _LEARNING_RATE, np.zeros(1)),
        _ProximalAdam(weights, _LEARNING_RATE, penalties),
        _ProximalAdam(factors, _FACTOR_RATE, penalties),
    ]
    for iteration in range(_STEPS):
        probabilities, factor_sums = FactorizationMachine(
            bias.item(), weights[0], factors
        ).forward(data)
        errors = probabilities - labels
        entry_grads = errors[data.rows] * data.values
        linear, squared = (
            np.bincount(data.features, g, n_features)
            for g in (entry_grads, entry_grads * data.values)
        )
        pairwise = [
            np.bincount(data.features, entry_grads * total[data.rows], n_features)
            for total in factor_sums
        ]
        gradients = (
            errors.sum(),
            linear,
            np.reshape(pairwise, factors.shape) - factors * squared,
        )
        for optimiser, gradient in zip(optimisers, gradients, strict=True):
            optimiser.step(gradient, iteration)
    model = FactorizationMachine(bias.item(), weights[0], factors)
    likelihoods = np.abs(model.probabilities(data) + labels - 1).clip(min=1e-12)
    return (
        model,
        penalties @ (np.abs(model.weights) + np.linalg.norm(factors, axis=0))
        - np.log(likelihoods).sum(),
    )


class _ProximalAdam:
    """Adam optimiser that updates a matrix in place and soft-thresholds each column's norm by its penalty."""

    def __init__(
        self, parameters: np.ndarray, rate: float, penalties: np.ndarray
    ) -> None:
        self._parameters = parameters
        self._rate = rate
        self._penalties = penalties
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros(parameters.shape[1])

    def step(self, gradient: np.ndarray, iteration: int) -> None:
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        self._square += (1 - _SCALE_MEMORY) * (
            np.sum(np.atleast_2d(gradient) ** 2, axis=0) - self._square
        )
        scale = np.sqrt(self._square / (1 - _SCALE_MEMORY ** (iteration + 1))) + 1e-9
        step_sizes = self._rate * min(1, 3 * (1 - iteration / _STEPS)) / scale
        self._parameters -= step_sizes * self._mean
        norms = np.linalg.norm(self._parameters, axis=0)
        self._parameters *= np.maximum(norms - step_sizes * self._penalties, 0) / (
            norms + 1e-12
        )
