"""A binary linear-chain conditional random field (CRF), vectorised over many chains.

The score of a labelling is the sum of the unary scores of the items labelled 1, plus `coupling` for each adjacent pair
with the same label. With two labels, every forward-backward message is a single log-odds value.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from weighbridge.llm.arrays import lengths_to_offsets

_MAX_STEPS = 60
_TOLERANCE = 1e-5
# Above this value, the probability of a label change would round to zero.
_MAX_COUPLING = 30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF in which an item's unary score is the dot product of its features and `weights`."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each item in concatenated chains of the given lengths."""
        return compute_marginals(features @ self.weights, lengths, self.coupling)


class LabelledChains(NamedTuple):
    """Concatenated labelled chains of the given `lengths`, with one row of `features` per item."""

    features: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray


# Applies a function to every batch of training chains, local or distributed, and sums the results.
SumOverChains = Callable[[Callable[[LabelledChains], np.ndarray]], np.ndarray]


def compute_marginals(
    unary_scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute `LinearChainCRF.marginals` from precomputed unary scores."""
    forward, backward = _forward_backward(unary_scores, lengths, coupling)
    return sigmoid(forward + backward - unary_scores)


def fit_crf(
    sum_over_chains: SumOverChains, n_features: int, penalty: float
) -> LinearChainCRF:
    """Fit a CRF with BFGS, minimising the negative log-likelihood plus `penalty` times half the squared L2 norm."""

    def evaluate_objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        sums = sum_over_chains(partial(_loss_and_gradient, parameters))
        return (
            sums[0] + penalty * parameters @ parameters / 2,
            sums[1:] + penalty * parameters,
        )

    # Initialise the estimate from the Hessian at zero, where the items are independent.
    parameters, identity = np.zeros(n_features + 1), np.eye(n_features + 1)
    inv_hessian = np.linalg.inv(
        sum_over_chains(_hessian_bound).reshape(identity.shape) + penalty * identity
    )
    loss, gradient = evaluate_objective(parameters)
    for _ in range(_MAX_STEPS):
        step = -inv_hessian @ gradient
        if -gradient @ step <= _TOLERANCE * (1 + loss):
            break
        while (trial := evaluate_objective(parameters + step))[0] > loss:
            step /= 2
        grad_delta = trial[1] - gradient
        correction = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian *= max(
            1, step @ grad_delta / (grad_delta @ inv_hessian @ grad_delta)
        )
        inv_hessian = correction @ inv_hessian @ correction.T + np.outer(step, step) / (
            step @ grad_delta
        )
        parameters, (loss, gradient) = parameters + step, trial
    return LinearChainCRF(parameters[:-1], float(parameters[-1]))


def _loss_and_gradient(parameters: np.ndarray, chains: LabelledChains) -> np.ndarray:
    """Return the negative log-likelihood followed by its gradient, as one array."""
    features, labels, lengths = chains
    ends = lengths_to_offsets(lengths[lengths > 0])[1:] - 1
    edge_starts = np.delete(np.arange(len(labels)), ends)
    observed = np.append(
        labels @ features, np.sum(labels[edge_starts] == labels[edge_starts + 1])
    )

    unary_scores = features @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = _forward_backward(unary_scores, lengths, coupling)
    left = forward[edge_starts]
    right = backward[edge_starts + 1]
    log_partition = (
        np.logaddexp(coupling, left).sum() + np.logaddexp(0, forward[ends]).sum()
    )
    same_label_probs = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    expected = np.append(
        sigmoid(forward + backward - unary_scores) @ features, same_label_probs.sum()
    )
    return np.append(log_partition - parameters @ observed, expected - observed)


def _hessian_bound(chains: LabelledChains) -> np.ndarray:
    hessian = np.pad(chains.features.T @ chains.features, (0, 1))
    hessian[-1, -1] = np.maximum(chains.lengths - 1, 0).sum()
    return hessian.ravel() / 4


def _forward_backward(
    unary_scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds. Both include the item's own unary score."""
    return (
        _forward(unary_scores, lengths, coupling),
        _forward(unary_scores[::-1], lengths[::-1], coupling)[::-1],
    )


def _forward(
    unary_scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute forward log-odds with a 2x2 transition matrix per item. Messages reset to uniform between chains."""
    same_label_probs = np.full(
        len(unary_scores), sigmoid(np.clip(coupling, -_MAX_COUPLING, _MAX_COUPLING))
    )
    same_label_probs[lengths_to_offsets(lengths[lengths > 0])[1:] - 1] = 0.5
    transitions = np.array(
        [
            [same_label_probs, 1 - same_label_probs],
            [1 - same_label_probs, same_label_probs],
        ]
    )
    transitions[0] *= sigmoid(-unary_scores)
    transitions[1] *= sigmoid(unary_scores)
    messages = _scan_incoming_messages(transitions)
    return unary_scores + np.log(messages[1] / messages[0])


def _scan_incoming_messages(transitions: np.ndarray) -> np.ndarray:
    """Compute each item's incoming message with a pairwise prefix scan, which takes O(log n) array operations."""
    messages = np.full(transitions.shape[1:], 0.5)
    if n_pairs := transitions.shape[2] // 2:
        left = transitions[:, :, : 2 * n_pairs : 2]
        merged = transitions[:, :, ::2].copy()
        np.einsum(
            "ijn,jkn->ikn", left, transitions[:, :, 1::2], out=merged[:, :, :n_pairs]
        )
        merged /= merged.sum(axis=(0, 1))
        messages[:, ::2] = _scan_incoming_messages(merged)
        messages[:, 1::2] = np.einsum(
            "in,ijn->jn", messages[:, : 2 * n_pairs : 2], left
        )
        messages /= messages.sum(axis=0)
    return messages
