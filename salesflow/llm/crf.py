"""Batched linear-chain conditional random field (Lafferty et al., ICML 2001).

Sequences are contiguous row segments of one feature matrix. Each timestep is vectorized across all sequences.
"""

from typing import NamedTuple

import numpy as np

from salesflow.llm.arrays import positions_in_segment
from salesflow.llm.training import minimize

FIT_STEPS = 80


class ChainModel(NamedTuple):
    """CRF weights: emissions indexed by (feature, label) and transitions by (label, next label)."""

    emission: np.ndarray
    transition: np.ndarray


def viterbi(model: ChainModel, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the highest-scoring label path for each sequence, breaking ties by the lowest label."""
    best_scores = features @ model.emission
    backpointers = np.zeros(best_scores.shape, np.intp)
    timestep_rows = _rows_by_timestep(offsets)
    for rows in timestep_rows:
        path_scores = best_scores[rows - 1, :, None] + model.transition
        backpointers[rows] = path_scores.argmax(axis=1)
        best_scores[rows] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for rows in reversed(timestep_rows):
        labels[rows - 1] = backpointers[rows, labels[rows]]
    return labels


def fit_chain(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    num_labels: int,
    l2: float,
) -> ChainModel:
    """Fit a CRF by L2-regularized maximum likelihood. ``labels`` must be in ``[0, num_labels)``."""
    timestep_rows = _rows_by_timestep(offsets)
    non_initial_rows = np.flatnonzero(positions_in_segment(offsets) > 0)
    one_hot = np.eye(num_labels)[labels]
    observed = np.vstack(
        (
            features.T @ one_hot,
            one_hot[non_initial_rows - 1].T @ one_hot[non_initial_rows],
        )
    ).ravel()

    def unpack(weights: np.ndarray) -> ChainModel:
        return ChainModel(
            *np.split(weights.reshape(-1, num_labels), [features.shape[1]])
        )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, marginals, transition_counts = _forward_backward(
            unpack(weights), features, timestep_rows
        )
        expected = np.vstack((features.T @ marginals, transition_counts)).ravel()
        return (
            log_partition - weights @ observed + l2 / 2 * (weights @ weights),
            expected - observed + l2 * weights,
        )

    return unpack(minimize(objective, np.zeros(len(observed)), FIT_STEPS))


def _rows_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group the row indices of all sequences by timestep, skipping the first timestep."""
    positions = positions_in_segment(offsets)
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]


def _forward_backward(
    model: ChainModel, features: np.ndarray, timestep_rows: list[np.ndarray]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, per-row label marginals and expected transition counts."""
    scores = features @ model.emission
    max_scores = scores.max(axis=1, keepdims=True)
    exp_emission = np.exp(scores - max_scores)
    exp_transition = np.exp(model.transition)
    norms = exp_emission.sum(axis=1, keepdims=True)
    alpha = exp_emission / norms
    beta = np.ones_like(exp_emission)
    transition_counts = np.zeros_like(exp_transition)
    for rows in timestep_rows:
        unnormalized_alpha = alpha[rows - 1] @ exp_transition * exp_emission[rows]
        norms[rows] = unnormalized_alpha.sum(axis=1, keepdims=True)
        alpha[rows] = unnormalized_alpha / norms[rows]
    for rows in reversed(timestep_rows):
        weighted_beta = exp_emission[rows] * beta[rows] / norms[rows]
        beta[rows - 1] = weighted_beta @ exp_transition.T
        transition_counts += alpha[rows - 1].T @ weighted_beta * exp_transition
    return (
        float(np.log(norms).sum() + max_scores.sum()),
        alpha * beta,
        transition_counts,
    )
