"""Weak supervision: learning from labeler votes without ground truth labels.

Both fit functions take one row per distinct pattern, along with its count. Spark aggregates these
counts over the full dataset; the number of possible patterns depends only on the labelers.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The prior on labeler accuracy. Its weight is a fixed pseudo-count plus a fraction of the labeler's
# own vote count. This stops the estimate from drifting for a labeler that rarely overlaps with the
# others, where the data provides little evidence.
_BELIEF = 0.8
_BELIEF_VOTES = 10
_BELIEF_SHARE = 0.25
_MIN_RELIABILITY = 0.55
_L2_PENALTY = 0.01
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


class LabelModel(NamedTuple):
    """Each labeler's accuracy when it votes, and each pattern's probability of a positive label."""

    reliabilities: np.ndarray
    chances: np.ndarray


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a Dawid-Skene (1979) model by expectation-maximisation. Votes are 1, -1 or 0 (abstain)."""
    n_votes = counts @ np.abs(votes)
    prior_weight = _BELIEF_VOTES + _BELIEF_SHARE * n_votes
    accuracies = np.full(votes.shape[1], _BELIEF)
    for _ in range(_MAX_ITERATIONS):
        posteriors = _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        n_correct = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        prev_accuracies = accuracies
        accuracies = np.maximum(
            (n_correct + prior_weight * _BELIEF) / (n_votes + prior_weight),
            _MIN_RELIABILITY,
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return LabelModel(accuracies, posteriors)


def fit_classifier(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels using Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (soft_labels - predicted)) - _L2_PENALTY * weights
        )
        hessian = features.T * (counts * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
