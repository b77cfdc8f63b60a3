"""A log-bilinear model that predicts the next word class, trained by noise-contrastive estimation.

The model follows Mnih and Hinton (2007), and the training procedure follows Mnih and Teh (2012).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BATCH_SIZE = 2048
_NOISE_SAMPLES = 16
# Shards too small to provide this many steps are trained for multiple passes, up to ten.
_MIN_STEPS = 200


class Weights(NamedTuple):
    """Model parameters. P(class | history) is proportional to prior * exp(predicted . target + bias).

    `predicted` is the concatenation of the history's `context` embeddings, multiplied by `mixing`.
    """

    context: np.ndarray
    mixing: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def refilled(self, flat_weights: np.ndarray) -> Weights:
        """Return weights with the same shapes as these, backed by views of `flat_weights`."""
        chunks = np.split(flat_weights, np.cumsum([param.size for param in self])[:-1])
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


def initialize_weights(n_classes: int, history: int, width: int, seed: int) -> Weights:
    """Return small random weights. The extra class at index `n_classes` marks the start of a text."""
    rng = np.random.default_rng(seed)
    shapes = (n_classes + 1, width), (history * width, width), (n_classes, width)
    matrices = [0.1 * rng.standard_normal(shape, np.float32) for shape in shapes]
    return Weights(*matrices, np.zeros(n_classes, np.float32))


def log_probabilities(
    weights: Weights, prior: np.ndarray, histories: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each class given its history, using a full softmax."""
    output_weights = np.vstack([weights.target.T, weights.bias + np.log(prior)]).astype(
        np.float32
    )
    ones = np.ones(len(prior), np.float32)
    log_probs = np.empty(len(classes))
    batch_size = _BATCH_SIZE // 4
    for start in range(0, len(classes), batch_size):
        labels = classes[start : start + batch_size]
        context = weights.context.take(
            histories[start : start + batch_size], axis=0
        ).reshape(len(labels), -1)
        predicted = np.ones((len(labels), len(output_weights)), np.float32)
        predicted[:, :-1] = context @ weights.mixing
        logits = predicted @ output_weights
        if logits.max() > 60:
            logits -= logits.max(axis=1, keepdims=True)
        label_logits = logits[np.arange(len(labels)), labels]
        log_probs[start : start + batch_size] = label_logits - np.log(
            np.exp(logits, out=logits) @ ones
        )
    return log_probs


def train_epoch(
    initial_weights: Weights,
    prior: np.ndarray,
    histories: np.ndarray,
    classes: np.ndarray,
    learning_rate: float,
    rng: np.random.Generator,
) -> Weights:
    """Run Adam over all examples, sampling noise from the prior, and return the updated weights."""
    flat_weights = initial_weights.flat()
    weights = initial_weights.refilled(flat_weights)
    order = rng.permutation(len(classes))
    batches = np.array_split(order, -(-len(order) // _BATCH_SIZE))
    n_steps = max(len(batches), min(_MIN_STEPS, 10 * len(batches)))
    noise = rng.choice(len(prior), (n_steps, _NOISE_SAMPLES), p=prior)
    first_moment = np.zeros_like(flat_weights)
    second_moment = np.zeros_like(flat_weights)
    for step in range(n_steps):
        batch = batches[step % len(batches)]
        grad = compute_nce_gradient(
            weights, histories[batch], classes[batch], noise[step]
        ).flat()
        first_moment += 0.1 * (grad - first_moment)
        second_moment += max(0.01, 1 / (step + 1)) * (grad * grad - second_moment)
        flat_weights += (
            learning_rate
            * (1 - step / n_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-6)
        )
    return weights


def compute_nce_gradient(
    weights: Weights, histories: np.ndarray, classes: np.ndarray, noise: np.ndarray
) -> Weights:
    """Return the gradient of the NCE log-likelihood, with noise samples shared across the batch."""

    def true_class_probability(logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + len(noise) * np.exp(-logits))

    context = weights.context.take(histories, axis=0).reshape(len(classes), -1)
    predicted = context @ weights.mixing
    target = weights.target.take(classes, axis=0)
    grad_true = 1 - true_class_probability(
        np.einsum("ij,ij->i", predicted, target) + weights.bias[classes]
    )
    grad_noise = -true_class_probability(
        predicted @ weights.target[noise].T + weights.bias[noise]
    )
    grad_predicted = grad_true[:, None] * target + grad_noise @ weights.target[noise]
    target_indices = np.append(classes, noise)
    grad_targets = np.vstack([grad_true[:, None] * predicted, grad_noise.T @ predicted])
    return Weights(
        _scatter_add_rows(
            histories.ravel(), grad_predicted @ weights.mixing.T, weights.context
        ),
        context.T @ grad_predicted,
        _scatter_add_rows(target_indices, grad_targets, weights.target),
        _scatter_add_rows(
            target_indices, np.append(grad_true, grad_noise.sum(axis=0)), weights.bias
        ),
    )


def _scatter_add_rows(
    row_indices: np.ndarray, values: np.ndarray, like: np.ndarray
) -> np.ndarray:
    flat_indices = np.arange(like.size).reshape(like.shape).take(row_indices, axis=0)
    sums = np.bincount(flat_indices.ravel(), values.ravel(), like.size)
    return sums.astype(np.float32).reshape(like.shape)
