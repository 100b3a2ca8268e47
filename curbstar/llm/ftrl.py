"""Sparse multinomial logistic regression, trained by follow-the-regularised-leader.

Implements FTRL-Proximal (McMahan et al., Ad click prediction: a view from the trenches, 2013) on
mini-batches. The L1 penalty leaves most weights exactly zero.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters: learning rate schedule, elastic net penalties and epochs."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 16
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format.

    Row ``i`` is the slice ``starts[i]:starts[i + 1]`` of ``features`` and ``values``.
    """

    starts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        entries = np.repeat(self.starts[rows] - starts[:-1], lengths) + np.arange(
            starts[-1]
        )
        return SparseRows(starts, self.features[entries], self.values[entries])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        product = np.zeros((len(self), weights.shape[1]))
        for row, start, stop in zip(product, self.starts, self.starts[1:]):
            row[:] = self.values[start:stop] @ weights.take(
                self.features[start:stop], axis=0
            )
        return product


def fit_weights(
    examples: SparseRows,
    labels: np.ndarray,
    num_classes: int,
    config: FtrlConfig = FtrlConfig(),
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the features with a non-zero weight and their per-class weights."""
    feature_ids, inverse = np.unique(examples.features, return_inverse=True)
    examples = SparseRows(examples.starts, inverse.astype(np.int32), examples.values)
    linear_acc, squared_grad_acc = np.zeros((2, len(feature_ids), num_classes))
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        order = rng.permutation(len(examples))
        for rows in np.split(
            order, range(config.batch_rows, len(order), config.batch_rows)
        ):
            batch = examples.take(rows)
            active, column_indices = np.unique(batch.features, return_inverse=True)
            inputs = np.zeros((len(rows), len(active)))
            inputs[batch.row_of_entries(), column_indices] = batch.values

            old_acc = squared_grad_acc[active]
            weights = _solve_weights(linear_acc[active], old_acc, config)
            errors = np.exp(log_softmax(inputs @ weights))
            errors[np.arange(len(rows)), labels[rows]] -= 1
            gradient = inputs.T @ errors
            squared_grad_acc[active] = new_acc = old_acc + gradient**2
            linear_acc[active] += (
                gradient
                - (np.sqrt(new_acc) - np.sqrt(old_acc)) / config.alpha * weights
            )
    weights = _solve_weights(linear_acc, squared_grad_acc, config)
    is_nonzero = weights.any(axis=1)
    return feature_ids[is_nonzero], weights[is_nonzero].astype(np.float32)


def _solve_weights(
    linear_acc: np.ndarray, squared_grad_acc: np.ndarray, config: FtrlConfig
) -> np.ndarray:
    """Return the weights that minimise the linearised cumulative loss plus regularisation."""
    thresholded = np.sign(linear_acc) * np.maximum(np.abs(linear_acc) - config.l1, 0)
    return -thresholded / (
        (config.beta + np.sqrt(squared_grad_acc)) / config.alpha + config.l2
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximises held-out likelihood, or 1 for empty input.

    Labels are smoothed as in Platt scaling, so that a perfectly classified sample does not drive
    the temperature to zero.
    """
    num_rows, num_classes = logits.shape
    if not num_rows or num_classes < 2:
        return 1.0
    smoothing = 1 / (num_rows + 2)
    targets = np.where(
        np.arange(num_classes) == labels[:, None],
        1 - smoothing,
        smoothing / (num_classes - 1),
    )
    temperatures = np.geomspace(1 / 16, 16, 161)
    return float(
        max(temperatures, key=lambda t: (targets * log_softmax(logits / t)).sum())
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
