"""A generalised additive model with pairwise interactions for binary classification.

Follows Lou, Caruana, Gehrke and Hooker (Accurate intelligible models with pairwise interactions,
2013). Shallow trees are boosted round-robin over the features with a low learning rate, then over
the feature pairs that best explain the residuals. Each term's trees sum to a lookup table over
bins, so scoring takes one addition per term and each table shows the effect of its features.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the update for leaves with few rows.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning and boosting."""

    bins: int = 128
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 150
    pair_cycles: int = 50
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions, indexed by the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of feature values."""
        axes = zip(self.features, self.edges)
        bins = [edges.searchsorted(values[:, index]) for index, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit on feature rows and 0/1 labels. Empty input gives a model that always predicts 0.5."""
    if not len(labels):
        return AdditiveModel(0.0, ())
    intercept = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    log_odds = np.full(len(labels), intercept)
    main_effects = _initialize_terms(values, 1, config.bins)
    _boost(main_effects, values, labels, log_odds, config.cycles, config.learning_rate)

    grad_hess = _gradients_and_hessians(labels, log_odds)
    candidates = _initialize_terms(values, 2, config.pair_bins)
    candidates.sort(
        key=lambda term: -_interaction_gain(
            _build_histogram(term, term.cells(values), grad_hess)
        )
    )
    interactions = candidates[: config.pairs]
    _boost(
        interactions, values, labels, log_odds, config.pair_cycles, config.learning_rate
    )
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _initialize_terms(values: np.ndarray, order: int, num_bins: int) -> list[Term]:
    edges = [_bin_edges(column, num_bins) for column in values.T]
    groups = combinations(range(len(edges)), order)
    specs = [
        (features, tuple(edges[index] for index in features)) for features in groups
    ]
    return [
        Term(group, term_edges, np.zeros([len(axis) + 1 for axis in term_edges]))
        for group, term_edges in specs
    ]


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    distinct, counts = np.unique(column, return_counts=True)
    quantile_indices = np.cumsum(counts).searchsorted(
        np.arange(1, num_bins) * len(column) / num_bins
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    left_indices = np.union1d(quantile_indices, gap_indices)
    left_indices = left_indices[left_indices < len(distinct) - 1]
    return (distinct[left_indices] + distinct[left_indices + 1]) / 2


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    learning_rate: float,
) -> None:
    """Fit one tree per term per cycle, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term):
            hist = _build_histogram(
                term, cells, _gradients_and_hessians(labels, log_odds)
            )
            step = learning_rate * (
                _fit_tree(hist, 2) if term.table.ndim == 1 else _fit_pair_tree(hist)
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probs = _sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _build_histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Sum the gradients and Hessians per table cell, stacked along a new last axis."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in grad_hess]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(hist: np.ndarray) -> np.ndarray:
    return hist[..., 0] ** 2 / (hist[..., 1] + _L2_PENALTY)


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Return the gain of a split after each bin of the last feature; the last means no split."""
    left = hist.cumsum(axis=-2)
    return _gain(left) + _gain(left[..., -1:, :] - left)


def _fit_tree(hist: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree on one feature and return the Newton step for each bin."""
    split = _split_gains(hist).argmax() + 1 if depth else len(hist)
    if split == len(hist):
        gradient, hessian = hist.sum(axis=0)
        return np.full(len(hist), gradient / (hessian + _L2_PENALTY))
    return np.concatenate(
        [_fit_tree(hist[:split], depth - 1), _fit_tree(hist[split:], depth - 1)]
    )


def _fit_pair_tree(hist: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits on one feature, then splits each child on the other."""
    gain, steps = _split_rows_first(hist)
    transposed_gain, transposed_steps = _split_rows_first(hist.swapaxes(0, 1))
    return steps if gain >= transposed_gain else transposed_steps.T


def _split_rows_first(hist: np.ndarray) -> tuple[float, np.ndarray]:
    upper = hist.cumsum(axis=0)
    lower = upper[-1] - upper
    gains = _split_gains(upper).max(axis=1) + _split_gains(lower).max(axis=1)
    split = gains.argmax()
    is_upper = np.arange(len(hist))[:, None] <= split
    return gains[split], np.where(
        is_upper, _fit_tree(upper[split], 1), _fit_tree(lower[split], 1)
    )


def _interaction_gain(hist: np.ndarray) -> float:
    """Return the best four-quadrant split gain, a fast estimate of interaction strength."""
    upper = hist.cumsum(axis=0)
    return (_split_gains(upper) + _split_gains(upper[-1] - upper)).max()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
