"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. The tables are trained by
cyclic boosting: each in turn receives a small update from a shallow tree fitted on its bins. Feature pairs are ranked
by how much of the residual a four-quadrant split explains. See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible
Models with Pairwise Interactions" (2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `penalty` is the L2 regularisation strength, which shrinks leaves with few samples."""

    bins: int = 128
    cycles: int = 80
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 30
    depth: int = 2
    learning_rate: float = 0.08
    penalty: float = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table with one axis per feature and bin boundaries given by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def totals(self, cell_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the per-sample values by table cell."""
        return np.bincount(cell_indices, values, self.table.size).reshape(
            self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]
    examples: int

    def contributions(self, samples: np.ndarray) -> list[np.ndarray]:
        """Return each term's contribution to each sample's log-odds. Together they fully explain the score."""
        return [term.table.ravel()[term.cells(samples)] for term in self.terms]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        return _logistic(
            sum(self.contributions(samples), np.full(len(samples), self.intercept))
        )


def fit_additive_model(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to a matrix of finite feature values. With no training samples, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, (), 0)
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    main_edges = [_compute_bin_edges(column, config.bins) for column in samples.T]
    main_terms = [_init_term((feature,), main_edges) for feature in features]
    log_odds = _boost(main_terms, samples, labels, log_odds, config.cycles, config)

    pair_edges = [_compute_bin_edges(column, config.pair_bins) for column in samples.T]
    derivatives = _gradients_and_hessians(labels, log_odds)
    candidates = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    pair_terms = sorted(
        candidates,
        key=lambda term: -_compute_interaction_gain(
            term, samples, derivatives, config.penalty
        ),
    )[: config.pairs]
    _boost(pair_terms, samples, labels, log_odds, config.pair_cycles, config)
    return AdditiveModel(intercept, (*main_terms, *pair_terms), len(labels))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges, half at quantiles and half evenly spaced so that sparse ranges can also be split."""
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.unique(
        [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and the negated Hessian of each sample's log-likelihood."""
    probability = _logistic(log_odds)
    return labels - probability, probability * (1 - probability)


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    config: BoostingConfig,
) -> np.ndarray:
    """Update the terms' tables in place by cyclic boosting, and return the samples' new log-odds."""
    indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(cycles):
        for term, cell_indices in zip(terms, indices_by_term):
            grad, hess = (
                term.totals(cell_indices, values)
                for values in _gradients_and_hessians(labels, log_odds)
            )
            step = config.learning_rate * _fit_tree(
                grad, hess, config.depth, config.penalty
            )
            term.table[...] += step
            log_odds = log_odds + step.ravel()[cell_indices]
    return log_odds


def _fit_tree(
    grad: np.ndarray, hess: np.ndarray, depth: int, penalty: float
) -> np.ndarray:
    """Fit a tree to gradient and Hessian histograms, and return the Newton step of each bin's leaf."""
    best_gain = grad.sum() ** 2 / (hess.sum() + penalty)
    best_split = None
    for axis in range(grad.ndim if depth else 0):
        other_axes = tuple(other for other in range(grad.ndim) if other != axis)
        if other_axes and depth > 1:
            # A pure interaction has no gain until the second split, so look ahead when choosing the first.
            gains = _compute_split_gains(grad, hess, penalty).max(axis=other_axes)[:-1]
        else:
            gains = _compute_split_gains(
                grad.sum(axis=other_axes), hess.sum(axis=other_axes), penalty
            )[:-1]
        if gains.max(initial=0) > best_gain:
            # Splits within a run of empty bins have equal gain, so pick the middle one for the widest margin.
            tied_indices = np.flatnonzero(gains == gains.max())
            best_gain = gains.max()
            best_split = (axis, tied_indices[len(tied_indices) // 2] + 1)
    if best_split is None:
        return np.full(grad.shape, grad.sum() / (hess.sum() + penalty))
    axis, split_index = best_split
    children = zip(
        np.split(grad, [split_index], axis), np.split(hess, [split_index], axis)
    )
    return np.concatenate(
        [_fit_tree(*child, depth - 1, penalty) for child in children], axis
    )


def _compute_split_gains(
    grad: np.ndarray, hess: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the gain of splitting just after each cell on every axis, into halves (1D) or quadrants (2D)."""

    def sum_regions(histogram: np.ndarray) -> np.ndarray:
        sums = histogram[None]
        for axis in range(1, sums.ndim):
            sums = np.concatenate(
                [sums.cumsum(axis), sums.sum(axis, keepdims=True) - sums.cumsum(axis)]
            )
        return sums

    return (sum_regions(grad) ** 2 / (sum_regions(hess) + penalty)).sum(axis=0)


def _compute_interaction_gain(
    term: Term,
    samples: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    penalty: float,
) -> float:
    """Return the gain of the best four-quadrant split of a pairwise term's table."""
    cell_indices = term.cells(samples)
    return float(
        _compute_split_gains(
            *(term.totals(cell_indices, values) for values in derivatives), penalty
        ).max()
    )
