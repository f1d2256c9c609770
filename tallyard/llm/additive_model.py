"""A generalised additive model with pairwise interactions, trained by cyclic boosting.

The log-odds are a sum of lookup table terms: one main effect per feature, plus a few pairwise
interactions. Boosting cycles through the terms, updating each with a shallow tree fitted to only
that term's features and scaled by the learning rate (Lou, Caruana, Gehrke and Hooker, "Accurate
intelligible models with pairwise interactions", 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty that shrinks leaves with few samples."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 6
    cycles: int = 100
    pair_cycles: int = 40
    learning_rate: float = 0.05
    ridge: float = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature, and the bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(e, samples[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus the sum of its terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of the positive class for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(samples))
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    An empty training set yields a model that always predicts 0.5.
    """
    if not len(labels):
        return AdditiveModel(0.0, ())
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    fine_edges = [
        _compute_bin_edges(samples[:, feature], config.bins) for feature in features
    ]
    main_effects = [_init_term((feature,), fine_edges) for feature in features]
    _boost(main_effects, samples, labels, log_odds, config.cycles, config)

    coarse_edges = [
        _compute_bin_edges(samples[:, feature], config.pair_bins)
        for feature in features
    ]

    def score_interaction(term: Term) -> float:
        sums = _sum_gradients_and_hessians(term, term.cells(samples), labels, log_odds)
        return float((_fit_interaction_tree(sums, config.ridge) * sums[0]).sum())

    interactions = [
        _init_term(pair, coarse_edges) for pair in combinations(features, 2)
    ]
    interactions = sorted(interactions, key=score_interaction, reverse=True)[
        : config.pairs
    ]
    _boost(interactions, samples, labels, log_odds, config.pair_cycles, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute bin edges at the quantiles and widest gaps, midway between adjacent values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 8]
    left_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    left_indices = left_indices[left_indices < len(distinct) - 1]
    return (distinct[left_indices] + distinct[left_indices + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_cycles: int,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting, updating each term's lookup table and ``log_odds`` in place."""
    indices_by_term = [term.cells(samples) for term in terms]
    for _ in range(num_cycles):
        for term, cell_indices in zip(terms, indices_by_term):
            fit_tree = (
                _fit_main_effect_tree
                if len(term.features) == 1
                else _fit_interaction_tree
            )
            sums = _sum_gradients_and_hessians(term, cell_indices, labels, log_odds)
            step = config.learning_rate * fit_tree(sums, config.ridge)
            term.table[...] += step
            log_odds += step.take(cell_indices)


def _sum_gradients_and_hessians(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> np.ndarray:
    """Sum the log-likelihood gradients and negated Hessians per cell, stacked along axis 0."""
    probabilities = sigmoid(log_odds)
    derivatives = (labels - probabilities, probabilities * (1 - probabilities))
    sums = [
        np.bincount(cell_indices, derivative, term.table.size)
        for derivative in derivatives
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _find_best_splits(sums: np.ndarray, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the best splits along the last axis, as left-side bin counts, and their gains."""
    left = sums.cumsum(axis=-1)
    right = left[..., -1:] - left
    gains = left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge)
    return gains.argmax(axis=-1) + 1, gains.max(axis=-1)


def _fit_main_effect_tree(sums: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """Fit a single-feature tree and return the Newton step for each bin."""
    num_bins = sums.shape[1]
    split_index = _find_best_splits(sums, ridge)[0] if depth else num_bins
    if split_index == num_bins:
        return np.full(num_bins, sums[0].sum() / (sums[1].sum() + ridge))
    children = np.split(sums, [split_index], axis=1)
    return np.concatenate(
        [_fit_main_effect_tree(child, ridge, depth - 1) for child in children]
    )


def _fit_interaction_tree(sums: np.ndarray, ridge: float) -> np.ndarray:
    """Return the Newton steps of the best tree that splits on one feature, then on the other."""

    def fit_first_axis_tree(sums: np.ndarray) -> np.ndarray:
        left = sums.cumsum(axis=1)
        right = left[:, -1:] - left
        split_bin = (
            _find_best_splits(left, ridge)[1] + _find_best_splits(right, ridge)[1]
        ).argmax()
        child_steps = [
            _fit_main_effect_tree(child[:, split_bin], ridge, depth=1)
            for child in (left, right)
        ]
        return np.where(np.arange(sums.shape[1])[:, None] <= split_bin, *child_steps)

    trees = (fit_first_axis_tree(sums), fit_first_axis_tree(sums.swapaxes(1, 2)).T)
    return max(trees, key=lambda steps: (steps * sums[0]).sum())
