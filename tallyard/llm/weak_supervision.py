"""Weak supervision: fit a label model to noisy votes by EM, then a classifier to its posteriors.

Both operate on distinct evidence patterns and their counts, which are sufficient statistics for
the corpus (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016).
"""

import numpy as np

from tallyard.llm.additive_model import sigmoid

# Priors: the fraction of positive candidates, a labeler's accuracy, and the weight of that
# accuracy prior as a pseudo-count of votes.
CLASS_BALANCE = 0.3
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 20
# Votes cannot distinguish a labeling from its inverse, so assume labelers are better than chance.
ACCURACY_RANGE = (0.55, 0.995)

_MAX_STEPS = 200
_TOLERANCE = 1e-7
_RIDGE = 0.01


def compute_posteriors(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes, given the labeler accuracies."""
    return sigmoid(
        _log_odds(CLASS_BALANCE) + (votes * _log_odds(accuracies)).sum(axis=1)
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: np.ndarray | float = PRIOR_ACCURACY
) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over inter-labeler agreement.

    Rows with a single vote carry no information about agreement and are excluded.
    """
    weights = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.broadcast_to(prior, votes.shape[1])
    for _ in range(_MAX_STEPS):
        posteriors = compute_posteriors(votes, accuracies)[:, None]
        expected_correct = weights @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        estimate = (expected_correct + PRIOR_VOTES * prior) / (
            weights @ np.abs(votes) + PRIOR_VOTES
        )
        previous = accuracies
        accuracies = estimate.clip(*ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a ridge logistic regression to soft targets using Newton's method.

    The intercept is the last weight. With no training rows, the model predicts the class balance.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    prior_weights = np.append(np.zeros(features.shape[1]), _log_odds(CLASS_BALANCE))

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        cross_entropy = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return cross_entropy + _RIDGE / 2 * ((weights - prior_weights) ** 2).sum()

    weights = prior_weights
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (counts * (predicted - targets)) + _RIDGE * (
            weights - prior_weights
        )
        hessian = (
            design_matrix.T * counts * predicted * (1 - predicted)
        ) @ design_matrix
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(prior_weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
