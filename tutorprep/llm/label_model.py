"""Weak supervision: fit models to noisy votes, aggregated into distinct examples and their counts.

The label model follows Dawid and Skene (1979), with a single accuracy per labeler. Labelers that do
not abstain are assumed to be conditionally independent given the true label.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Smooth every estimate with this many pseudo-observations, so that rare patterns remain stable.
_PRIOR_PSEUDOCOUNT = 20
_PRIOR_ACCURACY = 0.85
# Votes alone cannot distinguish an uninformative labeler from a rare class, so clip both estimates.
_ACCURACY_BOUNDS = (0.55, 0.99)
_CLASS_PRIOR_BOUNDS = (0.25, 0.75)
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100_000


class LabelModel(NamedTuple):
    """The positive class prior (``share``) and each labeler's accuracy when it does not abstain."""

    share: float
    reliabilities: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The prior log odds, followed by the log odds contributed by each labeler's vote."""
        probabilities = np.append(self.share, self.reliabilities)
        return np.log(probabilities / (1 - probabilities))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[0] + votes @ self.weights[1:])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray
) -> LabelModel:
    """Fit the label model by expectation-maximization over votes of 1, 0 (abstain) and -1.

    Examples flagged in ``is_known_positive`` have their posterior fixed at 1.
    """
    model = LabelModel(0.5, np.full(votes.shape[1], _PRIOR_ACCURACY))
    for _ in range(_MAX_ITERATIONS):
        expected_positives = counts * np.where(
            is_known_positive, 1, model.posterior(votes)
        )
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        vote_counts = counts @ (votes != 0)
        class_prior = (expected_positives.sum() + _PRIOR_PSEUDOCOUNT / 2) / (
            counts.sum() + _PRIOR_PSEUDOCOUNT
        )
        accuracies = (expected_correct + _PRIOR_PSEUDOCOUNT * _PRIOR_ACCURACY) / (
            vote_counts + _PRIOR_PSEUDOCOUNT
        )
        previous_weights = model.weights
        model = LabelModel(
            float(np.clip(class_prior, *_CLASS_PRIOR_BOUNDS)),
            np.clip(accuracies, *_ACCURACY_BOUNDS),
        )
        if np.abs(model.weights - previous_weights).max() < _TOLERANCE:
            return model
    raise RuntimeError("The reliabilities of the labelers did not converge")


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with a unit L2 penalty toward ``prior_weights``."""

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + np.square(weights - prior_weights).sum() / 2

    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (probabilities - labels)) + weights - prior_weights
        )
        hessian = (
            features.T * (counts * probabilities * (1 - probabilities))
        ) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior_weights)), gradient)
        while np.abs(step).max() >= _TOLERANCE and compute_loss(
            weights - step
        ) >= compute_loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            return weights
    raise RuntimeError("The span classifier did not converge")
