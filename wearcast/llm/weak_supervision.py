"""Weak supervision from noisy votes without ground truth (Dawid and Skene 1979; Ratner et al., NeurIPS 2016).

Items with identical votes and features are passed once and weighted by ``counts``.
"""

import numpy as np

from wearcast.llm.attention import sigmoid

# Prior probabilities that a labeler is correct and that an item is positive.
_PRIOR_RELIABILITY = 0.8
_PRIOR_POSITIVE = 0.35
_PRIOR_VOTES = 10


def log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def vote_log_odds(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return each item's log odds of being positive, given independent ``votes`` of 1, -1 or 0 (abstain)."""
    return log_odds(_PRIOR_POSITIVE) + votes @ log_odds(reliabilities)


def estimate_reliabilities(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_share: float = 0.25,
    max_iter: int = 500,
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    The prior is weighted as ``prior_share`` of a labeler's vote count. This stops two labelers with correlated
    errors from outvoting the rest, regardless of corpus size.
    """
    n_votes = counts @ np.abs(votes)
    pseudocounts = _PRIOR_VOTES + prior_share * n_votes
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(max_iter):
        p_positive = sigmoid(vote_log_odds(votes, reliabilities))
        n_correct = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        prev = reliabilities
        reliabilities = (n_correct + pseudocounts * _PRIOR_RELIABILITY) / (
            n_votes + pseudocounts
        )
        if np.allclose(prev, reliabilities, rtol=0, atol=1e-9):
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    n_iter: int = 300,
) -> np.ndarray:
    """Fit logistic regression weights to soft ``targets`` in [0, 1], with L2 regularisation towards ``prior``."""
    sample_weights = counts / max(counts.sum(), 1)
    # Use an upper bound on the Hessian, so every step decreases the loss.
    inverse_hessian = np.linalg.inv(
        features.T * sample_weights @ features / 4 + penalty * np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(n_iter):
        gradient = (
            sample_weights * (sigmoid(features @ weights) - targets)
        ) @ features + penalty * (weights - prior)
        weights -= inverse_hessian @ gradient
    return weights
