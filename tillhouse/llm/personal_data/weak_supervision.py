"""Train a span classifier from labeler votes by weak supervision, without ground-truth labels.

Both steps operate on the distinct combinations of votes and context features and their counts, so
the size of the training table is bounded regardless of corpus size.
"""

import numpy as np

from tillhouse.llm.personal_data.labelers import LABELERS

# Prior probability that a candidate span is PII.
_BASE_RATE = 0.35
# Pseudo-count (in spans) for the prior accuracies, and the bounds on estimated accuracies.
_PRIOR_WEIGHT = 50.0
_ACCURACY_RANGE = (0.55, 0.99)
_MASKED_WEIGHT = 0.05
_L2_PENALTY = 2.0
_NUM_ITERATIONS = 100


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation (Dawid and Skene, 1979).

    Only spans with at least two votes are used, since a single vote gives no evidence of accuracy.
    """
    prior_accuracies = accuracies = np.array(
        [labeler.assumed_accuracy for labeler in LABELERS]
    )
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_NUM_ITERATIONS):
        posterior = _posterior(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        total_votes = counts @ (votes != 0)
        estimate = (expected_correct + _PRIOR_WEIGHT * prior_accuracies) / (
            total_votes + _PRIOR_WEIGHT
        )
        accuracies = np.clip(estimate, *_ACCURACY_RANGE)
    return accuracies


def fit_classifier(
    features: np.ndarray, counts: np.ndarray, accuracies: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels from the votes. Return the intercept, then the weights.

    Each span is augmented with copies that mask one labeler family, so the context features learn to
    compensate when a family abstains. With no spans, the initial vote-based weights are returned.
    """
    votes = features[:, : len(LABELERS)]
    families = np.array([labeler.family for labeler in LABELERS])
    variants = [
        votes,
        *(votes * (families != family) for family in np.unique(families)),
    ]
    ones = np.ones((len(votes), 1))
    context_features = features[:, len(LABELERS) :]
    inputs = np.concatenate(
        [np.hstack([ones, variant, context_features]) for variant in variants]
    )
    labels = np.tile(_posterior(votes, accuracies), len(variants))
    sample_weights = np.concatenate(
        [counts, np.tile(counts * _MASKED_WEIGHT, len(variants) - 1)]
    )

    prior_weights = np.concatenate(
        [[_logit(_BASE_RATE)], _logit(accuracies), np.zeros(context_features.shape[1])]
    )
    # Bounding the Hessian guarantees that every step improves the fit (Böhning and Lindsay, 1988).
    hessian_bound = inputs.T @ (
        inputs * sample_weights[:, None]
    ) / 4 + _L2_PENALTY * np.eye(len(prior_weights))
    weights = prior_weights
    for _ in range(_NUM_ITERATIONS):
        gradient = inputs.T @ (sample_weights * (labels - sigmoid(inputs @ weights)))
        weights = weights + np.linalg.solve(
            hessian_bound, gradient - _L2_PENALTY * (weights - prior_weights)
        )
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return sigmoid(_logit(_BASE_RATE) + votes @ _logit(accuracies))
