"""A conditional random field over document trees, with exact inference by message passing.

Each node is layout, content or boilerplate. Its features define a unary potential for each state,
and a pairwise potential, which depends on the child's role, couples it to its parent. As a result,
a short line among long paragraphs is content, while a long line in a comment box is boilerplate.
"""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.main_text.dom import FURNITURE, HEADLINE, PROSE, ROLES, TEXT
from tillhouse.llm.main_text.forest import BOILERPLATE, CONTENT, STATES, Forest

# Log-potentials indexed by feature, class and state; "edges" by role, parent state and child state.
Potentials = dict[str, np.ndarray]

_IMPOSSIBLE_LOG_POTENTIAL = -30.0
# For markup that must outweigh the evidence from thousands of descendant blocks.
_CERTAIN_LOG_POTENTIAL = 1e5
_PRIOR_PRECISION = 2.0
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.3


def build_prior_potentials() -> Potentials:
    """Build the prior from HTML conventions. It both initialises and regularises training."""

    def content_potentials(*values: float) -> np.ndarray:
        return np.outer([0, *values], np.eye(len(STATES))[CONTENT])

    # Rows are the parent's state. Transitions into and out of content are both penalised.
    edges = np.tile(
        [
            [0, -3, 0],
            [_IMPOSSIBLE_LOG_POTENTIAL, 0, -4],
            [_IMPOSSIBLE_LOG_POTENTIAL, _IMPOSSIBLE_LOG_POTENTIAL, 0],
        ],
        (len(ROLES), 1, 1),
    )
    edges[[PROSE, HEADLINE, TEXT], CONTENT, BOILERPLATE] = -9
    edges[FURNITURE, CONTENT, BOILERPLATE] = -0.5
    roles = [
        [0, -3, _IMPOSSIBLE_LOG_POTENTIAL],  # ROOT
        [0, 3, 0],  # ARTICLE
        [0, 1.5, 0],  # REGION
        [-_CERTAIN_LOG_POTENTIAL, -_CERTAIN_LOG_POTENTIAL, 0],  # FURNITURE
        [-1, 0, 0],  # BOX
        [_IMPOSSIBLE_LOG_POTENTIAL, 0, 0],  # PROSE
        [_IMPOSSIBLE_LOG_POTENTIAL, 2, 0],  # HEADLINE
        [_IMPOSSIBLE_LOG_POTENTIAL, 0, 0],  # TEXT
    ]
    return {
        "edges": edges,
        "role": np.array(roles),
        "text": content_potentials(
            0.4, 0.4, 0.5, 0.7, 1, -0.5, -0.5, -0.3, 0, 0, *[-2.5] * 5
        ),
        "links": content_potentials(0, -1, -3),
        "paragraphs": content_potentials(-0.7, -0.7, 0, 5),
        "headline": content_potentials(1),
        "around_richest": np.array([[0, 0, 0], [1.0, 0, -2]]),
        "article": np.array(
            [
                [0, 0, 0],
                [0, _CERTAIN_LOG_POTENTIAL, 0],
                [0, -_CERTAIN_LOG_POTENTIAL, -5],
                [0, -2, 0],
            ]
        ),
    }


def compute_marginals(forest: Forest, potentials: Potentials) -> np.ndarray:
    """Return the marginal probability of each state at each node."""
    return _sum_product(forest, forest.features(), potentials)[0]


def train(examples: Sequence[tuple[Forest, np.ndarray]]) -> Potentials:
    """Maximise the likelihood of the labelled states under a Gaussian prior, using AdaGrad."""
    prior = build_prior_potentials()
    potentials = build_prior_potentials()
    squared_grad_sums = {
        name: np.full(table.shape, 1e-3) for name, table in prior.items()
    }
    training_data = [(forest, forest.features(), states) for forest, states in examples]
    for _ in range(_TRAINING_STEPS):
        grads = {
            name: _PRIOR_PRECISION * (prior[name] - potentials[name]) for name in prior
        }
        for forest, features, states in training_data:
            expected, expected_pairs = _sum_product(forest, features, potentials)
            observed = np.eye(len(STATES))[states]
            observed_pairs = observed[forest.parent, :, None] * observed[:, None, :]
            observed_pairs[forest.roots] = 0
            grads["edges"] += _sum_by_class(
                forest.role, observed_pairs - expected_pairs, len(ROLES)
            )
            for name, classes in features.items():
                grads[name] += _sum_by_class(
                    classes, observed - expected, len(prior[name])
                )
        _zero_baseline_gradients(grads)
        for name, grad in grads.items():
            squared_grad_sums[name] += grad**2
            potentials[name] += _LEARNING_RATE * grad / np.sqrt(squared_grad_sums[name])
    return potentials


def _zero_baseline_gradients(grads: Potentials) -> None:
    """Freeze the baseline potentials at 0, so that child count alone does not bias a node."""
    for name in grads.keys() - {"edges", "role"}:
        grads[name][0] = 0
    grads["edges"][:, STATES, (BOILERPLATE, CONTENT, BOILERPLATE)] = 0
    grads["role"][[PROSE, TEXT]] = 0


def _sum_product(
    forest: Forest, features: dict[str, np.ndarray], potentials: Potentials
) -> tuple[np.ndarray, np.ndarray]:
    """Compute node marginals and parent-child pairwise marginals, one tree level at a time."""
    inside_scores = sum(potentials[name][classes] for name, classes in features.items())
    pairwise = np.zeros((len(inside_scores), len(STATES), len(STATES)))
    for level in forest.levels[:0:-1]:
        joint = potentials["edges"][forest.role[level]] + inside_scores[level, None, :]
        pairwise[level], message = _softmax_with_log_norm(joint)
        np.add.at(inside_scores, forest.parent[level], message)
    beliefs, _ = _softmax_with_log_norm(inside_scores)
    for level in forest.levels[1:]:
        pairwise[level] *= beliefs[forest.parent[level], :, None]
        beliefs[level] = pairwise[level].sum(axis=1)
    return beliefs, pairwise


def _softmax_with_log_norm(log_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax along the last axis and its log normaliser (log-sum-exp)."""
    max_log_weight = log_weights.max(axis=-1, keepdims=True)
    weights = np.exp(log_weights - max_log_weight)
    total = weights.sum(axis=-1, keepdims=True)
    return weights / total, (max_log_weight + np.log(total))[..., 0]


def _sum_by_class(
    classes: np.ndarray, values: np.ndarray, n_classes: int
) -> np.ndarray:
    sums = [
        np.bincount(classes, column, n_classes)
        for column in values.reshape(len(values), -1).T
    ]
    return np.transpose(sums).reshape(n_classes, *values.shape[1:])
