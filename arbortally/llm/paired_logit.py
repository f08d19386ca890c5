"""Sparse logistic regression with a logit pairing penalty.

The objective sums the log loss of the labelled examples, an elastic net penalty on the weights, and
the squared logit difference within each pair. Weights are constrained to be non-negative. The
objective is minimised by coordinate descent on a sample small enough to fit on one machine.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_SWEEPS = 200
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class PairDifference:
    """The features unique to each side of a pair, and the penalty weight on their logit gap."""

    removed: Sequence[int]
    added: Sequence[int]
    cost: float


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def fit_weights(
    examples_by_feature: Sequence[np.ndarray],
    labels: np.ndarray,
    differences: Sequence[PairDifference],
    l1: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit and return the weights and bias. Features are binary, each with its own `l1` penalty."""
    pairs_by_feature = defaultdict(list)
    for pair_idx, difference in enumerate(differences):
        for features, sign in ((difference.removed, 1), (difference.added, -1)):
            for feature in features:
                pairs_by_feature[feature].append((pair_idx, sign, difference.cost))

    weights = np.zeros(len(examples_by_feature))
    logit_gaps = np.zeros(len(differences))
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    logits = np.full(len(labels), bias)

    def update_weight(feature: int) -> float:
        examples = examples_by_feature[feature]
        pairs = pairs_by_feature.get(feature, ())
        probs = sigmoid(logits[examples])
        gradient = (
            (probs - labels[examples]).sum() + l1[feature] + l2 * weights[feature]
        )
        hessian = probs @ (1 - probs) + l2
        for pair_idx, sign, cost in pairs:
            gradient += 2 * cost * sign * logit_gaps[pair_idx]
            hessian += 2 * cost
        step = max(_damp_step(-gradient / hessian), -weights[feature])
        if step:
            weights[feature] += step
            logits[examples] += step
            for pair_idx, sign, _ in pairs:
                logit_gaps[pair_idx] += sign * step
        return abs(step)

    for sweep in range(_MAX_SWEEPS):
        # Most weights stay at zero, so update only the active set between periodic full sweeps.
        is_full_sweep = sweep % 10 == 0
        features = (
            range(len(weights)) if is_full_sweep else np.flatnonzero(weights).tolist()
        )
        max_change = max(map(update_weight, features), default=0.0)
        probs = sigmoid(logits)
        step = _damp_step(
            -((probs - labels).sum() + l2 * bias) / (probs @ (1 - probs) + l2)
        )
        bias += step
        logits += step
        if is_full_sweep and max(max_change, abs(step)) < _TOLERANCE:
            break
    return weights, float(bias)


def _damp_step(step: float) -> float:
    """Clip a Newton step to [-1, 1] to avoid overshooting where the log loss is nearly flat."""
    return min(max(step, -1.0), 1.0)
