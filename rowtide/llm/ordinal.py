"""Cumulative-link ordinal regression on sparse features.

Based on McCullagh, "Regression Models for Ordinal Data" (1980). All grades share one weight vector:
the probability of a grade above k is the sigmoid of the score minus the k-th threshold.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

from rowtide.llm.arrays import segment_sums

_MAX_ITERATIONS = 500
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class SparseFeatures(NamedTuple):
    """A CSR-style matrix: flat feature indices (`slots`) and `values`, with per-row `sizes`."""

    slots: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.slots] * self.values, self.sizes)


class OrdinalModel(NamedTuple):
    """One weight per feature, and ascending thresholds between adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        grades: np.ndarray,
        grade_count: int,
        spreads: np.ndarray,
    ) -> Self:
        """Fit the model to zero-based `grades` by minimising `penalised_loss`.

        One pseudo-observation without features is added per grade. This keeps the thresholds finite
        when a grade is missing, and makes all grades equally likely when the input is empty.

        Args:
            spreads: The standard deviation of the Gaussian prior on each feature's weight. A value
                of zero fixes the weight at zero.
        """
        is_trainable = spreads[features.slots] > 0
        active_indices, compact_indices = np.unique(
            features.slots[is_trainable], return_inverse=True
        )
        # Rescaling reduces the priors to a single L2 penalty and keeps the problem well scaled.
        scales = spreads[active_indices] / spreads.max()
        l2_penalty = spreads.max() ** -2
        sizes = np.pad(segment_sums(is_trainable, features.sizes), (0, grade_count))
        features = SparseFeatures(
            compact_indices,
            features.values[is_trainable] * scales[compact_indices],
            sizes,
        )
        grades = np.append(grades, np.arange(grade_count))
        fitted_params = _minimise_lbfgs(
            lambda params: penalised_loss(
                params, features, grades, grade_count, l2_penalty
            ),
            start=np.zeros(grade_count - 1 + len(active_indices)),
        )
        weights = np.zeros(len(spreads))
        weights[active_indices] = fitted_params[grade_count - 1 :] * scales
        return cls(weights, _decode_thresholds(fitted_params[: grade_count - 1]))

    def tail_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return P(grade >= k) for each score, for k = 1, 2, and so on."""
        return _sigmoid(scores[:, None] - self.thresholds)


def penalised_loss(
    params: np.ndarray,
    features: SparseFeatures,
    grades: np.ndarray,
    grade_count: int,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularised negative log-likelihood and its gradient.

    Args:
        params: The first threshold, the log increment to each subsequent threshold (which keeps
            them ordered), and then the weights.
    """
    threshold_params, weights = np.split(params, [grade_count - 1])
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
    )
    scores = features.scores(weights)
    lower = cutpoints[grades] - scores
    upper = cutpoints[grades + 1] - scores
    # Factor the difference of two sigmoids into a product for numerical stability in the tails.
    gap_factor = -np.expm1(-np.diff(cutpoints))[grades]
    loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)).sum()

    gap_term = 1 / gap_factor - 1
    grad_lower = _sigmoid(lower) + gap_term
    grad_upper = -_sigmoid(-upper) - gap_term
    grad_cutpoints = np.bincount(
        np.append(grades, grades + 1), np.append(grad_lower, grad_upper), len(cutpoints)
    )
    grad_threshold_params = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    grad_entries = (
        np.repeat(-(grad_lower + grad_upper), features.sizes) * features.values
    )
    grad_weights = (
        np.bincount(features.slots, grad_entries, len(weights)) + l2_penalty * weights
    )
    return loss + l2_penalty / 2 * _deterministic_dot(weights, weights), np.append(
        grad_threshold_params, grad_weights
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search (Nocedal, 1980)."""
    params, (loss, gradient) = start, objective(start)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        # An oversized step may overflow. It then fails the Armijo condition and is halved as usual.
        with np.errstate(all="ignore"):
            while not (trial := objective(params + step))[
                0
            ] <= loss + 1e-4 * _deterministic_dot(gradient, step):
                step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * loss:
            break
        if (curvature := _deterministic_dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_deterministic_dot(gradient, gradient)), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_deterministic_dot(step, result) / curvature)
        result -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    result *= curvature / _deterministic_dot(grad_delta, grad_delta)
    for step, grad_delta, curvature in history:
        result += (
            alphas.pop() - _deterministic_dot(grad_delta, result) / curvature
        ) * step
    return result


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _deterministic_dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product that, unlike `a @ b`, does not depend on the thread count."""
    return float((a * b).sum())
