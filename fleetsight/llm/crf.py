"""A linear-chain conditional random field that tags each token as inside or outside a span.

A tag sequence scores the emission of each inside token, plus a transition score for each adjacent
pair of inside tokens. Sequences are batched as one chain, with no transition across boundaries.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clip scores to avoid overflow in `exp`. Probabilities are already saturated at this magnitude.
_MAX_SCORE = 60
_LBFGS_HISTORY_SIZE = 8

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Posterior(NamedTuple):
    """Marginal probabilities that each token is inside a span, and that it and the previous are."""

    inside: np.ndarray
    both_inside: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transition_score: float, has_previous: np.ndarray
) -> Posterior:
    """Compute the exact marginals. `has_previous` is False for the first token of each sequence."""
    if not len(emissions):
        return Posterior(emissions, emissions, 0.0)
    emission_weights = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE))
    transition_weights = np.where(
        has_previous, np.exp(np.clip(transition_score, -_MAX_SCORE, _MAX_SCORE)), 1.0
    )
    forward = _forward_odds(emission_weights, transition_weights)
    backward = _forward_odds(
        emission_weights[::-1], np.roll(transition_weights, -1)[::-1]
    )[::-1]
    odds = forward * backward / emission_weights
    inside = odds / (1 + odds)
    prev_odds = np.roll(forward, 1) * transition_weights
    return Posterior(
        inside,
        has_previous * inside * prev_odds / (1 + prev_odds),
        np.log1p(forward).sum(),
    )


def minimize_lbfgs(
    objective: Objective, initial_point: np.ndarray, max_steps: int = 40
) -> np.ndarray:
    """Minimize a convex `objective`, which returns its value and gradient, using L-BFGS."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= 1e-5 * max(value, 1):
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * (step @ gradient):
            step /= 2
        if (grad_delta := trial[1] - gradient) @ step > 0:
            history.append((step, grad_delta))
        point, (value, gradient) = point + step, trial
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result


def _forward_odds(
    emission_weights: np.ndarray, transition_weights: np.ndarray
) -> np.ndarray:
    """Return the odds that each token is inside a span, given only the tokens up to it."""
    return _scan(
        emission_weights,
        emission_weights * transition_weights,
        np.ones_like(emission_weights),
    )


def _scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve `x[t] = (a[t] + b[t] * x[t - 1]) / (1 + c[t] * x[t - 1])`, starting from 0.

    Two steps compose into one of the same form, so an associative scan can recursively halve the
    chain. This takes O(n) work in O(log n) array operations for a chain of length n.
    """
    if len(a) == 1:
        return a
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (1 + c[odd] * a[even])
    x = np.empty_like(a)
    x[0] = a[0]
    x[odd] = _scan(
        (a[odd] + b[odd] * a[even]) * scale,
        (a[odd] * c[even] + b[odd] * b[even]) * scale,
        (c[even] + c[odd] * b[even]) * scale,
    )
    x_prev = x[1:-1:2]
    x[2::2] = (a[2::2] + b[2::2] * x_prev) / (1 + c[2::2] * x_prev)
    return x
