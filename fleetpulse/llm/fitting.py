"""A small L-BFGS minimiser and logistic regression over sparse 0/1 rows, for models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int = 60,
             memory: int = 8, tolerance: float = 1e-5) -> np.ndarray:
    """The minimum of a smooth function that returns its value and gradient, by L-BFGS with backtracking."""
    x = start.astype(np.float64)
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray, float]] = []
    for _ in range(steps):
        way, kept = slope.copy(), []
        for s, y, inv in reversed(past):
            kept.append(inv * (s @ way))
            way -= kept[-1] * y
        if past:
            s, y, inv = past[-1]
            way /= inv * (y @ y)
        for (s, y, inv), a in zip(past, reversed(kept), strict=True):
            way += (a - inv * (y @ way)) * s
        size = 1.0 if past else 1.0 / max(1.0, float(np.abs(slope).sum()))
        fall = slope @ way
        while True:
            after, slope_after = loss(x - size * way)
            if after <= value - 1e-4 * size * fall or size < 1e-10:
                break
            size /= 2
        s, y = -size * way, slope_after - slope
        x = x + s
        done = abs(value - after) <= tolerance * max(1.0, abs(value))
        value, slope = after, slope_after
        if (s @ y) > 1e-12:
            past = [*past[-memory + 1:], (s, y, 1.0 / (s @ y))]
        if done:
            break
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def fit_logistic(columns: np.ndarray, sizes: np.ndarray, labels: np.ndarray, scale: np.ndarray, penalty: float,
                 steps: int = 40, value: np.ndarray | float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model whose rows hold ``value * scale[j]`` at each of their columns j.

    ``columns`` lists the rows' columns one row after another, ``sizes`` how
    many each row has; ``value`` is one number or one for each entry.  The
    penalty is on the squared weights, per row.
    """
    filled = np.flatnonzero(sizes)
    cuts = (np.cumsum(sizes) - sizes)[filled]
    used = np.flatnonzero(np.bincount(columns, minlength=len(scale)))
    place = np.zeros(len(scale), dtype=np.int32)
    place[used] = np.arange(len(used))
    where = place[columns]
    weight_of = scale[used]
    n = max(1, len(labels))

    def loss(w: np.ndarray) -> tuple[float, np.ndarray]:
        margin = np.full(len(labels), w[-1])
        if len(filled):
            margin[filled] += np.add.reduceat((w[:-1] * weight_of)[where] * value, cuts)
        error = sigmoid(margin) - labels
        cost = np.logaddexp(0.0, margin).sum() - labels @ margin
        slope = np.bincount(where, np.repeat(error, sizes) * value, minlength=len(used)) * weight_of
        return (cost / n + 0.5 * penalty * (w[:-1] @ w[:-1]),
                np.append(slope / n + penalty * w[:-1], error.sum() / n))

    found = minimise(loss, np.zeros(len(used) + 1), steps)
    weights = np.zeros(len(scale))
    weights[used] = found[:-1] * weight_of
    return weights, float(found[-1])
