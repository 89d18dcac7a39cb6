"""Small gradient-boosted trees for a yes-or-no label, with monotonic constraints, in numpy.

Training sees a bounded sample of rows on the driver.  The trees are flattened into node
arrays, so executors score many rows at once without walking trees row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
SHRINK = 0.2
REGULAR = 1.0
LEAST_WEIGHT = 5.0


@dataclass(frozen=True)
class Trees:
    """Complete trees side by side: row t of each array holds tree t, the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row."""
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        tree = np.arange(len(self.feature))
        for _ in range(int(np.log2(self.value.shape[1] + 1)) - 1):
            right = np.take_along_axis(rows, self.feature[tree, node], axis=1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.value[tree, node].sum(axis=1)))


def best_split(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, direction: np.ndarray, low: float, high: float) -> tuple[float, int, int, float, float]:
    """Gain, feature, bin and both sides' values of the best split that keeps to the constraints."""
    best = (1e-6, -1, 0, 0.0, 0.0)
    whole = gradient.sum() ** 2 / (weight.sum() + REGULAR)
    for f in range(rows.shape[1]):
        g = np.cumsum(np.bincount(rows[:, f], gradient, BINS))[:-1]
        w = np.cumsum(np.bincount(rows[:, f], weight, BINS))[:-1]
        g_right, w_right = gradient.sum() - g, weight.sum() - w
        left, right = np.clip(g / (w + REGULAR), low, high), np.clip(g_right / (w_right + REGULAR), low, high)
        gain = g**2 / (w + REGULAR) + g_right**2 / (w_right + REGULAR) - whole
        gain[(w < LEAST_WEIGHT) | (w_right < LEAST_WEIGHT) | (direction[f] * (right - left) < 0)] = 0
        at = int(np.argmax(gain))
        if gain[at] > best[0]:
            best = (float(gain[at]), f, at, float(left[at]), float(right[at]))
    return best


def train(rows: np.ndarray, yes: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3) -> Trees:
    """Fit trees to ``yes``.  ``direction`` has +1 for features that may only raise the score, -1 for those that may only lower it, else 0."""
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, rows.T, strict=True)], axis=1)
    share = np.clip(yes.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    nodes = 2 ** (depth + 1) - 1
    feature, threshold, value = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes))
    score = np.full(len(rows), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = yes - chance, chance * (1 - chance)
        node, bounds = np.zeros(len(rows), np.int64), {0: (-np.inf, np.inf)}
        value[t, 0] = gradient.sum() / (weight.sum() + REGULAR)
        for n in range(2**depth - 1):
            own, (low, high) = node == n, bounds[n]
            _, f, at, left, right = best_split(binned[own], gradient[own], weight[own], direction, low, high) if own.any() else (0, -1, 0, 0, 0)
            bounds[2 * n + 1] = bounds[2 * n + 2] = (low, high)
            if f < 0:
                value[t, 2 * n + 1] = value[t, 2 * n + 2] = value[t, n]
                node[own] = 2 * n + 1
                continue
            value[t, 2 * n + 1], value[t, 2 * n + 2] = left, right
            if direction[f]:  # what grows below one side must not pass what grows below the other
                middle = (left + right) / 2
                bounds[2 * n + 1], bounds[2 * n + 2] = ((low, middle), (middle, high)) if direction[f] > 0 else ((middle, high), (low, middle))
            feature[t, n], threshold[t, n] = f, cuts[f][at] if at < len(cuts[f]) else np.inf
            node[own] = 2 * n + 1 + (binned[own, f] > at)
        value[t] *= SHRINK
        score += value[t, node]
    return Trees(feature, threshold, value, base)
