"""Histogram gradient-boosted trees for two classes, kept as flat arrays.

Trees are complete binary trees of one depth, so a tree is a row of split
features, a row of split thresholds and a row of leaf values.  Scoring walks
all rows down one level at a time with numpy indexing: no per-row Python.

Training runs on a bounded matrix of examples that the caller has sampled; the
fitted arrays are a few kilobytes and travel to tasks inside the function that
uses them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """A fitted ensemble. ``feature`` and ``threshold``: (trees, 2**depth - 1); ``leaf``: (trees, 2**depth)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row of ``x``; missing values go left."""
        total = np.full(len(x), self.bias)
        inner = self.feature.shape[1]
        depth = inner.bit_length()
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30)))


def _bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    finite = column[np.isfinite(column)]
    if not len(finite):
        return np.empty(0)
    return np.unique(np.quantile(finite, np.linspace(0, 1, bins + 1)[1:-1], method="lower"))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    bins: int = 64,
    learning_rate: float = 0.15,
    regularisation: float = 1.0,
    min_child_weight: float = 2.0,
) -> Trees:
    """Fit by Newton boosting on the logistic loss.

    With no rows, or only one class, the result is the constant base rate
    (0.5 without rows).
    """
    n, width = x.shape
    inner = 2**depth - 1
    rate = (y.sum() + 0.5) / (n + 1.0)
    bias = float(np.log(rate / (1 - rate)))
    features = np.zeros((trees, inner), dtype=np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return Trees(features[:1], thresholds[:1], leaves[:1], bias)

    edges = [_bin_edges(x[:, j], bins) for j in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)], axis=1)
    binned[~np.isfinite(x)] = 0
    cells = binned + np.arange(width) * bins
    margin = np.full(n, bias)
    for t in range(trees):
        p = 1.0 / (1.0 + np.exp(-margin))
        gradient, hessian = p - y, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, width_of_level = 2**level - 1, 2**level
            flat = ((node - first)[:, None] * (width * bins) + cells).ravel()
            size = width_of_level * width * bins
            shape = (width_of_level, width, bins)
            g = np.bincount(flat, np.repeat(gradient, width), size).reshape(shape).cumsum(axis=2)
            h = np.bincount(flat, np.repeat(hessian, width), size).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = (
                g**2 / (h + regularisation)
                + (g_all - g) ** 2 / (h_all - h + regularisation)
                - g_all**2 / (h_all + regularisation)
            )
            gain[(h < min_child_weight) | (h_all - h < min_child_weight)] = 0
            for j, e in enumerate(edges):
                gain[:, j, len(e):] = 0
            best = gain.reshape(width_of_level, -1).argmax(axis=1)
            useful = gain.reshape(width_of_level, -1).max(axis=1) > 1e-6
            for k in np.flatnonzero(useful):
                j, b = divmod(int(best[k]), bins)
                features[t, first + k], thresholds[t, first + k] = j, edges[j][b]
            split = features[t, node]
            node = 2 * node + 1 + (x[np.arange(n), split] > thresholds[t, node])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, hessian, inner + 1)
        leaves[t] = -learning_rate * g / (h + regularisation)
        margin += leaves[t, node - inner]
    return Trees(features, thresholds, leaves, bias)
