"""Histogram gradient-boosted trees for a yes-or-no label, in numpy.

Every tree is a full binary tree of fixed depth kept in flat arrays, so a whole batch walks one level
with a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` by (tree, inner node), ``value`` by (tree, leaf), and the first guess."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        depth = int(np.log2(self.value.shape[1]))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, smallest: float = 5.0
) -> BoostedTrees:
    """Fit by Newton steps on the logistic loss.

    A split needs ``smallest`` / 4 of summed second derivative on either side. Without rows, or with
    one class only, the model answers with the smoothed share of label 1.
    """
    n, width = x.shape
    share = (float(np.sum(y)) + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if n == 0 or len(np.unique(y)) < 2:
        return BoostedTrees(feature, threshold, value, base)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], axis=1)
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            local = node - first
            best = np.full(count, 1e-6)
            for f in range(width):
                if not len(edges[f]):
                    continue
                cell = local * bins + binned[:, f]
                g = np.bincount(cell, slope, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, count * bins).reshape(count, bins).cumsum(axis=1)
                gl, hl = g[:, : len(edges[f])], h[:, : len(edges[f])]
                gr, hr = g[:, -1:] - gl, h[:, -1:] - hl
                gain = gl**2 / (hl + 1) + gr**2 / (hr + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(hl < smallest / 4) | (hr < smallest / 4)] = 0
                cut = gain.argmax(axis=1)
                better = gain[np.arange(count), cut] > best
                best[better] = gain[better, cut[better]]
                feature[t, first : first + count][better] = f
                threshold[t, first : first + count][better] = edges[f][cut[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += value[t, leaf]
    return BoostedTrees(feature, threshold, value, base)
