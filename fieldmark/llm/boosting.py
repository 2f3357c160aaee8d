"""Histogram gradient-boosted trees for binary labels, in numpy.

Trees are complete and of one depth. A forest is three arrays (feature,
threshold, leaf), so that a batch of rows walks down all levels at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    base: float
    features: np.ndarray  # (trees, 2**depth - 1)
    thresholds: np.ndarray  # (trees, 2**depth - 1)
    leaves: np.ndarray  # (trees, 2**depth)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.features.shape[1]
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, width: int, grad: np.ndarray, hess: np.ndarray, l2: float):
    """The best (feature, bin) of every node of a level, from gradient histograms."""
    count = bins.shape[1]
    slot = ((node[:, None] * count + np.arange(count)) * width + bins).ravel()
    shape = (nodes, count, width)
    g, h = (np.bincount(slot, np.repeat(v, count), nodes * count * width).reshape(shape).cumsum(axis=2) for v in (grad, hess))
    all_g, all_h = g[:, :, -1:], h[:, :, -1:]
    gain = g**2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
    gain[(h < 1) | (all_h - h < 1)] = 0
    best = gain.reshape(nodes, -1).argmax(axis=1)
    feature, at = best // width, best % width
    worth = gain.reshape(nodes, -1).max(axis=1) > 1e-6
    return np.where(worth, feature, 0), np.where(worth, at, width - 1)


def fit_forest(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, trees: int = 80, depth: int = 4, width: int = 64, rate: float = 0.2, l2: float = 1.0
) -> Forest:
    """Fit on features ``x`` and labels ``y``, each row counting by its share of ``weight``.

    With one class or no rows, the forest is its smoothed base rate.
    """
    weight = np.ones(len(y)) if weight is None or not len(y) else weight / weight.mean()
    share = ((weight * y).sum() + 1) / (len(y) + 2)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        return Forest(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.linspace(0, 1, width + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    cuts = np.vstack([edges, np.full(x.shape[1], np.inf)])
    total, forest = np.full(len(x), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = weight * (p - y), weight * p * (1 - p)
        node, features, thresholds = np.zeros(len(x), int), [], []
        for level in range(depth):
            feature, at = _best_splits(bins, node, 2**level, width, grad, hess, l2)
            features.append(feature)
            thresholds.append(cuts[at, feature])
            node = 2 * node + (bins[np.arange(len(x)), feature[node]] > at[node])
        g, h = (np.bincount(node, v, inner + 1) for v in (grad, hess))
        leaf = -rate * g / (h + l2)
        total += leaf[node]
        forest.append((np.concatenate(features), np.concatenate(thresholds), leaf))
    return Forest(base, *(np.array(part) for part in zip(*forest)))
