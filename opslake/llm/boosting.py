"""Gradient-boosted decision trees for two classes, in numpy.

Features are cut into bins at quantiles of the training rows. Trees grow level
by level; each split is the one with the largest gain in the logistic loss.
"""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Fitted trees, each a full binary tree of split features, split bins and leaf values."""

    def __init__(self, trees: int = 40, depth: int = 5, rate: float = 0.25, ridge: float = 1.0):
        self.count, self.depth, self.rate, self.ridge = trees, depth, rate, ridge
        self.edges: list[np.ndarray] = []
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, features.T, strict=True)]).astype(np.uint8)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in features.T]
        bins = self._binned(features)
        scores = np.zeros(len(labels))
        for _ in range(self.count):
            chance = 0.5 + 0.5 * np.tanh(0.5 * scores)
            tree = self._grow(bins, labels - chance, chance * (1 - chance))
            self.trees.append(tree)
            scores += self._leaves(bins, tree)
        return self

    def _grow(self, bins: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Splits are numbered as in a heap; a node that does not gain from a split sends all rows left."""
        inner = (1 << self.depth) - 1
        feature, edge = np.zeros(inner, np.int64), np.full(inner, 255)
        node = np.zeros(len(slope), np.int64)
        for level in range(self.depth):
            first, size = (1 << level) - 1, 1 << level
            place = (node - first) * BINS
            best = np.zeros(size)
            for f, column in enumerate(bins):
                keys = place + column
                g, h = (np.bincount(keys, w, size * BINS).reshape(size, BINS).cumsum(1) for w in (slope, curve))
                value = lambda a, b: a * a / (b + self.ridge)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain[(h < 1) | (h[:, -1:] - h < 1)] = 0
                chosen = gain.argmax(1)
                better = gain[np.arange(size), chosen] > best + 1e-9
                best = np.where(better, gain[np.arange(size), chosen], best)
                feature[first : first + size][better], edge[first : first + size][better] = f, chosen[better]
            node = 2 * node + 1 + (bins[feature[node], np.arange(len(node))] > edge[node])
        leaf = node - inner
        total, weight = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        return feature, edge, self.rate * total / (weight + self.ridge)

    def _leaves(self, bins: np.ndarray, tree: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        feature, edge, value = tree
        rows, node = np.arange(bins.shape[1]), np.zeros(bins.shape[1], np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (bins[feature[node], rows] > edge[node])
        return value[node - len(feature)]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of the first class for each row."""
        bins = self._binned(features)
        return sum((self._leaves(bins, tree) for tree in self.trees), np.zeros(len(features)))
