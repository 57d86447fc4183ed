"""Gradient-boosted trees for two classes, in NumPy."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic boosting over binned features; every tree is complete to its depth."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.25, ridge: float = 1.0) -> None:
        self.trees, self.depth, self.rate, self.ridge = trees, depth, rate, ridge
        self.start, self.splits, self.leaves = 0.0, [], []

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """Choose each split by its gain on the sums of slopes and curvatures per bin."""
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(self.cuts, x.T)], axis=1)
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        score, features = np.full(len(y), self.start), x.shape[1]
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
            levels = []
            for level in range(self.depth):
                nodes = 1 << level
                gain = np.empty((features, nodes, BINS))
                for f in range(features):
                    cell = node * BINS + binned[:, f]
                    g, h = (np.bincount(cell, w, nodes * BINS).reshape(nodes, BINS).cumsum(1) for w in (slope, curve))
                    worth = lambda a, b: a ** 2 / (b + self.ridge)
                    gain[f] = worth(g, h) + worth(g[:, -1:] - g, h[:, -1:] - h)
                best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1)
                feature, bin_ = best // BINS, best % BINS
                cut = np.array([self.cuts[f][b] if b < len(self.cuts[f]) else np.inf for f, b in zip(feature, bin_)])
                levels.append((feature, cut))
                node = 2 * node + (binned[np.arange(len(y)), feature[node]] > bin_[node])
            g, h = (np.bincount(node, w, 1 << self.depth) for w in (slope, curve))
            leaf = -self.rate * g / (h + self.ridge)
            self.splits.append(levels)
            self.leaves.append(leaf)
            score += leaf[node]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 per row."""
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        for levels, leaf in zip(self.splits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for feature, cut in levels:
                node = 2 * node + (x[rows, feature[node]] > cut[node])
            score += leaf[node]
        return 1 / (1 + np.exp(-score))
