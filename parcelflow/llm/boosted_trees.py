"""Histogram gradient-boosted trees for two classes, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: node i of a tree has the children 2i + 1 and 2i + 2."""

    edges: np.ndarray      # feature x cut: values between histogram bins
    feature: np.ndarray    # tree x inner node
    cut: np.ndarray        # tree x inner node: bins above it go right
    leaf: np.ndarray       # tree x leaf: log-odds added
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1, all rows at once for each level of a tree."""
        return 1 / (1 + np.exp(-self.log_odds(_binned(x, self.edges))))

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(bins), self.start), np.arange(len(bins))
        depth = int(np.log2(self.leaf.shape[1])) if len(self.leaf) else 0
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(bins), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (bins[rows, feature[node]] > cut[node])
            total += leaf[node - len(cut)]
        return total


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
        ridge: float = 1.0, least_weight: float = 5.0) -> BoostedTrees:
    """Fit to rows ``x`` with labels ``y`` (0 or 1).

    Every level of a tree adds gradients and second derivatives into one
    histogram per node, feature and bin, and splits each node where its gain
    is highest.  Without rows, or with one class only, the result is a constant.
    """
    y = np.asarray(y, dtype=float)
    mean = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(mean / (1 - mean)))
    features = x.shape[1]
    edges = np.stack([np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1]) for f in range(features)]) if len(x) else np.zeros((features, bins - 1))
    inner, empty = 2 ** depth - 1, np.zeros((0, 2 ** depth - 1), dtype=np.int64)
    if len(np.unique(y)) < 2:
        return BoostedTrees(edges, empty, empty, np.zeros((0, 2 ** depth)), start)
    binned = _binned(x, edges)
    cell = binned + np.arange(features) * bins
    model = [(np.zeros(inner, np.int64), np.full(inner, bins), np.zeros(2 ** depth)) for _ in range(trees)]
    score = np.full(len(y), start)
    for feature, cut, leaf in model:
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (features * bins) + cell).ravel()
            shape = (count, features, bins)
            g, h = (np.bincount(at, np.repeat(w, features), minlength=np.prod(shape)).reshape(shape).cumsum(2) for w in (slope, bend))
            all_g, all_h = g[..., -1:], h[..., -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(1)
            split = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            feature[first:first + count] = np.where(split, best // bins, 0)
            cut[first:first + count] = np.where(split, best % bins, bins)
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node])
        at = node - inner
        leaf[:] = rate * np.bincount(at, slope, minlength=len(leaf)) / (np.bincount(at, bend, minlength=len(leaf)) + ridge)
        score += leaf[at]
    return BoostedTrees(edges, *(np.stack(part) for part in zip(*model)), start)
