"""Gradient-boosted regression trees for probabilities, on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of one depth: per inner node a feature and a limit, per leaf a value."""

    bias: float
    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray
    leaves: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        rows, inner = np.arange(len(x)), self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(x), int)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 5, rate: float = 0.2, least: float = 2.0) -> BoostedTrees:
    """Each tree follows the loss's slope; ``least`` is the weight a leaf adds to its denominator."""
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    inner = 2 ** depth - 1
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    total = np.full(len(y), model.bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), int)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-6)
            cut = np.full((count, 2), -1)
            for f in range(x.shape[1]):
                key = (node - first) * BINS + binned[:, f]
                g = np.bincount(key, slope, count * BINS).reshape(count, BINS).cumsum(1)
                h = np.bincount(key, weight, count * BINS).reshape(count, BINS).cumsum(1)
                gain = g ** 2 / (h + least) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + least) - g[:, -1:] ** 2 / (h[:, -1:] + least)
                at = gain[:, :-1].argmax(1)
                value = gain[np.arange(count), at]
                better = value > best
                best[better], cut[better] = value[better], np.column_stack([np.full(count, f), at])[better]
            for k in np.flatnonzero((cut[:, 0] >= 0) & (cut[:, 1] >= 0)):
                f, at = cut[k]
                if at < len(edges[f]):
                    model.features[t, first + k], model.limits[t, first + k] = f, edges[f][at]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.features[t, node]] > model.limits[t, node])
        leaf = node - inner
        model.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + least)
        total += model.leaves[t, leaf]
    return model
