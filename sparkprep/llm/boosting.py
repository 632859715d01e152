"""Gradient-boosted trees for yes/no questions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth: per tree and node a feature and threshold, per leaf a value."""

    depth: int
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - (2**self.depth - 1)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3,
              bins: int = 32, ridge: float = 1.0) -> Trees:
    """Boost trees on the logistic loss, choosing splits from histograms of gradients.

    A node that no split improves passes all its rows to one side.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(1)
            for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)], 1)
    mean = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    odds = np.full(len(rows), start)
    inner, n = 2**depth - 1, rows.shape[1]
    features = np.zeros((rounds, inner), np.int64)
    thresholds = np.full((rounds, inner), np.inf)
    leaves = np.zeros((rounds, inner + 1))
    for r in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for f in range(n):
                key = (node - first) * bins + binned[:, f]
                g = np.bincount(key, slope, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(key, bend, width * bins).reshape(width, bins).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + ridge) + rest_g**2 / (rest_h + ridge) - g[:, -1:]**2 / (h[:, -1:] + ridge)
                gain = gain[:, :len(cuts[f])]
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best + 1e-9
                best = np.where(better, gain[np.arange(width), at], best)
                own = first + np.flatnonzero(better)
                features[r, own], thresholds[r, own] = f, cuts[f][at[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[r, node]] > thresholds[r, node])
        leaf = node - inner
        leaves[r] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        odds += leaves[r, leaf]
    return Trees(depth, features, thresholds, leaves, start)
