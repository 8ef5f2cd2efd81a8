"""Gradient-boosted trees for small training sets, in NumPy.

All nodes of a level ask the same question, so a tree of depth d is d questions
and 2**d values, and scoring a batch takes a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """``features[t]`` and ``thresholds[t]`` are tree t's questions, ``values[t]`` its leaves."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        powers = 1 << np.arange(self.features.shape[1])
        for questions, thresholds, values in zip(self.features, self.thresholds, self.values):
            total += values[(x[:, questions] > thresholds) @ powers]
        return total


def train_trees(x: np.ndarray, y: np.ndarray, trees: int = 70, depth: int = 5, rate: float = 0.3) -> BoostedTrees:
    """Fit log odds of ``y`` (0 or 1) with Newton steps on the logistic loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total, model = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        leaf, questions, thresholds = np.zeros(len(y), np.int64), [], []
        for level in range(depth):
            best = (-1.0, 0, 0)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                at, shape = leaf * BINS + binned[:, f], (1 << level, BINS)
                g, h = (np.bincount(at, v, shape[0] * BINS).reshape(shape).cumsum(axis=1) for v in (gradient, weight))
                left, right = g[:, :-1] ** 2 / (h[:, :-1] + 1), (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + 1)
                gains = (left + right).sum(axis=0)[: len(e)]
                cut = int(gains.argmax())
                best = max(best, (float(gains[cut]), f, cut))
            _, f, cut = best
            questions.append(f)
            thresholds.append(edges[f][cut] if len(edges[f]) else np.inf)
            leaf += (binned[:, f] > cut).astype(np.int64) << level
        values = rate * np.bincount(leaf, gradient, 1 << depth) / (np.bincount(leaf, weight, 1 << depth) + 1)
        total += values[leaf]
        model.append((questions, thresholds, values))
    return BoostedTrees(start, *(np.array(part) for part in zip(*model)))
