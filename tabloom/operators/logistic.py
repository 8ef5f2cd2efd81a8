"""Many logistic regressions on the same rows, fitted together.

Choosing the strength of the penalty by cross-validation takes one fit per strength
and fold. They differ only in which rows they leave out and in how they weigh the
penalty, so one pass over the rows adds up the loss, gradient and curvature of all of
them. The driver then takes a Newton step for each fit: a few passes in all, whatever
the number of fits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Newton steps at most, and the change of the loss, as a share of it, that ends them.
STEPS, ENOUGH = 30, 1e-9


@dataclass
class LogisticFit:
    """Weights per feature, the intercept, and the inverse penalty that was chosen."""

    weights: np.ndarray
    intercept: float
    strength: float
    #: Share of right classes on the held-out folds, per strength tried.
    accuracy: dict[float, float]

    def probability(self, features: Sequence[str]) -> Column:
        """Probability of class 1; null where a feature is."""
        z = F.lit(float(self.intercept))
        for name, weight in zip(features, self.weights, strict=True):
            z = z + F.lit(float(weight)) * F.col(name)
        return 1 / (1 + F.exp(-z))


def _sums(rows: DataFrame, weights: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    """Per fit: loss, gradient and curvature over its rows, then right ones and all of those left out."""
    fits, d = weights.shape

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((fits, 1 + d + d * d + 2))
        for batch in batches:
            *x, y, fold = (batch.column(i).to_numpy() for i in range(batch.num_columns))
            x = np.column_stack([*x, np.ones(len(y))])
            z = x @ weights.T
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            y, used = y[:, None], fold[:, None] != left_out
            total[:, 0] += (np.logaddexp(0, np.where(y == 1, -z, z)) * used).sum(0)
            total[:, 1 : 1 + d] += ((p - y) * used).T @ x
            curve = p * (1 - p) * used
            pairs = (x[:, :, None] * x[:, None, :]).reshape(len(x), d * d)
            total[:, 1 + d : -2] += curve.T @ pairs
            total[:, -2] += (((z > 0) == (y == 1)) & ~used).sum(0)
            total[:, -1] += (~used).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    parts = rows.mapInArrow(of_partition, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = np.zeros(fits * (1 + d + d * d + 2))
    for at, value in parts.collect():  # a fixed number of sums for any number of rows
        found[at] = value
    return found.reshape(fits, -1)


def fit_logistic(
    rows: DataFrame, features: Sequence[str], strengths: Sequence[float], label: str = "label", fold: str = "fold"
) -> LogisticFit:
    """L2-penalised logistic regression, its strength picked by accuracy on held-out folds.

    ``strengths`` weigh the summed loss against half the squared weights; the intercept
    is free. ``fold`` is a number above zero. Of equally good strengths the first wins,
    and its weights come from all rows. ``rows`` are read once per Newton step and must
    have no nulls; keep them materialised.
    """
    folds = sorted(r[0] for r in rows.select(fold).distinct().collect())
    rows = rows.select(*(F.col(c).cast("double") for c in features), F.col(label).cast("double"), F.col(fold).cast("long"))
    # Fold 0 has no rows: these fits leave out none.
    plan = [(c, f) for c in strengths for f in (0, *folds)]
    penalty = np.array([1 / c for c, _ in plan])[:, None] * np.r_[np.ones(len(features)), 0]
    left_out = np.array([f for _, f in plan])
    d = len(features) + 1
    best, loss = np.zeros((len(plan), d)), np.full(len(plan), np.inf)
    step, sums = np.zeros_like(best), None
    for _ in range(STEPS):
        tried = best + step
        found = _sums(rows, tried, left_out)
        tried_loss = found[:, 0] + (penalty * tried**2).sum(1) / 2
        better = tried_loss <= loss
        gain = np.where(better, loss - tried_loss, np.inf)
        sums = found if sums is None else np.where(better[:, None], found, sums)
        best, loss = np.where(better[:, None], tried, best), np.where(better, tried_loss, loss)
        gradient = sums[:, 1 : 1 + d] + penalty * best
        curvature = sums[:, 1 + d : -2].reshape(-1, d, d) + penalty[:, :, None] * np.eye(d) + 1e-9 * np.eye(d)
        newton = -np.linalg.solve(curvature, gradient[:, :, None])[:, :, 0]
        # A step that went too far is tried again at half its length.
        step = np.where(better[:, None], newton, step / 2)
        if (gain <= ENOUGH * np.maximum(loss, 1)).all() or np.abs(step).max() < 1e-12:
            break
    accuracy = {}
    for c in strengths:
        held = [s[-2] / s[-1] for s, (of, f) in zip(sums, plan) if of == c and f and s[-1]]
        accuracy[c] = float(np.mean(held)) if held else 0.0
    chosen = max(strengths, key=accuracy.__getitem__)
    weights = best[plan.index((chosen, 0))]
    return LogisticFit(weights[:-1], float(weights[-1]), chosen, accuracy)
