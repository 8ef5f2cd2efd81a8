"""Logistic regressions fitted together, against one plain fit each."""

import numpy as np
import pytest

from tabloom.operators.logistic import fit_logistic


def plain_fit(x, y, strength):
    x = np.column_stack([x, np.ones(len(y))])
    w, penalty = np.zeros(x.shape[1]), np.r_[np.ones(x.shape[1] - 1), 0] / strength
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - y) + penalty * w)
    return w


def test_strength_and_weights_match_single_fits(spark):
    draw = np.random.default_rng(7)
    x = draw.normal(size=(600, 3))
    y = (x @ [1.5, -1.0, 0.2] + 0.3 + draw.logistic(size=600) > 0).astype(int)
    fold = np.arange(600) % 5 + 1
    strengths = [1e-4, 1e-2, 1.0, 100.0]
    rows = spark.createDataFrame([(*map(float, a), int(b), int(c)) for a, b, c in zip(x, y, fold)], "a double, b double, c double, label int, fold int")
    fit = fit_logistic(rows.repartition(7).persist(), ["a", "b", "c"], strengths)
    for c in strengths:
        right = []
        for f in range(1, 6):
            w = plain_fit(x[fold != f], y[fold != f], c)
            right.append(np.mean((x[fold == f] @ w[:-1] + w[-1] > 0) == y[fold == f]))
        assert fit.accuracy[c] == pytest.approx(np.mean(right))
    assert fit.strength == max(strengths, key=fit.accuracy.__getitem__)
    want = plain_fit(x, y, fit.strength)
    assert [*fit.weights, fit.intercept] == pytest.approx(want, abs=1e-5)
    got = rows.select(fit.probability(["a", "b", "c"]).alias("p")).toPandas()["p"]
    assert got.between(0, 1).all()


def test_separable_rows_end(spark):
    rows = spark.createDataFrame([(float(i), int(i >= 20), i % 5 + 1) for i in range(40)], "a double, label int, fold int")
    fit = fit_logistic(rows, ["a"], [1e4])
    assert fit.accuracy[1e4] > 0.9
    assert np.isfinite(fit.weights).all()
