"""Correlations after one-hot encoding against pandas on the encoded table, on rows made up for the test."""

import random

import pandas as pd
import pytest

from tabloom.operators import profile
from tabloom.operators.encoded_pairs import collinear_encoded


def expected_pairs(frame, numbers, strings, threshold):
    encoded = frame[numbers].astype(float)
    for c in strings:
        for v in sorted(frame[c].dropna().unique()):
            encoded[f"{c}_{v}"] = (frame[c] == v).astype(float)
    out = {}
    for j, b in enumerate(encoded.columns):
        for a in encoded.columns[:j]:
            both = encoded[[a, b]].dropna()
            if len(both) > 1 and both[a].nunique() > 1 and both[b].nunique() > 1:
                r = both[a].corr(both[b])
                if abs(r) > threshold:
                    out[b, a] = r
    return out


@pytest.mark.parametrize("threshold", [0.98, 0.5, 0.1])
def test_pairs_equal_pandas_on_the_encoded_table(spark, threshold):
    draw = random.Random(12)
    rows = []
    for i in range(500):
        kind, half = draw.choice("abc"), draw.choice(["yes", "no"])
        rows.append((
            float(kind == "a") if i % 7 else None, draw.random(), 3, int(half == "yes") * 5 + 1, kind, {"a": "A", "b": "B"}.get(kind),
            half, "rare" if i % 100 == 0 else "usual", None if i % 50 else "é 1", "one",
        ))
    numbers, strings = ["is_a", "noise", "same", "half_5"], ["kind", "upper", "half", "mostly", "few", "constant"]
    frame = pd.DataFrame(rows, columns=numbers + strings)
    schema = "is_a double, noise double, same long, half_5 long, " + ", ".join(f"{c} string" for c in strings)
    got = {(r[0], r[1]): r[2] for r in collinear_encoded(spark.createDataFrame(rows, schema), numbers, strings, threshold).collect()}
    want = expected_pairs(frame, numbers, strings, threshold)
    assert got == {pair: pytest.approx(r) for pair, r in want.items()} and len(want) >= 5


def test_a_column_of_ten_thousand_values(spark):
    data = spark.range(20_000).selectExpr("concat('v', id % 10000) name", "concat('w', id % 10000) same", "id % 2 odd")
    got = collinear_encoded(data, ["odd"], ["name", "same"])
    assert got.count() == 10_000 and got.filter("substr(drop_feature, 7) != substr(corr_feature, 7)").count() == 0


def test_correlations_merge_in_two_steps(spark, monkeypatch):
    monkeypatch.setattr(profile, "MERGED_TASKS", 3)
    data = spark.range(0, 400, numPartitions=20).selectExpr("id a", "if(id % 5 = 0, null, id * id) b", "hash(id) c")
    got = {(r.feature_a, r.feature_b): r["corr"] for r in profile.correlation_pairs(data, ["a", "b", "c"]).collect()}
    want = data.toPandas().astype(float).corr()
    assert {k: v for k, v in got.items() if k[0] != k[1]} == {(a, b): pytest.approx(want.loc[a, b]) for a in want for b in want if a != b}
