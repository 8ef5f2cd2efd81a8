"""Fold loops, stacks and selectors: checked against NumPy fits, invariants and held-out accuracy."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.plans import cars, runs
from tabloom.sources.predictions import read_csv_folders


def test_cv_ols_matches_numpy_least_squares(spark, sf01):
    got = cars.cv_ols_formula(spark, sf01).toPandas()
    typed = cars.typed_listings(spark, sf01).toPandas()
    split = cars.car_holdout_split(spark, sf01).toPandas()
    folds = cars.car_kfold_assign(spark, sf01).toPandas()
    d = typed.merge(split, on="listing_id").merge(folds, on="listing_id", how="left")
    cols = ["price", "body_style", "drive_wheels", "fuel_type", "curb_weight", "engine_size", "width", "highway_mpg"]
    d = d.dropna(subset=cols).reset_index(drop=True)
    dummies = pd.get_dummies(d[["body_style", "drive_wheels", "fuel_type"]], drop_first=True).astype(float)
    x = np.column_stack([np.ones(len(d)), dummies.values, d[cols[4:]].astype(float).values])
    y = d.price.astype(float).values
    hold = (d.split == "holdout").values
    expected = {}
    hold_pred = np.zeros(hold.sum())
    for f in range(1, 6):
        train = (d.fold.values != f) & ~hold
        beta = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        for i, p in zip(d.listing_id.values[d.fold.values == f], x[d.fold.values == f] @ beta):
            expected[("oof", i)] = p
        hold_pred += x[hold] @ beta / 5
    for i, p in zip(d.listing_id.values[hold], hold_pred):
        expected[("holdout", i)] = p
    assert len(got) == len(expected)
    for r in got.itertuples():
        assert r.prediction == pytest.approx(expected[(r.kind, r.listing_id)], rel=1e-5, abs=1e-3)


def test_cv_gbt_regressor_covers_priced_listings_and_beats_the_spread(spark, sf01):
    got = cars.cv_gbt_regressor(spark, sf01).toPandas()
    typed = cars.typed_listings(spark, sf01).toPandas()
    priced = typed[typed.price.notna()]
    assert sorted(got.listing_id) == sorted(priced.listing_id)
    oof = got[got.kind == "oof"].merge(priced, on="listing_id")
    rmse = np.sqrt(((oof.price - oof.prediction) ** 2).mean())
    assert rmse < 0.6 * priced.price.std()


def test_linear_stack_matches_numpy(spark, sf01):
    rows = runs.distinct_rows(spark.read.parquet(f"{sf01}/run_predictions.parquet")).toPandas()
    got = runs.linear_stack(spark, sf01).toPandas().set_index("SK_ID_CURR").TARGET
    oof = rows[rows.kind == "oof"].pivot_table(index="SK_ID_CURR", columns="run_name", values="PREDICTION", aggfunc="first")
    lab = rows[rows.kind == "oof"].groupby("SK_ID_CURR").TARGET.max()
    counts = rows[rows.kind == "oof"].groupby("SK_ID_CURR").run_name.nunique()
    runs_sorted = sorted(oof.columns)
    present = counts[counts == len(runs_sorted)].index
    fit = oof.loc[present, runs_sorted].join(lab).dropna()
    x = np.column_stack([np.ones(len(fit)), fit[runs_sorted].values])
    beta = np.linalg.lstsq(x, fit.TARGET.values, rcond=None)[0]
    test = rows[rows.kind == "test"].pivot_table(index="SK_ID_CURR", columns="run_name", values="TARGET", aggfunc="first")
    tcounts = rows[rows.kind == "test"].groupby("SK_ID_CURR").run_name.nunique()
    tpresent = tcounts[tcounts == len(runs_sorted)].index
    exp = pd.Series(np.column_stack([np.ones(len(tpresent)), test.loc[tpresent, runs_sorted].values]) @ beta, index=tpresent)
    assert set(got.index) == set(exp.index)
    for k, v in exp.items():
        if not np.isnan(v):
            assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-9)


def test_logistic_stack_agrees_with_rank_blend(spark, sf01):
    stack = runs.run_logistic_stack(spark, sf01).toPandas().set_index("SK_ID_CURR").TARGET
    blend = runs.run_rank_blend(spark, sf01).toPandas().set_index("SK_ID_CURR").TARGET
    both = pd.concat([stack, blend], axis=1, join="inner").dropna()
    assert ((stack > 0) & (stack < 1)).all()
    assert both.iloc[:, 0].rank().corr(both.iloc[:, 1].rank()) >= 0.9


def test_written_oof_files_read_back_exactly(spark, sf01, scratch):
    out = os.path.join(scratch, "oof-round-trip")
    counts = runs.write_oof_files(spark, sf01, out).toPandas()
    rows = runs.oof_rows(spark.read.parquet(f"{sf01}/run_predictions.parquet")).toPandas()
    back = read_csv_folders(
        spark, [os.path.join(out, f) for f in counts.file_name], "SK_ID_CURR bigint, TARGET bigint, PREDICTION double"
    ).toPandas()
    for f in counts.file_name:
        a = rows[rows.file_name == f][["SK_ID_CURR", "TARGET", "PREDICTION"]].sort_values("SK_ID_CURR").reset_index(drop=True)
        b = back[back.folder == f][["SK_ID_CURR", "TARGET", "PREDICTION"]].sort_values("SK_ID_CURR").reset_index(drop=True)
        assert len(a) == len(b)
        assert (a.SK_ID_CURR.values == b.SK_ID_CURR.values).all()
        assert np.allclose(a.TARGET.values.astype(float), b.TARGET.values.astype(float))
        assert np.allclose(a.PREDICTION.values, b.PREDICTION.values, equal_nan=True)


def test_ensemble_plan_draws_distinct_pool_columns():
    binary, formulas = cars.ensemble_plan(15)
    assert len(binary) == len(formulas) == 15
    for f in formulas:
        label, cats, nums = cars.parse_formula(f)
        assert label == "price"
        assert len(set(cats)) == 3 and set(cats) <= set(cars.OLS_CATEGORICAL_POOL)
        assert len(set(nums)) == 4 and set(nums) <= set(cars.OLS_NUMERIC_POOL)
    assert cars.ensemble_plan(15) == (binary, formulas)


def test_price_blends_match_pandas_means_and_numpy_stacks(spark, sf01):
    typed = cars.typed_listings(spark, sf01)
    members_df = cars.price_ensemble_from(typed, members=3)
    members = members_df.toPandas()
    got = cars.price_blends_from(members_df, typed, n_members=3).toPandas()
    priced = typed.toPandas().dropna(subset=["price"]).set_index("listing_id").price.astype(float)
    assert set(zip(members.family, members.member)) == {(f, i) for f in ("tree", "ols") for i in range(3)}
    assert not members.duplicated(["listing_id", "family", "member", "kind"]).any()
    trees = members[members.family == "tree"]
    assert set(trees.listing_id) == set(priced.index)
    for name, fams in cars.BLEND_SETS.items():
        part = members[members.family.isin(fams)]
        expected = part.groupby(["listing_id", "kind"]).prediction.mean()
        mine = got[got.method == f"mean_{name}"].set_index(["listing_id", "kind"]).prediction
        assert len(mine) == len(expected)
        np.testing.assert_allclose(mine.loc[expected.index].values, expected.values, rtol=1e-9)
        part = part.assign(key=part.family + "_" + part.member.astype(str))
        wide = part.pivot_table(index=["listing_id", "kind"], columns="key", values="prediction", aggfunc="first")
        oof = wide.xs("oof", level="kind").join(priced.rename("label")).dropna()
        feats = sorted(c for c in wide.columns)
        x = np.column_stack([np.ones(len(oof)), oof[feats].values])
        beta = np.linalg.lstsq(x, oof.label.values, rcond=None)[0]
        hold = wide.xs("holdout", level="kind")
        exp_hold = pd.Series(beta[0] + hold[feats].values @ beta[1:], index=hold.index)
        mine = got[got.method == f"stack_{name}"].set_index("listing_id").prediction
        assert set(got[got.method == f"stack_{name}"].kind) == {"holdout"}
        np.testing.assert_allclose(mine.loc[exp_hold.index].values, exp_hold.values, rtol=1e-4)
    errs = cars.price_errors(got[got.method == "stack_all"].pipe(spark.createDataFrame), typed).toPandas()
    assert list(errs.scope) == ["holdout"]


def test_blends_store_one_row_per_listing(spark, monkeypatch):
    typed = spark.range(40).selectExpr("id as listing_id", "100.0 + id * id as price")
    kind = F.when(F.col("listing_id") % 4 == 0, "holdout").otherwise("oof").alias("kind")
    parts = []
    for i, family in enumerate(("tree", "ols")):
        scores = F.array(F.col("price") + 8 * i, F.when(F.col("listing_id") != 5, F.col("listing_id") + 2.0 * i))
        rows = typed.select("listing_id", F.lit(family).alias("family"), F.posexplode(scores).alias("member", "prediction"), kind)
        parts.append(rows.filter("prediction is not null"))
    stored = []
    monkeypatch.setattr(cars, "materialize", lambda df: stored.append(df.count()) or df)
    got = cars.price_blends_from(parts[0].union(parts[1]), typed, n_members=2).toPandas().set_index(["method", "listing_id"]).prediction
    assert max(stored) == 40
    assert got["mean_tree", 3] == pytest.approx((109 + 3) / 2)
    assert got["mean_all", 5] == pytest.approx((125 + 133) / 2)
    assert got["stack_ols", 8] == pytest.approx(164)
    assert len(got) == 3 * 40 + 3 * 10
