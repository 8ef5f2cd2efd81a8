"""Edge cases of the column rules, aggregates, ranks and metrics on rows built here."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloom.functions.columns import positive_part, ratio, row_kurtosis, seeded_hash
from tabloom.operators import profile, selection
from tabloom.operators.ranking import average_rank, exact_median, ordered_running_totals, row_positions
from tabloom.plans import credit, runs


def test_token_parsing_turns_whole_yes_no_columns_into_booleans(spark):
    df = spark.createDataFrame(
        [(1, "Y", "F"), (2, "XNA", "Q"), (3, "N", "M")], "id long, yes_no string, mixed string"
    )
    out = credit.parse_tokens_from(df).orderBy("id").collect()
    assert dict(credit.parse_tokens_from(df).dtypes)["yes_no"] == "boolean"
    assert [r.yes_no for r in out] == [True, None, False]
    assert [r.mixed for r in out] == ["F", "Q", "M"]


def test_not_equal_filter_keeps_missing(spark):
    from tabloom.functions.columns import not_equal_keep_null

    df = spark.createDataFrame([("a",), (None,)], "c string")
    assert df.filter(not_equal_keep_null("c", "a")).count() == 1


def test_pairwise_complete_correlation_and_constant_column(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 5.0), (2.0, None, 5.0), (3.0, 2.0, 5.0), (4.0, 7.0, 5.0), (None, 9.0, 5.0)],
        "x double, y double, z double",
    )
    pairs = {(r.feature_a, r.feature_b): r for r in profile.correlation_pairs(df, ["x", "y", "z"]).collect()}
    assert pairs[("x", "y")].corr == pytest.approx(0.848555, abs=1e-6)
    assert pairs[("x", "y")].n_pairs == 3
    assert pairs[("x", "z")].corr is None
    assert pairs[("y", "x")].corr == pytest.approx(pairs[("x", "y")].corr)


def test_normalized_rank_averages_ties_and_keeps_nulls(spark):
    rows = [("submission_r_0700000_2018-01-01-00-00.csv.gz", i, v, None) for i, v in enumerate([0.1, 0.4, 0.4, 0.8, None])]
    df = spark.createDataFrame(rows, "file_name string, SK_ID_CURR long, TARGET double, PREDICTION double")
    out = runs.normalized_rank_from(runs.distinct_rows(df)).orderBy("SK_ID_CURR").collect()
    assert [r.rank_norm for r in out] == [0.2, 0.5, 0.5, 0.8, None]


def test_zero_divisor_gives_null_and_positive_part_floors_missing(spark):
    df = spark.createDataFrame([(1.0, 0.0, -3.0), (1.0, 2.0, None), (4.0, 2.0, 5.0)], "a double, b double, d double")
    out = df.select(ratio("a", "b").alias("r"), positive_part("d").alias("p")).collect()
    assert [r.r for r in out] == [None, 0.5, 2.0]
    assert [r.p for r in out] == [0.0, 0.0, 5.0]


def test_row_kurtosis(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 0.0, 0.0), (1.0, 2.0, 3.0, None, None)],
        "a double, b double, c double, d double, e double",
    )
    out = df.select(row_kurtosis(["a", "b", "c", "d", "e"]).alias("k")).collect()
    assert out[0].k == pytest.approx(5.0)
    assert out[1].k == 0.0
    assert out[2].k is None


def test_single_unique_flags_one_value_but_not_all_null(spark):
    df = spark.createDataFrame([(7.0, None), (7.0, None), (None, None)], "a double, b double")
    out = {r.feature: r for r in selection.select_single_unique(df).collect()}
    assert out["a"].flagged and out["a"].n_unique == 1
    assert not out["b"].flagged and out["b"].n_unique == 0


def test_collinear_flags_later_column_of_each_pair(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(size=200)
    b = a + rng.normal(scale=0.01, size=200)
    c = b + rng.normal(scale=0.01, size=200)
    df = spark.createDataFrame(pd.DataFrame({"a": a, "b": b, "c": c}))
    pairs = selection.correlations(df)
    flagged = {(r.drop_feature, r.corr_feature) for r in selection.select_collinear(pairs, 0.999).collect()}
    corr = np.corrcoef(np.vstack([a, b, c]))
    expected = {(n_j, n_i) for i, n_i in enumerate("abc") for j, n_j in enumerate("abc") if i < j and abs(corr[i, j]) > 0.999}
    assert flagged == expected


def test_low_importance_and_cutoff_on_shares(spark):
    rows = [("r", f, v, 1) for f, v in [("f1", 0.5), ("f2", 0.3), ("f3", 0.2)]]
    df = spark.createDataFrame(rows, "run_name string, feature string, importance double, fold long")
    low = {r.feature for r in runs.select_low_importance_from(df, 0.7).collect()}
    assert low == {"f2", "f3"}
    assert runs.importance_cutoff_from(df, 0.7).first().n_needed == 2


def test_running_totals_match_brute_force_with_ties_and_a_hot_group(spark):
    random.seed(3)
    rows = [("hot" if i % 3 else f"g{i % 7}", float(random.randint(0, 40)), 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    got = ordered_running_totals(df, ["g"], "v", ["w"], n_buckets=5).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "w"])
    per = pdf.groupby(["g", "v"], as_index=False).w.sum().sort_values(["g", "v"])
    per["before"] = per.groupby("g").w.cumsum() - per.w
    m = got.merge(per, on=["g", "v"], suffixes=("", "_e"))
    assert len(m) == len(per) == len(got)
    assert (m.w_before == m.before).all()
    assert (m.w == m.w_e).all()


def test_exact_median_matches_numpy(spark):
    random.seed(5)
    rows = [("a" if i % 4 else "b", float(random.randint(0, 1000))) for i in range(2001)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v", n_buckets=7).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, vals in pdf.groupby("g").v:
        assert got[g] == pytest.approx(float(np.median(vals)))


def test_average_rank_matches_pandas(spark):
    vals = [3.0, 1.0, 3.0, 2.0, 5.0, 3.0, 1.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r.v: r.rank for r in average_rank(df, [], "v", n_buckets=3).collect()}
    expected = pd.Series(vals).rank(method="average")
    for v, rk in zip(vals, expected):
        assert got[v] == rk


def test_row_positions_are_a_permutation(spark):
    df = spark.range(500).select(F.col("id"), seeded_hash("id").alias("h"))
    pos = row_positions(df, [], "h", ["id"], n_buckets=9).toPandas()
    assert sorted(pos.position) == list(range(1, 501))
    exp = df.toPandas().sort_values(["h", "id"]).id.tolist()
    assert pos.sort_values("position").id.tolist() == exp


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "x double")
    h = profile.histogram(df, ["x"], bins=10).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    const = profile.histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"], 10).orderBy("bin").collect()
    assert const[0]["count"] == 2 and sum(r["count"] for r in const) == 2


def test_kernel_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.5, 4.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = profile.kernel_density(df, "v", points=5).orderBy("point").collect()
    s = np.std(vals, ddof=1)
    h = s * len(vals) ** -0.2
    for r in out:
        exp = np.mean(np.exp(-(((r.x - np.array(vals)) / h) ** 2) / 2)) / (h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(exp)


def test_kernel_density_is_null_for_constant_single_or_no_values(spark):
    for rows in ([(3.0,), (3.0,), (None,)], [(7.0,)], [(None,)]):
        df = spark.createDataFrame(rows, "v double")
        out = profile.kernel_density(df, "v", points=4).orderBy("point").collect()
        assert [r.point for r in out] == [0, 1, 2, 3]
        assert all(r.density is None for r in out)


def test_share_rows_sum_to_one(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (1, "b"), (2, "a")], "SK_ID_CURR long, c string")
    out = credit.category_shares_long(df, "SK_ID_CURR", {"c": ["a", "b"]}).toPandas()
    sums = out.groupby("SK_ID_CURR").share.sum()
    assert np.allclose(sums.values, 1.0)
    assert len(out) == 6


def test_results_do_not_depend_on_partitioning(spark, sf01):
    a = runs.normalized_rank_from(runs.distinct_rows(spark.read.parquet(f"{sf01}/run_predictions.parquet"))).toPandas()
    b = runs.normalized_rank_from(
        runs.distinct_rows(spark.read.parquet(f"{sf01}/run_predictions.parquet").repartition(13))
    ).toPandas()
    key = ["file_name", "SK_ID_CURR"]
    pd.testing.assert_frame_equal(a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True))


def test_approximate_median_rank_is_within_the_sketch_error(spark, sf01):
    got = credit.approx_org_income_median(spark, sf01).toPandas().set_index("organization_type")
    base = credit.application_base(spark, sf01).select("ORGANIZATION_TYPE", "AMT_INCOME_TOTAL").toPandas()
    base = base.dropna(subset=["ORGANIZATION_TYPE"])
    assert set(got.index) == set(base.ORGANIZATION_TYPE)
    for org, part in base.groupby("ORGANIZATION_TYPE"):
        vals = np.sort(part.AMT_INCOME_TOTAL.dropna().astype(float).values)
        row = got.loc[org]
        assert row.n == len(vals)
        if len(vals) == 0:
            assert pd.isna(row.approx_median)
            continue
        slack = math.ceil(len(vals) / 10000)
        lo = vals[max(0, (len(vals) - 1) // 2 - slack)]
        hi = vals[min(len(vals) - 1, len(vals) // 2 + slack)]
        assert lo <= row.approx_median <= hi
        assert row.approx_median in set(vals)


def test_running_totals_match_numpy_on_many_values(spark):
    import numpy as np

    got = average_rank(spark.range(1_000_000).select(F.pmod(F.xxhash64("id"), F.lit(700_001)).alias("v")), [], "v").toPandas()
    n = got.sort_values("v")["ties"].to_numpy()
    assert n.sum() == 1_000_000
    assert np.array_equal(got.sort_values("v")["rank"].to_numpy(), n.cumsum() - n + (n + 1) / 2)


def test_histogram_puts_edge_values_by_the_reported_edges(spark):
    import numpy as np

    from tabloom.operators.profile import histogram

    lo, hi = 61.3, 326.7
    values = np.unique([lo + b * ((hi - lo) / 100) for b in range(100)] + [hi])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = histogram(df, ["x"]).toPandas().sort_values("bin")
    for row in got.itertuples():
        inside = (values >= row.lower) & ((values < row.upper) | (row.bin == 99))
        assert row.count == inside.sum(), row.bin


def test_correlation_ignores_outliers_outside_the_pair(spark):
    from tabloom.operators.profile import correlation_pairs

    rows = [(float(i), 2.0 * i, 5.0) for i in range(1, 6)] + [(-1e9, None, None), (1e12, None, 7.0)]
    got = correlation_pairs(spark.createDataFrame(rows, "x double, y double, z double").repartition(3), ["x", "y", "z"])
    found = {(r.feature_a, r.feature_b): r["corr"] for r in got.collect()}
    assert abs(found["x", "y"] - 1.0) < 1e-12
    assert found["y", "z"] is None  # constant where both are present


def test_category_shares_have_no_limit_on_values(spark):
    from tabloom.plans.credit import category_shares_long

    df = spark.range(12_000).select((F.col("id") % 2).alias("k"), F.concat(F.lit("v"), "id").alias("c"))
    got = category_shares_long(df, "k", ["c"])
    assert got.count() == 2 * 12_001
    assert abs(got.agg(F.sum("share")).first()[0] - 2.0) < 1e-9


def test_stack_uses_both_files_of_a_run(spark):
    import pytest

    from tabloom.plans.runs import linear_stack_from

    def rows(kind, run, files):
        return [
            (f"{f}", k, float(k % 2) if kind == "oof" else 0.1 * j + k % 3, (k % 2) * 0.5 + 0.1 * ((k * (j + 2)) % 5), kind, run)
            for j, f in enumerate(files)
            for k in range(30)
        ]

    schema = "file_name string, SK_ID_CURR long, TARGET double, PREDICTION double, kind string, run_name string"
    both = rows("oof", "a", ["o1", "o2"]) + rows("test", "a", ["t1", "t2"])
    assert linear_stack_from(spark.createDataFrame(both, schema)).count() == 30
    with pytest.raises(ValueError, match="runs"):
        linear_stack_from(spark.createDataFrame(rows("oof", "a", ["o1", "o2"]) + rows("test", "a", ["t1"]), schema))


def test_formula_model_matches_numpy_with_a_level_absent_from_a_fold(spark, sf001):
    import numpy as np
    import pandas as pd

    from tabloom.plans import cars
    from tabloom.sources.cars import typed_listings

    typed = typed_listings(spark, sf001)
    label, cats, nums = cars.parse_formula(cars.DEFAULT_FORMULA)
    frame = cars.modelling_frame(typed).dropna(subset=[label, *cats, *nums]).toPandas()
    coded = pd.get_dummies(frame[cats].astype(str), drop_first=True).astype(float)
    x = np.column_stack([np.ones(len(frame)), coded, frame[nums].astype(float)])
    y = frame[label].to_numpy(float)
    got = cars.cv_ols_formula_from(typed).filter("kind = 'oof'").toPandas().set_index("listing_id")["prediction"]
    for fold in range(1, 6):
        fit = ((frame.split == "train") & (frame.fold != fold)).to_numpy()
        used = np.ptp(x[fit], axis=0) > 0
        used[0] = True
        weights = np.linalg.lstsq(x[fit][:, used], y[fit], rcond=None)[0]
        held = ((frame.split == "train") & (frame.fold == fold)).to_numpy()
        expected = x[held][:, used] @ weights
        assert np.allclose(got.loc[frame.listing_id[held]], expected, rtol=1e-4, atol=1), fold
