"""Values of the credit feature blocks on small tables with results worked out by hand."""

import pandas as pd
import pytest

from tabloom.plans import credit

LOAN_COLUMNS = (
    "SK_ID_CURR long, NAME_CONTRACT_STATUS string, AMT_ANNUITY double, AMT_APPLICATION double, AMT_CREDIT double, "
    "AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, HOUR_APPR_PROCESS_START int, RATE_DOWN_PAYMENT double, "
    "DAYS_DECISION int, CNT_PAYMENT double"
)


def by_applicant(df):
    return {r.SK_ID_CURR: r.asDict() for r in df.collect()}


def test_earlier_applications_by_outcome(spark):
    def loan(applicant, status, annuity, asked, given, payments):
        return (applicant, status, annuity, asked, given, None, asked, 10, None, -5, payments)

    rows = [
        loan(1, "Approved", 10.0, 100.0, 200.0, 12.0),
        loan(1, "Refused", 30.0, 300.0, 300.0, 24.0),
        loan(1, "Canceled", 999.0, 999.0, 1.0, 99.0),
        loan(2, "Refused", 5.0, 50.0, 100.0, None),
        loan(9, "Approved", 1.0, 1.0, 1.0, 1.0),
    ]
    known = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long")
    out = by_applicant(credit.previous_features_from(spark.createDataFrame(rows, LOAN_COLUMNS), known))
    assert set(out) == {1, 2}
    assert (out[1]["PREV_AMT_ANNUITY_MAX"], out[1]["PREV_AMT_ANNUITY_MEAN"]) == (30.0, 20.0)
    assert (out[1]["APPROVED_AMT_ANNUITY_MEAN"], out[1]["REFUSED_AMT_ANNUITY_MEAN"]) == (10.0, 30.0)
    assert out[1]["PREV_APP_CREDIT_PERC_MEAN"] == 0.75
    assert out[1]["PREV_CNT_PAYMENT_SUM"] == 36.0
    assert out[1]["PREV_NAME_CONTRACT_STATUS_Approved_MEAN"] == 0.5
    # Without an approved application its statistics are missing, not zero.
    assert out[2]["APPROVED_AMT_ANNUITY_MEAN"] is None and out[2]["APPROVED_CNT_PAYMENT_SUM"] is None
    assert out[2]["REFUSED_CNT_PAYMENT_SUM"] == 0.0
    assert out[2]["PREV_NAME_CONTRACT_STATUS_Approved_MEAN"] == 0.0


def test_credits_with_and_without_monthly_balances(spark):
    measured = [c for c in credit.BUREAU_SPEC if not c.startswith("MONTHS_")]
    columns = ["SK_ID_CURR long", "SK_ID_BUREAU long", "CREDIT_ACTIVE string", *(f"{c} double" for c in measured)]

    def loan(number, state, days, amount):
        given = {"DAYS_CREDIT": days, "AMT_CREDIT_SUM": amount}
        return (1, number, state, *(given.get(c) for c in measured))

    bureau = spark.createDataFrame([loan(10, "Active", -10.0, 100.0), loan(11, "Closed", -30.0, 300.0)], ", ".join(columns))
    months = [(10, 0, "0"), (10, -1, "C"), (12, -7, "C")]
    balance = spark.createDataFrame(months, "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    (out,) = by_applicant(credit.bureau_features_from(bureau, balance)).values()
    assert (out["BURO_AMT_CREDIT_SUM_SUM"], out["ACTIVE_AMT_CREDIT_SUM_SUM"], out["CLOSED_AMT_CREDIT_SUM_SUM"]) == (400.0, 100.0, 300.0)
    assert out["BURO_DAYS_CREDIT_VAR"] == pytest.approx(200.0)
    assert (out["BURO_MONTHS_BALANCE_SIZE_MEAN"], out["BURO_MONTHS_BALANCE_SIZE_SUM"]) == (2.0, 2.0)
    assert (out["ACTIVE_MONTHS_BALANCE_MIN_MIN"], out["ACTIVE_MONTHS_BALANCE_MAX_MAX"]) == (-1.0, 0.0)
    assert out["CLOSED_MONTHS_BALANCE_SIZE_MEAN"] is None and out["CLOSED_MONTHS_BALANCE_SIZE_SUM"] == 0.0
    assert out["BURO_CREDIT_ACTIVE_Active_MEAN"] == 0.5
    # Shares of months are averaged over the credits that have months.
    assert out["BURO_STATUS_C_MEAN"] == 0.5


def test_card_balances(spark):
    rows = [(7, 1, -1, 10.0, "Active"), (7, 1, -2, 30.0, "Completed"), (8, 2, -1, None, None)]
    cards = spark.createDataFrame(
        rows, "SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, AMT_BALANCE double, NAME_CONTRACT_STATUS string"
    )
    out = by_applicant(credit.credit_card_features_from(cards))
    assert [out[1][f"CC_AMT_BALANCE_{f}"] for f in ("MAX", "MEAN", "SUM", "VAR")] == [30.0, 20.0, 40.0, pytest.approx(200.0)]
    assert (out[1]["CC_NAME_CONTRACT_STATUS_Active_SUM"], out[1]["CC_COUNT"]) == (1.0, 2)
    assert [out[2][f"CC_AMT_BALANCE_{f}"] for f in ("MAX", "MEAN", "SUM", "VAR")] == [None, None, 0.0, None]
    assert out[2]["CC_NAME_CONTRACT_STATUS_nan_MEAN"] == 1.0


def test_feature_matrix_has_each_applicant_once_with_the_values_of_its_blocks(spark, sf001):
    def table(name):
        return pd.read_parquet(f"{sf001}/{name}.parquet")

    wanted = ["SK_ID_CURR", "CC_COUNT", "BURO_AMT_CREDIT_SUM_SUM", "POS_COUNT"]
    got = credit.feature_matrix(spark, sf001).select(wanted).toPandas().set_index("SK_ID_CURR").sort_index()
    applicants = pd.concat([table("application_train"), table("application_test")])["SK_ID_CURR"]
    assert list(got.index) == sorted(applicants)
    want = pd.DataFrame(
        {
            "CC_COUNT": table("credit_card_balance").groupby("SK_ID_CURR").size(),
            "BURO_AMT_CREDIT_SUM_SUM": table("bureau").groupby("SK_ID_CURR")["AMT_CREDIT_SUM"].sum(),
            "POS_COUNT": table("pos_cash_balance").groupby("SK_ID_CURR").size(),
        }
    ).reindex(got.index)
    pd.testing.assert_frame_equal(got.astype(float), want.astype(float), check_names=False)


def test_applicants_as_binary_codes(spark, sf001):
    base = credit.application_base(spark, sf001).toPandas().set_index("SK_ID_CURR")
    got = credit.applicant_matrix(spark, sf001)
    assert [n for n, kind in got.dtypes if kind == "string"] == ["_type"]
    got = got.toPandas().set_index("SK_ID_CURR").loc[base.index]
    for column in ("NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "ORGANIZATION_TYPE"):
        filled = base[column].fillna("__unknown__")
        codes = {v: i + 1 for i, v in enumerate(sorted(filled.unique()))}
        width = len(codes).bit_length()
        bits = got[[f"{column}_{b}" for b in range(width)]].astype(str).agg("".join, axis=1)
        assert (bits == filled.map(lambda v: format(codes[v], f"0{width}b"))).all()
        assert f"{column}_{width}" not in got
    features = credit.application_features(spark, sf001).toPandas().set_index("SK_ID_CURR").loc[base.index]
    pd.testing.assert_series_equal(got["NEW_INC_BY_ORG"], features["NEW_INC_BY_ORG"])
    pd.testing.assert_series_equal(got["AMT_CREDIT"], base["AMT_CREDIT"])


def test_unknown_encoding_is_refused(spark, sf001):
    with pytest.raises(ValueError):
        credit.applicant_matrix(spark, sf001, "hashed")
