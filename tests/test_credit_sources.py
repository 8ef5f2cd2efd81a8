"""Raw files, the column dictionary, the instalment ledger and all selectors together."""

import datetime as dt
import random

import pytest

from tabloom.functions.columns import parsed_moment
from tabloom.plans import credit
from tabloom.sources import raw_csv


def test_csv_round_trip_keeps_texts_and_finds_types(spark, tmp_path):
    texts = [' a "b", c ', "line\nbreak\r\nmore", "é ½ \\", "XNA", None, "nan", "#", ' "', "\\"]
    rows = [
        (t, 10**15 + i if i else None, i / 4, float("inf") if i else 1e300, "Y" if i % 2 else "N", str(i), "12x", None, "5" if i else " 5")
        for i, t in enumerate(texts)
    ]
    rows += rows[:2]
    kinds = "string bigint double double string string string string string".split()
    names = ["Text, `odd`", "whole", "part", "large", "flag", "digits", "word", "none", "outer"]
    schema = ", ".join(f"c{i} {k}" for i, k in enumerate(kinds))
    raw_csv.write_csv(spark.createDataFrame(rows, schema).toDF(*names), f"{tmp_path}/t.csv")
    report = raw_csv.load_tables(spark, str(tmp_path), ["t"], f"{tmp_path}/out").collect()
    expected = ["string", "bigint", "double", "double", "boolean", "bigint", "string", "string", "string"]
    missing = [3, 2, 0, 0, 0, 0, 0, 11, 0]
    assert [tuple(r) for r in report] == [("t", n, i + 1, k, 11, m) for i, (n, k, m) in enumerate(zip(names, expected, missing))]
    loaded = spark.read.parquet(f"{tmp_path}/out/t.parquet")
    want = [(None if r[0] in ("XNA", "nan") else r[0], *r[1:4], r[4] == "Y", int(r[5]), *r[6:]) for r in rows]
    assert sorted(map(repr, map(tuple, loaded.collect()))) == sorted(map(repr, want))


def test_column_dictionary_matches_pandas(spark, odd):
    tables = {t: spark.read.parquet(f"{odd}/{t}.parquet") for t in ("bureau", "application_train", "bureau_balance")}
    texts = spark.createDataFrame(
        [("STATUS", "bureau_balance.csv", "État ½ m²"), ("STATUS", "bureau.csv", "other"), ("status", "bureau_balance.csv", "case"), ("SK_ID_CURR ", "bureau.csv", "space")],
        "Row string, Table string, Description string",
    )
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in credit.column_dictionary_from(tables, texts).collect()}
    assert len(got) == sum(len(t.columns) for t in tables.values())
    for name, table in tables.items():
        frame = table.toPandas().replace({"XNA": None, "XPA": None, "XAP": None, "nan": None})
        for c in frame.columns:
            missing = int(frame[c].isna().sum())
            text = "État ½ m²" if (name, c) == ("bureau_balance", "STATUS") else None
            assert got[name, c] == (missing, pytest.approx(missing / len(frame)), frame[c].nunique(), text)


def test_instalment_ledger_matches_a_day_by_day_sum(spark):
    draw = random.Random(6)
    maybe = lambda x, p=0.1: None if draw.random() < p else x
    rows = [
        (draw.randint(1, 5), maybe(draw.randint(1, 9)), maybe(float(draw.randint(-50, -40))), maybe(float(draw.randint(-60, -30))),
         maybe(draw.choice([0.0, 100.0, 100.3])), maybe(draw.choice([33.4, 33.3, 50.0, 100.1])))
        for _ in range(300)
    ]
    rows += rows[:20]
    schema = "SK_ID_PREV long, NUM_INSTALMENT_NUMBER long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"
    got = {tuple(r)[:2]: tuple(r)[2:] for r in credit.instalment_ledger_from(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {r[:2] for r in rows}
    for key, row in got.items():
        own = [r[2:] for r in rows if r[:2] == key]
        due_day = min((r[0] for r in own if r[0] is not None), default=None)
        due = max((r[2] for r in own if r[2] is not None), default=None)
        paid = [r for r in own if r[3] is not None]
        total = sum(r[3] for r in paid)
        days = sorted({r[1] for r in paid if r[1] is not None})
        covered = (d for d in days if due is not None and due - sum(r[3] for r in paid if r[1] is not None and r[1] <= d) < 0.0005)
        settled = next(covered, None)
        owed = None if due is None else 0.0 if due - total < 0.0005 else due - total
        late = None if settled is None or due_day is None else settled - due_day
        assert row == pytest.approx((due_day, due, len(paid), total, owed, settled, late))


def test_moments_are_read_and_bad_text_is_missing(spark):
    texts = {
        "2018-03-25 02:30:00.000001": dt.datetime(2018, 3, 25, 2, 30, 0, 1), "2018-03-25T02:30:00": dt.datetime(2018, 3, 25, 2, 30),
        "2018-02-28": dt.datetime(2018, 2, 28), "2018-02-30": None, "unknown": None, "": None, "2018": None, "now": None, "2018-01-01 25:00:00": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", parsed_moment("t")).collect()} == texts
