"""Comparison of Spark results with DuckDB statements over the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd


def duckdb_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per table of ``base_dir``."""
    con = duckdb.connect()
    for p in sorted(Path(base_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(
    got: pd.DataFrame,
    want: pd.DataFrame,
    key: list[str] | None,
    rel: float = 1e-6,
    abs_: float = 1e-8,
) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    sort_by = key or list(got.columns)

    def order(df):
        keys = df[sort_by].apply(lambda col: col.map(lambda v: (v is None or (isinstance(v, float) and math.isnan(v)), str(v) if not isinstance(v, (int, float)) else v)))
        idx = sorted(range(len(df)), key=lambda i: tuple(keys.iloc[i]))
        return df.iloc[idx].reset_index(drop=True)

    g, w = order(got), order(want)
    bad = []
    for c in got.columns:
        for i in range(len(g)):
            if not _same(g.at[i, c], w.at[i, c], rel, abs_):
                bad.append((c, i, g.at[i, c], w.at[i, c], {k: g.at[i, k] for k in sort_by}))
                break
    assert not bad, bad[:10]


def check_against_sql(df, sql: str, base_dir: str, key: list[str] | None, rel=1e-6, abs_=1e-8) -> None:
    want = duckdb_over(base_dir).sql(sql).df()
    got = df.toPandas()
    assert_frames_match(got, want, key, rel, abs_)
