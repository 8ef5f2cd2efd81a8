"""Column profiles: missing values, value counts, histograms, densities, correlations.

Profiles read each row once and return one row per column, value, bin or
column pair; only those small per-column results are ever collected.
Wide profiles unpivot with ``explode(array(struct(...)))`` so one aggregation
covers every column; pairwise statistics are summed per partition with NumPy
inside ``mapInArrow`` and combined by a grouped sum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), value_type: str = "string") -> DataFrame:
    """Long ``(keep..., feature, value)`` rows; values cast to one type first."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value")) for c in columns]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_kv")).select(*keep, "_kv.feature", "_kv.value")


def null_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, missing, ratio)`` for columns with at least one NULL, most missing first."""
    cols = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("missing")) for c in cols])).alias("kv"),
    ).select("kv.column", F.col("kv.missing").cast("bigint").alias("missing"), "_rows")
    return (
        long.filter(F.col("missing") > 0)
        .select("column", "missing", (F.col("missing") / F.col("_rows")).alias("ratio"))
        .orderBy(F.col("missing").desc(), F.col("column").asc())
    )


def missing_fractions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, missing_fraction)`` for every column, in one aggregation."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").alias("m")) for c in columns])).alias("kv"),
    ).select("kv.feature", (F.col("kv.m") / F.col("_rows")).alias("missing_fraction"))


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, n_unique)``: distinct non-NULL values per column, as exact text.

    Unpivot to text, de-duplicate ``(feature, value)`` (partially aggregated,
    so a hot value collapses map-side), then count per feature.
    """
    long = unpivot(df, columns)
    per = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.lit(1).alias("_x"))
    counts = per.groupBy("feature").agg(F.count(F.lit(1)).cast("bigint").alias("n_unique"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(counts, "feature", "left").select(
        "feature", F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique")
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature, value, count)`` per distinct value, NULL included, exact text."""
    return unpivot(df, columns).groupBy("feature", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def equal_width_bins(values: DataFrame, bins: int = 100, lo_col: str = "lo", hi_col: str = "hi") -> Column:
    """Bin index of ``value`` between per-feature ``lo`` and ``hi``; the maximum goes last.

    The quotient may round across an edge, so it is held against the edges
    ``lo + b * w`` that the histogram reports.
    """
    value, lo = F.col("value"), F.col(lo_col)
    w = (F.col(hi_col) - lo) / bins
    near = F.floor((value - lo) / w)
    raw = near - (value < lo + near * w).cast("int") + (value >= lo + (near + 1) * w).cast("int")
    return F.when(F.col(hi_col) == F.col(lo_col), F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 100) -> DataFrame:
    """``(feature, bin, lower, upper, count)`` for every bin of every column with values.

    Per-column min and max come from one aggregation (one small row per column,
    broadcast: the column count is fixed by the schema); empty bins get 0.
    """
    long = unpivot(df, columns, value_type="double").filter(F.col("value").isNotNull())
    stats = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    binned = long.join(F.broadcast(stats), "feature").select("feature", equal_width_bins(long, bins).alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("feature", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * w).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def kernel_density(df: DataFrame, column: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on a regular grid, Scott bandwidth ``s * n^(-1/5)``.

    The grid spans ``min - 3h .. max + 3h``. A first aggregation gives the
    count, deviation and range (one row, brought to the driver as five
    numbers); a second holds one kernel sum per grid point, so every value is
    read once, rows are never multiplied by the grid, and each partition
    ships a single row of partial sums. Density is NULL when fewer than two
    values or ``s = 0``.
    """
    vals = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull())
    st = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("mn"), F.max("v").alias("mx")
    ).first()
    n, s, mn, mx = st["n"], st["s"], st["mn"], st["mx"]
    h = s * n ** -0.2 if s is not None else None
    lo = mn - 3 * (h or 0.0) if mn is not None else None
    step = (mx - mn + 6 * (h or 0.0)) / (points - 1) if mn is not None else None
    point = F.col("point")
    x = F.lit(lo).cast("double") + point * F.lit(step).cast("double")
    if n < 2 or not s:
        return df.sparkSession.range(points).select(
            F.col("id").cast("int").alias("point"),
            (F.lit(lo).cast("double") + F.col("id") * F.lit(step).cast("double")).alias("x"),
            F.lit(None).cast("double").alias("density"),
        )
    v = F.col("v")
    sums = vals.agg(*[F.sum(F.exp(-F.pow((F.lit(lo + i * step) - v) / F.lit(h), 2) / 2)).alias(f"k{i}") for i in range(points)])
    norm = h * math.sqrt(2 * math.pi) * n
    return sums.select(F.posexplode(F.array(*[F.col(f"k{i}") for i in range(points)])).alias("point", "ksum")).select(
        point.cast("int"), x.alias("x"), (F.col("ksum") / F.lit(norm)).alias("density")
    )


# ---------------------------------------------------------------------------
# Pairwise moments


# Per ordered pair (i, j), over the rows where both are present: count, means, sums of
# squared deviations of i and of j, sum of their products, and the extremes of i and of j.
MOMENTS = ["n", "mean_a", "mean_b", "m2_a", "m2_b", "co", "min_a", "max_a", "min_b", "max_b"]


def merge_moments(parts: np.ndarray) -> np.ndarray:
    """Merge moments along the first axis; the last axis holds ``MOMENTS``.

    Deviations are moved to the common means, so large values elsewhere in a
    column cost no precision.
    """
    n, ma, mb, va, vb, co = (parts[..., k] for k in range(6))
    total = n.sum(axis=0)
    count = np.maximum(total, 1)
    mean_a, mean_b = (n * ma).sum(axis=0) / count, (n * mb).sum(axis=0) / count
    da, db = ma - mean_a, mb - mean_b
    merged = [total, mean_a, mean_b, (va + n * da * da).sum(axis=0), (vb + n * db * db).sum(axis=0), (co + n * da * db).sum(axis=0)]
    extremes = [getattr(parts[..., k], "min" if k % 2 == 0 else "max")(axis=0) for k in range(6, 10)]
    return np.stack([*merged, *extremes], axis=-1)


def _batch_moments(x: np.ndarray) -> np.ndarray:
    """``MOMENTS`` of every ordered pair of columns of one batch; NaN is missing."""
    present, p = ~np.isnan(x), x.shape[1]
    out = np.zeros((p, p, len(MOMENTS)))
    for j in range(p):
        rows = present[:, j]
        a, both, b = x[rows], present[rows], x[rows, j][:, None]
        n = both.sum(axis=0)
        count = np.maximum(n, 1)
        mean_a, mean_b = np.where(both, a, 0).sum(axis=0) / count, np.where(both, b, 0).sum(axis=0) / count
        da, db = np.where(both, a - mean_a, 0), np.where(both, b - mean_b, 0)
        low = [np.where(both, v, np.inf).min(axis=0, initial=np.inf) for v in (a, b)]
        high = [np.where(both, v, -np.inf).max(axis=0, initial=-np.inf) for v in (a, b)]
        parts = [n, mean_a, mean_b, (da * da).sum(0), (db * db).sum(0), (da * db).sum(0), low[0], high[0], low[1], high[1]]
        out[:, j] = np.stack(parts, axis=-1)
    return out


def _moment_partitions(p: int):
    def run(batches):
        total = None
        for b in batches:
            if b.num_rows:
                x = np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype("float64") for i in range(p)])
                new = _batch_moments(x)
                total = new if total is None else merge_moments(np.stack([total, new]))
        if total is not None:
            i, j = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
            columns = [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32())]
            columns += [pa.array(total[..., k].ravel()) for k in range(len(MOMENTS))]
            columns.append(pa.array(np.full(p * p, TaskContext.get().partitionId() // MERGED_TASKS), pa.int32()))
            yield pa.RecordBatch.from_arrays(columns, names=["i", "j", *MOMENTS, "part"])

    return run


def _merged_group(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per ``j`` of the partitions' moments for one ``i``."""
    rows = rows.sort_values("j", kind="stable")
    others = rows["j"].unique()
    parts = rows[MOMENTS].to_numpy().reshape(len(others), -1, len(MOMENTS)).swapaxes(0, 1)
    out = pd.DataFrame(merge_moments(parts), columns=MOMENTS)
    out.insert(0, "i", rows["i"].iloc[0])
    out.insert(1, "j", others)
    out["part"] = rows["part"].iloc[0]
    return out


MOMENT_SCHEMA = "i int, j int, " + ", ".join(f"{m} double" for m in MOMENTS) + ", part int"
#: Tasks whose moments are merged with each other first, so that no group gets a row from every task.
MERGED_TASKS = 512


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Moments over rows where both columns are present, for every ordered pair.

    Returns ``(feature_a, feature_b, i, j, n, mean_a, mean_b, var_a, var_b, cov,
    constant_a, constant_b)`` with population moments over the pairwise-complete
    rows. Each task sends one small row per pair, so the row count never meets a
    single task.
    """
    cols = list(columns)
    # NULL becomes NaN only inside the tasks, where NumPy masks it.
    filled = df.select(
        *[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(f"c{i}") for i, c in enumerate(cols)]
    )
    merged = (
        filled.mapInArrow(_moment_partitions(len(cols)), MOMENT_SCHEMA)
        .groupBy("i", "part")
        .applyInPandas(_merged_group, MOMENT_SCHEMA)
        .groupBy("i")
        .applyInPandas(_merged_group, MOMENT_SCHEMA)
    )
    names = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, name string")
    n = F.col("n")
    return (
        merged.join(F.broadcast(names.withColumnRenamed("name", "feature_a")), "i")
        .join(F.broadcast(names.withColumnRenamed("i", "j").withColumnRenamed("name", "feature_b")), "j")
        .select(
            "feature_a",
            "feature_b",
            "i",
            "j",
            n.cast("bigint").alias("n"),
            F.when(n > 0, F.col("mean_a")).alias("mean_a"),
            F.when(n > 0, F.col("mean_b")).alias("mean_b"),
            F.try_divide("m2_a", n).alias("var_a"),
            F.try_divide("m2_b", n).alias("var_b"),
            F.try_divide("co", n).alias("cov"),
            (F.col("min_a") >= F.col("max_a")).alias("constant_a"),
            (F.col("min_b") >= F.col("max_b")).alias("constant_b"),
        )
    )


def pearson(moments: DataFrame) -> Column:
    """Correlation from pairwise moments; NULL under two rows or a constant side."""
    va, vb = F.col("var_a"), F.col("var_b")
    constant = F.col("constant_a") | F.col("constant_b")
    r = F.col("cov") / F.sqrt(va * vb)
    return F.when((F.col("n") >= 2) & ~constant, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(feature_a, feature_b, i, j, corr, n_pairs)`` for every ordered pair."""
    m = pairwise_moments(df, columns)
    return m.select("feature_a", "feature_b", "i", "j", pearson(m).alias("corr"), F.col("n").alias("n_pairs"))


def trend_lines(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Least-squares line of ``target`` on each feature over pairwise-complete rows."""
    m = pairwise_moments(df, [*features, target]).filter(
        (F.col("feature_b") == target) & (F.col("feature_a") != target)
    )
    va = F.col("var_a")
    ok = (F.col("n") >= 2) & ~F.col("constant_a")
    slope = F.col("cov") / va
    r = pearson(m)
    return m.select(
        F.col("feature_a").alias("feature"),
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("mean_b") - slope * F.col("mean_a")).alias("intercept"),
        F.when(ok, r * r).alias("r2"),
    )
