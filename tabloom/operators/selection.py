"""Feature selection: flag missing, single-valued, collinear and unused features.

Each selector computes per-column (or per-pair) statistics in one distributed
pass and returns them as a small DataFrame; :class:`FeatureSelector` keeps
which method flagged which feature and narrows a table by dropping them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.operators import profile

METHODS = ("missing", "single_unique", "collinear", "zero_importance", "low_importance")


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType))
    ]


def select_missing(df: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``(feature, missing_fraction, flagged)``; flagged strictly above ``threshold``."""
    m = profile.missing_fractions(df, df.columns)
    return m.select("feature", "missing_fraction", (F.col("missing_fraction") > threshold).alias("flagged"))


def select_single_unique(df: DataFrame) -> DataFrame:
    """``(feature, n_unique, flagged)``; an all-NULL column has 0 and is not flagged."""
    u = profile.distinct_counts(df, df.columns)
    return u.select("feature", "n_unique", (F.col("n_unique") == 1).alias("flagged"))


def correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of numeric columns."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    return profile.correlation_pairs(df, cols)


def select_collinear(pairs: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``(drop_feature, corr_feature, corr_value)`` for pairs i < j with ``|r| > threshold``.

    The later column of each pair is named for removal, once per earlier
    partner, even when that partner is itself flagged.
    """
    return pairs.filter((F.col("i") < F.col("j")) & (F.abs(F.col("corr")) > threshold)).select(
        F.col("feature_b").alias("drop_feature"), F.col("feature_a").alias("corr_feature"), F.col("corr").alias("corr_value")
    )


def collinear_submatrix(pairs: DataFrame, collinear: DataFrame) -> DataFrame:
    """Correlation cells between flagged features and the features they correlate with."""
    drops = collinear.select(F.col("drop_feature").alias("feature_a")).distinct()
    partners = collinear.select(F.col("corr_feature").alias("feature_b")).distinct()
    return (
        pairs.join(drops, "feature_a", "left_semi")
        .join(partners, "feature_b", "left_semi")
        .select("feature_a", "feature_b", "corr")
    )


def flagged_table(results: dict[str, DataFrame]) -> DataFrame:
    """Union of ``(feature, method)`` rows from each selector's flagged features."""
    parts = []
    for method, df in results.items():
        if "flagged" in df.columns:
            parts.append(df.filter(F.col("flagged")).select("feature", F.lit(method).alias("method")))
        elif "drop_feature" in df.columns:
            parts.append(df.select(F.col("drop_feature").alias("feature"), F.lit(method).alias("method")))
        else:
            parts.append(df.select("feature", F.lit(method).alias("method")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def removal_report(results: dict[str, DataFrame]) -> DataFrame:
    """``(feature, methods)``: distinct flagged features with the sorted flagging methods."""
    return flagged_table(results).groupBy("feature").agg(F.array_sort(F.collect_set("method")).alias("methods"))


def fraction_histogram(stats: DataFrame, value: str, stat: str, bins: int = 10) -> DataFrame:
    """Counts of features per bin of width 1/bins over [0, 1]; 1.0 falls in the last bin."""
    v = F.col(value)
    b = F.size(F.filter(F.sequence(F.lit(0), F.lit(bins - 1)), lambda k: k / float(bins) <= v)) - 1
    counted = stats.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = stats.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counted, "bin", "left").select(
        F.lit(stat).alias("stat"),
        F.col("bin").cast("int"),
        (F.col("bin") / float(bins)).alias("lower"),
        ((F.col("bin") + 1) / float(bins)).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_features"),
    )


def range_histogram(stats: DataFrame, value: str, stat: str, bins: int = 10) -> DataFrame:
    """Counts of features per equal-width bin between the smallest and largest value."""
    rng = stats.agg(F.min(value).cast("double").alias("lo"), F.max(value).cast("double").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins
    )
    v = F.col(value).cast("double")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.size(F.filter(F.sequence(F.lit(0), F.lit(bins - 1)), lambda k: F.col("lo") + k * F.col("w") <= v)) - 1
    )
    # The range is one row, joined on a constant key as a broadcast.
    with_range = stats.withColumn("_one", F.lit(1)).join(F.broadcast(rng.withColumn("_one", F.lit(1))), "_one")
    counted = with_range.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select("lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counted, "bin", "left").select(
        F.lit(stat).alias("stat"),
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_features"),
    )


class FeatureSelector:
    """Runs selectors on a feature table and remembers what each one flagged.

    Statistics stay DataFrames; only the flagged feature names (one per
    column) are collected, when a table is narrowed.
    """

    def __init__(self, data: DataFrame, keep: Sequence[str] = ()):
        self.data = data
        self.keep = list(keep)
        self.features = data.drop(*self.keep)
        self.results: dict[str, DataFrame] = {}
        self._pairs: DataFrame | None = None

    def identify_missing(self, threshold: float = 0.6) -> DataFrame:
        self.results["missing"] = select_missing(self.features, threshold)
        return self.results["missing"]

    def identify_single_unique(self) -> DataFrame:
        self.results["single_unique"] = select_single_unique(self.features)
        return self.results["single_unique"]

    def pairs(self) -> DataFrame:
        if self._pairs is None:
            self._pairs = correlations(self.features)
        return self._pairs

    def identify_collinear(self, threshold: float = 0.98) -> DataFrame:
        self.results["collinear"] = select_collinear(self.pairs(), threshold)
        return self.results["collinear"]

    def identify_with(self, method: str, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Register the flags of another selector (e.g. a model-importance one)."""
        self.results[method] = fn(self.features)
        return self.results[method]

    def check(self, methods: Sequence[str] | str = "all") -> list[str]:
        chosen = list(self.results) if methods == "all" else list(methods)
        missing = [m for m in chosen if m not in self.results]
        if missing:
            raise ValueError(f"selection methods not run yet: {missing}")
        return chosen

    def removal_report(self, methods: Sequence[str] | str = "all") -> DataFrame:
        chosen = self.check(methods)
        return removal_report({m: self.results[m] for m in chosen})

    def kept_columns(self, methods: Sequence[str] | str = "all") -> DataFrame:
        """``(feature, kept)`` for every column of the data; kept columns are never dropped."""
        chosen = self.check(methods)
        flagged = flagged_table({m: self.results[m] for m in chosen}).select("feature").distinct()
        cols = self.data.sparkSession.createDataFrame([(c, i) for i, c in enumerate(self.data.columns)], "feature string, pos int")
        out = cols.join(flagged.withColumn("_flag", F.lit(True)), "feature", "left")
        kept = F.col("_flag").isNull() | F.col("feature").isin(self.keep)
        return out.select("feature", kept.alias("kept"), "pos").orderBy("pos").drop("pos")

    def remove(self, methods: Sequence[str] | str = "all") -> DataFrame:
        """The data without the flagged columns (all rows kept)."""
        kept = [r["feature"] for r in self.kept_columns(methods).filter(F.col("kept")).collect()]
        return self.data.select(*kept)
