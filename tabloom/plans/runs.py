"""Jobs over saved model runs: prediction files and feature importances.

``run_predictions`` stacks the rows of earlier runs' prediction files, tagged by
``file_name``; ``run_importances`` holds per-fold feature importances per run.
These jobs score, rank, blend and stack those runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.operators import metrics
from tabloom.operators.logistic import fit_logistic
from tabloom.operators.models import materialize
from tabloom.operators.ranking import average_rank, cumulative_share as cumulative_share_of, ordered_running_totals
from tabloom.operators.splits import stratified_folds
from tabloom.sources.predictions import (
    encoded_score,
    file_kind,
    output_dir,
    read_csv_folders,
    run_name,
    write_csv_per_value,
    write_gzip_csv,
    written_at,
)
from tabloom.sources.tables import read_table

KEY = "SK_ID_CURR"
FILE = "file_name"


def distinct_rows(predictions: DataFrame) -> DataFrame:
    """Prediction rows with exact repeats counted once, tagged with file kind and run."""
    return predictions.select(FILE, KEY, "TARGET", "PREDICTION").distinct().withColumns(
        {"kind": file_kind(FILE), "run_name": run_name(FILE)}
    )


def oof_rows(predictions: DataFrame) -> DataFrame:
    return distinct_rows(predictions).filter(F.col("kind") == "oof")


def test_rows(predictions: DataFrame) -> DataFrame:
    return distinct_rows(predictions).filter(F.col("kind") == "test")


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_predictions")


# ---------------------------------------------------------------------------
# Listing files


def load_run_predictions_from(predictions: DataFrame) -> DataFrame:
    """One row per saved file: kind, run, encoded score, write minute and size."""
    per_file = predictions.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(KEY).alias("n_applicants")
    )
    return per_file.select(
        FILE,
        file_kind(FILE).alias("kind"),
        run_name(FILE).alias("run_name"),
        encoded_score(FILE).alias("score"),
        written_at(FILE).alias("written_at"),
        F.col("n_rows").cast("bigint"),
        F.col("n_applicants").cast("bigint"),
    )


def load_run_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_run_predictions_from(_predictions(spark, base_dir))


# ---------------------------------------------------------------------------
# Ranks and blends


def ranked_value(rows: DataFrame) -> DataFrame:
    """The value a file is ranked on: its score for out-of-fold files, else TARGET."""
    return rows.withColumn(
        "value",
        F.when(F.col("kind") == "oof", F.col("PREDICTION")).when(F.col("kind") == "test", F.col("TARGET")),
    )


def normalized_rank_from(rows: DataFrame) -> DataFrame:
    """``rank_norm`` per (file, applicant): averaged ascending rank / file rows.

    NULL values stay NULL and still count in the file's row count.
    """
    valued = ranked_value(rows)
    n = valued.groupBy(FILE).agg(F.count(F.lit(1)).alias("_n"))
    # Materialised, so that the join on it stands alone and a score of very many rows is split.
    ranks = materialize(average_rank(valued, [FILE], "value"))
    return (
        valued.join(ranks, [FILE, "value"], "left")
        .join(n, FILE)
        .select(FILE, KEY, (F.col("rank") / F.col("_n")).alias("rank_norm"))
    )


def normalized_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_rank_from(distinct_rows(_predictions(spark, base_dir)))


def rank_blend_from(rows: DataFrame, files: Sequence[str] | None = None) -> DataFrame:
    """Mean normalised rank per applicant over the chosen submission files."""
    chosen = rows.filter(F.col("kind") == "test")
    if files is not None:
        chosen = chosen.filter(F.col(FILE).isin(list(files)))
    ranks = normalized_rank_from(chosen)
    return ranks.groupBy(KEY).agg(F.avg("rank_norm").alias("TARGET"))


def run_rank_blend(
    spark: SparkSession, base_dir: str, files: Sequence[str] | None = None, out_path: str | None = None
) -> DataFrame:
    """Blend the submissions by rank and write the blend as gzip CSV (``SK_ID_CURR,TARGET``)."""
    blend = materialize(rank_blend_from(distinct_rows(_predictions(spark, base_dir)), files))
    write_gzip_csv(blend.select(KEY, "TARGET"), out_path or output_dir(spark, "rank-blend"))
    return blend


def mean_blend_from(rows: DataFrame) -> DataFrame:
    """Unweighted mean of the submission scores per applicant."""
    return rows.filter(F.col("kind") == "test").groupBy(KEY).agg(F.avg("TARGET").alias("TARGET"))


def mean_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    return mean_blend_from(distinct_rows(_predictions(spark, base_dir)))


def file_names(rows: DataFrame, kind: str) -> list[str]:
    """Sorted names of the files of one kind (one row per file, never per data row)."""
    return sorted(r[FILE] for r in rows.filter(F.col("kind") == kind).select(FILE).distinct().collect())


def align_predictions_from(rows: DataFrame) -> DataFrame:
    """Out-of-fold scores side by side per applicant: ``target_i`` for file i by name.

    One pivot aggregation with the file list given, plus the label (the largest
    when files disagree). Missing files give NULL.
    """
    oof = rows.filter(F.col("kind") == "oof")
    names = file_names(rows, "oof")
    wide = oof.groupBy(KEY).pivot(FILE, names).agg(F.max("PREDICTION"))
    label = oof.groupBy(KEY).agg(F.max("TARGET").cast("double").alias("TARGET"))
    return label.join(wide, KEY).select(
        KEY, "TARGET", *[F.col(f"`{n}`").cast("double").alias(f"target_{i}") for i, n in enumerate(names)]
    )


def align_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return align_predictions_from(distinct_rows(_predictions(spark, base_dir)))


# ---------------------------------------------------------------------------
# Scores of out-of-fold files


def rmse_from(rows: DataFrame) -> DataFrame:
    oof = rows.filter(F.col("kind") == "oof")
    return metrics.rmse(oof, [FILE], "TARGET", "PREDICTION")


def rmse(spark: SparkSession, base_dir: str) -> DataFrame:
    return rmse_from(distinct_rows(_predictions(spark, base_dir)))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    oof = oof_rows(_predictions(spark, base_dir))
    return metrics.roc_auc(oof, [FILE], "TARGET", "PREDICTION")


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    oof = oof_rows(_predictions(spark, base_dir))
    return metrics.roc_points(oof, [FILE], "TARGET", "PREDICTION")


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    oof = oof_rows(_predictions(spark, base_dir))
    return metrics.precision_recall_points(oof, [FILE], "TARGET", "PREDICTION")


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    oof = oof_rows(_predictions(spark, base_dir))
    return metrics.average_precision(oof, [FILE], "TARGET", "PREDICTION")


def fold_score_summary_from(oof: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Pooled AUC and the mean and population deviation of per-fold AUCs per file.

    Folds are stratified by label within each file; a fold missing a class is
    left out of the fold statistics.
    """
    valid = metrics.binary_rows(oof, "TARGET", "PREDICTION")
    folds = stratified_folds(valid, KEY, "TARGET", k, seed, by=[FILE])
    with_fold = valid.join(folds.select(FILE, KEY, "fold"), [FILE, KEY])
    per_fold = metrics.roc_auc(with_fold, [FILE, "fold"], "TARGET", "PREDICTION")
    fold_stats = per_fold.groupBy(FILE).agg(
        F.avg("auc").alias("fold_auc_mean"), F.stddev_pop("auc").alias("fold_auc_std")
    )
    pooled = metrics.roc_auc(oof, [FILE], "TARGET", "PREDICTION").select(FILE, F.col("auc").alias("pooled_auc"))
    return pooled.join(fold_stats, FILE, "left").select(FILE, "pooled_auc", "fold_auc_mean", "fold_auc_std")


def fold_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return fold_score_summary_from(oof_rows(_predictions(spark, base_dir)))


def write_oof_files_from(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write each out-of-fold file's distinct rows as a gzip CSV folder named after it.

    Returns ``(file_name, n_written)`` counted by reading the folders back.
    """
    oof = rows.filter(F.col("kind") == "oof").select(
        FILE, KEY, F.col("TARGET").cast("bigint").alias("TARGET"), "PREDICTION"
    )
    names = file_names(rows, "oof")
    written = write_csv_per_value(oof, FILE, names, out_dir)
    back = read_csv_folders(
        rows.sparkSession, list(written.values()), "SK_ID_CURR bigint, TARGET bigint, PREDICTION double"
    )
    return back.groupBy(F.col("folder").alias(FILE)).agg(F.count(F.lit(1)).cast("bigint").alias("n_written"))


def write_oof_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or output_dir(spark, "oof-files")
    return write_oof_files_from(distinct_rows(_predictions(spark, base_dir)), out)


# ---------------------------------------------------------------------------
# Stacking


def _by_file(rows: DataFrame, kind: str, value: str) -> tuple[DataFrame, list[str]]:
    """One row per applicant present in every file of a kind, one column per file.

    Files are ordered by run name, then file name. Returns the run of each column, too.
    """
    part = rows.filter((F.col("kind") == kind) & F.col("run_name").isNotNull())
    files = sorted((r["run_name"], r[FILE]) for r in part.select("run_name", FILE).distinct().collect())
    wide = part.groupBy(KEY).pivot(FILE, [name for _, name in files]).agg(
        F.first(value, ignorenulls=True).alias("v"), F.count(F.lit(1)).alias("c")
    )
    present = F.lit(True)
    for _, name in files:
        present = present & (F.col(f"`{name}_c`") > 0)
    cols = [F.col(f"`{name}_v`").cast("double").alias(f"x{i}") for i, (_, name) in enumerate(files)]
    return wide.filter(present).select(KEY, *cols), [run for run, _ in files]


def _check_runs(trained: list[str], scored: list[str]) -> None:
    """A stack's weights belong to runs, so both kinds need the same ones in the same number."""
    if trained != scored:
        raise ValueError(f"out-of-fold files are of runs {trained}, test files of {scored}")


def linear_stack_from(rows: DataFrame) -> DataFrame:
    """Least-squares stack: label on out-of-fold scores per run, applied to test scores."""
    train, runs = _by_file(rows, "oof", "PREDICTION")
    labels = rows.filter(F.col("kind") == "oof").groupBy(KEY).agg(F.max("TARGET").alias("label"))
    train = train.join(labels, KEY).dropna()
    feats = [f"x{i}" for i in range(len(runs))]
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(train)
    model = LinearRegression(
        featuresCol="features", labelCol="label", solver="normal", regParam=0.0, standardization=False
    ).fit(assembled)
    coef = model.coefficients.toArray()
    test, scored_runs = _by_file(rows, "test", "TARGET")
    _check_runs(runs, scored_runs)
    fitted = F.lit(float(model.intercept))
    for i, f in enumerate(feats):
        fitted = fitted + F.lit(float(coef[i])) * F.col(f)
    return test.select(KEY, fitted.alias("TARGET"))


def linear_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_stack_from(distinct_rows(_predictions(spark, base_dir)))


def log_spaced(lo: float, hi: float, n: int) -> list[float]:
    return [float(x) for x in np.logspace(np.log10(lo), np.log10(hi), n)]


def logistic_stack_from(rows: DataFrame, cs: Sequence[float] | None = None, k: int = 5) -> DataFrame:
    """L2 logistic regression on out-of-fold normalised ranks, strength by k-fold accuracy.

    ``cs`` are inverse strengths, ten from 1e-4 to 1e4 by default. Folds are stratified by label.
    """
    cs = list(cs) if cs else log_spaced(1e-4, 1e4, 10)
    ranks = materialize(normalized_rank_from(rows).join(rows.select(FILE, KEY, "kind", "run_name"), [FILE, KEY]))
    train, runs = _by_file(ranks, "oof", "rank_norm")
    labels = rows.filter(F.col("kind") == "oof").groupBy(KEY).agg(F.max("TARGET").alias("label"))
    train = materialize(train.join(labels, KEY).dropna().filter(F.col("label").isin(0, 1)))
    feats = [f"x{i}" for i in range(len(runs))]
    folds = stratified_folds(train, KEY, "label", k).select(KEY, "fold")
    fit = fit_logistic(materialize(train.join(folds, KEY)), feats, cs)
    test, scored_runs = _by_file(ranks, "test", "rank_norm")
    _check_runs(runs, scored_runs)
    return test.select(KEY, fit.probability(feats).alias("TARGET"))


def run_logistic_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    return logistic_stack_from(distinct_rows(_predictions(spark, base_dir)))


# ---------------------------------------------------------------------------
# Comparing runs


def compare_runs_from(rows: DataFrame) -> DataFrame:
    """For every two out-of-fold files, whether one ranks defaults better beyond chance.

    Both are judged on the applicants they share. A positive's place is the share of
    negatives that score less, a negative's the share of positives that score more, equal
    scores counting half. Their mean is the AUC, and the spread of the two files'
    differences gives the standard error of the difference in AUC (DeLong's test).
    """
    oof = rows.filter(F.col("kind") == "oof")
    valid = oof.filter(F.col("PREDICTION").isNotNull() & F.col("TARGET").isin(0, 1))
    saved = F.struct(F.col(FILE).alias("file"), F.col("PREDICTION").alias("score"), F.col("TARGET").alias("label"))

    def both(a: Column, b: Column) -> Column:
        label = F.greatest(a["label"], b["label"]).alias("label")
        return F.struct(a["file"].alias("file_a"), b["file"].alias("file_b"), a["score"].alias("a"), b["score"].alias("b"), label)

    def paired(items: str, of: Callable[[Column, Column], Column]) -> Column:
        def with_later(x: Column, i: Column) -> Column:
            return F.transform(F.slice(items, i + 2, F.size(items)), lambda y: of(x, y))

        return F.explode(F.flatten(F.transform(items, with_later)))

    scores = valid.groupBy(KEY).agg(F.sort_array(F.collect_list(saved)).alias("saved"))
    pairs = materialize(scores.select(paired("saved", both).alias("pair")).select("pair.*"))
    placed, pair = pairs, ["file_a", "file_b"]
    for side in ("a", "b"):
        ones = [(F.col("label") == i).cast("long").alias(name) for i, name in enumerate(("neg", "pos"))]
        totals = ordered_running_totals(pairs.select(*pair, side, *ones), pair, side, ["neg", "pos"])
        below = F.try_divide(F.col("neg_before") + F.col("neg") / 2, F.col("neg_total"))
        above = F.try_divide(F.col("pos_total") - F.col("pos_before") - F.col("pos") / 2, F.col("pos_total"))
        # Materialised, so that the join on it stands alone and a score of very many rows is split.
        places = materialize(totals.select(*pair, side, below.alias(f"{side}_below"), above.alias(f"{side}_above")))
        placed = placed.join(places, [*pair, side])
    positive = F.col("label") == 1
    counted = placed.groupBy(*pair).agg(
        F.count_if(positive).alias("n_pos"),
        F.count_if(~positive).alias("n_neg"),
        *(F.avg(F.when(positive, F.col(f"{side}_below"))).alias(f"auc_{side}") for side in ("a", "b")),
        F.var_samp(F.when(positive, F.col("a_below") - F.col("b_below"))).alias("var_pos"),
        F.var_samp(F.when(~positive, F.col("a_above") - F.col("b_above"))).alias("var_neg"),
    )
    names = oof.agg(F.sort_array(F.collect_set(FILE)).alias("files"))
    every = names.select(paired("files", lambda x, y: F.struct(x.alias("file_a"), y.alias("file_b"))).alias("pair"))
    diff = F.col("auc_a") - F.col("auc_b")
    error = F.sqrt(F.try_divide(F.col("var_pos"), F.col("n_pos")) + F.try_divide(F.col("var_neg"), F.col("n_neg")))
    return every.select("pair.*").join(counted, pair, "left").select(
        *pair,
        *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_pos", "n_neg")),
        "auc_a",
        "auc_b",
        diff.alias("auc_diff"),
        error.alias("std_error"),
        F.try_divide(diff, error).alias("z"),
    )


def compare_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare_runs_from(distinct_rows(_predictions(spark, base_dir)))


# ---------------------------------------------------------------------------
# Feature importances of saved runs


def _importances(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_importances")


def mean_importance(importances: DataFrame) -> DataFrame:
    """A feature's importance in a run: its mean over the run's fold rows."""
    return importances.groupBy("run_name", "feature").agg(F.avg("importance").alias("importance"))


def cumulative_share_from(importances: DataFrame) -> DataFrame:
    shares = cumulative_share_of(mean_importance(importances), ["run_name"], "feature", "importance")
    return shares.select(
        "run_name",
        "feature",
        F.col("position").cast("int"),
        "importance",
        F.col("normalized").alias("normalized_importance"),
        F.col("cumulative").alias("cumulative_importance"),
    )


def cumulative_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return cumulative_share_from(_importances(spark, base_dir))


def importance_cutoff_from(importances: DataFrame, threshold: float = 0.99) -> DataFrame:
    """Per run: features, and the first position whose cumulative share passes ``threshold``."""
    shares = cumulative_share_from(importances)
    return shares.groupBy("run_name").agg(
        F.lit(float(threshold)).alias("threshold"),
        F.count(F.lit(1)).cast("bigint").alias("n_features"),
        F.min(F.when(F.col("cumulative_importance") > threshold, F.col("position"))).cast("bigint").alias("n_needed"),
    )


def importance_cutoff(spark: SparkSession, base_dir: str, threshold: float = 0.99) -> DataFrame:
    return importance_cutoff_from(_importances(spark, base_dir), threshold)


def select_low_importance_from(importances: DataFrame, cumulative: float = 0.99) -> DataFrame:
    """Features past the cumulative share ``cumulative`` (strictly), per run."""
    shares = cumulative_share_from(importances)
    return shares.filter(F.col("cumulative_importance") > cumulative).select(
        "run_name", "feature", "cumulative_importance"
    )


def select_low_importance(spark: SparkSession, base_dir: str, cumulative: float = 0.99) -> DataFrame:
    return select_low_importance_from(_importances(spark, base_dir), cumulative)


def top_features_by_fold_from(importances: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` features of highest mean importance per run, with their fold rows."""
    means = mean_importance(importances)
    w = Window.partitionBy("run_name").orderBy(F.col("importance").desc(), F.col("feature").asc())
    top = means.select(
        "run_name", "feature", F.col("importance").alias("mean_importance"), F.row_number().over(w).alias("rank")
    ).filter(F.col("rank") <= n)
    return importances.join(top, ["run_name", "feature"]).select(
        "run_name", "feature", "fold", "importance", "mean_importance", F.col("rank").cast("int")
    )


def top_features_by_fold(spark: SparkSession, base_dir: str, n: int = 50) -> DataFrame:
    return top_features_by_fold_from(_importances(spark, base_dir), n)
