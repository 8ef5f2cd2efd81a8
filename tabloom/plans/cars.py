"""Car listing jobs: typed reading, profiling, encodings, splits and price models."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import boosted_trees, profile
from tabloom.operators.encode import binary_codes, category_index_long, with_binary_columns
from tabloom.operators.least_squares import Terms, fit_least_squares
from tabloom.operators.models import materialize, run_concurrently
from tabloom.operators.splits import contiguous_fold, holdout_flag, seeded_positions
from tabloom.sources.cars import CATEGORICAL, NUMERIC, typed_listings
from tabloom.sources.predictions import output_dir
from tabloom.sources.tables import read_table

ID = "listing_id"
LABEL = "price"
SEED = 42
HOLDOUT = 0.10
K = 5


def car_listings_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_listings(spark, base_dir)


def car_table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns, priced rows and mean price of the car table."""
    raw = read_table(spark, base_dir, "car_listings")
    n_columns = len(raw.columns)
    typed = typed_listings(spark, base_dir)
    return typed.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.lit(n_columns).cast("int").alias("n_columns"),
        F.count(LABEL).cast("bigint").alias("n_priced"),
        F.avg(F.col(LABEL).cast("double")).alias("mean_price"),
    )


def car_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.null_report(typed_listings(spark, base_dir))


def car_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.value_counts(typed_listings(spark, base_dir), CATEGORICAL)


def car_histogram(spark: SparkSession, base_dir: str, bins: int = 100) -> DataFrame:
    return profile.histogram(typed_listings(spark, base_dir), NUMERIC, bins)


def car_kernel_density(spark: SparkSession, base_dir: str, points: int = 100) -> DataFrame:
    return profile.kernel_density(typed_listings(spark, base_dir), LABEL, points)


def car_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = profile.correlation_pairs(typed_listings(spark, base_dir), NUMERIC)
    return pairs.select("feature_a", "feature_b", "corr", "n_pairs")


def car_trend_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = [c for c in NUMERIC if c != LABEL]
    return profile.trend_lines(typed_listings(spark, base_dir), feats, LABEL)


def car_log_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """``log(1 + price)``, NULL for a missing price or price <= -1."""
    p = F.col(LABEL)
    return typed_listings(spark, base_dir).select(
        ID, LABEL, F.when(p > -1, F.log1p(p.cast("double"))).alias("log_price")
    )


# ---------------------------------------------------------------------------
# Splits


def car_seeded_shuffle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible permutation: position by seeded hash of the id."""
    return seeded_positions(typed_listings(spark, base_dir), ID, SEED).select(ID, "position")


def priced(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col(LABEL).isNotNull())


def holdout_split_from(typed: DataFrame) -> DataFrame:
    return priced(typed).select(
        ID, F.when(holdout_flag(ID, HOLDOUT, SEED), F.lit("holdout")).otherwise(F.lit("train")).alias("split")
    )


def car_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return holdout_split_from(typed_listings(spark, base_dir))


def kfold_from(typed: DataFrame, k: int = K) -> DataFrame:
    """Contiguous folds of the training listings in shuffled order."""
    train = priced(typed).filter(~holdout_flag(ID, HOLDOUT, SEED))
    pos = seeded_positions(train, ID, SEED)
    return pos.select(ID, contiguous_fold("position", "group_rows", k).alias("fold"))


def car_kfold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    return kfold_from(typed_listings(spark, base_dir))


# ---------------------------------------------------------------------------
# Encodings


def car_binary_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return binary_codes(typed_listings(spark, base_dir), ID, CATEGORICAL)


def car_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_index_long(typed_listings(spark, base_dir), ID, CATEGORICAL)


# ---------------------------------------------------------------------------
# Price models


DEFAULT_FORMULA = (
    "price ~ C(body_style) + C(drive_wheels) + C(fuel_type) + curb_weight + engine_size + width + highway_mpg"
)


def parse_formula(formula: str) -> tuple[str, list[str], list[str]]:
    """``label ~ C(a) + b + ...`` -> (label, categorical terms, numeric terms)."""
    label, rhs = (s.strip() for s in formula.split("~", 1))
    cats, nums = [], []
    for term in (t.strip() for t in rhs.split("+")):
        m = re.fullmatch(r"C\((\w+)\)", term)
        if m:
            cats.append(m.group(1))
        elif term:
            nums.append(term)
    return label, cats, nums


def modelling_frame(typed: DataFrame, k: int = K) -> DataFrame:
    """Priced listings with ``split`` and, for training listings, ``fold``."""
    split = holdout_split_from(typed)
    folds = kfold_from(typed, k)
    return priced(typed).join(split, ID).join(folds, ID, "left")


#: Trees of the price models. They stop by themselves, long before the last one.
PRICE_TREES = boosted_trees.Settings(
    logistic=False, trees=2000, step=0.3, depth=3, least_weight=5.0, patience=6, least_fall=0.005
)
#: Training listings that only tell a model when to stop.
STOP_SHARE = 0.1


@dataclass(frozen=True)
class Member:
    """One price model: least squares with a formula, or else boosted trees.

    Trees draw by ``seed``, and take categories as such or, with ``binary``, as the bits
    of their values' codes.
    """

    family: str
    number: int
    formula: str | None = None
    seed: int = SEED
    binary: bool = False


def tree_scores(frame: DataFrame, seeds: Sequence[int], binary: bool, k: int = K) -> DataFrame:
    """``listing_id``, ``fold`` and ``scores``, a price for each seed. All seeds and folds train in shared passes.

    A training listing gets the price of the model that left its fold out, a holdout
    listing the mean of all folds' models.
    """
    numbers, strings = [c for c in NUMERIC if c != LABEL], CATEGORICAL
    if binary:
        others = set(frame.columns)
        frame, strings = materialize(with_binary_columns(frame, CATEGORICAL)), []
        numbers += [c for c in frame.columns if c not in others]
    roles = []
    for seed in seeds:
        stops = F.pmod(F.xxhash64(ID, F.lit(seed)), F.lit(1000)) < 1000 * STOP_SHARE
        role = F.when(stops, boosted_trees.STOPS).otherwise(boosted_trees.TRAINS)
        roles += [F.when(F.col("fold") != f, role).otherwise(boosted_trees.LEFT_OUT) for f in range(1, k + 1)]
    draws = [seed * k + f for seed in seeds for f in range(k)]
    fitted = boosted_trees.train(frame, LABEL, F.array(*roles), draws, numbers, strings, PRICE_TREES)
    own = f"coalesce(get(scores, i * {k} + cast(fold as int) - 1), aggregate(slice(scores, i * {k} + 1, {k}), 0D, (a, x) -> a + x) / {k})"
    scored = fitted.margins(frame, [ID, "fold"])
    return scored.select(ID, "fold", F.expr(f"transform(sequence(0, {len(seeds) - 1}), i -> {own})").alias("scores"))


def formula_scores(frame: DataFrame, formulas: Sequence[str], k: int = K) -> DataFrame:
    """``listing_id``, ``fold`` and ``scores``, a price for each formula, all fitted from one pass.

    A price is null where the listing lacks something that the formula uses.
    """
    labels, *terms = zip(*map(parse_formula, formulas))
    (label,) = set(labels)
    return fit_least_squares(frame, label, "fold", k, [*map(Terms, *terms)]).scores(frame, "fold", [ID, "fold"])


def member_predictions(typed: DataFrame, members: Sequence[Member], k: int = K) -> DataFrame:
    """Out-of-fold and holdout predictions of price models, in long form.

    Columns: ``(listing_id, family, member, kind, prediction)``. All models share the
    folds and the holdout.
    """
    frame = materialize(modelling_frame(typed, k))
    by_formula = [m for m in members if m.formula is not None]
    groups = [(by_formula, lambda: formula_scores(frame, [m.formula for m in by_formula], k))]
    for binary in (False, True):
        trees = [m for m in members if m.formula is None and m.binary == binary]
        groups.append((trees, lambda trees=trees, binary=binary: tree_scores(frame, [m.seed for m in trees], binary, k)))
    groups = [(own, scores) for own, scores in groups if own]
    found = run_concurrently([lambda scores=scores: materialize(scores()) for _, scores in groups])
    kind = F.when(F.col("fold").isNull(), "holdout").otherwise("oof").alias("kind")
    parts = []
    for (own, _), scores in zip(groups, found):
        of = F.array(*[F.struct(F.lit(m.family).alias("family"), F.lit(m.number).alias("member")) for m in own])
        rows = scores.select(ID, kind, F.posexplode("scores").alias("at", "prediction")).filter("prediction is not null")
        parts.append(rows.withColumn("of", F.get(of, F.col("at"))).select(ID, "of.family", "of.member", "kind", "prediction"))
    return reduce(DataFrame.unionByName, parts)


def cv_ols_formula_from(typed: DataFrame, formula: str = DEFAULT_FORMULA, k: int = K) -> DataFrame:
    """Five-fold least squares from a formula with ``C()`` categorical terms.

    Listings that lack a column of the formula are left out. Levels are fixed on all
    others; ``C(x)`` drops the alphabetically first.
    """
    return member_predictions(typed, [Member("ols", 0, formula)], k).select(ID, "kind", "prediction")


def cv_ols_formula(spark: SparkSession, base_dir: str, formula: str = DEFAULT_FORMULA) -> DataFrame:
    return cv_ols_formula_from(typed_listings(spark, base_dir), formula)


def cv_gbt_regressor_from(typed: DataFrame, k: int = K) -> DataFrame:
    """Five-fold boosted-tree price regressor: out-of-fold and averaged holdout predictions."""
    return member_predictions(typed, [Member("gbt", 0)], k).select(ID, "kind", "prediction")


def cv_gbt_regressor(spark: SparkSession, base_dir: str, errors_path: str | None = None) -> DataFrame:
    """Predictions of the boosted-tree price model; its errors are written beside them.

    The JSON lines hold the RMSE per fold, pooled over out-of-fold rows and on the holdout.
    """
    typed = typed_listings(spark, base_dir)
    predictions = cv_gbt_regressor_from(typed)
    price_errors(predictions, typed).coalesce(1).write.json(errors_path or output_dir(spark, "price-errors"))
    return predictions


def price_errors(predictions: DataFrame, typed: DataFrame, k: int = K, by: Sequence[str] = ()) -> DataFrame:
    """RMSE per fold, pooled over out-of-fold rows, and on the holdout, for each value of ``by``."""
    labels = priced(typed).select(ID, F.col(LABEL).cast("double").alias("label")).join(kfold_from(typed, k), ID, "left")
    scopes = F.when(F.col("kind") == "oof", F.array(F.lit("oof"), F.concat(F.lit("fold_"), F.col("fold").cast("string"))))
    scopes = scopes.otherwise(F.array(F.lit("holdout")))
    off = predictions.join(labels, ID).select(*by, F.explode(scopes).alias("scope"), (F.col("label") - F.col("prediction")).alias("off"))
    return off.groupBy(*by, "scope").agg(F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("rmse"), F.count("*").alias("n"))


# ---------------------------------------------------------------------------
# Ensembles

MEMBERS = 15
# Column pools of the least-squares members: the measurements and categories of
# the listing table that carry no missing values.
OLS_NUMERIC_POOL = [
    "symboling", "wheel_base", "length", "width", "height", "curb_weight", "engine_size", "compression_ratio",
    "city_mpg", "highway_mpg",
]
OLS_CATEGORICAL_POOL = [
    "make", "fuel_type", "aspiration", "body_style", "drive_wheels", "engine_location", "engine_type",
    "num_of_cylinders", "fuel_system",
]


def ensemble_plan(members: int = MEMBERS, seed: int = SEED) -> tuple[list[bool], list[str]]:
    """Seeded member settings: per tree member whether categoricals enter as
    binary codes, and per least-squares member a formula on 4 of the numeric
    and 3 of the categorical pool columns."""
    rng = np.random.RandomState(seed)
    binary = [bool(rng.rand() < 0.5) for _ in range(members)]
    formulas = []
    for _ in range(members):
        nums = rng.choice(OLS_NUMERIC_POOL, 4, replace=False)
        cats = rng.choice(OLS_CATEGORICAL_POOL, 3, replace=False)
        formulas.append(f"{LABEL} ~ " + " + ".join([*(f"C({c})" for c in cats), *nums]))
    return binary, formulas


def ensemble_members(members: int = MEMBERS) -> list[Member]:
    """``members`` tree models, each with its own seed, and as many least-squares models."""
    binary, formulas = ensemble_plan(members)
    trees = [Member("tree", i, seed=i, binary=flag) for i, flag in enumerate(binary)]
    return trees + [Member("ols", i, formula) for i, formula in enumerate(formulas)]


def price_ensemble_from(typed: DataFrame, members: int = MEMBERS, k: int = K) -> DataFrame:
    """Out-of-fold and holdout predictions of every ensemble member, in long form."""
    return member_predictions(typed, ensemble_members(members), k)


def car_price_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_ensemble_from(typed_listings(spark, base_dir))


BLEND_SETS = {"tree": ["tree"], "ols": ["ols"], "all": ["tree", "ols"]}


def price_blends_from(members: DataFrame, typed: DataFrame, n_members: int = MEMBERS) -> DataFrame:
    """Mean blends and least-squares stacks of the ensemble members.

    ``mean_<set>``: the unweighted mean of the set's member predictions, for
    out-of-fold and holdout rows. ``stack_<set>``: price regressed on the
    set's out-of-fold member predictions, applied to their holdout predictions
    (holdout rows only; its fit on the out-of-fold rows is in-sample). The
    stack is fitted on listings that every member of the set scored; a
    holdout listing that a least-squares member skipped (a missing input)
    gets a NULL stack prediction. Sets: tree, ols, all. Columns:
    ``(listing_id, method, kind, prediction)``.
    """
    keys = {f"{fam}_{i}": (F.col("family") == fam) & (F.col("member") == i) for fam in ("tree", "ols") for i in range(n_members)}
    means = {f"mean_{name}": F.col("family").isin(*families) for name, families in BLEND_SETS.items()}
    # One row per listing right away: a task adds up a listing's predictions before any are shuffled.
    wide = materialize(
        members.groupBy(ID, "kind").agg(
            *[F.avg(F.when(own, F.col("prediction"))).alias(name) for name, own in means.items()],
            *[F.first(F.when(own, F.col("prediction")), ignorenulls=True).alias(key) for key, own in keys.items()],
        )
    )
    entries = F.array(*[F.struct(F.lit(name).alias("method"), F.col(name).alias("prediction")) for name in means])
    blended = wide.select(ID, "kind", F.explode(entries).alias("of")).select(ID, "of.method", "kind", "of.prediction")
    wide = materialize(wide.join(priced(typed).select(ID, F.col(LABEL)), ID).withColumn("fold", F.when(F.col("kind") == "oof", 1)))
    sets = [Terms([], [c for c in keys if c.split("_")[0] in families]) for families in BLEND_SETS.values()]
    stacks = fit_least_squares(wide, LABEL, "fold", 1, sets).scores(wide.filter("kind = 'holdout'"), "fold", [ID, "kind"])
    names = F.array(*[F.lit(f"stack_{name}") for name in BLEND_SETS])
    stacked = stacks.select(ID, "kind", F.posexplode("scores").alias("at", "prediction"))
    stacked = stacked.select(ID, F.get(names, F.col("at")).alias("method"), "kind", "prediction")
    return blended.filter("prediction is not null").unionByName(stacked)


def car_price_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = typed_listings(spark, base_dir)
    return price_blends_from(price_ensemble_from(typed), typed)


def car_price_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """RMSE per fold, pooled out-of-fold and on the holdout for the tree model,
    the least-squares model and every ensemble blend.

    Columns: ``(model, scope, rmse, n)``; ``scope`` is ``fold_<f>``, ``oof`` or
    ``holdout``. Stacks have holdout rows only.
    """
    typed = typed_listings(spark, base_dir)
    single = [Member("gbt", 0), Member("least_squares", 0, DEFAULT_FORMULA)]
    found = member_predictions(typed, ensemble_members() + single)
    alone = F.when(F.col("family") == "gbt", "gbt").when(F.col("family") == "least_squares", "ols")
    blends = price_blends_from(found.filter(alone.isNull()), typed)
    scored = blends.withColumnRenamed("method", "model").unionByName(
        found.filter(alone.isNotNull()).select(ID, alone.alias("model"), "kind", "prediction")
    )
    return price_errors(scored, typed, by=["model"])
