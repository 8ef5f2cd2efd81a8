"""Loan-default feature jobs: clean applicants and roll credit histories up.

Each ``*_from`` builder takes DataFrames and returns a DataFrame; the job of the
same name reads the tables of a dataset folder and calls it. Every feature
block is one ``groupBy().agg()`` on the applicant (or loan) key, so a block
costs one shuffle with map-side partial aggregation, and blocks join on the same
key into one wide row per applicant.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.columns import (
    DAY_SENTINEL,
    FALSE_TOKENS,
    MISSING_TOKENS,
    TRUE_TOKENS,
    not_equal_keep_null,
    null_sentinel,
    null_tokens,
    positive_part,
    ratio,
    row_kurtosis,
    row_mean,
    row_product,
    row_std,
    row_sum,
)
from tabloom.operators import profile
from tabloom.operators.aggregate import spec_aggregate, spec_columns
from tabloom.operators.drift import column_drift
from tabloom.operators.encode import one_hot, with_binary_columns
from tabloom.operators.ranking import exact_median
from tabloom.operators.splits import stratified_folds
from tabloom.sources.tables import known_applicants, read_table

KEY = "SK_ID_CURR"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def clean_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Missing-value tokens to NULL in every string column, in one projection."""
    strings = set(string_columns(df))
    return df.select(
        *[null_tokens(c, tokens).alias(c) if c in strings else F.col(c) for c in df.columns]
    )


# ---------------------------------------------------------------------------
# Applicants


def _flag(c: str, one: str, zero: str) -> Column:
    x = F.col(c)
    return (
        F.when(x.isin(one, "True"), F.lit(1))
        .when(x.isin(zero, "False"), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def application_base_from(train: DataFrame, test: DataFrame) -> DataFrame:
    """Train and test applicants stacked into one tagged, cleaned table.

    ``_type`` tags the origin; ``TARGET`` is NULL on test rows. Missing tokens
    become NULL, the contract type and four yes/no columns become 0/1 integers,
    and the ``DAYS_EMPLOYED`` sentinel becomes NULL.
    """
    both = train.withColumn("_type", F.lit("train")).unionByName(
        test.withColumn("_type", F.lit("test")), allowMissingColumns=True
    )
    both = clean_tokens(both)
    mapped = {
        "TARGET": F.col("TARGET").cast("int"),
        "NAME_CONTRACT_TYPE": F.when(F.col("NAME_CONTRACT_TYPE") == "Cash loans", F.lit(1))
        .when(F.col("NAME_CONTRACT_TYPE") == "Revolving loans", F.lit(0))
        .otherwise(F.lit(None).cast("int")),
        "CODE_GENDER": _flag("CODE_GENDER", "F", "M"),
        "FLAG_OWN_CAR": _flag("FLAG_OWN_CAR", "Y", "N"),
        "FLAG_OWN_REALTY": _flag("FLAG_OWN_REALTY", "Y", "N"),
        "EMERGENCYSTATE_MODE": _flag("EMERGENCYSTATE_MODE", "Yes", "No"),
        "DAYS_EMPLOYED": null_sentinel("DAYS_EMPLOYED", DAY_SENTINEL),
    }
    rest = [c for c in train.columns if c not in (KEY, "TARGET")]
    order = [KEY, "TARGET", "_type"] + rest
    return both.select(*[mapped[c].alias(c) if c in mapped else F.col(c) for c in order])


def application_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return application_base_from(
        read_table(spark, base_dir, "application_train"),
        read_table(spark, base_dir, "application_test"),
    )


def applicant_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far test applicants differ from train applicants, per column of the cleaned table."""
    base = application_base(spark, base_dir)
    columns = [c for c in base.columns if c not in (KEY, "TARGET", "_type")]
    found = column_drift(base, F.col("_type") == "train", columns)
    return found.toDF("feature", "missing_train", "missing_test", "drift")


def org_income_median_from(base: DataFrame) -> DataFrame:
    """Exact interpolated median income per organisation type (exact text)."""
    rows = base.select(
        F.col("ORGANIZATION_TYPE").alias("organization_type"), "AMT_INCOME_TOTAL"
    ).filter(F.col("organization_type").isNotNull())
    counts = rows.groupBy("organization_type").agg(F.count("AMT_INCOME_TOTAL").alias("n"))
    med = exact_median(rows, ["organization_type"], "AMT_INCOME_TOTAL").select(
        "organization_type", F.col("median").alias("median_income")
    )
    return counts.join(med, "organization_type", "left").select(
        "organization_type", "n", "median_income"
    )


def org_income_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return org_income_median_from(application_base(spark, base_dir))


def approx_org_income_median_from(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median income per organisation type from a bounded sketch.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory does
    not grow with the group; the returned value is an observed income whose rank
    is within ``n / accuracy`` of the middle.
    """
    rows = base.select(
        F.col("ORGANIZATION_TYPE").alias("organization_type"), "AMT_INCOME_TOTAL"
    ).filter(F.col("organization_type").isNotNull())
    return rows.groupBy("organization_type").agg(
        F.count("AMT_INCOME_TOTAL").alias("n"),
        F.percentile_approx("AMT_INCOME_TOTAL", 0.5, accuracy).cast("double").alias("approx_median"),
    )


def approx_org_income_median(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_org_income_median_from(application_base(spark, base_dir))


def live_indicator_columns(columns: Sequence[str]) -> list[str]:
    return [c for c in columns if "FLAG_" in c and "FLAG_DOC" not in c and "_FLAG_" not in c]


def application_features_from(base: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The sixteen ``NEW_*`` applicant features over train and test together.

    They come after the columns of ``base`` named in ``keep``.
    """
    docs = [c for c in base.columns if c.startswith("FLAG_DOCUMENT_")]
    live = live_indicator_columns(base.columns)
    ext = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
    medians = org_income_median_from(base).select(
        F.col("organization_type").alias("ORGANIZATION_TYPE"),
        F.col("median_income").alias("NEW_INC_BY_ORG"),
    )
    feats = base.select(
        KEY,
        "_type",
        "TARGET",
        *dict.fromkeys([*keep, "ORGANIZATION_TYPE"]),
        ratio("AMT_CREDIT", "AMT_ANNUITY").alias("NEW_CREDIT_TO_ANNUITY_RATIO"),
        ratio("AMT_CREDIT", "AMT_GOODS_PRICE").alias("NEW_CREDIT_TO_GOODS_RATIO"),
        row_kurtosis(docs).alias("NEW_DOC_IND_KURT"),
        row_sum(live).alias("NEW_LIVE_IND_SUM"),
        ratio("AMT_INCOME_TOTAL", 1 + F.col("CNT_CHILDREN")).alias("NEW_INC_PER_CHLD"),
        ratio("DAYS_EMPLOYED", "DAYS_BIRTH").alias("NEW_EMPLOY_TO_BIRTH_RATIO"),
        ratio("AMT_ANNUITY", 1 + F.col("AMT_INCOME_TOTAL")).alias("NEW_ANNUITY_TO_INCOME_RATIO"),
        row_product(ext).alias("NEW_SOURCES_PROD"),
        row_mean(ext).alias("NEW_EXT_SOURCES_MEAN"),
        row_std(ext).alias("_SCORES_STD"),
        ratio("OWN_CAR_AGE", "DAYS_BIRTH").alias("NEW_CAR_TO_BIRTH_RATIO"),
        ratio("OWN_CAR_AGE", "DAYS_EMPLOYED").alias("NEW_CAR_TO_EMPLOY_RATIO"),
        ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH").alias("NEW_PHONE_TO_BIRTH_RATIO"),
        ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED").alias("NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER"),
        ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("NEW_CREDIT_TO_INCOME_RATIO"),
    )
    # The fill value is one global mean: a one-row aggregate joined on a constant
    # key (a broadcast hash join of one row, not a cross product).
    std_mean = feats.agg(F.avg("_SCORES_STD").alias("_std_mean")).withColumn("_one", F.lit(1))
    feats = feats.withColumn("_one", F.lit(1)).join(F.broadcast(std_mean), "_one")
    feats = feats.join(medians, "ORGANIZATION_TYPE", "left")
    return feats.select(
        KEY,
        "_type",
        "TARGET",
        *keep,
        "NEW_CREDIT_TO_ANNUITY_RATIO",
        "NEW_CREDIT_TO_GOODS_RATIO",
        "NEW_DOC_IND_KURT",
        "NEW_LIVE_IND_SUM",
        "NEW_INC_PER_CHLD",
        "NEW_INC_BY_ORG",
        "NEW_EMPLOY_TO_BIRTH_RATIO",
        "NEW_ANNUITY_TO_INCOME_RATIO",
        "NEW_SOURCES_PROD",
        "NEW_EXT_SOURCES_MEAN",
        F.coalesce("_SCORES_STD", "_std_mean").alias("NEW_SCORES_STD"),
        "NEW_CAR_TO_BIRTH_RATIO",
        "NEW_CAR_TO_EMPLOY_RATIO",
        "NEW_PHONE_TO_BIRTH_RATIO",
        "NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER",
        "NEW_CREDIT_TO_INCOME_RATIO",
    )


def application_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return application_features_from(application_base(spark, base_dir))


# ---------------------------------------------------------------------------
# Instalment payments


def payment_measures(payments: DataFrame) -> DataFrame:
    """Per payment row: paid share, shortfall, days late and days early."""
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return payments.withColumns(
        {
            "PAYMENT_PERC": ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
            "PAYMENT_DIFF": F.col("AMT_INSTALMENT") - F.col("AMT_PAYMENT"),
            "DPD": positive_part(late),
            "DBD": positive_part(-late),
        }
    )


INSTALMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum", "min", "std"],
    "DBD": ["max", "mean", "sum", "min", "std"],
    "PAYMENT_PERC": ["max", "mean", "var", "min", "std"],
    "PAYMENT_DIFF": ["max", "mean", "var", "min", "std"],
    "AMT_INSTALMENT": ["max", "mean", "sum", "min", "std"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum", "std"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum", "std"],
}


def installment_features_from(payments: DataFrame, known: DataFrame) -> DataFrame:
    """How reliably each known applicant paid: 35 ``INSTAL_*`` statistics and a count.

    The aggregate runs first with partial aggregation, so a hot applicant
    collapses map-side; the semi join then filters one row per applicant.
    """
    agg = spec_aggregate(
        payment_measures(payments),
        KEY,
        INSTALMENT_SPEC,
        prefix="INSTAL_",
        extra=[F.count(F.lit(1)).alias("INSTAL_COUNT")],
    )
    return agg.join(known, KEY, "left_semi")


def installment_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return installment_features_from(
        read_table(spark, base_dir, "installments_payments"), known_applicants(spark, base_dir)
    )


# ---------------------------------------------------------------------------
# Point-of-sale and cash balances


def pos_cash_features_from(pos: DataFrame) -> DataFrame:
    """Months, days past due and remaining instalments per applicant."""
    rows = pos.withColumn(
        "DIFF_CTN_INSTALLMENT", F.col("CNT_INSTALMENT_FUTURE") - F.col("CNT_INSTALMENT")
    )
    spec = {
        "MONTHS_BALANCE": ["max", "mean", "size"],
        "SK_DPD": ["max", "mean"],
        "SK_DPD_DEF": ["max", "mean"],
        "DIFF_CTN_INSTALLMENT": ["max", "mean"],
    }
    return spec_aggregate(rows, KEY, spec, "POS_", extra=[F.count(F.lit(1)).alias("POS_COUNT")])


def pos_cash_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos_cash_features_from(read_table(spark, base_dir, "pos_cash_balance"))


# ---------------------------------------------------------------------------
# Open loans


OPEN_LOAN_SPEC = {
    "DPD": ["max", "mean", "sum", "min", "std"],
    "DBD": ["max", "mean", "sum", "min", "std"],
    "PAYMENT_PERC": ["max", "mean", "sum", "min", "std"],
    "PAYMENT_DIFF": ["max", "mean", "sum", "min", "std"],
    "AMT_INSTALMENT": ["sum"],
    "AMT_PAYMENT": ["sum"],
    "NUM_INSTALMENT_NUMBER": ["max"],
}


def open_loans(previous: DataFrame, known: DataFrame) -> DataFrame:
    """Approved, non-revolving earlier loans of known applicants with no termination."""
    term = F.col("DAYS_TERMINATION")
    return (
        previous.filter(not_equal_keep_null("NAME_CONTRACT_STATUS", "Canceled"))
        .filter(term.isNull() | (term == DAY_SENTINEL))
        .filter(F.col("NAME_CONTRACT_STATUS") == "Approved")
        .filter(not_equal_keep_null("NAME_CONTRACT_TYPE", "Revolving loans"))
        .join(known, KEY, "left_semi")
        .select("SK_ID_PREV", KEY, "AMT_CREDIT", "CNT_PAYMENT")
    )


def open_loan_features_from(previous: DataFrame, payments: DataFrame, known: DataFrame) -> DataFrame:
    """Repayment profile of open loans: 29 statistics per loan, averaged per applicant."""
    loans = open_loans(previous, known)
    pay = payment_measures(
        payments.join(known, KEY, "left_semi").join(loans.select("SK_ID_PREV"), "SK_ID_PREV", "left_semi")
    )
    per_loan = spec_aggregate(pay, "SK_ID_PREV", OPEN_LOAN_SPEC, "INSTAL_PREV_")
    paid = F.col("INSTAL_PREV_AMT_PAYMENT_SUM")
    last = F.col("INSTAL_PREV_NUM_INSTALMENT_NUMBER_MAX")
    per_loan = per_loan.join(loans, "SK_ID_PREV").select(
        KEY,
        *[c for c in per_loan.columns if c != "SK_ID_PREV"],
        F.col("AMT_CREDIT").cast("double").alias("AMT_CREDIT"),
        F.col("CNT_PAYMENT").cast("double").alias("CNT_PAYMENT"),
        (paid - F.col("AMT_CREDIT")).alias("DIFF_DUE_PREV"),
        ratio(paid, "AMT_CREDIT").alias("RATIO_DUE_PREV"),
        ratio(last, "CNT_PAYMENT").alias("RATIO_NUM_INST"),
        (F.col("CNT_PAYMENT") - last).alias("DIFF_NUM_INST"),
    )
    cols = [c for c in per_loan.columns if c != KEY]
    return per_loan.groupBy(KEY).agg(*[F.avg(c).alias(c) for c in cols])


def open_loan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return open_loan_features_from(
        read_table(spark, base_dir, "previous_application"),
        read_table(spark, base_dir, "installments_payments"),
        known_applicants(spark, base_dir),
    )


# ---------------------------------------------------------------------------
# Repayment of every earlier loan


def loan_repayment_status_from(previous: DataFrame, payments: DataFrame, known: DataFrame) -> DataFrame:
    """What was due and paid on every earlier loan with payments, against its credit.

    Payments are summed per loan and applicant before they meet the known applicants,
    so an applicant with very many payments is a few rows by then. A canceled or
    unknown loan keeps its sums; what would come from the application is NULL.
    """
    amounts = ("AMT_INSTALMENT", "AMT_PAYMENT")
    sums = payments.groupBy("SK_ID_PREV", KEY).agg(*[F.sum(c).alias(c) for c in amounts])
    sums = sums.join(known, KEY, "left_semi").groupBy("SK_ID_PREV")
    sums = sums.agg(*[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in amounts])
    loans = previous.filter(not_equal_keep_null("NAME_CONTRACT_STATUS", "Canceled")).join(known, KEY, "left_semi")
    loans = loans.select(
        "SK_ID_PREV",
        KEY,
        F.col("AMT_CREDIT").cast("double").alias("AMT_CREDIT"),
        null_sentinel("DAYS_TERMINATION").cast("double").alias("DAYS_TERMINATION"),
    )
    return sums.join(loans, "SK_ID_PREV", "left").select(
        "SK_ID_PREV",
        KEY,
        *amounts,
        "AMT_CREDIT",
        "DAYS_TERMINATION",
        (F.col("AMT_PAYMENT") - F.col("AMT_CREDIT")).alias("DIFF_DUE_PREV"),
        ratio("AMT_PAYMENT", "AMT_CREDIT").alias("RATIO_DUE_PREV"),
    )


def loan_repayment_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_repayment_status_from(
        read_table(spark, base_dir, "previous_application"),
        read_table(spark, base_dir, "installments_payments"),
        known_applicants(spark, base_dir),
    )


# ---------------------------------------------------------------------------
# Raw-file reading rules


def parse_tokens_from(df: DataFrame, tokens: Sequence[str] = (*MISSING_TOKENS, "")) -> DataFrame:
    """Missing tokens to NULL; whole yes/no string columns to booleans.

    A string column becomes boolean only if every non-NULL value is a true or a
    false token and it has at least one value. Deciding that takes one small
    fitting aggregation (one row of per-column counts), then a lazy projection.
    """
    cleaned = clean_tokens(df, tokens)
    strings = string_columns(cleaned)
    if not strings:
        return cleaned
    tokens_all = list(TRUE_TOKENS) + list(FALSE_TOKENS)
    stats = cleaned.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(strings)],
        *[F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(tokens_all)).alias(f"o_{i}") for i, c in enumerate(strings)],
    ).first()
    boolean = {c for i, c in enumerate(strings) if stats[f"n_{i}"] > 0 and stats[f"o_{i}"] == 0}
    return cleaned.select(
        *[
            F.when(F.col(c).isin(list(TRUE_TOKENS)), F.lit(True))
            .when(F.col(c).isin(list(FALSE_TOKENS)), F.lit(False))
            .alias(c)
            if c in boolean
            else F.col(c)
            for c in cleaned.columns
        ]
    )


def parse_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_tokens_from(read_table(spark, base_dir, "previous_application"))


# ---------------------------------------------------------------------------
# Encodings and coverage


def one_hot_vocabulary_from(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One indicator per observed value of each string column, plus ``<col>_nan``.

    Built as one unpivot + grouped count (partially aggregated), plus one
    aggregation of NULL counts so the missing indicator is present even at 0.
    """
    cols = list(columns) if columns else [c for c in string_columns(df) if c != "_type"]
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.feature", "kv.value")
    observed = long.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n_ones")
    )
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    null_rows = nulls.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("n_ones")) for c in cols])
        ).alias("kv")
    ).select("kv.feature", F.lit(None).cast("string").alias("value"), "kv.n_ones")
    return observed.unionByName(null_rows).select(
        "feature",
        "value",
        F.concat(F.col("feature"), F.lit("_"), F.coalesce(F.col("value"), F.lit("nan"))).alias("indicator"),
        F.col("n_ones").cast("bigint").alias("n_ones"),
    )


def one_hot_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    return one_hot_vocabulary_from(application_base(spark, base_dir))


CHILD_TABLES = (
    "previous_application",
    "bureau",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def key_coverage_from(tables: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """Rows, applicants and known applicants per child table.

    Each table is first reduced to one row per applicant (partial aggregation),
    so the join with the known keys never sees a hot key.
    """
    marked = known.select(KEY, F.lit(True).alias("_known"))
    parts = []
    for name, df in tables.items():
        per_app = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(
            per_app.join(marked, KEY, "left")
            .agg(
                F.sum("_rows").alias("n_rows"),
                F.count(F.lit(1)).alias("n_applicants"),
                F.count_if(F.col("_known").isNotNull()).alias("n_known"),
                F.coalesce(F.sum(F.when(F.col("_known").isNotNull(), F.col("_rows"))), F.lit(0)).alias(
                    "n_rows_known"
                ),
            )
            .select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_applicants").cast("bigint"),
        F.col("n_known").cast("bigint"),
        (F.col("n_applicants") - F.col("n_known")).cast("bigint").alias("n_unknown"),
        F.col("n_rows_known").cast("bigint"),
    )


def applicant_key_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {t: read_table(spark, base_dir, t).select(KEY) for t in CHILD_TABLES}
    return key_coverage_from(tables, known_applicants(spark, base_dir))


# ---------------------------------------------------------------------------
# Category shares


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Observed non-NULL values per column, sorted by code point.

    For encodings that turn every value into a column, whose names the plan needs.
    One grouped job; its result has a row per distinct category, not per data row.
    """
    if not columns:
        return {}
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in columns])
        ).alias("kv")
    ).select("kv.f", "kv.v")
    rows = long.filter(F.col("v").isNotNull()).distinct().collect()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        out[r["f"]].append(r["v"])
    return {c: sorted(v) for c, v in out.items()}


def category_shares_long(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per ``(key, feature, value)``: the share of the key's rows holding the value.

    Every observed value appears for every key, 0 included, and NULL is a value. Values
    stay rows throughout, so a column may have any number of them.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(key, F.explode(entries).alias("kv")).select(key, "kv.feature", "kv.value")
    counts = long.groupBy(key, "feature", "value").agg(F.count(F.lit(1)).alias("hits"))
    values = long.select("feature", F.explode(F.array("value", F.lit(None).cast("string"))).alias("value")).distinct()
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    grid = totals.withColumn("feature", F.explode(F.array(*map(F.lit, columns)))).join(values, "feature").alias("g")
    hits = counts.alias("h")
    same = (F.col(f"g.{key}") == F.col(f"h.{key}")) & (F.col("g.feature") == F.col("h.feature"))
    joined = grid.join(hits, same & F.col("g.value").eqNullSafe(F.col("h.value")), "left")
    return joined.select(
        f"g.{key}", "g.feature", "g.value", (F.coalesce("h.hits", F.lit(0)) / F.col("g.rows")).alias("share")
    )


def previous_rows(previous: DataFrame, known: DataFrame) -> DataFrame:
    """Earlier applications that count for features: not canceled, known applicants."""
    return clean_tokens(
        previous.filter(not_equal_keep_null("NAME_CONTRACT_STATUS", "Canceled")).join(known, KEY, "left_semi")
    )


def previous_category_shares_from(previous: DataFrame, known: DataFrame) -> DataFrame:
    rows = previous_rows(previous, known)
    return category_shares_long(rows, KEY, string_columns(rows))


def previous_category_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return previous_category_shares_from(
        read_table(spark, base_dir, "previous_application"), known_applicants(spark, base_dir)
    )


# ---------------------------------------------------------------------------
# Folds


def stratified_kfold_from(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Five seeded folds of the train applicants that keep the default rate."""
    return stratified_folds(train.select(KEY, "TARGET"), KEY, "TARGET", k, seed)


def stratified_kfold(spark: SparkSession, base_dir: str) -> DataFrame:
    return stratified_kfold_from(read_table(spark, base_dir, "application_train"))


# ---------------------------------------------------------------------------
# Feature blocks of the default model


PREVIOUS_DAY_COLUMNS = (
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
)

PREVIOUS_SPEC = {
    "AMT_ANNUITY": ["max", "mean"],
    "AMT_APPLICATION": ["max", "mean"],
    "AMT_CREDIT": ["max", "mean"],
    "APP_CREDIT_PERC": ["max", "mean"],
    "AMT_DOWN_PAYMENT": ["max", "mean"],
    "AMT_GOODS_PRICE": ["max", "mean"],
    "HOUR_APPR_PROCESS_START": ["max", "mean"],
    "RATE_DOWN_PAYMENT": ["max", "mean"],
    "DAYS_DECISION": ["max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}


def share_aggregates(vocabulary: dict[str, list[str]], prefix: str) -> list[Column]:
    """``avg(c = v)`` per fitted value and NULL, named ``<PREFIX><c>_<v>_MEAN``."""
    from tabloom.operators.encode import indicator_name

    taken: set[str] = set()
    out = []
    for c, values in vocabulary.items():
        for v in [*values, None]:
            hit = F.col(c).isNull() if v is None else F.coalesce(F.col(c) == F.lit(v), F.lit(False))
            out.append(F.avg(hit.cast("double")).alias(f"{prefix}{indicator_name(c, v, taken)}_MEAN"))
    return out


def previous_features_from(previous: DataFrame, known: DataFrame) -> DataFrame:
    """Earlier applications per applicant: 20 statistics for all, approved and refused
    applications plus category shares, in ONE grouped aggregation."""
    from tabloom.operators.aggregate import segment_aggregate

    rows = previous_rows(previous, known).select(
        "*",
        ratio("AMT_APPLICATION", "AMT_CREDIT").alias("APP_CREDIT_PERC"),
    )
    rows = rows.select(
        *[null_sentinel(c).alias(c) if c in PREVIOUS_DAY_COLUMNS else F.col(c) for c in rows.columns]
    )
    vocab = fit_vocabulary(rows, string_columns(rows))
    status = F.col("NAME_CONTRACT_STATUS")
    return segment_aggregate(
        rows,
        KEY,
        PREVIOUS_SPEC,
        {"PREV_": None, "APPROVED_": status == "Approved", "REFUSED_": status == "Refused"},
        extra=share_aggregates(vocab, "PREV_"),
    )


BUREAU_SPEC = {
    "DAYS_CREDIT": ["mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}


def bureau_features_from(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Monthly balances rolled up per credit, then credits per applicant.

    Two aggregation levels (credit, then applicant), each one shuffle; the
    applicant level covers all, active and closed credits in one aggregation.
    """
    from tabloom.operators.aggregate import segment_aggregate

    bal = clean_tokens(balance)
    status_vocab = fit_vocabulary(bal, ["STATUS"])
    per_credit = bal.groupBy("SK_ID_BUREAU").agg(
        F.min("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MIN"),
        F.max("MONTHS_BALANCE").cast("double").alias("MONTHS_BALANCE_MAX"),
        F.count(F.lit(1)).cast("double").alias("MONTHS_BALANCE_SIZE"),
        *share_aggregates(status_vocab, ""),
    )
    status_cols = [c for c in per_credit.columns if c.startswith("STATUS_")]
    credits = clean_tokens(bureau).join(per_credit, "SK_ID_BUREAU", "left")
    vocab = fit_vocabulary(credits, [c for c in string_columns(credits)])
    active = F.col("CREDIT_ACTIVE")
    return segment_aggregate(
        credits,
        KEY,
        BUREAU_SPEC,
        {"BURO_": None, "ACTIVE_": active == "Active", "CLOSED_": active == "Closed"},
        extra=[*share_aggregates(vocab, "BURO_"), *[F.avg(c).alias(f"BURO_{c}") for c in status_cols]],
    )


def pos_cash_block_from(pos: DataFrame) -> DataFrame:
    """Point-of-sale statistics plus contract-status shares per applicant."""
    rows = clean_tokens(pos).withColumn(
        "DIFF_CTN_INSTALLMENT", F.col("CNT_INSTALMENT_FUTURE") - F.col("CNT_INSTALMENT")
    )
    vocab = fit_vocabulary(rows, string_columns(rows))
    spec = {
        "MONTHS_BALANCE": ["max", "mean", "size"],
        "SK_DPD": ["max", "mean"],
        "SK_DPD_DEF": ["max", "mean"],
        "DIFF_CTN_INSTALLMENT": ["max", "mean"],
    }
    return spec_aggregate(
        rows, KEY, spec, "POS_", extra=[*share_aggregates(vocab, "POS_"), F.count(F.lit(1)).alias("POS_COUNT")]
    )


def credit_card_features_from(cards: DataFrame) -> DataFrame:
    """Card balances: one-hot statuses, then max, mean, sum and var of every column."""

    rows = clean_tokens(cards).drop("SK_ID_PREV")
    vocab = fit_vocabulary(rows, string_columns(rows))
    encoded, _ = one_hot(rows, vocab)
    cols = [c for c in encoded.columns if c != KEY]
    spec = {c: ["max", "mean", "sum", "var"] for c in cols}
    return spec_aggregate(encoded, KEY, spec, "CC_", extra=[F.count(F.lit(1)).alias("CC_COUNT")])


def encoded_applications(base: DataFrame, encoding: str = "one_hot") -> DataFrame:
    """Applicant columns and ``NEW_*`` features with strings as numbers.

    ``encoding`` is ``one_hot``, an indicator for each value, or ``binary``, the bits of
    each value's code: about log2 as many columns.
    """
    if encoding not in ("one_hot", "binary"):
        raise ValueError(f"unknown encoding {encoding!r}")
    joined = application_features_from(base, [c for c in base.columns if c not in (KEY, "_type", "TARGET")])
    strings = [c for c in string_columns(base) if c != "_type"]
    if encoding == "binary":
        return with_binary_columns(joined, strings)
    encoded, _ = one_hot(joined, fit_vocabulary(base, strings))
    return encoded


def applicant_matrix(spark: SparkSession, base_dir: str, encoding: str = "binary") -> DataFrame:
    """All applicants as numbers: their own columns, the ``NEW_*`` features and encoded strings."""
    return encoded_applications(application_base(spark, base_dir), encoding)


def feature_matrix_from(tables: dict[str, DataFrame]) -> DataFrame:
    """One wide row per applicant: applicant features left-joined with every block.

    Every block is aggregated by ``SK_ID_CURR``, so the left-join chain runs on
    inputs already hash-partitioned on the join key.
    """
    base = application_base_from(tables["application_train"], tables["application_test"])
    known = base.select(KEY)
    out = encoded_applications(base)
    blocks = [
        bureau_features_from(tables["bureau"], tables["bureau_balance"]),
        previous_features_from(tables["previous_application"], known),
        pos_cash_block_from(tables["pos_cash_balance"]),
        installment_features_from(tables["installments_payments"], known),
        credit_card_features_from(tables["credit_card_balance"]),
        open_loan_features_from(tables["previous_application"], tables["installments_payments"], known)
        .withColumnRenamed("AMT_CREDIT", "AMT_CREDIT_OPEN"),
    ]
    for block in blocks:
        taken = set(out.columns)
        renamed = block.select(
            KEY, *[F.col(c).alias(c if c not in taken else f"{c}_BLOCK") for c in block.columns if c != KEY]
        )
        out = out.join(renamed, KEY, "left")
    return out


CREDIT_TABLES = (
    "application_train",
    "application_test",
    "previous_application",
    "bureau",
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_matrix_from({t: read_table(spark, base_dir, t) for t in CREDIT_TABLES})


def previous_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return previous_features_from(
        read_table(spark, base_dir, "previous_application"), known_applicants(spark, base_dir)
    )


def bureau_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return bureau_features_from(read_table(spark, base_dir, "bureau"), read_table(spark, base_dir, "bureau_balance"))


def credit_card_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_card_features_from(read_table(spark, base_dir, "credit_card_balance"))


# ---------------------------------------------------------------------------
# Column dictionary and instalment ledger


def column_dictionary_from(tables: dict[str, DataFrame], descriptions: DataFrame) -> DataFrame:
    """Missing and distinct values of every column, with its text from the dictionary.

    A dictionary row belongs to the column that ``Row`` names exactly, in the table whose
    file ``Table`` names.
    """
    # One pass a table: equal values collapse before the shuffle, missing ones as well.
    values = reduce(
        DataFrame.union,
        [profile.unpivot(clean_tokens(t), t.columns).select(F.lit(name).alias("table_name"), "*") for name, t in tables.items()],
    )
    counts = values.groupBy("table_name", "feature", "value").agg(F.count("*").alias("n"))
    n_missing = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    counts = counts.groupBy("table_name", "feature").agg(
        n_missing.alias("n_missing"), (n_missing / F.sum("n")).alias("missing_fraction"), F.count("value").alias("n_unique")
    )
    names = [(name, c) for name, t in tables.items() for c in t.columns]
    names = descriptions.sparkSession.createDataFrame(names, "table_name string, column_name string")
    columns = names.join(counts.withColumnRenamed("feature", "column_name"), ["table_name", "column_name"], "left")
    columns = columns.fillna(0, ["n_missing", "n_unique"])
    # Copies of a dictionary row count once.
    texts = descriptions.groupBy(F.col("Row").alias("column_name"), F.col("Table").alias("file")).agg(F.first("Description", ignorenulls=True).alias("description"))
    found = columns.withColumn("file", F.concat("table_name", F.lit(".csv"))).join(texts, ["column_name", "file"], "left")
    return found.select("table_name", "column_name", "n_missing", "missing_fraction", "n_unique", "description")


def column_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_dictionary_from(
        {t: read_table(spark, base_dir, t) for t in CREDIT_TABLES}, read_table(spark, base_dir, "column_descriptions")
    )


#: Amounts closer than this are equal.
CENT_FRACTION = 0.0005


def instalment_ledger_from(payments: DataFrame) -> DataFrame:
    """What is owed on each instalment, and on which day its part payments covered it.

    Payments are summed per day first, so an instalment has no more rows than days,
    however many payments it has.
    """
    keys = ["SK_ID_PREV", "NUM_INSTALMENT_NUMBER"]
    days = payments.groupBy(*keys, F.when(F.col("AMT_PAYMENT").isNotNull(), F.col("DAYS_ENTRY_PAYMENT")).alias("day")).agg(
        F.min("DAYS_INSTALMENT").alias("due_day"),
        F.max("AMT_INSTALMENT").alias("due"),
        F.count("AMT_PAYMENT").alias("n"),
        F.sum("AMT_PAYMENT").alias("paid"),
    )
    instalment = Window.partitionBy(*keys)
    so_far = F.sum(F.when(F.col("day").isNotNull(), F.col("paid"))).over(instalment.orderBy("day"))
    days = days.withColumns({"so_far": so_far, "total_due": F.max("due").over(instalment)})
    covered = F.col("day").isNotNull() & (F.col("total_due") - F.col("so_far") < CENT_FRACTION)
    total = days.groupBy(*keys).agg(
        F.min("due_day").alias("due_day"),
        F.max("due").alias("due"),
        F.sum("n").alias("n_payments"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"),
        F.min(F.when(covered, F.col("day"))).alias("settled_day"),
    )
    owed = F.col("due") - F.col("paid")
    return total.select(
        *keys,
        "due_day",
        "due",
        "n_payments",
        "paid",
        F.when(owed < CENT_FRACTION, 0.0).otherwise(owed).alias("outstanding"),
        "settled_day",
        (F.col("settled_day") - F.col("due_day")).alias("days_late"),
    )


def instalment_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return instalment_ledger_from(read_table(spark, base_dir, "installments_payments"))
