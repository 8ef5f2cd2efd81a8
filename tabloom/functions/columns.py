"""Scalar column expressions shared by the feature, model and profiling jobs.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw-file tokens that stand for a missing value in the credit tables.
MISSING_TOKENS = ("XNA", "XPA", "XAP", "nan")

# Raw-file tokens read as booleans: the first tuple is true, the second false.
TRUE_TOKENS = ("Y", "F", "Yes", "True")
FALSE_TOKENS = ("N", "M", "No", "False")

# Day offset the credit tables use for "no date" / "not employed".
DAY_SENTINEL = 365243

# A plain decimal number, optionally signed; used before casting text to numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` with NULL for a zero or missing divisor (never ±inf)."""
    return F.try_divide(col_of(a).cast("double"), col_of(b).cast("double"))


def positive_part(c: str | Column) -> Column:
    """``max(c, 0)``; a missing input gives 0 because ``greatest`` skips NULL."""
    return F.greatest(col_of(c).cast("double"), F.lit(0.0))


def null_tokens(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Replace the exact token values with NULL, keeping case and spacing."""
    c = col_of(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def null_sentinel(c: str | Column, sentinel: int = DAY_SENTINEL) -> Column:
    """``nullif(c, sentinel)`` keeping the column type."""
    c = col_of(c)
    return F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)


def parse_decimal(c: str | Column, to_type: str = "double") -> Column:
    """Trim and parse a text number; anything but a plain decimal becomes NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(to_type))


def not_equal_keep_null(c: str | Column, value) -> Column:
    """Row filter ``c != value`` that keeps rows where ``c`` is missing."""
    return ~col_of(c).eqNullSafe(F.lit(value))


def _values(cols: Sequence[str | Column]) -> list[Column]:
    return [col_of(c).cast("double") for c in cols]


def row_sum(cols: Sequence[str | Column]) -> Column:
    """Sum across columns skipping NULLs; all missing gives 0."""
    parts = [F.coalesce(c, F.lit(0.0)) for c in _values(cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def row_count(cols: Sequence[str | Column]) -> Column:
    parts = [c.isNotNull().cast("int") for c in _values(cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def row_mean(cols: Sequence[str | Column]) -> Column:
    """Mean of the non-missing values across columns; NULL when all are missing."""
    return F.try_divide(row_sum(cols), row_count(cols).cast("double"))


def _central_sum(cols: Sequence[str | Column], mean: Column, power: int) -> Column:
    parts = [F.coalesce(F.pow(c - mean, F.lit(float(power))), F.lit(0.0)) for c in _values(cols)]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def row_std(cols: Sequence[str | Column]) -> Column:
    """Sample standard deviation across columns; fewer than two values gives NULL."""
    n = row_count(cols).cast("double")
    mean = row_mean(cols)
    s2 = _central_sum(cols, mean, 2)
    return F.when(n >= 2, F.sqrt(s2 / (n - 1)))


def row_kurtosis(cols: Sequence[str | Column]) -> Column:
    """Bias-corrected excess kurtosis across columns.

    ``n(n+1)(n-1) S4 / ((n-2)(n-3) S2^2) - 3(n-1)^2 / ((n-2)(n-3))`` with
    ``Sk`` the k-th central sum; 0 for a constant row, NULL below four values.
    """
    n = row_count(cols).cast("double")
    mean = row_mean(cols)
    s2 = _central_sum(cols, mean, 2)
    s4 = _central_sum(cols, mean, 4)
    d = (n - 2) * (n - 3)
    k = n * (n + 1) * (n - 1) * s4 / (d * s2 * s2) - 3 * (n - 1) * (n - 1) / d
    return F.when(n < 4, F.lit(None).cast("double")).when(s2 == 0, F.lit(0.0)).otherwise(k)


def row_product(cols: Sequence[str | Column]) -> Column:
    """Product across columns; any missing value gives NULL."""
    vals = _values(cols)
    out = vals[0]
    for v in vals[1:]:
        out = out * v
    return out


def seeded_hash(c: str | Column, seed: int = 42) -> Column:
    """Reproducible 60-bit hash: the first 15 hex digits of ``md5('<seed>:<id>')``.

    Independent of partitioning and input order, so every split and permutation
    built on it is the same on any cluster size.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def seeded_unit(c: str | Column, seed: int = 42) -> Column:
    """``seeded_hash`` scaled to [0, 1)."""
    return seeded_hash(c, seed).cast("double") / F.lit(float(16**15))


def parsed_moment(c: str | Column) -> Column:
    """The moment that a text names, as a timestamp without time zone.

    Takes ISO dates with or without a time, after a space or a ``T``; parts not written
    are zero. Text that names no moment, such as the 30th of February, gives NULL.
    """
    text = col_of(c)
    whole = text.rlike(r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$")
    return F.when(whole, text.try_cast("timestamp_ntz"))
