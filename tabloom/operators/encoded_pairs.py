"""Correlations of columns after one-hot encoding, without the encoded table.

An indicator is 0 or 1, so its correlations follow from counts and group sums: with a
number from the number's mean where the indicator is 1, and with another indicator from
how many rows have both values. No column per value is ever made, so a string column
may have very many values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.operators import selection

#: ``position`` is the column's place, ``value`` an indicator's value (null for a number).
PAIR = ["position_a", "value_a", "position_b", "value_b", "r"]


def _with_numbers(data: DataFrame, numbers: Sequence[str], strings: Sequence[str]) -> DataFrame:
    """Correlation of every number column with every value of a string column."""
    quoted = [f"cast(`{c}` as double)" for c in numbers]
    totals = data.selectExpr(*(f"{e} as x{k}" for k, e in enumerate(quoted))).selectExpr(
        "1 as one",
        *(f"struct({k} as k, count(x{k}) as n, avg(x{k}) as mean, var_pop(x{k}) as spread, min(x{k}) < max(x{k}) as varies) as t{k}" for k in range(len(quoted))),
    )
    totals = totals.selectExpr(f"inline(array({', '.join(f't{k}' for k in range(len(quoted)))}))")
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(strings)]))
    rows = data.select(values.alias("own"), *[F.expr(f"{e} as x{k}") for k, e in enumerate(quoted)]).filter("own.value is not null")
    groups = rows.groupBy("own.i", "own.value").agg(
        F.expr("array(" + ", ".join(f"struct({k} as k, count(x{k}) as n_own, avg(x{k}) as mean_own)" for k in range(len(quoted))) + ") as sums")
    )
    each = groups.selectExpr("i", "value", "inline(sums)").join(F.broadcast(totals), "k")  # one row per number column
    share = F.col("n_own") / F.col("n")
    r = (F.col("mean_own") - F.col("mean")) * F.sqrt(F.try_divide(share, (1 - share) * F.col("spread")))
    usable = F.col("varies") & (F.col("n_own") > 0) & (F.col("n_own") < F.col("n"))
    return each.filter(usable).select(
        F.col("k").alias("position_a"), F.lit(None).cast("string").alias("value_a"),
        (F.col("i") + len(numbers)).alias("position_b"), F.col("value").alias("value_b"), r.alias("r"),
    )


def _of_indicators(data: DataFrame, first: int, strings: Sequence[str], threshold: float) -> DataFrame:
    """Pairs of indicators that may correlate above ``threshold``.

    Values that occur together are counted. Two that never do can only exclude each other,
    and strongly only if one of them fills about half of the rows; a column has two such
    values at most.
    """
    total = data.count()
    own = F.array(*[F.struct(F.lit(first + i).alias("p"), F.col(f"`{c}`").alias("v")) for i, c in enumerate(strings)])
    present = data.select(F.filter(own, lambda x: x["v"].isNotNull()).alias("own"))
    sizes = present.select(F.explode("own").alias("x")).groupBy("x").agg(F.count("*").alias("n"))
    pairs = present.select(F.explode("own").alias("a"), "own").select("a", F.explode("own").alias("b")).filter("a.p < b.p")
    together = pairs.groupBy("a", "b").agg(F.count("*").alias("both"))
    large = sizes.filter(F.col("n") >= threshold * (total - F.col("n"))).select("x.p", "x.v").collect()
    literal = F.array(*[F.struct(F.lit(r["p"]).alias("p"), F.lit(r["v"]).alias("v")) for r in large])
    exclusive = sizes.select(F.col("x"), F.explode(literal).alias("y")).filter("x != y") if large else None
    if exclusive is not None:
        ordered = exclusive.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        together = ordered.join(together, ["a", "b"], "full").fillna(0, "both")
    counted = together.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    n_a, n_b, n = F.col("n_a").cast("double"), F.col("n_b").cast("double"), float(total)
    r = F.try_divide(n * F.col("both") - n_a * n_b, F.sqrt(n_a * (n - n_a)) * F.sqrt(n_b * (n - n_b)))
    return counted.select("a.p", "a.v", "b.p", "b.v", r).toDF(*PAIR)


def collinear_encoded(data: DataFrame, numbers: Sequence[str], strings: Sequence[str], threshold: float = 0.98) -> DataFrame:
    """``(drop_feature, corr_feature, corr_value)`` for correlations above ``threshold`` after encoding.

    Features are the number columns and then, column by column, an indicator
    ``<column>_<value>`` for each value, in the order of its code points; missing strings
    are 0 in all of them. The later feature of a pair is named for removal. Numbers count
    where they are present.
    """

    def name(position: Column, value: Column) -> Column:
        column = F.get(F.array(*map(F.lit, [*numbers, *strings])), position)
        return F.when(value.isNull(), column).otherwise(F.concat_ws("_", column, value))

    parts = [selection.select_collinear(selection.correlations(data, numbers), threshold)] if numbers else []
    encoded = [_with_numbers(data, numbers, strings)] if numbers and strings else []
    encoded += [_of_indicators(data, len(numbers), strings, threshold)] if strings else []
    for pairs in encoded:
        high = pairs.filter(F.abs("r") > threshold)
        parts.append(high.select(
            name(F.col("position_b"), F.col("value_b")).alias("drop_feature"),
            name(F.col("position_a"), F.col("value_a")).alias("corr_feature"),
            F.greatest(F.least("r", F.lit(1.0)), F.lit(-1.0)).alias("corr_value"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
