"""How far two samples of the same columns are apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.operators.profile import unpivot
from tabloom.operators.ranking import ordered_running_totals


def column_drift(rows: DataFrame, first: Column, columns: list[str]) -> DataFrame:
    """Compare every column between the rows where ``first`` is true and the others.

    Returns ``feature``, ``missing_first`` and ``missing_second`` (shares of null rows) and
    ``drift``, from 0 for equal distributions to 1 for disjoint ones: for numbers the
    largest distance of the cumulative shares, for texts half the sum of the distances of
    the values' shares. It is null if a side has no values. Rows are counted per value
    before they are shuffled, and a column's values are spread over tasks.
    """
    strings = [f.name for f in rows.schema.fields if f.name in columns and isinstance(f.dataType, T.StringType)]
    numbers = [c for c in columns if c not in strings]
    sides = {"first": F.col("in_first"), "second": ~F.col("in_first")}
    rows = rows.select(first.alias("in_first"), *columns)
    counts = rows.agg(
        *(F.count_if(x).alias(side) for side, x in sides.items()),
        *(F.count_if(x & F.col(c).isNotNull()).alias(f"{side} {c}") for side, x in sides.items() for c in columns),
    )
    each = [F.struct(F.lit(c).alias("feature"), *(F.col(f"{side} {c}").alias(f"{side}_n") for side in sides)) for c in columns]
    filled = counts.select(*sides, F.explode(F.array(*each)).alias("of")).select(*sides, "of.*")

    ones = [x.cast("long").alias(side) for side, x in sides.items()]
    parts = []
    if numbers:
        values = unpivot(rows, numbers, ["in_first"], "double").filter("value is not null")
        totals = ordered_running_totals(values.select("feature", "value", *ones), ["feature"], "value", list(sides))
        share = {s: F.try_divide(F.col(f"{s}_before") + F.col(s), F.col(f"{s}_total")) for s in sides}
        parts.append(totals.groupBy("feature").agg(F.max(F.abs(share["first"] - share["second"])).alias("drift")))
    if strings:
        values = unpivot(rows, strings, ["in_first"]).filter("value is not null")
        totals = values.select("feature", "value", *ones).groupBy("feature", "value").agg(*(F.sum(s).alias(s) for s in sides))
        totals = totals.join(F.broadcast(filled.select("feature", "first_n", "second_n")), "feature")  # a row per column
        share = {s: F.try_divide(F.col(s), F.col(f"{s}_n")) for s in sides}
        parts.append(totals.groupBy("feature").agg((F.sum(F.abs(share["first"] - share["second"])) / 2).alias("drift")))
    drift = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
    missing = [F.try_divide(F.col(s) - F.col(f"{s}_n"), F.col(s)).alias(f"missing_{s}") for s in sides]
    return filled.join(drift, "feature", "left").select("feature", *missing, "drift")
