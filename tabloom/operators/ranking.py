"""Global order statistics without a single-partition window.

Ranks, running totals, row numbers and exact medians all need the rows of a
group in one order. A plain ``Window.partitionBy(group).orderBy(x)`` puts each
group in one task, so one large group (a third of all rows, say) becomes one
task. :func:`ordered_running_totals` avoids that:

1. pre-aggregate to one row per distinct ``(group, order value)`` (map-side
   combine, so repeated values collapse before the shuffle);
2. range-partition these rows by ``(group, order value)``: Spark samples the
   bounds once and finds a row's partition by binary search;
3. keep the partitioned rows, total each partition's groups and take running
   offsets over those few rows;
4. run the window within ``(group, partition)`` and add the offset.

A large group is spread over as many partitions as its share of the rows. The
result is exact wherever the bounds fall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.operators.models import materialize

def ordered_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    weights: Sequence[str],
    tiebreak: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Running totals of ``weights`` per group in ascending ``order``.

    Returns one row per distinct ``(by, order, tiebreak)`` with, for each weight
    ``w``: ``w`` (sum at this key), ``w_before`` (sum over keys strictly before
    it in the group) and ``w_total`` (group total). NULL order values are
    dropped; callers join them back if they need them.
    """
    by = list(by)
    tiebreak = list(tiebreak)
    weights = list(weights)
    if not by:
        df = df.withColumn("__whole_group", F.lit(0))
        by = ["__whole_group"]
    keys = by + [order] + tiebreak
    d = df.filter(F.col(order).isNotNull()).groupBy(*keys).agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    ranged = d.repartitionByRange(n_buckets, *keys) if n_buckets else d.repartitionByRange(*keys)
    # Kept, so that both uses below see the same bounds.
    d = materialize(ranged.withColumn("_bucket", F.spark_partition_id()))
    totals = d.groupBy(*by, "_bucket").agg(*[F.sum(w).alias(f"_b_{w}") for w in weights])
    wb = Window.partitionBy(*by).orderBy("_bucket")
    before_bucket = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{w}").over(before_bucket), F.lit(0)).alias(f"_o_{w}") for w in weights],
        *[F.sum(f"_b_{w}").over(whole).alias(f"{w}_total") for w in weights],
    )
    d = d.join(offsets, by + ["_bucket"])
    inner = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*[F.col(k).asc() for k in [order] + tiebreak])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out = d.select(
        *keys,
        *weights,
        *[
            (F.coalesce(F.sum(w).over(inner), F.lit(0)) + F.col(f"_o_{w}")).alias(f"{w}_before")
            for w in weights
        ],
        *[f"{w}_total" for w in weights],
    )
    if "__whole_group" in by:
        out = out.drop("__whole_group")
    return out


def row_positions(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    tiebreak: Sequence[str],
    n_buckets: int | None = None,
) -> DataFrame:
    """1-based row number within each group in ``(order, tiebreak)`` order.

    ``order`` plus ``tiebreak`` must identify a row. Adds ``position`` and
    ``group_rows`` to the key columns.
    """
    ones = df.select(*by, order, *tiebreak, F.lit(1).cast("bigint").alias("_one"))
    r = ordered_running_totals(ones, by, order, ["_one"], tiebreak, n_buckets)
    return r.select(
        *by,
        order,
        *tiebreak,
        (F.col("_one_before") + 1).alias("position"),
        F.col("_one_total").alias("group_rows"),
    )


def average_rank(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Ascending 1-based rank of each distinct value per group, ties averaged.

    Returns ``(by, value, rank, ties)``; NULL values are not ranked.
    """
    ones = df.select(*by, value, F.lit(1).cast("bigint").alias("_n"))
    r = ordered_running_totals(ones, by, value, ["_n"], (), n_buckets)
    return r.select(
        *by,
        value,
        (F.col("_n_before") + (F.col("_n") + 1) / 2.0).alias("rank"),
        F.col("_n").alias("ties"),
    )


def exact_median(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Interpolated median per group, exact, without holding a group in one task.

    Returns ``(by, n, median)`` for groups with at least one non-NULL value:
    the middle value, or the mean of the two middle values when ``n`` is even.
    """
    ones = df.select(*by, value, F.lit(1).cast("bigint").alias("_n"))
    r = ordered_running_totals(ones, by, value, ["_n"], (), n_buckets)
    n = F.col("_n_total")
    lo_rank = F.floor((n + 1) / 2)
    hi_rank = F.floor(n / 2) + 1

    def holds(k: Column) -> Column:
        return (F.col("_n_before") < k) & (k <= F.col("_n_before") + F.col("_n"))

    return r.groupBy(*by).agg(
        F.first(n).alias("n"),
        (
            (F.max(F.when(holds(lo_rank), F.col(value))) + F.max(F.when(holds(hi_rank), F.col(value))))
            / 2.0
        ).alias("median"),
    )


def cumulative_share(
    df: DataFrame,
    by: Sequence[str],
    item: str,
    value: str,
) -> DataFrame:
    """Items ordered by ``value`` descending (ties by ``item``) with shares.

    For per-feature tables (one row per feature), so the group is small: adds
    ``position``, ``normalized`` (value / group total, NULL when the total is 0)
    and ``cumulative`` (running sum of ``normalized``, inclusive).
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(item).asc())
    total = F.sum(value).over(Window.partitionBy(*by))
    running = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return df.select(
        *by,
        item,
        F.row_number().over(w).alias("position"),
        F.col(value),
        F.try_divide(F.col(value), F.nullif(total, F.lit(0.0))).alias("normalized"),
        F.try_divide(running, F.nullif(total, F.lit(0.0))).alias("cumulative"),
    )
