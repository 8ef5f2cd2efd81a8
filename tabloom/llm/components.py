"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.shared import cut_lineage


def _towards_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Hang the neighbours of every node ``a`` onto the smallest of them (or ``a``).

    With ``only_smaller`` those below the node move, and the node itself; otherwise
    those above it.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = edges.join(least, "a")
    if only_smaller:
        moved = moved.select("b", "least").union(least.select("a", "least"))
    else:
        moved = moved.filter("b > a").select("b", "least")
    return moved.toDF("a", "b").filter("a != b").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (columns ``a``, ``b``) is linked to.

    Returns ``node`` and ``root`` for every node that is not its own root. Each round
    hangs neighbours onto smaller nodes, first upwards, then downwards, until all
    components are stars; the number of rounds grows with the logarithm of the
    longest chain. Loops are ignored, and an empty table gives an empty one.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    down, before = cut_lineage(down), None
    while True:
        state = tuple(down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return down.toDF("node", "root")
        before = state
        up = _towards_smallest(down.union(down.select("b", "a")), only_smaller=False)
        down = cut_lineage(_towards_smallest(up, only_smaller=True))
