"""Helpers for jobs that train models: stored frames and jobs side by side."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage before repeated use.

    With a checkpoint folder configured on the session (``spark.checkpoint.dir``,
    shared storage on a cluster) the frame is checkpointed there, so a lost
    executor never forces recomputation from the sources; otherwise it is
    persisted to memory and disk and lineage remains the fallback.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return df.persist()


# Fits submitted to the cluster at once. Each fit is a chain of small jobs; running
# several side by side keeps executors busy between one fit's stages.
FIT_PARALLELISM = 4


def run_concurrently(tasks: Sequence[Callable[[], object]], parallelism: int = FIT_PARALLELISM) -> list:
    """Run independent Spark actions from a thread pool; results in task order."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))
