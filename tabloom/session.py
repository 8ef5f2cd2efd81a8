"""Session settings for running the jobs over large inputs.

The jobs are plain DataFrame plans; how well they run on a big cluster comes
down to a handful of settings: shuffle partitions sized from the input,
Parquet splits that fit executor memory, adaptive execution to coalesce small
partitions and split skewed join partitions, and a broadcast threshold that
keeps automatic broadcasts small.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024
# Bytes of shuffled data per reduce task that an executor core handles comfortably.
TARGET_PARTITION_BYTES = 256 * MB
# Largest table side Spark may broadcast on its own; larger sides shuffle.
BROADCAST_LIMIT_BYTES = 64 * MB


def shuffle_partitions_for(input_bytes: int, cores: int, target: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions: enough for ``target``-sized partitions, at least 2 per core.

    Adaptive execution coalesces them at run time when a stage shuffles less.
    """
    return max(2 * cores, math.ceil(input_bytes / target))


def scale_conf(input_bytes: int, cores: int, target: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``cores`` executor cores."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, cores, target)),
        "spark.sql.files.maxPartitionBytes": str(min(target, max(MB, input_bytes // (2 * cores) or MB))),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_scale_conf(spark: SparkSession, input_bytes: int, cores: int) -> None:
    """Set the runtime-changeable settings of :func:`scale_conf` on a session.

    ``spark.checkpoint.dir`` is left as the cluster configures it; jobs read
    it from the session and checkpoint there before model loops.
    """
    for key, value in scale_conf(input_bytes, cores).items():
        spark.conf.set(key, value)
