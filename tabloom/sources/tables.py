"""Reading the project's Parquet tables.

Every job reads its tables through :func:`read_table`, so column pruning and
filter pushdown reach the Parquet scan: jobs select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a dataset folder holding ``<name>.parquet`` files or folders."""
    return spark.read.parquet(table_path(base_dir, name))


def known_applicants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``SK_ID_CURR`` of the train and test applicant tables.

    Kept as a DataFrame for semi joins; it is never collected.
    """
    train = read_table(spark, base_dir, "application_train").select("SK_ID_CURR")
    test = read_table(spark, base_dir, "application_test").select("SK_ID_CURR")
    return train.union(test).distinct()
