"""Saved prediction files: name parsing, gzip CSV output and reading back.

Prediction files are named ``train_<run>-oof_<digits>_<yyyy-mm-dd-hh-mm>.csv.gz``
(out-of-fold scores with labels) or ``submission_<run>_<digits>_<stamp>.csv.gz``
(test scores). The digits hold the validation score without its decimal point.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# File-name patterns of saved predictions: run, score digits, write minute.
OOF_NAME = r"^train_(.+)-oof_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv\.gz$"
TEST_NAME = r"^submission_(.+)_([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})\.csv\.gz$"
STAMP_FORMAT = "yyyy-MM-dd-HH-mm"


def file_kind(name: str | Column = "file_name") -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return (
        F.when(c.startswith("train_"), F.lit("oof"))
        .when(c.startswith("submission_"), F.lit("test"))
        .otherwise(F.lit(None).cast("string"))
    )


def _part(c: Column, i: int) -> Column:
    oof = F.nullif(F.regexp_extract(c, OOF_NAME, i), F.lit(""))
    test = F.nullif(F.regexp_extract(c, TEST_NAME, i), F.lit(""))
    return F.when(c.startswith("train_"), oof).when(c.startswith("submission_"), test)


def run_name(name: str | Column = "file_name") -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return _part(c, 1)


def encoded_score(name: str | Column = "file_name") -> Column:
    """The score digits read as ``0.<digits after the first>`` (0791858 -> 0.791858)."""
    c = F.col(name) if isinstance(name, str) else name
    digits = _part(c, 2)
    return F.concat(F.lit("0."), F.substr(digits, F.lit(2))).try_cast("double")


def written_at(name: str | Column = "file_name") -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return F.try_to_timestamp(_part(c, 3), F.lit(STAMP_FORMAT))


def output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for job output under the cluster's shared checkpoint folder.

    Only a local session may leave ``spark.checkpoint.dir`` unset; its output goes
    to a new temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or pass an output folder")
        base = tempfile.mkdtemp(prefix="tabloom-")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def write_gzip_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a folder of gzip CSV parts with a header line."""
    df.write.mode("errorifexists").option("header", True).option("compression", "gzip").csv(path)


def write_csv_per_value(df: DataFrame, column: str, values: list[str], out_dir: str) -> dict[str, str]:
    """Write one gzip CSV folder per value of ``column``, named after the value.

    One distributed write partitioned by ``column``; the partition folders are
    then renamed to ``<out_dir>/<value>`` through the Hadoop file system, so the
    data passes through the executors once.
    """
    spark = df.sparkSession
    stage = f"{out_dir.rstrip('/')}/_staging"
    df.write.mode("errorifexists").partitionBy(column).option("header", True).option(
        "compression", "gzip"
    ).csv(stage)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stage_path = jvm.org.apache.hadoop.fs.Path(stage)
    fs = stage_path.getFileSystem(conf)
    escape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    out = {}
    for v in values:
        src = jvm.org.apache.hadoop.fs.Path(f"{stage}/{column}={escape(v)}")
        dst = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{v}")
        if fs.exists(src):
            fs.rename(src, dst)
            out[v] = dst.toString()
    return out


def read_csv_folders(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read CSV folders back, tagging each row with its folder name."""
    df = spark.read.schema(schema).option("header", True).csv(paths)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1)
    return df.withColumn("folder", folder)
