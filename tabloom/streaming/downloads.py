"""The download log as a Structured Streaming source.

Fetches are logged when they finish, so rows arrive ordered by ``logged_at``
while ``fetched_at`` (the event time) can be late. Resolution of a fetch is a
per-row projection, so it streams without state; counting outcomes per
event-time window is a stateful aggregation. With a watermark the query runs in
append mode and emits each window once it is final; without one it runs in
complete mode and keeps every window (no row is ever dropped as late).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabloom.plans.downloads import resolution_columns
from tabloom.sources.predictions import output_dir
from tabloom.sources.tables import read_table, table_path

TABLE = "download_log"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def download_log_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the download-log files of a dataset folder (schema from the table)."""
    schema = read_table(spark, base_dir, TABLE).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, TABLE)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{TABLE}.parquet").parquet(base_dir.rstrip("/"))


def resolved(log: DataFrame) -> DataFrame:
    """Per fetch: event time, log time and what the downloader does next (stateless)."""
    return log.select("fetch_id", "fetched_at", "logged_at", *resolution_columns())


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def outcome_counts(resolved_log: DataFrame, window: str = "1 hour", watermark: str | None = None) -> DataFrame:
    """Fetches per event-time window and outcome; works on batch and streaming frames.

    ``fetched_at`` is a wall-clock time (``TIMESTAMP_NTZ``). Watermarks need a
    ``TIMESTAMP``, so with a watermark the event time is the instant whose UTC
    reading equals the wall clock (microsecond arithmetic, independent of the
    session time zone) and window bounds are turned back into wall-clock
    times; the windows are the same wall-clock hours either way.
    """
    if watermark:
        df = resolved_log.withColumn(
            "_event", F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {EPOCH_NTZ}, fetched_at))")
        ).withWatermark("_event", watermark)
        event = "_event"

        def bound(c: str) -> Column:
            return F.expr(f"timestampadd(MICROSECOND, unix_micros({c}), {EPOCH_NTZ})")
    else:
        df, event = resolved_log, "fetched_at"

        def bound(c: str) -> Column:
            return F.col(c)

    return (
        df.groupBy(F.window(event, window).alias("w"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_fetches"))
        .select(
            bound("w.start").alias("window_start"),
            bound("w.end").alias("window_end"),
            "outcome",
            F.col("n_fetches").cast("bigint"),
        )
    )


def download_outcomes_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of the hourly outcome counts over the whole log."""
    return outcome_counts(resolved(read_table(spark, base_dir, TABLE)))


def start_outcome_stream(
    spark: SparkSession,
    base_dir: str,
    sink: str,
    checkpoint: str,
    window: str = "1 hour",
    watermark: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming outcome counts, writing each micro-batch's result as Parquet.

    Complete mode (no watermark) rewrites the full, exact table per batch;
    append mode (with a watermark) adds each window once it is closed, each
    micro-batch into its own ``batch_id=<n>`` folder of ``sink``. Either way a
    batch replayed after a failure overwrites what its first attempt wrote,
    so no row is written twice.
    """
    counts = outcome_counts(resolved(download_log_stream(spark, base_dir)), window, watermark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink.rstrip('/')}/batch_id={batch_id}" if watermark else sink
        batch.write.mode("overwrite").parquet(target)

    writer = (
        counts.writeStream.outputMode("append" if watermark else "complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def download_outcomes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming outcome counts over the log once and read the result back."""
    out = output_dir(spark, "download-outcomes")
    query = start_outcome_stream(spark, base_dir, f"{out}/table", f"{out}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{out}/table")
