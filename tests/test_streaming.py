"""The streaming outcome counts equal the batch counts over the same log."""

import os

import pandas as pd

from tabloom.streaming import downloads


def test_stream_equals_batch(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "outcome-stream")
    q = downloads.start_outcome_stream(spark, base, f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/table").toPandas()
    want = downloads.download_outcomes_by_hour(spark, base).toPandas()
    key = ["window_start", "outcome"]
    pd.testing.assert_frame_equal(
        got.sort_values(key).reset_index(drop=True), want.sort_values(key).reset_index(drop=True), check_dtype=False
    )
    assert want.n_fetches.sum() == spark.read.parquet(f"{base}/download_log.parquet").count()


def test_watermarked_stream_appends_closed_windows_once(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "outcome-stream-watermark")
    q = downloads.start_outcome_stream(spark, base, f"{out}/table", f"{out}/checkpoint", watermark="2 hours")
    q.awaitTermination()
    got = spark.read.parquet(f"{out}/table").drop("batch_id").toPandas()
    want = downloads.download_outcomes_by_hour(spark, base).toPandas()
    key = ["window_start", "outcome"]
    assert len(got) > 0
    assert not got.duplicated(key).any()
    merged = got.merge(want, on=key, suffixes=("", "_batch"))
    assert len(merged) == len(got)
    assert (merged.n_fetches == merged.n_fetches_batch).all()


def test_resolution_is_the_same_on_a_stream(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    stream = downloads.download_log_stream(spark, base)
    assert stream.isStreaming
    assert downloads.resolved(stream).columns == ["fetch_id", "fetched_at", "logged_at", "is_drive", "outcome", "next_link", "file_name"]
