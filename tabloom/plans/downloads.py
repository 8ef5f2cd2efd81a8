"""Download-log jobs: classify fetched URLs, find confirmation links, name files.

Each logged fetch is resolved on its own row, so these are narrow projections
with no shuffle; order in the log does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.links import (
    DRIVE_HOST,
    DRIVE_URL_PATTERN,
    first_link,
    header_file_name,
    is_drive_url,
    url_last_segment,
)
from tabloom.sources.tables import read_table

ID = "fetch_id"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "download_log")


def classify_urls_from(log: DataFrame, pattern: str = DRIVE_URL_PATTERN) -> DataFrame:
    return log.select(ID, "url", is_drive_url("url", pattern).alias("is_drive"))


def classify_urls(spark: SparkSession, base_dir: str, pattern: str = DRIVE_URL_PATTERN) -> DataFrame:
    return classify_urls_from(_log(spark, base_dir), pattern)


def extract_links_from(log: DataFrame, host: str = DRIVE_HOST) -> DataFrame:
    """Per page: the rule and link of the first matching line (both NULL if none)."""
    hit = first_link("body", host)
    return log.filter(F.col("body").isNotNull()).select(ID, hit.alias("_hit")).select(
        ID, F.col("_hit.rule").alias("rule"), F.col("_hit.link").alias("link")
    )


def extract_links(spark: SparkSession, base_dir: str, host: str = DRIVE_HOST) -> DataFrame:
    return extract_links_from(_log(spark, base_dir), host)


def file_name_column(pattern: str = DRIVE_URL_PATTERN):
    return F.when(is_drive_url("url", pattern), header_file_name("content_disposition")).otherwise(
        url_last_segment("url")
    )


def derive_file_names_from(log: DataFrame, pattern: str = DRIVE_URL_PATTERN) -> DataFrame:
    return log.select(ID, file_name_column(pattern).alias("file_name"))


def derive_file_names(spark: SparkSession, base_dir: str, pattern: str = DRIVE_URL_PATTERN) -> DataFrame:
    return derive_file_names_from(_log(spark, base_dir), pattern)


def resolution_columns(pattern: str = DRIVE_URL_PATTERN, host: str = DRIVE_HOST) -> list:
    """Columns deciding what the downloader does next with one logged fetch."""
    drive = is_drive_url("url", pattern)
    link = first_link("body", host)["link"]
    outcome = (
        F.when(F.col("content_disposition").isNotNull(), F.lit("file"))
        .when(~drive, F.lit("saved_page"))
        .when(link.isNotNull(), F.lit("follow"))
        .otherwise(F.lit("denied"))
    )
    return [
        drive.alias("is_drive"),
        outcome.alias("outcome"),
        F.when(outcome == "follow", link).alias("next_link"),
        F.when(outcome.isin("file", "saved_page"), file_name_column(pattern)).alias("file_name"),
    ]


def resolve_downloads_from(log: DataFrame, pattern: str = DRIVE_URL_PATTERN, host: str = DRIVE_HOST) -> DataFrame:
    return log.select(ID, *resolution_columns(pattern, host))


def resolve_downloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_downloads_from(_log(spark, base_dir))
