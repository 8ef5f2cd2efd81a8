"""Column rules for file-host download pages and saved file names.

A download from the file host either returns the file (with a
``Content-Disposition`` header) or a confirmation page whose lines hold the
real link. These rules are plain regular expressions on columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direct download address of the file host, anchored at both ends.
DRIVE_URL_PATTERN = r"^https?://drive\.filebox\.test/uc\?id=.*$"
# Host prefixed to relative export links.
DRIVE_HOST = "https://drive.filebox.test"

# Confirmation-page rules, tried in this order on each line.
EXPORT_LINK = r'href="(/uc\?export=download[^"]+)'
CONFIRM_TOKEN = r"confirm=([^;&]+)"
DOWNLOAD_URL = r'"downloadUrl":"([^"]+)'

# File name in a Content-Disposition header (greedy, up to the last quote).
FILENAME_PATTERN = r'filename="(.*)"'

# Line breaks of a page body.
LINE_BREAK = r"\r\n|\r|\n"


def is_drive_url(url: str | Column, pattern: str = DRIVE_URL_PATTERN) -> Column:
    c = F.col(url) if isinstance(url, str) else url
    return F.coalesce(c.rlike(pattern), F.lit(False))


def _line_hit(line: Column, host: str) -> Column:
    export = F.regexp_extract(line, EXPORT_LINK, 1)
    confirm = F.regexp_extract(line, CONFIRM_TOKEN, 1)
    durl = F.regexp_extract(line, DOWNLOAD_URL, 1)
    return (
        F.when(
            line.rlike(EXPORT_LINK),
            F.struct(F.lit("export").alias("rule"), F.concat(F.lit(host), F.replace(export, F.lit("&amp;"), F.lit("&"))).alias("link")),
        )
        .when(line.rlike(CONFIRM_TOKEN), F.struct(F.lit("confirm").alias("rule"), confirm.alias("link")))
        .when(
            line.rlike(DOWNLOAD_URL),
            F.struct(
                F.lit("download_url").alias("rule"),
                F.replace(F.replace(durl, F.lit("\\u003d"), F.lit("=")), F.lit("\\u0026"), F.lit("&")).alias("link"),
            ),
        )
    )


def first_link(body: str | Column, host: str = DRIVE_HOST) -> Column:
    """``struct(rule, link)`` of the first line matching a rule, NULL when none does."""
    c = F.col(body) if isinstance(body, str) else body
    hits = F.filter(F.transform(F.split(c, LINE_BREAK), lambda line: _line_hit(line, host)), lambda h: h.isNotNull())
    return F.when(F.size(hits) > 0, F.element_at(hits, 1))


def header_file_name(header: str | Column) -> Column:
    c = F.col(header) if isinstance(header, str) else header
    return F.when(c.rlike(FILENAME_PATTERN), F.regexp_extract(c, FILENAME_PATTERN, 1))


def url_last_segment(url: str | Column) -> Column:
    c = F.col(url) if isinstance(url, str) else url
    return F.substring_index(c, "/", -1)
