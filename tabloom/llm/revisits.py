"""Resolution of "not modified" revisits in web archives.

A revisit record says that a page had not changed and holds no content. It is
matched with the latest earlier full response for the same canonical URL; its
validators are compared, and the headers that a "not modified" answer may renew are
merged into those of the response.

Captures of a URL are searched in slices of time, and the last response of earlier
slices is carried over, so a URL with very many captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.llm.shared import free_name

#: Query parameters that don't change what is served.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"
#: Headers that describe the stored content; a revisit can't renew them.
FIXED_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]
SLICE_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and last slash.

    The host is in lower case and parameters are sorted. A null URL stays null.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\d?\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    parameters = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(parameters, lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))), "&")
    return F.concat(host, path, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(named, lambda e: e["key"])
    return F.map_from_entries(F.filter(named, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def _agreement(revisit: Column, response: Column) -> Column:
    """Whether the strongest validator that both have is equal; null if they share none."""
    tags = [F.regexp_replace(x["headers"]["etag"], "^W/", "") for x in (revisit, response)]
    dates = [x["headers"]["last-modified"] for x in (revisit, response)]
    digests = [x["digest"] for x in (revisit, response)]
    return F.coalesce(*(a == b for a, b in (tags, dates, digests)))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find the response that each revisit stands for.

    ``captures`` has ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind`` (``response``
    or ``revisit``), ``status``, ``headers`` (a map) and ``digest`` of the content. Full
    responses have status 200. Returns a row for each revisit: ``record_id``, ``url``,
    ``captured_at``, ``outcome``, ``refers_to`` and ``refers_to_at`` (record and time of the latest
    strictly earlier response) and the merged ``headers``.

    The outcome is ``resolved``, ``unverified`` (no validator in common), ``changed`` (the
    validators differ; headers stay the revisit's own) or ``missing`` (no earlier
    response, or no URL or time). Of responses at the same time, the largest record id
    counts. Repeated rows are resolved alike, and other columns are ignored.
    """
    record = F.struct("record_id", "captured_at", _lower_names(F.col("headers")).alias("headers"), "digest")
    is_response = (F.col("kind") == "response") & (F.col("status") == 200)
    usable = is_response | (F.col("kind") == "revisit")
    rows = captures.filter(usable).select(
        canonical_url(F.col("url")).alias("page"),
        F.floor(F.unix_timestamp("captured_at") / SLICE_SECONDS).alias("slice"),
        F.col("captured_at").alias("at"),
        F.coalesce(is_response, F.lit(False)).alias("full"),
        F.col("record_id").alias("id"),
        "url",
        record.alias("record"),
    )
    known = F.col("page").isNotNull() & F.col("at").isNotNull()
    # A revisit sorts before the responses of its own moment, so it sees earlier ones only.
    earlier = Window.partitionBy("page", "slice").orderBy("at", "full", "id")
    response = F.when(F.col("full"), F.col("record"))
    seen = rows.filter(known).withColumn("response", F.last(response, ignorenulls=True).over(earlier))
    latest = rows.filter(known & F.col("full")).groupBy("page", "slice").agg(F.max_by("record", F.struct("at", "id")).alias("latest"))
    revisited = rows.filter(known & ~F.col("full")).select("page", "slice").distinct()
    slices = revisited.join(latest, ["page", "slice"], "full")
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    found = seen.filter(~F.col("full")).join(carried, ["page", "slice"], "left")
    found = found.select("url", "record", F.coalesce("response", "carried").alias("response"))
    lost = rows.filter(~known & ~F.col("full")).select("url", "record", F.lit(None).cast(found.schema["response"].dataType).alias("response"))
    revisit, response = F.col("record"), F.col("response")
    same = _agreement(revisit, response)
    outcome = (
        F.when(response.isNull(), "missing").when(same, "resolved").when(same.isNull(), "unverified").otherwise("changed")
    )
    renewed = F.map_filter(revisit["headers"], lambda name, _: ~name.isin(FIXED_HEADERS))
    stored = F.map_filter(response["headers"], lambda name, _: ~F.map_contains_key(renewed, name))
    merged = F.when(outcome.isin("resolved", "unverified"), F.map_concat(stored, renewed)).otherwise(revisit["headers"])
    return found.union(lost).select(
        revisit["record_id"].alias("record_id"),
        "url",
        revisit["captured_at"].alias("captured_at"),
        outcome.alias("outcome"),
        response["record_id"].alias("refers_to"),
        response["captured_at"].alias("refers_to_at"),
        merged.alias("headers"),
    )
