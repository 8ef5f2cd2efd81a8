"""Licences of files, from their own notices or the nearest directory above them.

Passages that may be a notice are compared with licence templates by the cosine of
sparse TF-IDF vectors. A file without a notice of its own inherits what the licence
file in the nearest directory at or above it says. All of it is joins and
aggregates of small rows: texts are read once and not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.licence_templates import TEMPLATES
from tabloom.llm.shared import cut_lineage, free_name, text_or_empty

#: Every template has one of these; a passage without any can't be a notice.
NOTICE_WORDS = r"(?i)licen[sc]e|permission is hereby|permission to use, copy|redistribut|waived all copyright|public domain|all rights reserved|\bCC[ -]BY"
TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Conditions that only together tell one licence from another, up to the disclaimer after them.
CONDITIONS = r"(?is)redistribution\s+and\s+use\s+in\s+source\s.*?(?=this\s+software\s+is\s+provided|\z)"
LICENCE_FILE = r"(?i)(^|/)(un)?licen[sc]e[^/]*$|(^|/)copying[^/]*$"
#: What the templates call a notice that grants nothing.
RESERVED = "Proprietary"
#: The least cosine of a notice and its template.
SIMILAR = 0.6


def _passages(text: Column) -> Column:
    """Lines, paragraphs of several lines, and whole lists of conditions that may hold a notice."""
    conditions = F.when(text.contains("edistribution"), F.regexp_extract_all(text, F.lit(CONDITIONS), F.lit(0)))
    pieces = F.concat(F.split(text, r"\n"), F.split(text, r"\n[ \t\r]*\n"), F.coalesce(conditions, F.array().cast("array<string>")))
    return F.array_distinct(F.filter(pieces, lambda p: p.rlike(NOTICE_WORDS)))


def _terms(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``term`` and how often the text has it."""
    terms = F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))
    return rows.select(key, F.explode(terms).alias("term")).groupBy(key, "term").agg(F.count("*").alias("times"))


def passage_licences(passages: DataFrame) -> DataFrame:
    """The most similar template of each distinct ``passage`` with its cosine.

    ``passages`` has ``key`` and ``passage``. A term's weight is its frequency times the
    logarithm of how rare it is among all passages. Passages below ``SIMILAR`` are left out.
    """
    counts = cut_lineage(_terms(passages, "key", "passage"))
    total = passages.count()
    rarity = F.log((F.lit(total) + 1) / (F.col("texts") + 1)) + 1
    seen = counts.groupBy("term").agg(F.count("*").alias("texts"))
    spark = passages.sparkSession
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template int, licence string, notice string")
    wanted = _terms(templates, "template", "notice").join(seen, "term", "left").fillna(0, "texts")
    wanted = wanted.select("template", "term", (F.col("times") * rarity).alias("wanted"))
    sizes = wanted.groupBy("template").agg(F.sqrt(F.sum(F.col("wanted") ** 2)).alias("size"))
    wanted = wanted.join(sizes, "template").select("template", "term", (F.col("wanted") / F.col("size")).alias("wanted"))
    # The templates are fixed, so this table has a few hundred rows.
    weighted = counts.join(seen, "term").select("key", "term", (F.col("times") * rarity).alias("weight"))
    lengths = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = weighted.join(F.broadcast(wanted), "term").groupBy("key", "template")
    products = products.agg(F.sum(F.col("weight") * F.col("wanted")).alias("product")).join(lengths, "key")
    name = F.get(F.array(*(F.lit(name) for name, _ in TEMPLATES)), F.col("template"))
    similar = products.select("key", (F.col("product") / F.col("length")).alias("similarity"), name.alias("licence"))
    similar = similar.filter(F.col("similarity") >= SIMILAR)
    return similar.groupBy("key").agg(_best().alias("best")).select("key", "best.similarity", "best.licence")


def _best() -> Column:
    """The most similar licence; a reservation of rights counts only where no licence is granted."""
    return F.max(F.struct((F.col("licence") != RESERVED).alias("granted"), "similarity", "licence"))


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """Add the licence of every file; ``text_column`` is left out.

    New columns: ``licence`` (an SPDX identifier, or null), ``similarity`` of the notice to its
    template, ``origin`` (``own`` notice or ``inherited``) and ``licensed_by``, the directory whose
    licence file is inherited (an empty string for the top one).

    A null path counts as an empty one, and a null text has no notice. Rows with the same
    path share their notices. Of several notices the most similar counts, then the last
    identifier in the alphabet, and one that only reserves all rights counts last; the same goes for several licence files in a directory.
    A taken name gets an underscore more.
    """
    path = F.coalesce(path_column, F.lit(""))
    found = files.select(path.alias("file"), F.explode(_passages(text_or_empty(text_column))).alias("passage"))
    found = cut_lineage(found.withColumn("key", F.md5("passage")))
    distinct = found.groupBy("key").agg(F.first("passage").alias("passage"))
    judged = cut_lineage(passage_licences(distinct))
    own = found.select("file", "key").join(judged, "key").groupBy("file").agg(_best().alias("own"))
    own = cut_lineage(own)
    licensed = own.filter(F.col("file").rlike(LICENCE_FILE)).groupBy(_folder(F.col("file")).alias("above"))
    licensed = licensed.agg(F.max("own").alias("given"))
    folders = files.select(_folder(path).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("nearest")
    inherited = folders.withColumn("above", F.explode(F.array_distinct(above))).join(licensed, "above")
    inherited = inherited.groupBy("folder").agg(nearest)
    names = {n: free_name(files, n) for n in ("licence", "similarity", "origin", "licensed_by", "file", "folder")}
    rows = files.drop(text_column).withColumns({names["file"]: path, names["folder"]: _folder(path)})
    rows = rows.join(own.withColumnRenamed("file", names["file"]), names["file"], "left")
    rows = rows.join(inherited.withColumnRenamed("folder", names["folder"]), names["folder"], "left")
    # A licence file of unknown text doesn't take its neighbour's licence.
    nearest = F.when(~F.col(names["file"]).rlike(LICENCE_FILE), F.col("nearest"))
    given = F.coalesce("own", nearest["given"])
    return rows.select(
        *(c for c in files.columns if c != text_column),
        given["licence"].alias(names["licence"]),
        given["similarity"].alias(names["similarity"]),
        F.when(F.col("own").isNotNull(), "own").when(given.isNotNull(), "inherited").alias(names["origin"]),
        F.when(F.col("own").isNull(), nearest["above"]).alias(names["licensed_by"]),
    )
