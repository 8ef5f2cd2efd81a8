"""Finding benchmark items in documents, as a prefix-filtered join of word shingles.

A benchmark item is contained in a document if one of its windows, some consecutive
words, occurs there. All words of a window must be found, so it is enough to look for
the rarest of its three-word shingles: the necessary prefix of its shingles in order
of rarity. Around each place of that shingle, the shingles next to it tell whether the
document has room for the window, and only then are the words themselves compared.

All steps are built-in expressions and joins. Documents are cut into shingles once, and
only shingles that the benchmark has, too, leave the task that read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabloom.llm.quality_rules import let
from tabloom.llm.shared import cut_lineage, read_table, text_or_empty

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: What lies between words: all of ASCII but digits and lower-case letters.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NO_WORD_CHARACTERS = "".join(chr(c) for c in range(128) if not (chr(c).isdigit() or chr(c).islower()))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tables of shingles, windows with their items, and document keys up to so many entries are
#: sent to every executor (100 bytes each at most); longer ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    """Words of a text, with A-Z lowered; other letters keep their case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    inner = F.btrim(lowered, F.lit(NO_WORD_CHARACTERS))
    return let(inner, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, NO_WORD)))


def _shingles(words: Column, size: int) -> Column:
    """The hash of ``size`` words from each word on, of fewer at the end."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size))))


def _small(df: DataFrame, entries: str = "1") -> DataFrame:
    """``df``, to be broadcast if its rows have few ``entries`` in all."""
    total = df.agg(F.expr(f"sum({entries})")).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROWS else df


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str, window_words: int) -> DataFrame:
    """Each different window of the benchmark, with the items that have it.

    Returns ``words``, ``size``, ``items`` and ``shingles``, the hashes of the window's
    shingles in order. A text shorter than a window is one window.
    """
    rows = benchmark.select(F.col(item_column).alias("item"), _words(text_or_empty(text_column)).alias("w"))
    last = F.greatest(F.size("w") - window_words, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), last), lambda at: F.slice("w", at + 1, window_words))
    rows = cut_lineage(rows).filter(F.size("w") > 0).select("item", F.explode(windows).alias("words"))
    rows = rows.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("size", F.size("words"))
    inside = F.greatest(F.col("size") - SHINGLE_WORDS + 1, F.lit(1))
    return rows.withColumn("shingles", F.slice(_shingles(F.col("words"), SHINGLE_WORDS), F.lit(1), inside))


def _shared_shingles(docs: DataFrame, vocabulary: DataFrame, sizes: list[int]) -> DataFrame:
    """One row for each document, and one for each place of a shingle of the benchmark.

    Returns ``doc``, ``n_words``, ``place`` (null in the document's own row) and ``shingle``.
    """

    def keys(w: Column) -> Column:
        # The first entry stands for the document; its hash only spreads the rows of a shuffle.
        return F.struct(F.size(w).alias("n"), F.concat(F.array(F.xxhash64("doc")), *(_shingles(w, k) for k in sizes)).alias("keys"))

    cut = docs.select("doc", let(_words(F.col("text")), keys).alias("cut"))
    # An outer generator keeps the optimiser from cutting every text a second time for a filter.
    places = cut.select("doc", F.col("cut.n").alias("n_words"), F.posexplode_outer("cut.keys").alias("at", "shingle"))
    found = places.join(_small(vocabulary.withColumn("known", F.lit(True))), "shingle", "left")
    place = F.when(F.col("at") > 0, F.pmod(F.col("at") - 1, F.nullif("n_words", F.lit(0))))
    return found.filter("at = 0 or known").select("doc", "n_words", place.alias("place"), "shingle")


def _candidates(shared: DataFrame, windows: DataFrame) -> DataFrame:
    """Places where a document may have a window: ``doc``, and ``windows`` with their ``start``."""
    placed = shared.filter("place is not null")
    # Places next to each other form a stretch, from ``first`` to ``last``.
    rank = F.dense_rank().over(W.partitionBy("doc").orderBy("place"))
    stretch = W.partitionBy("doc", "stretch")
    placed = placed.withColumn("stretch", F.col("place") - rank).withColumns(
        {"first": F.min("place").over(stretch), "last": F.max("place").over(stretch)}
    )
    counts = placed.groupBy("shingle").agg(F.count("*").alias("n"))
    # A shingle that no document has is the rarest of all, and rules its window out.
    each = windows.select("words", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle", "left")
    order = F.struct(F.coalesce("n", F.lit(0)), "offset")
    rarest = each.groupBy("words").agg(F.min_by(F.struct("shingle", "offset"), order).alias("rarest"))
    prefix = cut_lineage(windows.join(rarest, "words").select("words", "size", "items", F.size("shingles").alias("length"), "rarest.*"))
    start = F.col("place") - F.col("offset")
    fits = (start >= F.col("first")) & (start + F.col("length") - 1 <= F.col("last")) & (start + F.col("size") <= F.col("n_words"))
    found = placed.join(_small(prefix, "1 + size(items)"), "shingle").filter(fits)
    return found.groupBy("doc").agg(F.collect_set(F.struct(start.alias("start"), "size", "words", "items")).alias("windows"))


def _covered(windows: Column) -> Column:
    """How many words lie in one window or more."""

    def add(state: Column, w: Column) -> Column:
        end = w["start"] + w["size"]
        new = F.greatest(end - F.greatest(w["start"], state["end"]), F.lit(0))
        return F.struct(F.greatest(state["end"], end).alias("end"), (state["n"] + new).alias("n"))

    spans = F.array_sort(F.transform(windows, lambda w: F.struct(w["start"].alias("start"), w["size"].alias("size"))))
    return F.aggregate(spans, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add)["n"]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """What each document has in common with the items of a benchmark.

    Returns for every row ``id_column``, ``n_words``, ``n_hit`` (words inside a window
    of an item) and ``items``, the sorted ids of the items with such a window, as
    strings. Null and empty texts have no words and no items. Repeated rows get the
    same answer, and rows that share an id but not the text get their own. Items
    without an id count for ``n_hit`` only. An empty benchmark leaves all documents
    clean, and an empty table gives an empty one.
    """
    text = text_or_empty(text_column)
    docs = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")).alias("doc"), text.alias("text"))
    windows = cut_lineage(benchmark_windows(benchmark, item_column, item_text_column, window_words))
    # Windows of fewer words than a shingle need shingles of their own size.
    short = windows.filter(F.col("size") < SHINGLE_WORDS).select("size").distinct().collect()
    sizes = [SHINGLE_WORDS, *sorted(r["size"] for r in short)]
    vocabulary = cut_lineage(windows.select(F.explode("shingles").alias("shingle")).distinct())
    shared = cut_lineage(_shared_shingles(docs, vocabulary, sizes))
    candidates = cut_lineage(_candidates(shared, windows))

    def same_words(w: Column) -> Column:
        return F.filter("windows", lambda c: F.slice(w, c["start"] + 1, c["size"]) == c["words"])

    # Only documents with a candidate take part in the join that brings words and windows together.
    suspects = docs.join(_small(candidates.select("doc")), "doc", "left_semi")
    found = suspects.join(candidates, "doc").select("doc", let(_words(F.col("text")), same_words).alias("found"))
    ids = F.array_distinct(F.flatten(F.transform("found", lambda w: w["items"])))
    hits = found.select("doc", _covered(F.col("found")).alias("n_hit"), F.array_sort(ids.cast("array<string>")).alias("items"))
    hits = cut_lineage(hits.dropDuplicates(["doc"]))
    return shared.filter("place is null").join(hits, "doc", "left").select(
        F.col("doc.id").alias(id_column),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of the ``documents`` table with the ``benchmark`` table, item lists as digests."""
    found = benchmark_overlap(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
