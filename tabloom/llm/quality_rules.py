"""Rule-based quality filtering whose thresholds follow the data.

Every document is measured by built-in expressions. Mergeable quantile sketches
of the measures per language and source then say what is usual there, and a
document that lies far outside is rejected. How far is far comes from all sources of
the language, so that a source full of junk doesn't make its own junk usual.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.shared import WORD_GAP, cut_lineage, free_name, read_table, text_or_empty

SYMBOL = "[#*$%&|<>]"

#: Fixed rules: fewest words, and the largest share of words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
#: Adaptive rules: how many quartile distances from the median are usual, the distance
#: that always is (characters a word; symbols and repeated lines a word), and the number of
#: texts by which a group's trust in the wider group around it falls to a third.
SPREADS = 6
SLACK = {"word_length": 1.0, "symbols": 0.2, "repeated_lines": 0.05}
TRUSTED_TEXTS = 50
#: Thresholds of so many groups, about 100 bytes each, are sent to every executor.
BROADCAST_GROUPS = 100_000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, WORD_GAP), lambda w: w != "")


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _words_in_repeated_windows(words: Column) -> Column:
    """Words that lie in a three-word window which the text has twice or more.

    Windows are compared by 64-bit hashes. Only a text with repeats sorts them, to
    find the repeated ones and then the words they cover.
    """

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda p: let(repeated_places(p), covered_by))

    def repeated_places(p: Column) -> Column:
        def place(x: Column, j: Column) -> Column:
            return F.when((x["h"] == F.get(p, j - 1)["h"]) | (x["h"] == F.get(p, j + 1)["h"]), x["i"])

        return F.sort_array(F.array_compact(F.transform(p, place)))

    def covered_by(places: Column) -> Column:
        steps = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    hashes = F.transform(starts, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def _measures(text: Column, repeats: bool) -> dict[str, Column]:
    """What the rules look at, by name; the words of a text are cut once.

    Without ``repeats``, ``n_repeat_words`` is left out: it costs more than the rest.
    """

    def of_words(w: Column) -> Column:
        counts = [F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars")]
        return F.struct(*counts, *([_words_in_repeated_windows(w).alias("n_repeat_words")] if repeats else []))

    return {
        "words": let(_words(text), of_words),
        "n_symbols": (F.size(F.split(text, SYMBOL)) - 1).cast("long"),
        "n_dup_lines": _repeated_lines(text).cast("long"),
    }


def _ratios(words: Column, symbols: Column, dup_lines: Column) -> dict[str, Column]:
    """The measures that have adaptive thresholds; null for a text without words."""
    n = F.nullif(words["n_words"], F.lit(0)).cast("double")
    return {"word_length": words["word_chars"] / n, "symbols": symbols / n, "repeated_lines": dup_lines / n}


def sketch_thresholds(docs: DataFrame, group: tuple[str, str], text_column: str = "text") -> DataFrame:
    """Lowest and highest usual value of each ratio, per language and source.

    A value is usual within ``SPREADS`` times the quartile distance on its side of the
    group's median, and always within the ratio's ``SLACK``. The quartile distance is the
    median one of the language's sources, each counted by its texts up to
    ``TRUSTED_TEXTS``, so that neither a huge source nor many tiny ones set it. The fewer
    texts a source has, the more it takes over the limits of its language, and a language
    those of all documents. Null languages and sources are groups like others.
    """
    measures = docs.select(*group, *(c.alias(n) for n, c in _measures(text_or_empty(text_column), False).items()))
    ratios = _ratios(*(F.col(c) for c in ("words", "n_symbols", "n_dup_lines")))
    sketches = measures.select(*group, *(c.alias(n) for n, c in ratios.items())).filter("word_length is not null")
    sketches = sketches.groupBy(*group).agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(n).alias(n) for n in ratios)
    )
    sketches = cut_lineage(sketches)  # read twice below, from one pass over the texts
    language, source = (F.col(c) for c in group)
    # Each group contributes to itself, to its language and to the whole.
    levels = {
        "own": F.struct(language.alias("language"), source.alias("source")),
        "language": F.struct(language.alias("language"), F.lit(None).cast("string").alias("source")),
        "all": F.struct(F.lit(None).cast("string").alias("language"), F.lit(None).cast("string").alias("source")),
    }
    scopes = F.array(*(F.struct(F.lit(name).alias("level"), scope.alias("of")) for name, scope in levels.items()))
    wide = sketches.withColumn("scope", F.explode(scopes))
    merged = wide.groupBy("scope").agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(n).alias(n) for n in ratios))
    places = []
    for name in SLACK:
        low, middle, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.5, 0.75))
        places += [middle.alias(name), (middle - low).alias(f"{name}_below"), (high - middle).alias(f"{name}_above")]
    merged = cut_lineage(merged.select("scope.level", "scope.of.*", "n", *places))

    def at(level: str, *keys: str) -> DataFrame:
        rows = merged.filter(F.col("level") == level)
        return rows.select(*keys, *(F.col(c).alias(f"{level}_{c}") for c in ("n", *SLACK)))

    sides = [f"{name}_{side}" for name in SLACK for side in ("below", "above")]
    weight = F.least(F.col("n"), F.lit(TRUSTED_TEXTS))
    # Rounded, so that the number of different distances stays small for any number of sources.
    middles = [F.percentile(F.round(c, 3), F.lit(0.5), weight).alias(c) for c in sides]
    spreads = merged.filter("level = 'own'").groupBy(F.col("language").alias("language_of")).agg(*middles)
    by_language = at("language", "language").join(spreads, F.col("language").eqNullSafe(F.col("language_of"))).drop("language_of")
    by_language = by_language.withColumnRenamed("language", "language_of").join(F.broadcast(at("all")))  # one row
    own = at("own", "language", "source").join(by_language, F.col("language").eqNullSafe(F.col("language_of")))

    def end(level: str, name: str, sign: int, wider: Column | None = None) -> Column:
        side = F.col(f"{name}_{'below' if sign < 0 else 'above'}")
        near = F.col(f"{level}_{name}") + sign * F.greatest(SPREADS * side, F.lit(SLACK[name]))
        if wider is None:
            return near
        trust = F.exp(-F.col(f"{level}_n") / TRUSTED_TEXTS)
        # While it is open which of the two is right, what either allows is usual.
        return near + trust * (wider - near) + sign * 4 * trust * (1 - trust) * F.abs(wider - near)

    limits = []
    for name in SLACK:
        for sign, label in ((-1, "from"), (1, "to")):
            language_end = end("language", name, sign, end("all", name, sign))
            limits.append(end("own", name, sign, language_end).alias(f"{name}_{label}"))
    names = [F.col(c).alias(g) for c, g in zip(("language", "source"), group)]
    return cut_lineage(own.select(*names, F.struct(*limits).alias("usual")))


def judged(docs: DataFrame, text_column: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """Add ``quality``, a struct of the measures of the whole text, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of less than ``MIN_WORDS`` words or with more than half
    their words in repeated windows; ``kept`` is false for them and for texts with an
    unusual ratio. A null text has no words. Every row is judged, repeated ones alike;
    a taken name gets an underscore more.
    """
    text, verdict, usual = text_or_empty(text_column), free_name(docs, "quality"), free_name(docs, "usual")
    groups = docs.select(F.col(language).alias("language_"), F.col(source).alias("source_"), F.col(text_column).alias("text"))
    limits = sketch_thresholds(groups, ("language_", "source_")).withColumnRenamed("usual", usual)
    same = docs[language].eqNullSafe(limits["language_"]) & docs[source].eqNullSafe(limits["source_"])
    names = {n: free_name(docs, n) for n in ("words", "n_symbols", "n_dup_lines")}
    rows = docs.withColumns({names[n]: c for n, c in _measures(text, True).items()})
    if limits.count() <= BROADCAST_GROUPS:  # else the join shuffles, and skewed groups are split
        limits = F.broadcast(limits)
    rows = rows.join(limits, same, "left").drop("language_", "source_")

    def verdict_of(m: Column) -> Column:
        words, symbols, dup_lines, limits = (m[n] for n in ("words", "n_symbols", "n_dup_lines", "usual"))
        base_failed = (words["n_words"] < MIN_WORDS) | (words["n_repeat_words"] > MAX_REPEATED_SHARE * words["n_words"])
        unusual = F.lit(False)
        for name, ratio in _ratios(words, symbols, dup_lines).items():
            unusual |= ~ratio.between(limits[f"{name}_from"], limits[f"{name}_to"])
        return F.struct(
            *(words[n].cast("long").alias(n) for n in ("n_words", "word_chars")),
            symbols.alias("n_symbols"),
            dup_lines.alias("n_dup_lines"),
            words["n_repeat_words"].cast("long").alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & ~F.coalesce(unusual, F.lit(False))).alias("kept"),
        )

    # As one expression over both sides of the join: a filter on a part of it would be moved
    # below the join, and the texts measured again there.
    measures = F.struct(*(F.col(names[n]).alias(n) for n in names), F.col(usual).alias("usual"))
    return rows.withColumn(verdict, let(measures, verdict_of)).select(*docs.columns, verdict)


def passing(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with their own columns."""
    rows = judged(docs)
    return rows.filter(F.col(rows.columns[-1])["kept"]).select(docs.columns)


def quality_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for every row of the ``documents`` table."""
    return judged(read_table(spark, base_dir, "documents")).select("doc_id", "quality.*")
