"""Quality rules against plain Python; the classifier on held-out labels."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabloom.llm import quality_classifier, quality_rules
from tabloom.llm.shared import read_table


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    draw = random.Random(3)
    texts = [None, "", "\n \n", "a", "a a a a", "a b c\na b c\n", "x\x1cy\xa0z | <b>", "é# " * 50, "w " * 30_000]
    texts += ["".join(draw.choices(["a", "b", "c", " ", " ", "\n", "\t", "*"], k=200)) for _ in range(100)]
    rows = [(i, t, None if i % 3 else "en", "s", 1.0, "q") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words double, quality string")
    got = quality_rules.judged(docs)
    assert got.columns == [*docs.columns, "quality_"]
    for row in got.collect():
        n, chars, symbols, lines, repeats = plain_measures(row.text)
        q = row["quality_"]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (n, chars, symbols, lines, repeats)
        assert q.base_failed == (n < 50 or 100 * repeats > 50 * n)
        assert not (q.base_failed and q.kept)
    assert quality_rules.passing(docs.limit(0)).count() == 0


def test_thresholds_follow_the_source(spark):
    draw = random.Random(8)

    def text(length):
        return " ".join("".join(draw.choices("abcdefghij", k=length)) for _ in range(80))

    rows = [(i, text(4), "en", "short") for i in range(300)] + [(i, text(12), "en", "long") for i in range(300, 600)]
    rows += [(600, text(12), "en", "short"), (601, text(4), "en", "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.passing(docs).collect()}
    assert kept == set(range(600))


@pytest.mark.parametrize("texts", [20, 60, 199, 200, 201])
def test_clean_source_of_any_size_stays(spark, texts):
    # Made-up sources: a large one of short words, and one whose words are all longer.
    rows = [(i, " ".join(f"{'x' * 3}{(i * 7 + k) % 997:03d}" for k in range(80)), "en", "large") for i in range(600)]
    rows += [(i, " ".join(f"{'y' * 9}{(i * 7 + k) % 997:03d}" for k in range(80)), "en", "other") for i in range(600, 600 + texts)]
    rows.append((5000, " ".join(f"{'z' * 30}{k}" for k in range(80)), "en", "alone"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.passing(docs).collect()} == set(range(600 + texts))


def test_source_full_of_junk_keeps_none_of_it(spark):
    draw = random.Random(4)  # all texts are made up for the test

    def text(symbols):
        words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(80)]
        return " ".join(w + "#" * symbols for w in words)

    rows, junk = [], set()
    for source, share in (("spam", 40), ("news", 5), ("blogs", 10)):
        for i in range(300 if source != "spam" else 1500):
            if i % 100 < share:
                junk.add(len(rows))
            rows.append((len(rows), text(draw.randint(1, 3) if i % 100 < share else 0), "en", source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.passing(docs).collect()} == set(range(len(rows))) - junk


def test_classifier_tells_held_out_documents_apart(spark, data_root):
    base = f"{data_root}/sf0.1"
    scores = quality_classifier.quality_scores(spark, base).join(read_table(spark, base, "labels"), "doc_id")
    held = scores.filter(F.col("held_out") & F.col("quality").isNotNull()).toPandas()
    assert ((held["score"] >= 0) & (held["score"] <= 1)).all()
    assert (held["predicted"] == held["quality"]).mean() > 0.95


def test_classifier_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.1), (1, "a b", 0.2)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    got = quality_classifier.score_quality(docs, labels)
    assert [r["score_"] for r in got.collect()] == [0.5, 0.5]
    assert quality_classifier.good_documents(docs.limit(0), labels).count() == 0


def test_classifier_stage_learns_from_documents_dropped_before_it(spark, tmp_path):
    draw = random.Random(5)  # all texts are made up for the test

    def text(words):
        return " ".join(draw.choices(words, k=60))

    good, bad = ["the", "river", "runs", "past", "old", "mills"], ["WIN", "$$$", "click", "n0w", "FREE", "!!!"]
    rows = [(i, text(bad if i % 2 else good)) for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(390)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = spark.createDataFrame([r for r in rows if r[0] % 2 == 0 or r[0] == 399], "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.quality_classifier_stage(spark, left, str(tmp_path)).collect()}
    assert kept == set(range(0, 400, 2))
