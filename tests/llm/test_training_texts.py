"""Decontamination and fill-in-the-middle against plain Python, on rows made up for the tests."""

import hashlib
import random
import re

import pytest

from tabloom.llm import decontamination, fill_in_middle

SCHEMA = "doc_id long, text string, words string, windows int, n long, form string, shingle int"


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_overlap(texts, items):
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    for text in texts:
        w, hit, found = words_of(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(o) for o in owners if o is not None}
        yield len(w), len(hit), sorted(found)


@pytest.fixture(scope="module")
def overlap_rows():
    draw = random.Random(11)
    letters = [*"abcdeé", "Ab", "É", "10"]
    sentence = lambda n: " ".join(draw.choices(letters, k=n))
    items = [(i, sentence(draw.choice([1, 2, 3, 4, 9, 10, 11, 25]))) for i in range(40)]
    items = [(i, t) for i, t in items if len(t.split()) > 3 or i % 4 == 0]
    items += [(100, items[-1][1]), (101, None), (102, " .,"), (None, sentence(12)), (3, sentence(15))]
    texts = [sentence(draw.randint(0, 60)) for _ in range(60)]
    for _ in range(60):  # texts with whole items or parts of them
        part = (draw.choice(items)[1] or "").upper().replace("É", "é").split()
        texts.append(", ".join([sentence(draw.randint(0, 9)), *part[draw.randint(0, 3) :], sentence(draw.randint(0, 9))]))
    texts += [None, "", "...", "a " * 30_000, texts[70], texts[70]]
    return texts, items


def test_overlap_equals_a_search_of_all_windows(spark, overlap_rows):
    texts, items = overlap_rows
    docs = spark.createDataFrame([(i, t, "w", 1, 1, "f", 1) for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_overlap(docs, benchmark).collect()}
    expected = list(brute_overlap(texts, items))
    assert got == dict(enumerate(expected))
    assert sum(hit > 0 for _, hit, _ in expected) > 30 and sum(hit == 0 for _, hit, _ in expected) > 3


def test_overlap_is_the_same_without_broadcasts(spark, overlap_rows, monkeypatch):
    texts, items = overlap_rows
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(decontamination.benchmark_overlap(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    assert sorted(decontamination.benchmark_overlap(docs, benchmark).collect()) == expected


def test_overlap_of_repeated_ids_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(1, text), (1, text), (1, "else"), (None, text), (None, None)]
    docs, empty = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    benchmark = spark.createDataFrame([(7, text)], "item_id long, text string")
    got = decontamination.benchmark_overlap(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in got) == [(0, 0, 0), (0, 10, 10), (1, 1, 0), (1, 10, 10), (1, 10, 10)]
    assert [r.n_hit for r in decontamination.benchmark_overlap(docs, empty).collect()] == [0] * 5
    assert decontamination.benchmark_overlap(docs.limit(0), benchmark).count() == 0


def expected_cut(doc_id, text):
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or h3 % 100 >= 90 or re.search("<[PSM]>", text):
        return "plain", text, None, None
    p, m, s = text[:a], text[a:b], text[b:]
    return ("spm", f"<S>{s}<P>{p}<M>{m}", a, b - a) if h4 % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}", a, b - a)


def test_middles_are_cut_by_the_hash_and_texts_come_back(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choices("ab<PSM>\n é😀", k=draw.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "x", "has <P> in it", "long \n text é" * 100_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "w", 1, 1, "f", 1) for i, t in enumerate(texts)], SCHEMA)
    out = fill_in_middle.fill_in_middle(docs)
    rows = out.withColumn("again", fill_in_middle.restored(out["output"], out["form"])).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.form, r.output, r.prefix_chars, r.middle_chars) == expected_cut(r.doc_id, text)
        assert (r.n, r.again) == (len(text), text)


def test_cuts_between_words_and_odd_rows(spark):
    rows = [(i, "one two  three") for i in range(50)] + [(None, " starts with a gap"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = fill_in_middle.fill_in_middle(docs, unit=r"\S+\s*").collect()
    assert {r.n for r in out if r.doc_id is not None} == {3}
    assert {r.prefix_chars for r in out} <= {None, 0, 4, 9, 14}
    assert sorted((r.n is None, r.form) for r in out if r.doc_id is None) == [(False, "plain"), (True, "plain")]
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
