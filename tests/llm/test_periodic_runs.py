"""Periodic runs against a search of all periods and places, on made-up texts."""

import random

import numpy as np

from tabloom.llm import periodic_runs


def brute_runs(words):
    found = {}
    n = len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if end > i and length >= max(6, 4 * q):
                found.setdefault((i, length), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_words(draw):
    letters = "abcdefg"[: draw.randint(1, 7)]
    words = []
    for _ in range(draw.randint(0, 8)):
        unit = draw.choices(letters, k=draw.randint(1, 12))
        if draw.random() < 0.4:  # a period made of shorter repetitions
            unit = unit * draw.randint(2, 5) + draw.choices(letters, k=draw.randint(0, 3))
        words += (unit * draw.randint(1, 7))[: draw.randint(1, 150)]
    return words


def test_runs_equal_a_search_of_all_periods():
    draw = random.Random(3)
    for _ in range(3000):
        words = made_up_words(draw)
        got = periodic_runs.periodic_runs(np.array([ord(w) for w in words], np.int64))
        assert [tuple(r) for r in got.tolist()] == brute_runs(words), words


def test_texts_keep_their_own_runs_and_lose_repetitions(spark):
    draw = random.Random(4)
    texts = [" ".join(made_up_words(draw)) for _ in range(600)]
    texts += [None, "", " \n ", "a a a a a", "a a a a a a", "É É É É É É", "a a " * 6, "x y " * 50_000, *texts[:3]]
    rows = [(i, t, "r", "c") for i, t in enumerate(texts)] + [(None, "b b b b b b", "r", "c")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    got = periodic_runs.find_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = ((texts[row.doc_id] if row.doc_id is not None else "b b b b b b") or "").encode().split()
        expected = brute_runs(words) if len(words) < 10_000 else [(0, 100_000, 2)]
        assert [tuple(r) for r in row.runs] == expected
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x " + "b c " * 4), (2, "no run"), (3, None)], "doc_id long, text string")
    first, *rest = sorted(periodic_runs.run_digests(docs).collect())
    assert first[1:6] == (2, 7, 8, 2, 4000)
    assert all(r[1:6] == (0, None, None, None, None) and r.runs_sha256 and r.collapsed_sha256 for r in rest)


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
