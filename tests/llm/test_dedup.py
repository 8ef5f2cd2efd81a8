"""Exact and near deduplication against brute force, on rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from tabloom.llm import exact_dedup, near_dedup
from tabloom.llm.components import component_roots

SCHEMA = "doc_id long, text string, hash string, segment int, newest string"


def made_up_documents():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    base = [" ".join(draw.choices(words, k=60)) for _ in range(40)]
    texts = base + base[:15] + base[:3] * 20 + [None, "", " \n", "One", "one", "two words", "É É É", "x" * 200_000]
    for text in base[:10]:  # near copies: one word changed
        changed = text.split()
        changed[draw.randrange(60)] = "other"
        texts.append(" ".join(changed))
    return [(i, t, "h", 1, "n") for i, t in enumerate(texts)]


def test_exact_copies_match_a_dictionary(spark):
    rows = made_up_documents()
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in exact_dedup.mark_copies(docs).collect()}
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == (max(ids), len(ids), i == max(ids), digest)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))


@pytest.mark.parametrize("broadcast_segments", [exact_dedup.BROADCAST_SEGMENTS, 0])
def test_single_texts_pass_without_grouping(spark, broadcast_segments):
    docs = spark.range(150_000).selectExpr("id doc_id", "concat('text ', greatest(id, 1000)) text")
    single, maybe = exact_dedup.split_by_repetition(docs, broadcast_segments=broadcast_segments)
    found = {r.doc_id for r in maybe.select("doc_id").collect()}
    assert found >= set(range(1001))
    assert len(found) < 1001 + 3000
    assert single.count() == 150_000 - len(found)


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert exact_dedup.drop_copies(docs).count() == 2


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_documents()
    prints = [simhash(text) for _, text, *_ in rows]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).toPandas().sort_values("doc_id")
    assert got["fingerprint"].tolist() == [f"{p:016x}" for p in prints]
    assert got["component_id"].tolist() == brute_components(prints)
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(brute_components(prints)))


@pytest.mark.parametrize("dense", [2, 1024])
def test_links_connect_all_close_fingerprints(spark, dense):
    draw = random.Random(9)
    prints = set()
    for _ in range(12):  # clusters of fingerprints a few bits apart, some of them in chains
        at = draw.getrandbits(64)
        for _ in range(15):
            at ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(at)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = near_dedup.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), dense)
    roots = {r.node: r.root for r in component_roots(links).collect()}
    groups, expected = {}, {}
    for p, r in zip(signed, brute_components(prints)):
        groups.setdefault(roots.get(p, p), set()).add(p)
        expected.setdefault(r, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0
    assert near_dedup.near_duplicates(empty).count() == near_dedup.drop_near_duplicates(empty).count() == 0
