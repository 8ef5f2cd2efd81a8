"""Packing and word BPE against the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tabloom.llm import packing, word_bpe

ODD = [
    None, "", " ", "  a  b ", " \n a", "a\n\nb \n", "it's 'll  X", "ΑΣ Σ", "İé É", "a\x1cb \x1d", "<|endoftext|>a <|endoftext|> b",
    "ab" * 800, "!" * 900, "日本語 テキスト", "one two " * 3000,
]
SCHEMA = "doc_id long, text string, start string, token_ids int"


def texts():
    draw = random.Random(2)
    return ODD + ["".join(draw.choices(" \n\tabcé1.'Σ\x85\xa0", k=draw.randint(1, 30))) for _ in range(300)]


def test_packed_pieces_rebuild_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts())], SCHEMA)
    got = packing.pack_documents(docs, path, window=512).toPandas()
    for doc_id, pieces in got.sort_values("start").groupby("doc_id"):
        want = library.encode(texts()[doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(pieces["ids"]), np.uint32).tolist() == want
        assert (pieces["doc_tokens"] == len(want)).all()
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["start"]).all()
    assert got["doc_id"].nunique() == len(texts())
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
        assert pieces["length"].sum() <= 512


def test_very_long_gaps_are_encoded_like_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    gaps = ["a" + " " * 2_000_000 + "b", "\n" * 150_000]
    want = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in gaps]
    got = packing.encoder(path).ids_of(["one two", *gaps, ""])
    assert [np.frombuffer(g, np.uint32).tolist() for g in got[1:3]] == want


def test_tightest_window_is_found():
    draw, windows, rooms = random.Random(1), packing.OpenWindows(100), []
    for i in range(2000):
        length = draw.randint(1, 100)
        if draw.random() < 0.5:
            windows.put(length, i)
            rooms.append(length)
        else:
            fits = [r for r in rooms if r >= length]
            found = windows.take_tightest(length)
            assert (found[0] if found else None) == min(fits, default=None)
            if found:
                rooms.remove(found[0])


def test_word_bpe_encodes_and_decodes_like_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts())], SCHEMA)
    encoded = word_bpe.encode(docs, path)
    assert encoded.columns == ["doc_id", "start", "token_ids", "token_ids_"]
    for row in word_bpe.decode(encoded, path, "token_ids_").collect():
        want = library.encode(texts()[row.doc_id] or "", add_special_tokens=False).ids
        assert row["token_ids_"] == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_long_words_merge_like_short_ones():
    vocabulary = word_bpe.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(4)
    for _ in range(300):
        parts = [vocabulary.inside[b] for b in "".join(draw.choices("theraningo", k=40)).encode()]
        assert vocabulary.merge(parts[:]) == vocabulary.merge_long(parts[:])


def test_empty_tables(spark):
    empty, folder = spark.createDataFrame([], SCHEMA), os.environ["TOKENIZER_DIR"]
    assert packing.pack_documents(empty, f"{folder}/byte_bpe_50k.json").count() == 0
    assert word_bpe.encode(empty, f"{folder}/word_bpe_49k.json").count() == 0
