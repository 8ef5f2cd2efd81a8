"""Encoding and decoding with a lower-casing BPE vocabulary that marks word ends.

Each distinct word is merged once per worker. A short word holds its part
boundaries and the merge ranks of neighbouring parts in two lists of equal
order; the lowest rank is looked up, its boundary deleted and the ranks beside it
refreshed, until no pair merges. Words too long for repeated scans keep the same
ranks in a heap.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tabloom.llm.packing import byte_of_symbol
from tabloom.llm.shared import free_name, read_table, small_slices, text_or_empty

WORD_END = "</w>"
#: Words with more symbols than this are merged with a heap.
SHORT_WORD = 200
#: Pieces of text, and words in them, whose ids a worker remembers; at the limit it starts anew.
REMEMBERED_PIECES = 300_000
REMEMBERED_WORDS = 600_000
NO_MERGE = 1 << 60


class WordBpe:
    """A vocabulary file's normaliser, word pattern and merges."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model, words = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if model["end_of_word_suffix"] != WORD_END or spec["decoder"] is not None:
            raise ValueError(f"{path}: not a vocabulary with word ends")
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        ids = self.vocabulary
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words = regex.compile(words["pattern"]["Regex"]).findall
        self.tokenizer = Tokenizer.from_file(path)
        self.rare_letters = re.compile(r"[^\n\r\t -~\xa0-\u024f]").search
        self.separators = re.compile("[\x1c-\x1f]").search
        symbols = {byte: symbol for symbol, byte in byte_of_symbol().items()}
        self.inside = [ids[symbols[b]] for b in range(256)]
        self.at_end = [ids[symbols[b] + WORD_END] for b in range(256)]
        self.by_id = np.empty(1 + max(*self.vocabulary.values(), *self.special.values()), object)
        for token, i in (self.vocabulary | self.special).items():
            self.by_id[i] = token
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """Merge the symbols of a short word, in place.

        ``ranks[i]`` is the merge rank of parts ``i`` and ``i + 1``, and no merge for
        the last part. A merge deletes the boundary between two parts.
        """
        find = self.ranks.get
        ranks = [find(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        ranks.append(NO_MERGE)
        while (lowest := min(ranks)) < NO_MERGE:
            i = ranks.index(lowest)
            parts[i] = self.merged[lowest]
            del parts[i + 1], ranks[i]
            if i + 1 < len(parts):
                ranks[i] = find((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = find((parts[i - 1], parts[i]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a word of any length, in n log n steps."""
        end, gone, find = len(parts), -1, self.ranks.get
        following, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(r, i, *pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := find(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = following[i]
            if j >= end or parts[i] != a or parts[j] != b:
                continue  # one of the two has merged meanwhile
            parts[i], parts[j], following[i] = self.merged[rank], gone, following[j]
            if following[i] < end:
                before[following[i]] = i
            for left in (before[i], i):
                right = following[left] if left >= 0 else end
                if right < end and (r := find((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p != gone]

    def word_ids(self, word: str) -> bytes:
        data = word.encode()
        parts = [*map(self.inside.__getitem__, data[:-1]), self.at_end[data[-1]]]
        return array("i", self.merge(parts) if len(parts) <= SHORT_WORD else self.merge_long(parts)).tobytes()

    def piece_ids(self, text: str) -> bytes:
        """Ids of a text without special tokens, as 32-bit integers."""
        if self.rare_letters(text):  # the library's own tables decide on case and kind of letters
            normal = self.tokenizer.normalizer.normalize_str(text)
            words = [normal[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        else:
            words = self.words(text.lower())
        known = self.known_words
        for word in words:
            if word not in known:
                known[word] = self.word_ids(word)
        return b"".join(map(known.__getitem__, words))

    def ordinary(self, text: str) -> bytes:
        if self.separators(text):
            return self.piece_ids(text)
        known, pieces = self.known, text.split()
        for piece in pieces:
            if piece not in known:
                known[piece] = self.piece_ids(piece)
        return b"".join(map(known.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; strings of special tokens in it become these tokens."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        if len(self.known_words) > REMEMBERED_WORDS:
            self.known_words.clear()
        if not any(s in text for s in self.special):
            return self.ordinary(text)
        parts = self.at_special.split(text)
        return b"".join(
            np.int32(self.special[p]).tobytes() if i % 2 else self.ordinary(p) for i, p in enumerate(parts)
        )


@lru_cache(maxsize=2)
def vocabulary(path: str) -> WordBpe:
    """One vocabulary for each Python worker; it serves the worker's later tasks, too."""
    return WordBpe(path)


def _with_column(df: DataFrame, source: str, name: str, kind: str, convert) -> DataFrame:
    """Add a column that ``convert`` makes of the Arrow column ``source``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, convert(batch.column(source))], names=[*batch.schema.names, name])

    return df.mapInArrow(add, StructType([*df.schema.fields, *StructType.fromDDL(f"`{name}` {kind}").fields]))


def encode(df: DataFrame, tokenizer_path: str, text_column: str = "text", into: str = "token_ids") -> DataFrame:
    """Replace ``text_column`` by ``into``, an array of the token ids of the whole text.

    Null and empty texts have an empty array. The other columns stay as they are;
    if one is called ``into``, the new column gets an underscore more. Repeated
    rows are encoded each. ``tokenizer_path`` must exist on every executor.
    """

    def ids(texts: pa.Array) -> pa.Array:
        found = [vocabulary(tokenizer_path).encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    filled = df.withColumn(text_column, text_or_empty(text_column))
    return _with_column(filled, text_column, free_name(df, into), "array<int>", ids).drop(text_column)


def decode(df: DataFrame, tokenizer_path: str, ids_column: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``: the tokens of ``ids_column``, special ones included, joined by single spaces.

    The vocabulary names no decoder, so tokens keep their byte symbols and word
    ends. A null array gives an empty text. A taken name gets an underscore more.
    """

    def texts(ids: pa.Array) -> pa.Array:
        tokens = vocabulary(tokenizer_path).by_id
        found = ids.to_numpy(zero_copy_only=False)
        return pa.array([" ".join(tokens[x].tolist()) if x is not None else "" for x in found], pa.string())

    return _with_column(df, ids_column, free_name(df, into), "string", texts)


def bpe_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text, per document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return decode(encode(docs, path), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
