"""Packing of tokenised documents into fixed-length training sequences.

Best-fit decreasing: a document longer than a window is first cut into full
windows; what is left of every document is placed, longest first, into the open
window with the least room that still holds it. A segment tree over the
remaining capacities finds that window in a dozen steps.

Every Spark task packs the documents of its own partition, so no text or token
is shuffled. A task holds one pool of documents at a time; windows stay open from
pool to pool.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.shared import read_table, small_slices, text_or_empty

WINDOW = 2048
#: Tokens that a task holds before it packs them (4 bytes each).
POOL_TOKENS = 8_000_000
#: Pieces of text whose tokens a worker remembers; at the limit it starts anew.
REMEMBERED_PIECES = 400_000

PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree.

    Leaf ``c`` counts the windows with room for exactly ``c`` tokens; an inner
    node holds the sum of its children, so the tightest fit for a length is the
    first non-zero leaf at or right of it.
    """

    def __init__(self, window: int) -> None:
        self.size = 1 << window.bit_length()
        self.counts = [0] * (2 * self.size)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.size + room
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """The open window with the least room for ``length``, as (room, sequence)."""
        counts, node = self.counts, self.size + length
        if not counts[node]:
            while node & 1 or not counts[node + 1]:  # up, until there is a filled tree to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.size:
                node *= 2
                if not counts[node]:
                    node += 1
        room = node - self.size
        self._add(room, -1)
        return room, self.by_room[room].pop()


#: How byte-level BPE cuts a text into words before it merges.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_symbol() -> dict[str, int]:
    """The byte that each printable stand-in of a byte-level vocabulary means.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from code point 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: A longer gap overflows the stack of the fast encoder.
LONG_GAP = 100_000


class ByteLevelEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit bytes.

    A new word begins before every single space that a visible character
    follows, so texts are cut there. The ids of each distinct piece are found
    once and remembered; those of a text are its pieces' ids, joined.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        vocabulary, model = spec["model"]["vocab"], spec["model"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merged = [vocabulary[a + b] for a, b in pairs]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
            raise ValueError(f"{path}: not a plain byte-level vocabulary in merge order")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.encode = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.cut = re.compile(r" (?=\S)").split
        self.odd_gap = re.compile(r" \s| $").search
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.path = path
        self.long_gap = re.compile(rf"\s{{{LONG_GAP}}}").search

    def with_long_gap(self, text: str) -> bytes:
        """Ids of a text with a very long run of white space, by the slower reference encoder."""
        from tokenizers import Tokenizer

        slow = Tokenizer.from_file(self.path)
        slow.no_truncation()
        slow.no_padding()
        return array("I", slow.encode(text, add_special_tokens=False).ids).tobytes()

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces, found in one call over all of them."""
        ids = np.array(self.encode(" " + " ".join(pieces)), np.uint32)
        token_ends = np.cumsum(self.token_bytes[ids])
        piece_ends = np.cumsum([len(p.encode()) + 1 for p in pieces])
        ends = (4 * (np.searchsorted(token_ends, piece_ends) + 1)).tolist()
        data = ids.tobytes()
        self.known.update(zip(pieces, map(data.__getitem__, map(slice, [0, *ends], ends))))

    def ordinary(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        cut = [self.cut(t) if self.odd_gap(t) else t.split(" ") for t in texts]
        starts = [array("I", self.encode(pieces.pop(0))).tobytes() for pieces in cut]
        if new := set(chain.from_iterable(cut)).difference(self.known):
            self.learn(list(new))
        known = self.known.__getitem__
        return [start + b"".join(map(known, pieces)) for start, pieces in zip(starts, cut)]

    def ids_of(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; strings of special tokens in it become these tokens."""
        long = {i for i, t in enumerate(texts) if len(t) > LONG_GAP and self.long_gap(t)}
        found = self.ordinary(["" if i in long or self.has_special(t) else t for i, t in enumerate(texts)])
        for i, text in enumerate(texts):
            if i in long:
                found[i] = self.with_long_gap(text)
            elif self.has_special(text):
                parts = self.at_special.split(text)
                parts[::2] = self.ordinary(parts[::2])
                parts[1::2] = [array("I", [self.special[p]]).tobytes() for p in parts[1::2]]
                found[i] = b"".join(parts)
        return found

    def has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)


@lru_cache(maxsize=2)
def encoder(path: str) -> ByteLevelEncoder:
    """One encoder for each Python worker; it serves the worker's later tasks, too."""
    return ByteLevelEncoder(path)


class Packer:
    """Places the documents of one task in sequences, pool by pool."""

    def __init__(self, window: int, first_sequence: int) -> None:
        self.window, self.next_sequence = window, first_sequence
        self.open = OpenWindows(window)

    def _new(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1

    def place(self, lengths: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
        """(document, start, length, sequence, offset) of every piece of the documents."""
        rests = []
        for doc, length in enumerate(lengths):
            whole = length - length % self.window
            for start in range(0, whole, self.window):
                yield doc, start, self.window, self._new(), 0
            if length > whole:
                rests.append((length - whole, doc, whole))
        rests.sort(key=lambda r: -r[0])
        for length, doc, start in rests:
            room, sequence = self.open.take_tightest(length) or (self.window, self._new())
            yield doc, start, length, sequence, self.window - room
            if room > length:
                self.open.put(room - length, sequence)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most ``window`` tokens.

    Returns a row for each piece of a document: ``id_column``, ``start`` (tokens of
    the document before it), ``length``, ``ids`` (its tokens as little-endian
    unsigned 32-bit integers), ``doc_tokens`` (tokens of its document, with the
    closing ``end_id``), ``sequence_id`` and ``offset`` (its place there; the pieces
    of a sequence leave no gap).

    A null or empty text is a document of the closing token alone. Repeated rows and
    repeated or null ids are separate documents. Other columns are not read. An
    empty table gives no pieces. ``tokenizer_path`` must exist on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer_path).ids_of, end_id.to_bytes(4, "little")
        packer = Packer(window, TaskContext.get().partitionId() << 36)
        keys, tokens, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            rows = sorted(packer.place([len(t) // 4 for t in tokens]))
            for at in range(0, len(rows), 4096):
                doc, start, length, sequence, offset = zip(*rows[at : at + 4096])
                ids = [tokens[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc, start, length)]
                columns = [
                    pa.array([keys[d] for d in doc], kind),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([len(tokens[d]) // 4 for d in doc], pa.int64()),
                    pa.array(sequence, pa.int64()),
                    pa.array(offset, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

        for batch in small_slices(batches):
            kind = batch.column(0).type
            keys += batch.column(0).to_pylist()
            new = [ids + end for ids in ids_of(batch.column(1).to_pylist())]
            tokens += new
            held += sum(map(len, new)) // 4
            if held >= POOL_TOKENS:
                yield from packed()
                keys, tokens, held = [], [], 0
        if tokens:
            yield from packed()

    kind = docs.schema[id_column].dataType.simpleString()
    names = [id_column, *(c.split()[0] for c in PIECE_SCHEMA.split(", "))]
    narrow = docs.select(id_column, text_or_empty(text_column).alias("text"))
    return narrow.mapInArrow(pack, f"`{id_column}` {kind}, {PIECE_SCHEMA}")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each token of the ``documents`` table lies in the packed sequences.

    ``ids_crc32`` is the checksum of a piece's tokens.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, base_dir, "documents"), path)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
