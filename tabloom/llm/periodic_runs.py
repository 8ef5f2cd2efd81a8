"""Periodic runs: stretches of text in which the same words come round again and again.

A run with period ``q`` repeats every piece of itself ``q`` words later. So it is found
from a few pieces, by internal pattern matching: for every power of two ``b``, the
pieces that start at multiples of ``b`` are looked up in the window from ``b`` to
``2 b`` words behind them. The places of a piece are a range of the suffix array, and a
wavelet tree over it gives the first one at or after a position. Several places in
one window form a progression, whose ends leave a single candidate for the period.

Texts are searched some hundred at a time, joined by words that occur once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.shared import small_slices, text_or_empty

#: A run has at least so many words, and at least so many times its period. The sizes of
#: pieces below rely on both.
MIN_WORDS, MIN_PERIODS = 6, 4
#: Shortest piece that is looked up, in words; a power of two.
PIECE = 4


class Suffixes:
    """Suffix array of a sequence, with the ranks of all pieces of 1, 2, 4, ... words.

    ``ranks[k][i]`` is where the suffixes that start like ``i``, with the same ``2 ** k``
    words, begin in the suffix array. Ranks end at the length of which every piece occurs once.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.n = n = len(words)
        sizes = np.bincount(words)
        rank = (np.cumsum(sizes) - sizes)[words]
        self.ranks = [rank]
        open_ = np.flatnonzero(sizes[words] > 1)
        while len(open_):
            after = open_ + (1 << (len(self.ranks) - 1))
            key = rank[open_] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
            order = np.argsort(key)
            open_, key = open_[order], key[order]
            old, at = rank[open_], np.arange(len(key))
            new_piece = np.r_[True, key[1:] != key[:-1]]
            first = np.maximum.accumulate(np.where(new_piece, at, 0))
            new_class = np.r_[True, old[1:] != old[:-1]]
            rank = rank.copy()
            rank[open_] = old + first - np.maximum.accumulate(np.where(new_class, at, 0))
            self.ranks.append(rank)
            open_ = open_[~(new_piece & np.r_[new_piece[1:], True])]
        self.array = np.empty(n, np.int64)
        self.array[rank] = np.arange(n)

    def same_ahead(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from ``i`` on equal those from ``j`` on, for ``i < j``."""
        total = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            a, b = i + total, j + total
            same = (b < self.n) & (self.ranks[k][np.minimum(a, self.n - 1)] == self.ranks[k][np.minimum(b, self.n - 1)])
            total += same.astype(np.int64) << k
        return total

    def same_behind(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words before ``i`` equal those before ``j``, for ``i < j``."""
        total = np.zeros_like(i)
        for k in reversed(range(len(self.ranks))):
            a, b = i - total - (1 << k), j - total - (1 << k)
            same = (a >= 0) & (self.ranks[k][np.maximum(a, 0)] == self.ranks[k][np.maximum(b, 0)])
            total += same.astype(np.int64) << k
        return total


class WaveletTree:
    """Answers which value of a range of an array is the first at or above a bound."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []  # for each bit, from the highest: zeros before each place
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(~ones)]))
            values = np.r_[values[~ones], values[ones]]

    def _descend(self, left: np.ndarray, right: np.ndarray, zeros: np.ndarray, up: np.ndarray) -> tuple:
        return tuple(np.where(up, zeros[-1] + x - zeros[x], zeros[x]) for x in (left, right))

    def successor(self, left: np.ndarray, right: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value of ``[left, right)`` that is ``bound`` or more; -1 if there is none."""
        below, a, b = np.zeros_like(left), left, right
        for bit, zeros in self.levels:
            up = (bound >> bit & 1).astype(bool)
            below += np.where(up, zeros[b] - zeros[a], 0)
            a, b = self._descend(a, b, zeros, up)
        below = np.where(bound >> len(self.levels) > 0, right - left, below)
        found, a, b, missing = np.zeros_like(left), left, right, below >= right - left
        for bit, zeros in self.levels:
            here = zeros[b] - zeros[a]
            up = below >= here
            below = np.where(up, below - here, below)
            found += up.astype(np.int64) << bit
            a, b = self._descend(a, b, zeros, up)
        return np.where(missing, -1, found)


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers: rows of start, length and period, by start.

    A run is a stretch with smallest period ``q``, of ``max(6, 4 q)`` words or more, that
    can't be extended on either side.
    """
    nothing = np.empty((0, 3), np.int64)
    if len(words) < MIN_WORDS:
        return nothing
    suffixes = Suffixes(words)
    if len(suffixes.ranks) <= PIECE.bit_length() - 1:
        return nothing
    # Only pieces that occur twice are looked up, so only their places go into the tree.
    first = suffixes.ranks[PIECE.bit_length() - 1]
    twice = np.bincount(first, minlength=len(words))[first] > 1
    in_tree = twice[suffixes.array]
    place = np.cumsum(in_tree) - in_tree
    tree = WaveletTree(suffixes.array[in_tree])
    found, b = [], 1
    while b * MIN_PERIODS <= len(words):
        level = max(PIECE, 2 * b).bit_length() - 1
        if level >= len(suffixes.ranks):
            break
        rank = suffixes.ranks[level]
        sizes = np.bincount(rank, minlength=len(words))
        s = np.arange(0, len(words), b)
        s = s[sizes[rank[s]] > 1]
        left = place[rank[s]]
        right = left + sizes[rank[s]]
        next_ = tree.successor(left, right, s + b)
        near = (next_ >= 0) & (next_ < s + 2 * b)
        s, left, right, next_ = s[near], left[near], right[near], next_[near]
        third = tree.successor(left, right, next_ + 1)
        many = (third >= 0) & (third < s + 2 * b)
        found.append((s[~many], next_[~many] - s[~many]))
        # A progression: the piece has a short period itself. A longer one must carry the
        # end of that short run onto the end of the next.
        s, next_, step = s[many], next_[many], (third - next_)[many]
        ends = [x + suffixes.same_ahead(x, x + step) for x in (s, next_)]
        period = ends[1] - ends[0]
        fits = (period >= b) & (period < 2 * b)
        found.append((s[fits], period[fits]))
        b *= 2
    s, period = (np.concatenate(x) for x in zip(*found))
    start = s - suffixes.same_behind(s, s + period)
    length = s + period + suffixes.same_ahead(s, s + period) - start
    runs = np.stack([start, length, period], axis=1)[length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)]
    # A stretch has been found with multiples of its period, too; the smallest comes first.
    runs = np.unique(runs, axis=0)
    return runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)]] if len(runs) else nothing


def _runs_of_texts(texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs of every text, and the texts without the repetitions."""
    split = [t.encode().split() for t in texts]
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(split)], np.int64)
    ends = np.cumsum([len(w) for w in split])
    # A word of its own behind every text keeps runs inside it.
    between = len(numbers) + np.arange(len(texts))
    runs = periodic_runs(np.insert(coded, ends, between))
    text_ends = ends + np.arange(len(texts))
    owner = np.searchsorted(text_ends, runs[:, 0])
    starts = np.r_[0, text_ends[:-1] + 1] if len(texts) else text_ends
    runs[:, 0] -= starts[owner]
    by_text = np.split(runs, np.searchsorted(owner, np.arange(1, len(texts))))
    collapsed = []
    for words, own in zip(split, by_text):
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = compress(words, (np.cumsum(change) == 0).tolist())
        collapsed.append(b" ".join(words))
    return by_text, collapsed


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Periodic runs of every text, and the text without their repetitions.

    Returns for every row ``id_column``, ``runs`` (structures of ``start``, ``length`` and
    ``period``, counted in words, ordered by start and length) and ``collapsed``, the words outside
    the repetitions, joined by a space: of each run, its first period stays unless another
    run repeats it. Words end at white space. Null, empty and short texts have no runs.
    Rows are independent of each other; an empty table gives an empty one. A task holds
    about ``8 log2(r)`` bytes a word, ``r`` being the longest repeat of its texts.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            runs, collapsed = _runs_of_texts(batch.column(1).to_pylist())
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            flat = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(offsets, fields)
            texts = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, texts], names=[id_column, "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_or_empty(text_column).alias("text")).mapInArrow(
        search, f"`{id_column}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with digests of all runs and of the collapsed text."""
    found = find_runs(docs).withColumn("runs", F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"]))))
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = F.get(F.array_sort(order), F.lit(0))
    length, start, period = (longest[name] for name in ("col1", "start", "period"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        (-length).alias("length"),
        period.alias("period"),
        F.floor(-1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
