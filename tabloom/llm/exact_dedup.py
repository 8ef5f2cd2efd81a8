"""Exact deduplication that shuffles only rows whose text may repeat.

The first pass hashes every text and sets a few bits per text in a partitioned
Bloom filter, which keeps only the bits that were set more than once. The second
pass looks every text up there: one whose bits are not all set occurs once and
passes straight through; the others, copies and a few chance hits, are grouped by
their SHA-256. The filter can't miss a copy, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.shared import cut_lineage, free_name, read_table, text_or_empty

#: A segment of the filter has this many bits (128 KiB).
SEGMENT_BITS = 1 << 20
BITS_PER_TEXT = 16
#: A filter of up to so many segments (128 MiB, for 67 million texts) is sent to every
#: executor. To a larger one the hashes travel, 16 bytes a text.
BROADCAST_SEGMENTS = 1024
#: So many hashes of texts that may repeat are sent to every executor; more are joined by a shuffle.
BROADCAST_HASHES = 5_000_000
PROBES = 3


def _probe(h: Column, k: int) -> Column:
    """Bit position ``k`` of a text in its segment, from 20 bits of its hash each."""
    return F.shiftrightunsigned(h, 20 * k).bitwiseAND(SEGMENT_BITS - 1)


def _segment(h: Column, segments: int) -> Column:
    # Another hash, so that the segment and the positions don't depend on each other.
    return F.pmod(F.xxhash64(h), F.lit(segments))


def repeated_bits(hashes: DataFrame, segments: int) -> DataFrame:
    """The bits that two or more of the 64-bit ``hash`` values set.

    Returns ``segment`` and ``words``, the segment's bits as 64-bit integers. A task
    sends each position twice at most, however often a text repeats there.
    """

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        segment, h = (np.concatenate(x) for x in zip(*parts))
        bits = [(h.view(np.uint64) >> np.uint64(20 * k)) & np.uint64(SEGMENT_BITS - 1) for k in range(PROBES)]
        # A text whose positions coincide sets the bit once.
        bits = np.sort(np.stack(bits, axis=1).astype(np.int64), axis=1)
        first = np.hstack([np.ones((len(h), 1), bool), bits[:, 1:] != bits[:, :-1]])
        flat, counts = np.unique((segment[:, None] * SEGMENT_BITS + bits)[first], return_counts=True)
        flat = np.repeat(flat, np.minimum(counts, 2))
        found, starts = np.unique(flat // SEGMENT_BITS, return_index=True)
        data = [x.astype(np.int32).tobytes() for x in np.split(flat % SEGMENT_BITS, starts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(data, pa.binary())], names=["segment", "bits"])

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.sort(np.frombuffer(b"".join(rows["bits"]), np.int32))
        mask = np.zeros(SEGMENT_BITS, bool)
        mask[bits[1:][bits[1:] == bits[:-1]]] = True
        return pd.DataFrame({"segment": [key[0]], "words": [np.packbits(mask, bitorder="little").view(np.int64)]})

    keyed = hashes.select(_segment(F.col("hash"), segments).alias("segment"), "hash")
    sent = keyed.mapInArrow(positions, "segment long, bits binary")
    return sent.groupBy("segment").applyInPandas(merged, "segment long, words array<long>")


def _all_set(h: Column, words: Column) -> Column:
    """Whether all bits of a text are among the repeated ones of its segment."""
    found = F.lit(True)
    for k in range(PROBES):
        at = _probe(h, k)
        word = F.coalesce(F.get(words, F.shiftright(at, 6).cast("int")), F.lit(0))
        found &= F.getbit(word, at.bitwiseAND(63).cast("int")) == 1
    return found


def split_by_repetition(
    docs: DataFrame,
    text_column: str = "text",
    sha_column: str = "text_sha256",
    broadcast_segments: int = BROADCAST_SEGMENTS,
) -> tuple[DataFrame, DataFrame]:
    """(rows whose text occurs once, rows whose text may occur more often).

    Both have the rows' SHA-256 in ``sha_column``; no row is in both or in neither. The
    filter grows with the texts. Beyond ``broadcast_segments`` the hashes are looked up
    where their segment is, and the rows then meet those that may repeat.
    """
    segments, texts = 1, docs.count()
    while segments * SEGMENT_BITS < BITS_PER_TEXT * texts:
        segments *= 2
    h = F.xxhash64(text_or_empty(text_column))
    hashes = docs.select(h.alias("hash"))
    bits = repeated_bits(hashes, segments)
    hashed, segment, words, digest = (free_name(docs, n) for n in ("hash", "segment", "words", sha_column))
    rows = docs.withColumns({digest: F.sha2(text_or_empty(text_column), 256), hashed: h})
    if segments <= broadcast_segments:
        rows = rows.withColumn(segment, _segment(F.col(hashed), segments))
        rows = rows.join(F.broadcast(bits.toDF(segment, words)), segment, "left")
        repeated = _all_set(F.col(hashed), F.col(words))
    else:
        keyed = hashes.withColumn("segment", _segment(F.col("hash"), segments))
        found = keyed.join(bits, "segment").filter(_all_set(F.col("hash"), F.col("words")))
        found = cut_lineage(found.select(F.col("hash").alias(hashed), F.lit(True).alias(words)).distinct())
        rows = rows.join(F.broadcast(found) if found.count() <= BROADCAST_HASHES else found, hashed, "left")
        repeated = F.col(words).isNotNull()
    return tuple(rows.filter(x).drop(hashed, segment, words) for x in (~repeated, repeated))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Say for every row which document with the same text stays.

    Returns ``id_column``, ``keep_id`` (the largest id among the rows with this
    text), ``group_size`` (their number), ``kept`` and ``text_sha256``. A null text
    counts as empty. Rows that repeat an id and a text are all marked like the
    first; a row without an id stays only if no row of the group has one.
    """
    narrow = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    single, maybe = split_by_repetition(narrow)
    single = single.withColumns({"keep_id": F.col(id_column), "group_size": F.lit(1).cast("long")})
    groups = maybe.groupBy("text_sha256").agg(F.max(id_column).alias("keep_id"), F.count("*").alias("group_size"))
    # Materialised, so that this join stands alone and a text of very many rows is split.
    maybe = maybe.join(cut_lineage(groups), "text_sha256")
    columns = [id_column, "keep_id", "group_size", "text_sha256"]
    marked = single.select(columns).union(maybe.select(columns))
    return marked.select(*columns[:3], F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one row of each text: the one with the largest id.

    Of rows that repeat both the id and the text, one stays. Columns and their
    order are those of ``docs``.
    """
    digest = free_name(docs, "text_sha256")
    single, maybe = split_by_repetition(docs, text_column, digest)
    newest = free_name(docs, "newest")
    keep = maybe.groupBy(digest).agg(F.max(id_column).alias(newest))
    left = maybe.join(keep, digest).filter(F.col(id_column).eqNullSafe(F.col(newest)))
    left = left.dropDuplicates([digest])
    return single.select(docs.columns).union(left.select(docs.columns))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical texts in the ``documents`` table."""
    return mark_copies(read_table(spark, base_dir, "documents"))
