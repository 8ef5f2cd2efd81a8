"""Near-duplicate detection with SimHash fingerprints and deletion variants.

Two 64-bit fingerprints that differ in at most three bits differ in at most one
bit in one of their halves. Every half is therefore indexed 32 times, each time
with another bit left out; fingerprints that share such a variant meet in an
equality join and are compared in full. Linked fingerprints form components.

Only distinct fingerprints are indexed, so exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.components import component_roots
from tabloom.llm.shared import cut_lineage, read_table, small_slices, text_or_empty

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Half the bits of a fingerprint differ in one place at most if the whole differs in three.
MAX_BITS = 3
#: A variant that more distinct fingerprints share is cut again by the other half.
DENSE_BUCKET = 1024


def _fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles; words end at white space, and A-Z are lowered."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    last = max(shingle_words - 1, 0)
    spans = zip(starts.tolist(), ends[last:].tolist()) if len(words) > last else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in spans]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], ">u8")
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_column`` and the 64-bit ``fingerprint`` of every row's whole text."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = [_fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=names)

    names = [id_column, "fingerprint"]
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_or_empty(text_column).alias("text")).mapInArrow(
        add, f"`{id_column}` {kind}, fingerprint long"
    )


def _variants(bits: Column, size: int) -> Column:
    """Each ``size``-bit half of the low ``2 * size`` bits, with each of its bits left out in turn.

    A variant is one number: which half, which bit, and the bits that remain.
    """

    def variant(i: Column) -> Column:
        half = F.call_function("shiftright", bits, (i >= size).cast("int") * size).bitwiseAND((1 << size) - 1)
        left_out = F.call_function("shiftleft", F.lit(1).cast("long"), i % size)
        return half.bitwiseAND(F.bitwise_not(left_out)) + i.cast("long") * (1 << size)

    return F.transform(F.sequence(F.lit(0), F.lit(2 * size - 1)), variant)


def _links(batches: Iterator[pa.RecordBatch], dense: int | None) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of one task, whose rows arrive sorted by bucket.

    Yields ``bucket``, ``a`` and ``b``: fingerprint ``a`` belongs to the component of
    ``b`` within the bucket; a bucket of n fingerprints gives less than n rows. The
    members of a bucket above ``dense`` are passed on instead, with a null ``b``.
    """

    def linked(bucket: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        big = np.repeat(sizes > dense, sizes) if dense else np.zeros(len(bucket), bool)
        roots = np.arange(len(bucket))
        room = np.repeat(starts + sizes, sizes) - roots  # members from here to the bucket's end
        left = np.flatnonzero((room > 1) & ~big)
        step = 1
        while len(left):
            near = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= MAX_BITS]
            while len(near):
                a, b = roots[near], roots[near + step]
                near, a, b = near[a != b], np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
                np.minimum.at(roots, b, a)
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            step += 1
            left = left[room[left] > step]
        hung = np.flatnonzero(roots != np.arange(len(roots)))
        rows = np.r_[hung, np.flatnonzero(big)]
        other = pa.array(prints[roots[rows]], mask=big[rows])
        return pa.RecordBatch.from_arrays([pa.array(bucket[rows]), pa.array(prints[rows]), other], names=["bucket", "a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        bucket, prints = (batch.column(i).to_numpy() for i in (0, 1))
        if not len(bucket):
            continue
        whole = int(np.searchsorted(bucket, bucket[-1]))  # what comes before the last bucket is complete
        if whole:
            yield linked(*(np.concatenate(x) for x in zip(*held, (bucket[:whole], prints[:whole]))))
            held = []
        held.append((bucket[whole:], prints[whole:]))
    if held:
        yield linked(*(np.concatenate(x) for x in zip(*held)))


def _links_of(buckets: DataFrame, dense: int | None) -> DataFrame:
    by_bucket = buckets.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(lambda batches: _links(batches, dense), "bucket long, a long, b long")


def fingerprint_links(distinct: DataFrame, dense: int = DENSE_BUCKET) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints within three bits of each other.

    ``distinct`` has each fingerprint once. In a bucket that many of them share, the
    other half differs in at most three bits, too, so its quarters are indexed the
    same way; such a bucket leaves 18 bits free, which bounds its size.
    """
    prints = F.col("fingerprint")
    first = distinct.select("fingerprint", F.explode(_variants(prints, 32)).alias("bucket"))
    found = cut_lineage(_links_of(first, dense))
    crowded = found.filter("b is null").select("bucket", F.col("a").alias("fingerprint"))
    other_half = F.when(F.col("bucket") < F.lit(1 << 37), F.shiftrightunsigned(prints, 32)).otherwise(prints)
    quarters = crowded.select(
        "fingerprint", "bucket", F.explode(_variants(other_half.bitwiseAND((1 << 32) - 1), 16)).alias("quarter")
    )
    second = quarters.select("fingerprint", F.xxhash64("bucket", "quarter").alias("bucket"))
    return found.filter("b is not null").select("a", "b").union(_links_of(second, None).select("a", "b"))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most three bits.

    Returns for every row ``id_column``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in its group. A text of fewer words than a
    shingle is one shingle; null, empty and blank texts have fingerprint zero and are
    linked like any other. Repeated rows get the same answer; a group without ids has
    a null ``component_id``.
    """
    marked = cut_lineage(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    roots = component_roots(fingerprint_links(distinct))
    # A root is in no row of ``roots`` itself; add it, so that its own first id counts.
    members = roots.union(roots.select("root", "root").distinct()).toDF("fingerprint", "root")
    smallest = members.join(distinct, "fingerprint").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(smallest, "root").select("fingerprint", "component_id")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    # Materialised, so that this join stands alone and a fingerprint of very many rows is split.
    return marked.join(cut_lineage(groups), "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Columns and their order are those of ``docs``. Rows without an id stay.
    """
    groups = near_duplicates(docs, id_column, text_column)
    dropped = groups.filter(F.col(id_column) != F.col("component_id")).select(id_column)
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicates in the ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
