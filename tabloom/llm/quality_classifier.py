"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector. One pass over the corpus adds up, for
each word, the random vectors of the words beside it; words in like company get
like vectors. A document is the mean and the spread of its words' vectors, and a
two-layer network, trained on a bounded sample of labelled documents, turns that
into a probability. One temperature, fitted on rows the network didn't see, corrects
its confidence.

Words are hashed into a fixed number of slots, so the vectors have the same few
megabytes for a corpus of any size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabloom.llm.shared import free_name, read_table, small_slices, text_or_empty

#: Slots for words, and for their shapes (capitals, small letters, digits and symbols).
WORD_SLOTS, SHAPE_SLOTS = 1 << 14, 1 << 11
SLOTS = WORD_SLOTS + SHAPE_SLOTS
DIMENSIONS = 32
#: Non-zero places of a random vector, and how many words to each side count as company.
PLACES, REACH = 2, 2
#: Slots whose sums travel together, and how many tasks' sums are added up at a time.
BLOCK, MERGED_TASKS = 512, 512
REMEMBERED_WORDS = 400_000

#: The largest number of labelled documents that the network learns from.
TRAINING_ROWS = 20_000
HIDDEN, EPOCHS, BATCH, STEP = 32, 60, 256, 3e-3


class WordSlots(dict):
    """The slots of a word and of its shape, as one number; remembered per worker."""

    letters = (re.compile(r"[^\W\d_A-Z]+"), re.compile(r"[A-Z]+"), re.compile(r"\d+"))

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, letter in zip(self.letters, "aA0"):
            shape = pattern.sub(letter, shape)
        slots = self[word] = crc32(word.encode()) % WORD_SLOTS * SHAPE_SLOTS + crc32(shape.encode()) % SHAPE_SLOTS
        return slots

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word slots and shape slots of all words in order, and the words of each text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = [t.split() for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        both = np.fromiter((self[w] for ws in words for w in ws), np.int64, counts.sum())
        return both // SHAPE_SLOTS, WORD_SLOTS + both % SHAPE_SLOTS, counts


SLOTS_OF = WordSlots()


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero entries of each slot's random vector."""
    draw = np.random.default_rng(42)
    return draw.integers(0, DIMENSIONS, (SLOTS, PLACES)), draw.choice([-1, 1], (SLOTS, PLACES)).astype(np.int32)


def company_sums(texts: DataFrame) -> np.ndarray:
    """For every slot, the sum of the random vectors beside its words in the whole corpus.

    Each task sends sums of a fixed size, and so is what the driver gets. They are added
    up in two steps, so that no group holds the sums of all tasks.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * DIMENSIONS, np.int32)
        places, signs = random_vectors()
        for batch in small_slices(batches):
            words, shapes, counts = SLOTS_OF.of(batch.column(0).to_pylist())
            text = np.repeat(np.arange(len(counts)), counts)
            for away in range(1, REACH + 1):
                same = text[away:] == text[:-away]
                left, right = np.arange(len(text) - away)[same], np.arange(away, len(text))[same]
                for of, beside in ((left, right), (right, left)):
                    for k in range(PLACES):
                        at, sign = places[words[beside], k], signs[words[beside], k]
                        np.add.at(total, words[of] * DIMENSIONS + at, sign)
                        np.add.at(total, shapes[of] * DIMENSIONS + at, sign)
        blocks = total.reshape(-1, BLOCK * DIMENSIONS)
        filled = np.flatnonzero(blocks.any(axis=1))
        data = [blocks[i].tobytes() for i in filled]
        tasks = np.full(len(filled), TaskContext.get().partitionId() // MERGED_TASKS)
        columns = [pa.array(filled, pa.int64()), pa.array(tasks, pa.int64()), pa.array(data, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "tasks", "sums"])

    def added(rows: pd.DataFrame, kind: type) -> pd.DataFrame:
        total = np.zeros(BLOCK * DIMENSIONS, np.int64)
        for data in rows["sums"]:
            total += np.frombuffer(data, kind)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "sums": [total.tobytes()]})

    kind = "block long, sums binary"
    parts = texts.mapInArrow(sums, "block long, tasks long, sums binary").groupBy("block", "tasks")
    parts = parts.applyInPandas(lambda rows: added(rows, np.int32), kind).groupBy("block")
    found = np.zeros((SLOTS // BLOCK, BLOCK * DIMENSIONS))
    for block, data in parts.applyInPandas(lambda rows: added(rows, np.int64), kind).collect():
        found[block] = np.frombuffer(data, np.int64)
    return found.reshape(SLOTS, DIMENSIONS)


def document_vectors(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Mean and deviation of the word and shape vectors of each text; zeros without words."""
    words, shapes, counts = SLOTS_OF.of(texts)
    found = np.zeros((len(texts), 4 * DIMENSIONS), np.float32)
    filled = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[filled]
    for i, slots in enumerate((words, shapes)):
        if len(filled):
            rows = vectors[slots]
            n = counts[filled, None]
            mean = np.add.reduceat(rows, starts, axis=0) / n
            spread = np.sqrt(np.maximum(np.add.reduceat(rows * rows, starts, axis=0) / n - mean * mean, 0))
            found[filled, 2 * i * DIMENSIONS : 2 * (i + 1) * DIMENSIONS] = np.hstack([mean, spread])
    return found


@dataclass
class Network:
    """Two layers on scaled inputs; the temperature divides what goes into the last step."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def train_network(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit the layers on four fifths of the rows and the temperature on the rest."""
    draw = np.random.default_rng(42)
    order = draw.permutation(len(y))
    fit, rest = order[len(y) // 5 :], order[: len(y) // 5]
    w1 = draw.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN))
    net = Network(x[fit].mean(0), x[fit].std(0) + 1e-3, [w1, np.zeros(HIDDEN), draw.normal(0, 0.1, HIDDEN), np.zeros(1)])
    scaled = (x - net.centre) / net.scale
    means, squares, t = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights], 0
    for _ in range(EPOCHS):
        for part in np.array_split(draw.permutation(fit), max(1, len(fit) // BATCH)):
            w1, b1, w2, b2 = net.weights
            hidden = np.maximum(scaled[part] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -40, 40))) - y[part]) / len(part)
            back = np.outer(error, w2) * (hidden > 0)
            gradients = [scaled[part].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            t += 1
            for w, g, m, s in zip(net.weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= STEP * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
    if len(rest):
        z = net.logits(x[rest])
        choices = np.geomspace(0.25, 16, 61)
        losses = [np.mean(np.logaddexp(0, -np.where(y[rest] == 1, z, -z) / c)) for c in choices]
        net.temperature = float(choices[int(np.argmin(losses))])
    return net


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by id; their labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


@dataclass
class QualityModel:
    """Word vectors, held by every executor, and the network that judges documents by them.

    There is no network where labels of both kinds were missing.
    """

    vectors: Broadcast
    network: Network | None


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Learn what good texts look like from the labelled rows of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The network learns from
    up to ``training_rows`` labelled documents outside the held-out fifth; rows with a
    null id or label are not learned from. The word vectors come from all of ``docs``.
    """
    texts = docs.select(text_or_empty(text_column).alias("text"))
    sums = company_sums(texts)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    vectors = (sums / np.maximum(length, 1)).astype(np.float32)
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select(F.col("doc_id").alias("label_id"), "quality").orderBy(F.xxhash64("label_id")).limit(training_rows)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            data = [v.tobytes() for v in document_vectors(batch.column(0).to_pylist(), shared.value)]
            yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), batch.column(1)], names=["vector", "quality"])

    rows = docs.select(F.col(id_column).alias("id_"), text_or_empty(text_column).alias("text_"))
    rows = rows.join(F.broadcast(chosen), F.col("id_") == F.col("label_id")).select("text_", F.col("quality").cast("long"))
    learned = rows.mapInArrow(pooled, "vector binary, quality long").toPandas().sort_values(["vector", "quality"])
    network = None
    if learned["quality"].nunique() == 2:
        x = np.frombuffer(b"".join(learned["vector"]), np.float32).reshape(len(learned), -1).astype(np.float64)
        network = train_network(x, learned["quality"].to_numpy(np.float64))
    return QualityModel(shared, network)


def score_with(model: QualityModel, docs: DataFrame, into: str = "score", text_column: str = "text") -> DataFrame:
    """Add to every row the probability that its text is of good quality.

    Only the text decides on a score: equal texts score alike, and null and empty texts
    like a text without words. Without a network, every score is 0.5. The other columns
    stay; a taken name gets an underscore more.
    """
    shared, network, name = model.vectors, model.network, free_name(docs, into)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = [t or "" for t in batch.column(text_column).to_pylist()]
            scores = network.scores(document_vectors(found, shared.value)) if network else np.full(len(found), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, name])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    into: str = "score",
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Score every row of ``docs`` by a model fitted on its labelled ones."""
    return score_with(fit_quality(docs, labels, id_column, text_column, training_rows), docs, into, text_column)


#: Documents that score less are taken for bad.
GOOD_FROM = 0.3


def good_documents(docs: DataFrame, labels: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` that score at least ``GOOD_FROM``, with their own columns.

    The labelled texts are those of ``corpus``. It defaults to ``docs``, but where bad
    documents have already been taken out of ``docs``, only the whole corpus shows them.
    """
    scored = score_with(fit_quality(docs if corpus is None else corpus, labels), docs)
    return scored.filter(F.col(scored.columns[-1]) >= GOOD_FROM).select(docs.columns)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and verdict for every row of the ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return score_quality(docs, read_table(spark, base_dir, "labels")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
