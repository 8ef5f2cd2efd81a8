"""Fill-in-the-middle transformation of training texts.

A text is cut into a prefix, a middle and a suffix at two places drawn from a hash of
the document's id, and the parts are written in another order behind markers, so that
a model learns to write a middle that fits. One match of a repeated group finds all
places where a text can be cut: the group keeps every repetition's end.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.shared import read_table, small_slices, text_or_empty

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts so many are transformed, and of 100 of these so many have the suffix first.
TRANSFORMED, SUFFIX_FIRST = 90, 20
#: Repetitions of one match. A match takes up to 200 bytes for each, so a longer text is
#: matched in several steps.
MOST_REPETITIONS = 500_000


class Cutter:
    """Finds the ends of the units, such as characters, that a text consists of."""

    def __init__(self, unit: str = ".") -> None:
        self.whole = regex.compile(f"({unit})*", regex.DOTALL)
        self.part = regex.compile(f"({unit}){{0,{MOST_REPETITIONS}}}+", regex.DOTALL)

    def ends(self, text: str) -> list[int] | array | None:
        """End of every unit, in order; None if the text isn't made up of units."""
        if len(text) <= MOST_REPETITIONS:
            match = self.whole.fullmatch(text)
            return match and match.ends(1)
        found, at = array("q"), 0
        while at < len(text):
            ends = self.part.match(text, at).ends(1)
            if not ends or ends[-1] == at:
                return None
            found.extend(ends)
            at = ends[-1]
        return found


def _draws(seed: int, doc_id: str) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _transformed(text: str, doc_id: str, cutter: Cutter, seed: int) -> tuple:
    """(output, number of units, form, characters of the prefix, characters of the middle)."""
    ends = cutter.ends(text)
    n = None if ends is None else len(ends)
    first, second, form, order = _draws(seed, doc_id)
    if not n or form % 100 >= TRANSFORMED or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return text, n, "plain", None, None
    a, b = (ends[k - 1] if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", n, "spm", a, b - a
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", n, "psm", a, b - a


def fill_in_middle(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", unit: str = ".", seed: int = 1
) -> DataFrame:
    """Rearrange texts for training a model to fill in a middle.

    Returns for every row ``id_column``, ``output``, ``n`` (units of the text), ``form``
    (``psm``: prefix, suffix, middle; ``spm``: suffix, prefix, middle; ``plain``: the
    text as it was), and ``prefix_chars`` and ``middle_chars``, null for plain texts.
    ``unit`` is a regular expression; texts are cut between two of its matches only.
    Empty texts, texts with a marker in them and texts that aren't made up of units
    (``n`` is null) stay plain; a null text counts as empty. The cuts depend on the id
    alone, so repeated rows are cut alike; rows without an id share their draws. An
    empty table gives an empty one.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(unit)
        for batch in small_slices(batches):
            ids, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            columns = zip(*(_transformed(t, i, cutter, seed) for t, i in zip(texts, ids)))
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    names = [id_column, "output", "n", "form", "prefix_chars", "middle_chars"]
    kind = docs.schema[id_column].dataType.simpleString()
    own = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return docs.select(F.col(id_column), own.alias("own"), text_or_empty(text_column).alias("text")).mapInArrow(
        transform, f"`{id_column}` {kind}, output string, n long, form string, prefix_chars long, middle_chars long"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""

    def part(marker: str) -> Column:
        behind = F.split_part(output, F.lit(marker), F.lit(2))
        for other in (PREFIX, SUFFIX, MIDDLE):
            if other != marker:
                behind = F.split_part(behind, F.lit(other), F.lit(1))
        return behind

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))


def transformed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table transformed, with digests of the outputs and of the texts they give back."""
    out = fill_in_middle(read_table(spark, base_dir, "documents"))
    return out.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
