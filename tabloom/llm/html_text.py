"""Main text of web pages, chosen by boosted trees over the elements of the page.

Every block element is scored from its text density, attribute names, depth and
place among its siblings. The choice is then made for the whole tree at once: an
element can only be kept inside a kept one, and the kept elements have the highest
sum of log odds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabloom.llm.boosting import BoostedTrees, train_trees
from tabloom.llm.html_pages import NAMES, made_page
from tabloom.llm.shared import free_name, read_table, small_slices

#: Elements that run within a line of text; all others start a block of their own.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike strong "
    "sub sup time tt u var wbr "
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = frozenset(
    "annotation annotation-xml button datalist head noscript option script select style svg template textarea title".split()
)
#: Elements that can stand in a head; anything else ends one that has no end tag.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: An opening tag on the left closes an open element on the right.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
#: What closing stops at.
SCOPES = frozenset("table ul ol dl body html article section div".split())
TAG_GROUPS = [
    {"article", "main"}, {"nav", "menu"}, {"header", "footer"}, {"aside"}, {"form", "fieldset", "label"}, {"p"},
    {"h1", "h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol", "dl", "dt", "dd"}, {"td", "th", "tr", "table", "tbody"},
]
NAME_TOKENS = {kind: {t for n in names for t in n.split("-")} - {"main", "post", "text", "links"} for kind, names in NAMES.items()}
NAME_TOKENS["article"] |= {"main", "post", "text", "articlebody"}
BOILERPLATE = [k for k in NAMES if k != "article"]

TRAINING_PAGES = 1200


class Page(HTMLParser):
    """Block elements of a page in document order, and the text between their tags.

    Text is held as (element, block, text); a new block begins wherever a block
    element starts or ends.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.names, self.parents, self.marked = ["html"], [set()], [-1], [True]
        self.texts: list[tuple[int, int, str, bool]] = []
        self.open, self.block, self.links, self.unseen = [0], 0, 0, []
        self.open_tags = Counter(["html"])
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![name[...]>`` like a comment; pages have sections of any name."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen == ["head"]:
            if tag in IN_HEAD:
                if tag in UNSEEN and tag != "head":
                    self.unseen.append(tag)
                return
            self.unseen.clear()
        if self.unseen:
            if tag not in VOID and tag == self.unseen[-1]:
                self.unseen.append(tag)
            return
        if tag in UNSEEN:
            self.unseen.append(tag)
        elif tag == "a":
            self.links = 1
        if tag == "br":
            self.handle_data(" ")
        if tag in INLINE or tag in UNSEEN or tag == "html":
            return
        self.block += 1
        if tag in VOID:
            return
        self.links = 0
        self.end("p", SCOPES)
        for other in CLOSES.get(tag, ()):
            self.end(other, SCOPES)
        values = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
        self.names.append(set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", values).lower())) if values else set())
        self.marked.append(any(k == "data-main" for k, _ in attrs))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags) - 1)
        self.open_tags[tag] += 1

    def end(self, tag: str, until: frozenset[str] = frozenset()) -> None:
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[i]]
            if name == tag:
                self.open_tags.subtract(self.tags[element] for element in self.open[i:])
                del self.open[i:]
                return
            if name in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == "head" == self.unseen[0]:
                self.unseen.clear()
            elif tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE and tag not in VOID and tag not in ("html", "body"):
            self.block += 1
            self.end(tag)

    def handle_data(self, data: str) -> None:
        if self.unseen == ["head"] and data.strip():
            self.unseen.clear()
        if not self.unseen:
            self.texts.append((self.open[-1], self.block, data, bool(self.links)))

    def features(self) -> np.ndarray:
        """A row for each element."""
        n = len(self.tags)
        parents, own, linked, stops = self.parents, [0] * n, [0] * n, [0] * n
        for element, _, text, link in self.texts:
            length = len(text.strip())
            own[element] += length
            linked[element] += length * link
            stops[element] += text.count(". ") + text.count(", ")
        text, inner, depth, children, place = own[:], [1] * n, [0] * n, [0] * n, [0] * n
        for i in range(n - 1, 0, -1):
            p = parents[i]
            text[p] += text[i]
            linked[p] += linked[i]
            stops[p] += stops[i]
            inner[p] += inner[i]
        above = [(0,) * len(NAMES)] * n
        kinds = []
        for i in range(n):
            names = self.names[i]
            flags = tuple(int(not names.isdisjoint(t)) for t in NAME_TOKENS.values()) if names else above[0]
            kinds.append(flags)
            if i:
                p = parents[i]
                depth[i], place[i] = depth[p] + 1, children[p]
                children[p] += 1
                above[i] = tuple(map(max, above[p], kinds[p])) if any(kinds[p]) else above[p]
        groups = np.array([[t in g for g in TAG_GROUPS] for t in self.tags], float)
        inherited = groups[:, :5].copy()
        for i in range(1, n):
            inherited[i] = np.maximum(inherited[i], inherited[parents[i]])
        t, parent = np.array(text, float), np.maximum(parents, 0)
        numbers = [
            np.log1p(t), np.log1p(own), t / np.array(inner), np.array(linked) / (t + 1), 100 * np.array(stops) / (t + 20),
            np.array(depth, float), t / (t[parent] + 1), t / (t[0] + 1), np.array(children)[parent],
            np.array(place) / (np.array(children)[parent] + 1), np.log1p(inner), np.log1p(t[parent]),
        ]
        return np.hstack([np.stack(numbers, axis=1), groups, inherited, np.array(kinds, float), np.array(above, float)])

    def kept(self, log_odds: np.ndarray) -> list[bool]:
        """The elements with the highest sum of log odds that are closed upwards."""
        best = log_odds.tolist()
        for i in range(len(best) - 1, 0, -1):
            if best[i] > 0:
                best[self.parents[i]] += best[i]
        keep = [True] * len(best)
        for i in range(1, len(best)):
            keep[i] = keep[self.parents[i]] and best[i] > 0
        return keep

    def text(self, keep: list[bool]) -> str:
        """Blocks of the kept elements, one to a line, each with single spaces."""
        blocks: dict[tuple[int, int], list[str]] = {}
        for element, block, text, _ in self.texts:
            if keep[element]:
                blocks.setdefault((block, element), []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)


@lru_cache(maxsize=1)
def trained_trees() -> BoostedTrees:
    """The model, fitted on ``TRAINING_PAGES`` made-up pages; the same on every call."""
    pages = [Page(made_page(seed)) for seed in range(TRAINING_PAGES)]
    return train_trees(np.vstack([p.features() for p in pages]), np.concatenate([p.marked for p in pages]).astype(float))


def main_text(pages: list[str], model: BoostedTrees) -> list[str]:
    parsed = [Page(html) for html in pages]
    if not parsed:
        return []
    features = [p.features() for p in parsed]
    odds = np.split(model.log_odds(np.vstack(features)), np.cumsum([len(f) for f in features])[:-1])
    return [p.text(p.kept(o)) for p, o in zip(parsed, odds)]


def extract_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """Replace ``html_column`` by the main text of each page, whole.

    Character references are decoded, white space within a block becomes one space and
    blocks are joined by a line feed. A null or empty page, or one without main text,
    gives an empty string; broken and unclosed markup is read as browsers do. Repeated
    rows are extracted each. The other columns stay; a taken name gets an underscore more.
    """
    model = trained_trees()
    others = pages.drop(html_column)
    name = free_name(others, into)
    names = [*others.columns, name]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, 64):
            found = main_text([h or "" for h in batch.column(batch.num_columns - 1).to_pylist()], model)
            columns = [*batch.columns[:-1], pa.array(found, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = StructType([*others.schema.fields, StructField(name, StringType())])
    return pages.select(*others.columns, html_column).mapInArrow(extract, schema)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for every row of the ``pages`` table."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
