"""The main text of web pages: boosted trees over DOM nodes, decoded down the tree.

Each block element gets features: subtree text per tag, share of link text, depth, place
and weight among its siblings, and what its own and its ancestors' names and attribute
words say (article, main ... or menu, advert, comments ...).  Gradient-boosted trees,
grown on pages with an ``article`` element, estimate whether a node holds main text.  Half
the training nodes have their name hints blanked, so that the shape of a page counts too.
Decoding picks the likeliest choice in which nothing is kept below a dropped node.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.words import by_size
from easel.session import table_path

#: Words of tag names, classes, ids and roles that tell main text from its surroundings.
MAIN = {"article", "main", "content", "post", "entry", "story", "prose", "articlebody"}
AROUND = {
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "aside", "sidebar", "widget",
    "notice", "cookie", "cookies", "consent", "banner", "alert", "popup", "modal", "ad", "ads", "advert", "advertisement", "promo", "sponsor", "sponsored",
    "form", "search", "login", "signup", "subscribe", "newsletter", "comment", "comments", "reply", "replies", "disqus", "related", "share", "sharing", "social", "head", "dialog",
}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track"}
#: An open element of these closes when the other starts.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+"
#: Comments and elements without readable text, whole; then single tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|iframe|button)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<svg(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</svg\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
FEATURES = 11


class Page:
    """Block nodes in page order (a parent before its children) and their pieces of text."""

    def __init__(self, source: str):
        self.parent, self.hint, self.depth, self.article = [-1], [0], [0], [False]
        self.pieces: list[tuple[int, str, bool]] = []  # node, text, is it a link's
        stack, links, at = [("", 0)], 0, 0
        open_names: Counter = Counter()
        inline_open = 0  # inline elements on the stack: those named as surroundings, and all within them
        for token in TOKEN.finditer(source):
            if token.start() > at:
                self.pieces.append((stack[-1][1], html.unescape(source[at : token.start()]), links > 0))
            at = token.end()
            name = (token[3] or "").lower()
            if not name:
                continue
            inline = name in INLINE or "-" in name
            if name == "a":
                links = max(0, links + (-1 if token[2] else 1))
            if token[2]:
                if open_names[name]:
                    only_inline = True
                    while True:
                        closed, _ = stack.pop()
                        open_names[closed] -= 1
                        is_inline = closed in INLINE or "-" in closed
                        inline_open -= is_inline
                        only_inline &= is_inline
                        if closed == name:
                            break
                    self.pieces += [] if only_inline else [(stack[-1][1], " ", False)]
                continue
            if name in VOID or name == "svg":
                self.pieces += [(stack[-1][1], " ", False)] if name in ("br", "hr") else []
                continue
            hint = self._hint(name, token[4])
            if inline and hint >= 0:
                if inline_open:  # its end must not be taken for that of the element around it
                    stack.append((name, stack[-1][1]))
                    open_names[name] += 1
                    inline_open += 1
                continue
            if not inline:
                while len(stack) > 1 and (name in CLOSED_BY.get(stack[-1][0], ()) or stack[-1][0] == "p"):
                    open_names[stack.pop()[0]] -= 1
                self.pieces.append((stack[-1][1], " ", False))
            inline_open += inline
            self.parent.append(stack[-1][1])
            self.hint.append(hint)
            self.depth.append(len(stack))
            self.article.append(name == "article")
            stack.append((name, len(self.parent) - 1))
            open_names[name] += 1
        if at < len(source):
            self.pieces.append((stack[-1][1], html.unescape(source[at:]), False))

    @staticmethod
    def _hint(name: str, attributes: str) -> int:
        words = {name}
        for found in NAMES.findall(attributes) if attributes else ():
            words.update(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", found).lower()))
        return -1 if words & AROUND and name not in ("body", "html", "article", "main") else int(bool(words & MAIN))

    def features(self) -> np.ndarray:
        n = len(self.parent)
        own, linked, stops, tags, children = ([0] * n for _ in range(5))
        for node, text, link in self.pieces:
            size = len(text) if text != " " else 0
            own[node] += size
            linked[node] += size * link
            stops[node] += text.count(".") + text.count(",")
        total, place, above = own[:], [0] * n, self.hint[:]
        for i in range(1, n):
            p = self.parent[i]
            place[i] = children[p]
            children[p] += 1
            above[i] = above[p] if above[p] < 0 or not self.hint[i] else self.hint[i]
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            total[p] += total[i]
            linked[p] += linked[i]
            stops[p] += stops[i]
            tags[p] += tags[i] + 1
        out = np.zeros((n, FEATURES))
        for i in range(n):
            p = max(self.parent[i], 0)
            out[i] = (self.hint[i], above[i], self.depth[i], math.log1p(total[i]), total[i] / (tags[i] + 1), linked[i] / (total[i] or 1), stops[i] / (total[i] or 1), place[i], children[p], total[i] / (total[p] or 1), own[i] / (total[i] or 1))
        return out

    def labels(self) -> list[int]:
        """Whether nodes stand in an ``article`` element or hold one; nothing for pages without one."""
        n = len(self.parent)
        within = self.article[:]
        for i in range(1, n):
            within[i] |= within[self.parent[i]]
        holds = within[:]
        for i in range(n - 1, 0, -1):
            holds[self.parent[i]] |= holds[i]
        return [int(h) for h in holds] if holds[0] else []

    def text(self, chance: np.ndarray) -> str:
        """The text of the likeliest kept nodes, given each node's probability."""
        chance = np.clip(chance, 1e-4, 1 - 1e-4)
        keep, drop = np.log(chance).tolist(), np.log(1 - chance).tolist()
        for i in range(len(keep) - 1, 0, -1):
            p = self.parent[i]
            keep[p] += max(keep[i], drop[i])
            drop[p] += drop[i]
        kept = [keep[0] > drop[0]]
        for i in range(1, len(keep)):
            kept.append(kept[self.parent[i]] and keep[i] > drop[i])
        return " ".join("".join(t if kept[node] else " " for node, t, _ in self.pieces).split())


class Trees:
    """Boosted regression trees as nested tuples, evaluated for many nodes at once."""

    def __init__(self, model):
        self.trees = [(w, self._copy(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees, strict=True)]

    def _copy(self, node):
        if not node.subtreeDepth():
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), self._copy(node.leftChild()), self._copy(node.rightChild())

    def _walk(self, node, x: np.ndarray, rows: np.ndarray, out: np.ndarray, weight: float) -> None:
        if not isinstance(node, tuple):
            out[rows] += weight * node
        elif len(rows):
            left = x[rows, node[0]] <= node[1]
            self._walk(node[2], x, rows[left], out, weight)
            self._walk(node[3], x, rows[~left], out, weight)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for weight, tree in self.trees:
            self._walk(tree, x, np.arange(len(x)), out, weight)
        return 1 / (1 + np.exp(-2 * out))


def hints_only(x: np.ndarray) -> np.ndarray:
    """Without training pages: all text but that of nodes named as surroundings."""
    return np.where(x[:, 1] < 0, 0.01, 0.99)


def _training_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, y = [], []
        for source in batch.column("html").to_pylist():
            page = Page(source)
            if labels := page.labels():
                x.append(page.features())
                y += labels
        x = np.concatenate(x) if x else np.zeros((0, FEATURES))
        blank = x.copy()
        blank[:, :2] = 0
        both = np.concatenate([x, blank]).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(both, pa.list_(pa.float64())), pa.array(y + y, pa.int32())], ["x", "label"])


def fit(pages: DataFrame, sample: int = 400):
    """Grow the trees on at most ``sample`` pages, in the order of a hash of their source."""
    chosen = pages.where("html is not null").select("html").orderBy(F.xxhash64("html")).limit(sample)
    nodes = chosen.mapInArrow(_training_nodes, "x array<double>, label int").toPandas()
    if nodes["label"].nunique() < 2:
        return hints_only
    rows = pages.sparkSession.createDataFrame(nodes).select("label", array_to_vector("x").alias("x")).repartition(2)
    return Trees(GBTClassifier(labelCol="label", featuresCol="x", maxIter=12, maxDepth=4, stepSize=0.3, seed=3).fit(rows))


def main_text(pages: DataFrame, model=None) -> DataFrame:
    """``pages`` with the column ``text``: the main text of ``html``.

    Character references are decoded, white space is one space, and blocks are joined by
    one.  A null, empty or purely surrounding page gives an empty text.  Other columns
    pass through, and each row of a repeated page is read on its own.
    """
    model = model or fit(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "html", 1 << 20):
            read = [Page(source or "") for source in batch.column("html").to_pylist()]
            x = [page.features() for page in read]
            chance = np.split(model(np.concatenate(x)), np.cumsum([len(f) for f in x])[:-1])
            # A page unlike any with a marked article may keep nothing; then all but named surroundings counts.
            texts = [page.text(p) or page.text(hints_only(f)) for page, p, f in zip(read, chance, x, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rest = pages.drop("text")
    return rest.mapInArrow(run, rest.select("*", F.lit(None).cast("string").alias("text")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    slim = pages.select("page_id", "url", "html")
    return main_text(slim, fit(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
