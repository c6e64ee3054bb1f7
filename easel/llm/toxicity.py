"""Toxic passages by maximum-scoring segments over token log-odds.

Each word counts as itself and as its first four and five bytes, so that a root is known
under any ending.  A token's weight is its log-odds between toxic and clean documents,
with a Dirichlet prior from the counts of the whole corpus, less a margin for its error.
Ordinary words weigh slightly below zero.  One linear scan then finds all maximal
segments of a text.  The highest segment scores of clean texts follow an extreme-value
(Gumbel) law that grows with the logarithm of the length; segments beyond it are
significant, and their excess gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.labelled import held_out, training_rows
from easel.llm.words import Words, by_size, mix
from easel.session import table_path

BUCKETS = 1 << 18
PREFIXES = (4, 5)
#: Score of a word that says nothing, so that far-apart words do not form a passage.
DRIFT = 0.05
#: Standard errors taken off a token's log-odds, and the share of clean texts whose best segment may count as significant.
MARGIN, ALPHA = 2.5, 0.01


def _tokens(words: Words) -> np.ndarray:
    """Table places of each word's tokens, one row per kind."""
    kinds = [words.hash, *(words.prefix(n) for n in PREFIXES)]
    return np.array([((h >> np.uint64(7 * i)) & np.uint64(BUCKETS - 1)).astype(np.int64) for i, h in enumerate(kinds)])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many rows of each label a token occurs."""
    total = np.zeros(3 * BUCKETS, np.int64)
    for batch in by_size(batches):
        words = Words(batch.column("text"), plain=True)
        tokens = _tokens(words)
        for row, label in enumerate(batch.column("label").to_pylist()):
            total[np.unique(tokens[:, words.first[row] : words.first[row + 1]]) + label * BUCKETS] += 1
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])


def _minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line with its smallest shingle hash under three hash functions."""
    for batch in by_size(batches):
        shingles, at = Words(batch.column("text"), plain=True).shingles(3)
        full = np.diff(at) > 0
        least = [np.minimum.reduceat(mix(shingles ^ np.uint64(i)), at[:-1][full]).view(np.int64) if full.any() else [] for i in range(3)]
        kept = batch.select(["text", "label"]).filter(pa.array(full))
        yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(m, pa.int64()) for m in least)], ["text", "label", "m0", "m1", "m2"])


def _counts(rows: DataFrame) -> np.ndarray:
    """A table of fixed size: rows by label (2: the whole corpus) and token."""
    found = rows.mapInArrow(_document_counts, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(3 * BUCKETS, np.int64)
    out[found["place"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(3, BUCKETS)


def token_weights(clean: np.ndarray, toxic: np.ndarray, corpus: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """Log-odds of each token less ``MARGIN`` standard errors; zero where that is not positive."""
    prior = 0.5 + corpus / max(1, corpus.max())
    one, two = toxic + prior, clean + prior
    odds = np.log(one / (n_toxic + 2 - np.minimum(toxic, n_toxic) + prior)) - np.log(two / (n_clean + 2 - np.minimum(clean, n_clean) + prior))
    return np.maximum(0, odds - MARGIN * np.sqrt(1 / one + 1 / two)).astype(np.float32)


def segments(places: np.ndarray, scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a text, in linear time.

    Only the words with a positive score are given; those between cost ``DRIFT`` each.
    """
    kept: list[list] = []  # first, last, sum before, sum at the end, last entry with a smaller sum before
    total, before = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total -= DRIFT * (place - before - 1)
        low, total, before = total, total + score, place
        new = [place, place, low, total, -1]
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= new[2]:
                j = kept[j][4]
            new[4] = j
            if j < 0 or kept[j][3] >= new[3]:
                break
            new = [kept[j][0], place, kept[j][2], total, -1]
            del kept[j:]
        kept.append(new)
    return [(first, last, end - start) for first, last, start, end, _ in kept]


def _scan(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, list]]:
    """Each text's number of words and its segments as (first byte, end byte, score)."""
    words = Words(texts, plain=True)
    scores = weights[_tokens(words)].max(axis=0)
    hits = np.flatnonzero(scores)
    at = np.searchsorted(hits, words.first)
    for row in range(len(texts)):
        first, n = words.first[row], int(words.first[row + 1] - words.first[row])
        own = hits[at[row] : at[row + 1]]
        found = segments(own - first, scores[own]) if len(own) else []
        yield n, [(int(words.start[first + a] - words.rows[row]), int(words.end[first + b] - words.rows[row]), s) for a, b, s in found]


def _excess(n: int, found: list, level: float) -> tuple[float, list]:
    """Sum of the segments' calibrated scores beyond the significance level, and those segments."""
    need = level + np.log(max(n, 1))
    passages = [x for x in found if x[2] > need]
    return float(sum((s - need) for _, _, s in passages)), passages


class Model:
    """Token weights, the extreme-value law of clean texts, and the score's logistic curve."""

    def __init__(self, weights: np.ndarray, sample: list[tuple[int, int, list]]):
        """``sample``: (label, words, segments) of training texts."""
        self.weights = weights
        best = np.array([max((s for *_, s in found), default=0.0) for label, _, found in sample if label == 0] or [0.0])
        size = np.array([max(n, 1) for label, n, _ in sample if label == 0] or [1])
        # Scores are log-odds, so the law's rate is one; its place has a closed form that stray texts barely move.
        place = -np.log(np.mean(size * np.exp(-best)))
        self.level = place - np.log(-np.log(1 - ALPHA))
        x = np.array([-np.expm1(-_excess(n, found, self.level)[0]) for _, n, found in sample])
        y = np.array([label for label, *_ in sample], float)
        self.curve = _logistic(x, y)

    def score(self, n: int, found: list) -> tuple[float, list]:
        excess, passages = _excess(n, found, self.level)
        return float(1 / (1 + np.exp(-self.curve[0] - self.curve[1] * -np.expm1(-excess)))), passages


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slope by Newton's method with a weak penalty; no rows give a score of one half."""
    design, b = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ b))
        b = b + np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), design.T @ (y - p) - 0.01 * b)
    return b


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Model:
    """Learn from at most ``sample`` labelled texts; the prior counts every text."""
    rows = training_rows(docs, labels, "toxic", sample)
    corpus = _counts(docs.select("text", F.lit(2).alias("label")))[2]
    # A passage that many texts of one label share is one piece of evidence, not many.
    # Near copies of a line share most of these three minima.
    lines = rows.select(F.explode(F.split("text", "\n")).alias("text"), "label").mapInArrow(_minima, "text string, label int, m0 long, m1 long, m2 long")
    for i in range(3):
        lines = lines.dropDuplicates(["label", f"m{i}"])
    clean, toxic, _ = _counts(lines)
    sizes = {r["label"]: r["count"] for r in lines.groupBy("label").count().collect()}
    weights = token_weights(clean, toxic, corpus, sizes.get(0, 0), sizes.get(1, 0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = list(_scan(batch.column("text"), weights))
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([n for n, _ in found], pa.int64()), pa.array([[s for *_, s in x] for _, x in found], pa.list_(pa.float64()))], ["label", "n", "scores"])

    scanned = rows.mapInArrow(scan, "label int, n long, scores array<double>").collect()
    return Model(weights, [(r["label"], r["n"], [(0, 0, s) for s in r["scores"]]) for r in scanned])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_passages``.

    Passages are (first, end, score), in characters of the text.  A null or wordless text
    has no passage and gets the score of clean texts.  Other columns pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            texts, scores, spans = batch.column("text"), [], []
            for row, (n, found) in enumerate(_scan(texts, model.weights)):
                score, passages = model.score(n, found)
                if passages:
                    raw = texts[row].as_py().encode()
                    passages = [(len(raw[:a].decode()), len(raw[:b].decode()), s) for a, b, s in passages]
                scores.append(score)
                spans.append([{"first": a, "end": b, "score": s} for a, b, s in passages])
            kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(spans, kind)], [*batch.schema.names, "toxicity", "toxic_passages"])

    rest = docs.drop("toxicity", "toxic_passages")
    schema = rest.select("*", F.lit(None).cast("double").alias("toxicity"), F.lit(None).cast("array<struct<first: long, end: long, score: double>>").alias("toxic_passages")).schema
    return rest.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels table."""
    docs, labels = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_passages")
