"""Benchmark passages in documents: SimHash windows, Hamming blocks, exact similarity.

Every benchmark item is a set of word shingles, weighted by how rare their words are in
the corpus, and a 64-bit SimHash of it.  Windows as long as the item slide over each
document one word at a time; a document shorter than the item is one window.  Items stand in an index of eight 8-bit blocks with every
value up to two bits away, so each fingerprint within 23 bits of a window's is found.  The
weighted Jaccard similarity of the shingles then decides.

Windows are fingerprinted only where shingles known from the benchmark hold enough of
their weight to reach the similarity at all; this loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.line_duplicates import BUCKETS, word_counts
from easel.llm.words import Words, by_size
from easel.session import table_path

RADIUS = 23
#: Items that one pass holds in every task; larger benchmarks take several passes.
BLOCK_OF_ITEMS = 20_000
_BITS = np.arange(64, dtype=np.uint64)


def _weighted_shingles(texts: pa.Array, words: int, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles, row offsets, and each shingle's weight: the mean of its words'."""
    found = Words(texts)
    shingles, at = found.shingles(words)
    many = np.diff(at)
    source = np.repeat(found.first[:-1] - at[:-1], many) + np.arange(at[-1])
    total = np.concatenate([[0], np.cumsum(weight[(found.hash & np.uint64(BUCKETS - 1)).astype(np.int64)])])
    last = np.minimum(source + words, np.repeat(found.first[1:], many))
    return shingles, at, (total[last] - total[source]) // np.maximum(last - source, 1)


def _running(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Running sums of +weight or -weight for each of the 64 bits."""
    signs = ((shingles[:, None] >> _BITS) & np.uint64(1)).astype(np.int64) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(signs * weights[:, None], axis=0)])


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=-1, bitorder="little").view(np.uint64)[..., 0]


class Index:
    """The benchmark's items by shingle count and 8-bit block, each also one and two bits off."""

    def __init__(self, texts: list[str | None], words: int, weight: np.ndarray):
        self.shingles, self.at, self.weights = _weighted_shingles(pa.array(texts, pa.string()), words, weight)
        self.known = np.unique(self.shingles)
        self.size = np.diff(self.at)
        self.sizes = np.unique(self.size[self.size > 0])
        self.prints = np.array([_fingerprint(_running(self.shingles[a:b], self.weights[a:b])[-1:])[0] for a, b in zip(self.at[:-1], self.at[1:], strict=True)], np.uint64)
        blocks = self.prints.view(np.uint8).reshape(-1, 8)
        off = np.flatnonzero(np.bitwise_count(np.arange(256)) <= 2).astype(np.uint8)
        keys = (self.size[:, None] * 8 + np.arange(8))[:, :, None] * 256 + (blocks[:, :, None] ^ off)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.items = keys.ravel()[order], (order // (8 * len(off))).astype(np.int32)

    def near(self, size: int, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, item) pairs within the radius, of items of this size."""
        blocks = prints.view(np.uint8).reshape(-1, 8)
        keys = (size * 8 + np.arange(8)) * 256 + blocks
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        many = (high - low).ravel()
        window = np.repeat(np.repeat(np.arange(len(prints)), 8), many)
        item = self.items[np.repeat(low.ravel() - (np.cumsum(many) - many), many) + np.arange(many.sum())]
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        yield from sorted(set(zip(window[close].tolist(), item[close].tolist(), strict=True)))

    def similarity(self, item: int, shingles: np.ndarray, weights: np.ndarray) -> float:
        """Weighted Jaccard index; a shingle counts as often as it occurs, as in fingerprints."""
        a, b = self.at[item], self.at[item + 1]
        one, two = _totals(self.shingles[a:b], self.weights[a:b]), _totals(shingles, weights)
        common = sum(min(w, two[s]) for s, w in one.items() if s in two)
        return common / max(1, sum(one.values()) + sum(two.values()) - common)


def _totals(shingles: np.ndarray, weights: np.ndarray) -> dict[int, int]:
    total: dict[int, int] = {}
    for shingle, weight in zip(shingles.tolist(), weights.tolist(), strict=True):
        total[shingle] = total.get(shingle, 0) + weight
    return total


def _search(index: Index, names: list, words: int, threshold: float, weight: np.ndarray):
    def in_text(shingles: np.ndarray, weights: np.ndarray, hit: np.ndarray) -> dict[int, tuple[float, int]]:
        total, known = (np.concatenate([[0], np.cumsum(x)]) for x in (weights, weights * hit))
        hits = np.flatnonzero(hit)
        reach = int(index.sizes[-1])
        # Stretches around the hits, apart from each other by more than a window.
        cuts = np.flatnonzero(np.diff(hits) > reach)
        best: dict[int, tuple[float, int]] = {}
        for first, last in zip(hits[np.append(0, cuts + 1)], hits[np.append(cuts, len(hits) - 1)], strict=True):
            low, sums = max(0, first - reach), None
            for size in index.sizes.tolist():
                span = min(size, len(shingles))
                starts = np.arange(max(low, first - span + 1), min(last, len(shingles) - span) + 1)
                ends = starts + span
                starts = starts[known[ends] - known[starts] >= threshold * (total[ends] - total[starts])]
                if not len(starts):
                    continue
                if sums is None:
                    high = min(len(shingles), last + reach)
                    sums = _running(shingles[low:high], weights[low:high])
                prints = _fingerprint(sums[starts + span - low] - sums[starts - low])
                for window, item in index.near(size, prints):
                    at = int(starts[window])
                    score = index.similarity(item, shingles[at : at + span], weights[at : at + span])
                    if score >= threshold and score > best.get(item, (0, 0))[0]:
                        best[item] = score, at
        return best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            shingles, at, weights = _weighted_shingles(batch.column("text"), words, weight)
            place = np.minimum(np.searchsorted(index.known, shingles), len(index.known) - 1)
            hit = index.known[place] == shingles
            ids, out = batch.column("doc_id"), []
            hits_at = np.concatenate([[0], np.cumsum(hit)])
            for row in np.flatnonzero(hits_at[at[1:]] > hits_at[at[:-1]]):
                a, b = at[row], at[row + 1]
                for item, (score, start) in in_text(shingles[a:b], weights[a:b], hit[a:b]).items():
                    out.append((ids[row].as_py(), names[item], score, start))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int64()))], ["doc_id", "item_id", "similarity", "first_word"])

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) of each benchmark item found in a document.

    One row per document row and item, with the best window's similarity and the place of
    its first word.  Null or wordless texts, on either side, match nothing; a text of
    fewer than ``words`` words is one shingle.  Items with equal texts are each reported,
    and so is each row of a repeated ``doc_id``.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = -(-items.count() // BLOCK_OF_ITEMS)
    found = spark.createDataFrame([], "doc_id long, item_id long, similarity double, first_word long")
    if not parts:
        return found
    counts = word_counts(docs)
    weight = np.rint(16 * np.log2(max(2, counts.sum()) / np.maximum(counts, 1)) + 1).astype(np.int64)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = Index([r.text for r in rows], words, weight)
        if len(index.sizes):
            found = found.union(docs.mapInArrow(_search(index, [r.item_id for r in rows], words, threshold, weight), found.schema))
    return found


def document_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return benchmark_matches(*(spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark")))
