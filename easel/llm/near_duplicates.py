"""Near-duplicate documents: MinHash bands propose links, full shingle sets confirm them.

1. Every text becomes a set of word shingles and its minima under many universal hash
   functions.  Documents with equal sets form one class; only the class's smallest id
   goes on.
2. Groups of ``rows`` minima are band keys.  Documents that share a key form a bucket.
   Two of a bucket's documents, its hubs, are compared with all others, never all with
   all.  A pair goes on only if the signatures agree well enough.
3. The remaining pairs are decided on the full sets, and the links are joined to
   components.
4. Where a bucket still holds several components, more hubs are compared, each round 32
   times as many, until every pair in different components has been compared.  A bucket
   of true copies is done after the first round, whatever its size.

With 24 bands of 4 rows, a pair at similarity 0.8 shares a bucket with probability
1 - 3e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from easel.llm.components import components
from easel.llm.staging import Stages, marked, marks
from easel.llm.words import Words, by_size, distinct_sets
from easel.session import table_path

BANDS, ROWS = 24, 4
#: Signatures may agree this much less than the sets: five standard errors of 96 minima.
SLACK = 0.2
_rng = np.random.default_rng(11)
_FACTOR = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def _minima(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of hash minima per non-empty set."""
    out = np.empty((len(at) - 1, BANDS * ROWS), np.uint32)
    for i in range(BANDS * ROWS):
        out[:, i] = np.minimum.reduceat((sets * _FACTOR[i] + _SHIFT[i]) >> np.uint64(32), at[:-1])
    return out


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            sets, at = distinct_sets(*Words(batch.column("text")).shingles(words))
            size = np.diff(at)
            full = size > 0
            key, signature = np.zeros((len(size), 2), np.uint64), [None] * len(size)
            if full.any():
                starts = np.append(at[:-1][full], at[-1])
                key[full, 0] = np.add.reduceat(sets, starts[:-1])
                key[full, 1] = np.bitwise_xor.reduceat(sets * _FACTOR[0] >> np.uint64(3), starts[:-1])
                for i, row in zip(np.flatnonzero(full), _minima(sets, starts), strict=True):
                    signature[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(key[:, 0].view(np.int64)), pa.array(key[:, 1].view(np.int64)), pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "key_a", "key_b", "signature"],
            )

    return run


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal minima."""
    if not len(a):
        return pd.Series([], dtype=float)
    one, two = (np.frombuffer(b"".join(x), np.uint32).reshape(len(x), -1) for x in (a, b))
    return pd.Series((one == two).mean(axis=1))


def _confirm(words: int, percent: int):
    """Keeps the pairs whose full sets overlap by ``percent`` or more."""

    def sets_of(texts: pa.Array) -> list[np.ndarray]:
        sets, at = distinct_sets(*Words(texts).shingles(words))
        return np.split(sets, at[1:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(by_size(batches, "text_a"), "text_b"):
            hubs = batch.column("text_b").dictionary_encode()
            hub_sets = sets_of(hubs.dictionary)
            pairs = zip(sets_of(batch.column("text_a")), hubs.indices.to_pylist(), strict=True)
            near = []
            for x, i in pairs:
                common = len(np.intersect1d(x, hub_sets[i], assume_unique=True))
                near.append(100 * common >= percent * (len(x) + len(hub_sets[i]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, stages: Stages, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are near duplicates, by signature and then by full sets."""
    side = lambda x: nodes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("signature").alias(f"signature_{x}"))
    likely = stages.save(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(_agreement("signature_a", "signature_b") >= percent / 100 - SLACK)
        .select("a", "b")
    )
    named = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    named = stages.save(named)
    texts = stages.save(marked(docs, "doc_id", marks(named, "doc_id")).join(named, "doc_id"))
    text = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    found = stages.save(likely.join(text("a"), "a").join(text("b"), "b").mapInArrow(_confirm(words, percent), "a long, b long"))
    stages.drop(likely, named, texts)
    return found


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked when 100 * |intersection| >= percent * |union| of their sets
    of ``words``-word shingles; ``component_id`` is the smallest id that links reach and
    ``kept`` marks the document that has it.  A null or wordless text has an empty set
    and is linked with nothing; a text of fewer words is one shingle.  Rows that repeat
    an id each get a result row, and count as linked.  A row without an id is its own
    component: null, and kept.
    """
    stages = Stages(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stages.save(docs.mapInArrow(_sketch(words), "doc_id long, n_shingles long, key_a long, key_b long, signature binary"))
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("key_a", "key_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    member = stages.save(filled.select("doc_id", "key_a", "key_b", "n_shingles").join(classes, ["key_a", "key_b", "n_shingles"]).select("doc_id", "first_id"))
    nodes = stages.save(filled.join(member.where("doc_id = first_id").select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "signature"))

    width = 4 * ROWS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)])
    rows = nodes.select("doc_id", F.explode(keys).alias("bucket"))
    hubs = rows.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    rows = stages.save(rows.join(hubs, "bucket"))
    pairs = rows.select("doc_id", F.explode(F.array("low", "high")).alias("hub")).where("doc_id <> hub")
    pairs = pairs.select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    links = [_links(pairs, nodes, docs, stages, words, percent)]
    rest = stages.save(rows.where("doc_id <> low and doc_id <> high").select("bucket", "doc_id"))
    stages.drop(rows)
    hubs_wanted, known = 64, None
    while True:
        if known is None or not links[-1].isEmpty():
            known = components(reduce(DataFrame.union, links), stages)
        placed = rest.join(known, rest.doc_id == known.node, "left").select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        mixed = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        open_rows = stages.save(placed.join(mixed.select("bucket", "n"), "bucket"))
        stages.drop(rest)
        if open_rows.isEmpty():
            break
        chance = F.pmod(F.xxhash64("doc_id", F.lit(hubs_wanted)), F.lit(1 << 20)) * F.col("n") < hubs_wanted * (1 << 20)
        open_rows = open_rows.withColumn("is_hub", (F.col("n") <= hubs_wanted) | chance)
        hub = open_rows.where("is_hub").select("bucket", F.col("doc_id").alias("hub"), F.col("component").alias("hub_component"))
        joined = open_rows.join(hub, (open_rows.bucket == hub.bucket) & (F.col("component") != F.col("hub_component")))
        pairs = joined.select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
        links.append(_links(pairs, nodes, docs, stages, words, percent))
        rest = stages.save(open_rows.where("not is_hub").select("bucket", "doc_id"))
        hubs_wanted *= 32
    joined = member.distinct().join(known, F.col("first_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "first_id").alias("found"))
    joined = joined.groupBy("doc_id").agg(F.min("found").alias("found"))
    component = F.coalesce("found", "doc_id")
    return sketched.join(joined, "doc_id", "left").select("doc_id", "n_shingles", component.alias("component_id"), (component.eqNullSafe(F.col("doc_id"))).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table, on pairs of words."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")), words=2)
