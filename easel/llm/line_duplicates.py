"""Near-duplicate lines across documents: an exact set-similarity join.

A line's tokens are its distinct ``words``-word shingles; a shorter line has all its words
as its only one, so it matches equal lines alone.  Tokens are put in one global
order, rarest first, by how often the shingle's rarest word occurs in the corpus.  Two
lines with Jaccard similarity of ``percent`` or more must share a token among the first
n - ceil(t * n) + 1 of both, so only these prefixes meet in a join, and the length and
positional filters drop most pairs there.  Lines with equal sets are one class, whose
first line alone takes part.

A line goes when any earlier line (by doc_id, then place in the text) is similar.  Lines
that share a token are not compared all with all: each round compares them with a few
earlier lines of the token, and those that found a match leave.  The rounds end when
every remaining pair has been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.staging import Stages, marked, marks
from easel.llm.words import Words, by_size, distinct_sets
from easel.session import table_path

BUCKETS = 1 << 16


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often words occur in all texts, in a table of fixed size by word hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in by_size(batches):
            total += np.bincount((Words(batch.column("text")).hash & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def _line_sets(texts: pa.Array, words: int, rank: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with words (as row numbers of ``Words``) and their token sets, rarest first."""
    lines = Words(texts, lines=True)
    tokens, at = lines.shingles(words)
    commonness = rank[(lines.hash & np.uint64(BUCKETS - 1)).astype(np.int64)]
    with_words = np.flatnonzero(np.diff(lines.first))
    least = np.concatenate([commonness, np.full(words, 255, np.uint8)])
    least = np.minimum.reduce([least[j : j + len(commonness)] for j in range(words)]) if len(commonness) else commonness
    short = np.flatnonzero((np.diff(lines.first) > 0) & (np.diff(lines.first) < words))
    least[lines.first[short]] = 0  # the words after a short line are not its own
    many = np.diff(at)
    source = np.repeat(lines.first[:-1] - at[:-1], many) + np.arange(at[-1])
    tokens = (tokens >> np.uint64(8)) | (least[source].astype(np.uint64) << np.uint64(56))
    sets, at = distinct_sets(tokens, np.concatenate([[0], np.cumsum(many[with_words])]))
    return lines, with_words, sets, at


def _read_lines(words: int, percent: int, rank: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            lines, which, sets, at = _line_sets(batch.column("text"), words, rank)
            size = np.diff(at)
            first = size - -(-percent * size // 100) + 1
            place = np.repeat(at[:-1] - np.concatenate([[0], np.cumsum(first)[:-1]]), first) + np.arange(first.sum())
            prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(first)]).astype(np.int32)), pa.array(sets[place].view(np.int64)))
            key = np.add.reduceat(sets * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1), at[:-1]) if len(size) else sets
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(lines.line_of[which])), pa.array(lines.number[which]), pa.array(size), pa.array(key.view(np.int64)), prefix],
                ["doc_id", "line", "size", "key", "prefix"],
            )

    return run


def _chosen_sets(words: int, rank: np.ndarray):
    """Token sets of the wanted lines of each text, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            lines, which, sets, at = _line_sets(batch.column("text"), words, rank)
            wanted = batch.column("wanted").to_pylist()
            picked = [i for i, w in enumerate(which) if lines.number[w] in wanted[lines.line_of[w]]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([lines.line_of[which[i]] for i in picked], pa.int64())), pa.array([lines.number[which[i]] for i in picked], pa.int64()), pa.array([sets[at[i] : at[i + 1]].tobytes() for i in picked], pa.binary())],
                ["doc_id", "line", "tokens"],
            )

    return run


def _verify(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch.column("tokens"), batch.column("other_tokens"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["id"]).filter(pa.array(near, pa.bool_()))

    return run


LINE = "struct<doc_id: long, line: long>"


def similar_lines(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, line) of every line that an earlier one matches."""
    stages = Stages(docs.sparkSession, "line_duplicates")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = word_counts(docs)
    rank = np.minimum(255, 8 * np.log2(np.maximum(counts, 1))).astype(np.uint8)
    lines = stages.save(docs.mapInArrow(_read_lines(words, percent, rank), "doc_id long, line long, size long, key long, prefix array<long>"))
    line_id = F.struct("doc_id", "line").alias("id")
    classes = lines.groupBy("key", "size").agg(F.min(line_id).alias("first"))
    placed = stages.save(lines.select(line_id, "key", "size").join(classes, ["key", "size"]).select("id", "first"))
    heads = placed.where("id = first").select("id.doc_id", "id.line")
    rows = lines.join(heads, ["doc_id", "line"]).select(line_id, "size", F.posexplode("prefix").alias("place", "token"))
    shared = rows.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    rows = stages.save(rows.join(shared, "token"))
    matched, limit = [], 4
    while not rows.isEmpty():
        # Partners of this round: all lines of a small token, a hashed share of a large one, and its first line.
        first = rows.groupBy("token").agg(F.min("id").alias("first"))
        partner = rows.withColumn("draw", F.pmod(F.xxhash64("id", F.lit(limit)), F.lit(1 << 20)) * F.col("n") < limit * (1 << 20))
        partner = partner.join(first, "token").where("n <= {0} or draw or id = first".format(limit))
        partner = partner.select("token", F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("place").alias("other_place"))
        most = F.least("place", "other_place") + 1 + F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) - 1
        near = (F.col("other") < F.col("id")) & (100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))
        near &= (100 + percent) * most >= percent * (F.col("size") + F.col("other_size"))
        asking = rows.where("asks") if "asks" in rows.columns else rows
        pairs = stages.save(asking.join(partner, (asking.token == partner.token) & near).select("id", "other").distinct())
        wanted = stages.save(pairs.select(F.explode(F.array("id", "other")).alias("id")).distinct().groupBy("id.doc_id").agg(F.collect_set("id.line").alias("wanted")))
        texts = marked(docs, "doc_id", marks(wanted, "doc_id")).join(wanted, "doc_id")
        sets = stages.save(texts.mapInArrow(_chosen_sets(words, rank), "doc_id long, line long, tokens binary").select(line_id, "tokens"))
        found = pairs.join(sets, "id").join(sets.select(F.col("id").alias("other"), F.col("tokens").alias("other_tokens")), "other")
        found = stages.save(found.select("id", "tokens", "other_tokens").mapInArrow(_verify(percent), f"id {LINE}").distinct())
        matched.append(found)
        # Only lines without a match ask again, and only where partners are left.
        left = rows.where(F.col("n") > limit).drop("asks").join(found.withColumn("gone", F.lit(True)), "id", "left")
        left = left.withColumn("asks", F.col("gone").isNull()).drop("gone")
        open_tokens = left.groupBy("token").agg(F.max("asks").alias("asked"), F.count("*").alias("left")).where("asked and left > 1").select("token")
        new = stages.save(left.join(open_tokens, "token"))
        stages.drop(rows, pairs, wanted, sets)
        rows, limit = new, limit * 32
    near = None
    for found in matched:
        near = found if near is None else near.union(found)
    copies = placed.where("id > first").select("id")
    return (copies if near is None else copies.union(placed.join(near.distinct().select(F.col("id").alias("first")), "first").select("id"))).distinct().select("id.*")


def without_similar_lines(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with later near-duplicate lines cut out of ``text``, and ``lines_removed``.

    A line matches when the Jaccard similarity of its ``words``-word shingles with those
    of an earlier line is ``percent`` or more; a shorter line matches an equal one.  Lines
    without words stay.  A null or empty text, and a row without ``doc_id``, stays as it is.  Rows that
    repeat an id lose the same lines.  All other columns pass through, but an earlier ``lines_removed``.
    """
    gone = similar_lines(docs, words, percent).groupBy(F.col("doc_id").alias("_of")).agg(F.sort_array(F.collect_set("line")).alias("_gone"))
    joined = docs.join(gone, F.col("doc_id") == F.col("_of"), "left")
    kept = F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains("_gone", i.cast("long")))
    return joined.select(
        *[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus nearly repeats."""
    return without_similar_lines(spark.read.parquet(table_path(folder, "documents")))
