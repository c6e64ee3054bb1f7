"""Bytes that stand in a passage of 200 bytes which also starts somewhere else.

Passages are found without a suffix array over the corpus.  Every 200-byte window holds
an anchor: the 64-byte piece with the smallest hash, which is the same piece wherever the
window occurs.

1. All anchors' hashes are counted; only those met twice can lie in a repeated window.
2. Around each such anchor the text that its windows can reach goes to the anchor's group,
   where all those windows are hashed and compared at once.
3. Runs of repeated windows return to their document, which drops the bytes they cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.staging import Stages, bit_map, is_set
from easel.llm.words import _BASE, _INVERSE, _VALUE, _power, by_size, mix, text_buffer
from easel.session import table_path

WINDOW, PIECE = 200, 64
#: An anchor lies in windows that start up to this much before it.
REACH = WINDOW - PIECE
#: Size of the table of repeated anchors that all tasks hold; false hits only cost work.
MARKS = 1 << 27
#: Surroundings whose windows are hashed in one step.
ROWS_AT_ONCE = 1000


def _rolling(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[size:] - total[:-size]) * _power(_INVERSE, len(total))[: len(total) - size])


def _slide(x: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``size`` values, by doubling."""
    done = 1
    while done < size:
        step = min(done, size - done)
        x = pick(x[:-step], x[step:])
        done += step
    return x


def _anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all texts in a chunk."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    pieces = _rolling(data, PIECE) | np.uint64(1)
    least = _slide(pieces, REACH + 1, np.minimum)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    least[text[: len(least)] != text[WINDOW - 1 :]] = 0
    edge = np.zeros(REACH, np.uint64)
    chosen = _slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum)
    places = np.flatnonzero(chosen == pieces)
    return places, pieces[places]


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        _, hashes = _anchors(*text_buffer(batch.column("text")))
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["anchor"])


def _surroundings(repeated: np.ndarray):
    """For each anchor that may be repeated: the text its windows can reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            data, at = text_buffer(batch.column("text"))
            places, hashes = _anchors(data, at)
            bit = (hashes >> np.uint64(8)).astype(np.int64) & (MARKS - 1)
            held = is_set(repeated, bit)
            places, hashes = places[held], hashes[held]
            row = np.searchsorted(at, places, "right") - 1
            low, high = np.maximum(places - REACH, at[row]), np.minimum(places + WINDOW, at[row + 1])
            ends = np.concatenate([[0], np.cumsum(high - low)])
            around = data[np.repeat(low - ends[:-1], high - low) + np.arange(ends[-1])]
            text = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(around)])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("key").take(pa.array(row)), pa.array(low - at[row]), text], ["anchor", "key", "start", "around"])

    return run


def _repeated_runs(rows: pa.Table) -> pa.RecordBatch:
    """Stretches (key, start, end) covered by windows that some other place has too."""
    around = rows.column("around").combine_chunks()
    anchor, key, start = (rows.column(c).to_numpy() for c in ("anchor", "key", "start"))
    ends = np.frombuffer(around.buffers()[1], np.int32)[around.offset : around.offset + len(around) + 1].astype(np.int64)
    data = np.frombuffer(around.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    many = np.diff(ends) - WINDOW + 1
    first = np.concatenate([[0], np.cumsum(many)])
    window, kind = np.empty(first[-1], np.uint64), mix(anchor.view(np.uint64))
    for a in range(0, len(many), ROWS_AT_ONCE):
        b = min(a + ROWS_AT_ONCE, len(many))
        row = np.repeat(np.arange(a, b), many[a:b])
        inside = np.arange(first[a], first[b]) - first[row] + ends[row] - ends[a]
        window[first[a] : first[b]] = mix(_rolling(data[ends[a] : ends[b]], WINDOW)[inside] ^ kind[row])
    # Equal windows meet share by share, so that a large group needs little more than its hashes.
    again = np.zeros(len(window) + 2, bool)
    shares = 1 + (len(window) >> 19)
    share = ((window >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int32)
    for i in range(shares):
        order = np.flatnonzero(share == i)
        if not len(order):
            continue
        order = order[np.argsort(window[order])]
        row, value = np.searchsorted(first, order, "right") - 1, window[order]
        place = mix(key.view(np.uint64)[row] + mix((start[row] + order - first[row]).astype(np.uint64)))
        new = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
        apart = np.minimum.reduceat(place, new) != np.maximum.reduceat(place, new)
        again[1 + order] = np.repeat(apart, np.diff(np.append(new, len(order))))
    fresh = np.zeros(len(window) + 1, bool)
    fresh[first] = True
    opens = np.flatnonzero(again[1:-1] & (~again[:-2] | fresh[:-1]))
    closes = np.flatnonzero(again[1:-1] & (~again[2:] | fresh[1:]))
    row = np.searchsorted(first, opens, "right") - 1
    return pa.RecordBatch.from_arrays([pa.array(key[row]), pa.array(start[row] + opens - first[row]), pa.array(start[row] + closes - first[row] + WINDOW)], ["key", "start", "end"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole groups of anchors at a time; the rows come sorted by anchor."""
    held: list[pa.RecordBatch] = []
    for batch in by_size(batches, "around", 1 << 20):
        anchor = batch.column("anchor").to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1], "left"))
        if held and (last or anchor[0] != held[-1].column("anchor")[-1].as_py()):
            same = int(np.searchsorted(anchor, held[-1].column("anchor")[-1].as_py(), "right")) if anchor[0] == held[-1].column("anchor")[-1].as_py() else 0
            yield _repeated_runs(pa.Table.from_batches([*held, batch.slice(0, same)]))
            batch, last, held = batch.slice(same), max(0, last - same), []
        if last:
            yield _repeated_runs(pa.Table.from_batches([batch.slice(0, last)]))
            batch = batch.slice(last)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield _repeated_runs(pa.Table.from_batches(held))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches):
        data, at = text_buffer(batch.column("text"))
        out = []
        for row, runs in enumerate(batch.column("runs").to_pylist()):
            own = data[at[row] : at[row + 1]]
            depth = np.zeros(len(own) + 1, np.int64)
            for run in runs or ():
                depth[run["start"]] += 1
                depth[run["end"]] -= 1
            gone = np.cumsum(depth[:-1]) > 0
            spans = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
            out.append((len(own), [{"start": int(a), "end": int(b)} for a, b in spans], hashlib.sha256(own[~gone].tobytes()).hexdigest()))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), kind, pa.string())))], ["doc_id", "n_bytes", "removed", "kept_sha256"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept_sha256) of every row of ``docs``.

    ``removed`` lists the maximal runs (start, end) of UTF-8 bytes that lie in a 200-byte
    string which also starts elsewhere, in the same text or another.  Overlaps count, and
    every copy goes.  A null text counts as empty; shorter texts stay whole.  Rows that
    repeat an id and its text are one place, rows with null ids or other texts are not.
    """
    stages = Stages(docs.sparkSession, "repeated_passages")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    anchors = texts.select("text").mapInArrow(_anchor_hashes, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    repeated = bit_map(anchors.select(F.shiftright("anchor", 8).bitwiseAND(MARKS - 1).alias("bit")), MARKS)
    around = texts.select("text", "key").mapInArrow(_surroundings(repeated), "anchor long, key long, start long, around binary")
    around = around.repartition("anchor").sortWithinPartitions("anchor")
    runs = stages.save(around.mapInArrow(_compare, "key long, start long, end long"))
    runs = runs.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    return texts.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too."""
    found = repeated_passages(spark.read.parquet(table_path(folder, "documents")))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: a + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
