"""Streaming jobs fed in out-of-order pieces, restarted midway, against batch results."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from easel.schemas import  RESPONSES_DDL
from easel.sources import tables
from easel.streaming import feeds
from easel.streaming.jobs import TRENDING_ARTWORKS_SQL


def _pieces(path: str, key: str, n: int = 4) -> list[pa.Table]:
    """Split a table into n pieces by key range, then move a few rows of the last
    piece into the first and repeat some rows, so rows land late and twice."""
    t = pq.read_table(path).sort_by(key)
    size = -(-t.num_rows // n)
    parts = [t.slice(i * size, size) for i in range(n)]
    late, parts[-1] = parts[-1].slice(0, 5), parts[-1].slice(5)
    parts[0] = pa.concat_tables([parts[0], late])
    parts[1] = pa.concat_tables([parts[1], parts[1].slice(0, 3)])
    return [parts[2], parts[0], parts[3], parts[1]]


def _land(folder: str, pieces: list[pa.Table], start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part-{start + i:04d}.parquet")
        pq.write_table(piece, path)
        stamp = time.time() - 1000 + start + i
        os.utime(path, (stamp, stamp))


def _run_twice(spark, scratch, source, key, schema, job):
    pieces = _pieces(source, key)
    feed = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "state")
    _land(feed, pieces[:2], 0)
    job(feeds.read_stream(spark, feed, schema), root)
    _land(feed, pieces[2:], 2)
    return job(feeds.read_stream(spark, feed, schema), root)


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    return base, tables.artworks(spark, base), tables.artwork_changes(spark, base), tables.responses(spark, base)


def test_fetch_failures_stream_counts_every_attempt_once(spark, scratch, inputs):
    base, _, _, log = inputs
    got = _run_twice(spark, scratch, f"{base}/responses.parquet", "fetch_seq", RESPONSES_DDL,
                     lambda s, root: feeds.fetch_failures_stream(spark, s, root))
    rows = log.dropDuplicates(["fetch_seq", "attempt"]).collect()
    expected = Counter()
    for r in rows:
        hour = r.fetched_at.replace(minute=0, second=0, microsecond=0)
        expected[(r.kind, hour, "a")] += 1
        expected[(r.kind, hour, "f")] += r.status != 200
    flat = Counter()
    for r in got.collect():
        flat[(r.kind, r.hour, "a")] += r.attempts
        flat[(r.kind, r.hour, "f")] += r.failures
    assert +flat == +expected


def test_segments_cover_every_landed_row_once(spark, scratch):
    from easel.streaming.buckets import BucketedStore

    from pyspark.sql import functions as F

    store = BucketedStore(spark, os.path.join(scratch, "segmented"), "k BIGINT, v STRING",
                          lambda: F.col("k"), buckets=4, segment_every=2)
    expected = []
    for batch_id in range(5):
        rows = [(batch_id * 10 + i, f"v{batch_id}") for i in range(3)]
        expected += rows
        store.land(spark.createDataFrame(rows, "k BIGINT, v STRING"), batch_id)
        store.seal(batch_id)
    store.land(spark.createDataFrame([(0, "again")], "k BIGINT, v STRING"), 1)
    got = sorted(tuple(r) for r in store.landed(list(range(4))).select("k", "v").collect())
    assert got == sorted(expected)
    assert len(store._sources()) == 3
