"""Bucketed landing and versioned snapshots for exactly-once micro-batch jobs.

Each micro-batch is first landed as Parquet under ``landed/<batch>-<attempt>``, its
rows tagged with a hash bucket of a key (``_bucket``) and sorted by it, so readers
skip other buckets' row groups.  The job then recomputes its output only for the
buckets the batch touched, from everything landed in those buckets, and writes a new
snapshot ``<name>/<batch>-<attempt>`` keeping the untouched buckets of the last one.

Every ``segment_every`` batches the batch folders landed since the last segment are
merged into one segment, so the folders a batch reads grow with the number of
segments, not of batches.

A write never replaces anything: each attempt writes a folder of its own, and
readers use, per batch id, the first attempt that completed (``_SUCCESS``).  So a
batch replayed after a failure (same id, from the streaming checkpoint) reuses what
its earlier attempt finished, and rows landing late or out of order are folded in
with the rest of their bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from easel.session import release_stages, stage_mark
from easel.sources.sinks import is_complete, list_folders

DEFAULT_BUCKETS = 64
DEFAULT_SEGMENT = 16


def bucket_of(key: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class BucketedStore:
    """Landing area and snapshots of one streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Callable[[], Column],
                 buckets: int = DEFAULT_BUCKETS, segment_every: int = DEFAULT_SEGMENT):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets
        self.segment_every = segment_every

    # ---- folders ----------------------------------------------------------------

    def _finished(self, parent: str) -> dict[int, str]:
        """Per batch id, the first completed attempt folder under ``parent``."""
        out: dict[int, str] = {}
        for name in list_folders(self.spark, parent):
            batch, _, _ = name.partition("-")
            if not batch.isdigit() or int(batch) in out:
                continue
            folder = f"{parent}/{name}"
            if is_complete(self.spark, folder):
                out[int(batch)] = folder
        return out

    def _attempt(self, parent: str, batch_id: int) -> str:
        return f"{parent}/{batch_id:012d}-{uuid.uuid4().hex}"

    # ---- landing ----------------------------------------------------------------

    def land(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Land a micro-batch once; returns the buckets it touches (at most ``buckets``)."""
        parent = f"{self.root}/landed"
        folder = self._finished(parent).get(batch_id)
        if folder is None:
            folder = self._attempt(parent, batch_id)
            tagged = batch.withColumn("_bucket", bucket_of(self.key(), self.buckets))
            tagged.sortWithinPartitions("_bucket").write.mode("errorifexists").parquet(folder)
        landed = self.spark.read.schema(f"{self.schema}, _bucket INT").parquet(folder)
        return sorted(r[0] for r in landed.select("_bucket").distinct().collect())

    def _sources(self) -> list[str]:
        """Folders that hold every landed row once: segments, then later batches."""
        segments = self._finished(f"{self.root}/segments")
        covered = max(segments) if segments else -1
        batches = self._finished(f"{self.root}/landed")
        return list(segments.values()) + [f for b, f in sorted(batches.items()) if b > covered]

    def landed(self, buckets: list[int]) -> DataFrame:
        """Every landed row of the given buckets, across all batches."""
        frame = self.spark.read.schema(f"{self.schema}, _bucket INT").parquet(*self._sources())
        return frame.where(F.col("_bucket").isin(buckets))

    def seal(self, batch_id: int) -> None:
        """Every ``segment_every`` batches, merge the batch folders landed since the last
        segment into one segment, so readers open a few segments instead of one folder
        per batch.  Each segment covers a disjoint run of batches."""
        if (batch_id + 1) % self.segment_every:
            return
        segments = self._finished(f"{self.root}/segments")
        if batch_id in segments:
            return
        covered = max(segments) if segments else -1
        batches = self._finished(f"{self.root}/landed")
        folders = [f for b, f in sorted(batches.items()) if covered < b <= batch_id]
        if not folders:
            return
        rows = self.spark.read.schema(f"{self.schema}, _bucket INT").parquet(*folders)
        rows.sortWithinPartitions("_bucket").write.mode("errorifexists").parquet(
            self._attempt(f"{self.root}/segments", batch_id)
        )

    # ---- snapshots --------------------------------------------------------------

    def done(self, name: str, batch_id: int) -> bool:
        return batch_id in self._finished(f"{self.root}/{name}")

    def latest_folder(self, name: str) -> str | None:
        finished = self._finished(f"{self.root}/{name}")
        return finished[max(finished)] if finished else None

    def latest(self, name: str) -> DataFrame | None:
        """The newest complete snapshot of ``name``, or None before the first batch."""
        folder = self.latest_folder(name)
        return self.spark.read.parquet(folder) if folder else None

    def advance(self, name: str, batch_id: int, touched: list[int], fresh: DataFrame,
                initial: DataFrame | None = None) -> None:
        """Write snapshot ``batch_id``: untouched buckets of the last one plus ``fresh``."""
        if self.done(name, batch_id):
            return
        previous = self.latest(name)
        if previous is None:
            previous = initial
        if previous is not None:
            kept = previous.where(~F.col("_bucket").isin(touched)).select(*fresh.columns)
            fresh = kept.unionByName(fresh)
        fresh.write.mode("errorifexists").parquet(self._attempt(f"{self.root}/{name}", batch_id))


    def appended(self, name: str, schema: StructType) -> DataFrame:
        """All rows that complete batches appended to ``name``."""
        folders = list(self._finished(f"{self.root}/{name}").values())
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def append(self, name: str, batch_id: int, rows: DataFrame, key: str) -> None:
        """Append those rows to ``name`` whose key no earlier batch appended, once per batch."""
        if not self.done(name, batch_id):
            before = self.appended(name, rows.schema).select(key)
            rows.join(before, key, "left_anti").select(rows.columns).write.mode("errorifexists").parquet(self._attempt(f"{self.root}/{name}", batch_id))


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Run a stream until its source is exhausted, one ``foreachBatch`` call per batch.

    Tables a batch stages for itself are removed once its outputs are written.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        mark = stage_mark()
        handler(batch, batch_id)
        release_stages(batch.sparkSession, since=mark)

    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
