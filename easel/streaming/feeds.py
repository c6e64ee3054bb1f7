"""Streaming jobs over the change feed and the response log.

Each job reads its input with ``readStream`` and an explicit schema, runs one
``foreachBatch`` handler per micro-batch with ``trigger(availableNow=True)``, and
keeps its state as landed rows plus versioned snapshots (``BucketedStore``).  The
result of a job, after the whole input is read, equals its batch counterpart over
the same rows, whatever order or grouping the rows land in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.operators import crawl as crawl_ops
from easel.operators.changes import ACCEPTED, LABEL_FIELDS, label_versions, merge_versions
from easel.operators.load import SEQ_STRIDE, artwork_rows, attach_artists
from easel.schemas import ARTWORKS_DDL, CATALOG_COLUMNS, RESPONSES_DDL, VERSION_FIELDS
from easel.sources import sinks
from easel.session import materialize
from easel.sources.responses import artists_of, page_elements, parsed_bodies, successful_bodies, typed_elements
from easel.streaming.buckets import DEFAULT_BUCKETS, BucketedStore, bucket_of, drain

# Versions from the log are numbered fetch_seq * 1000000 + position: chunk about a
# thousand pages together when computing running maxima.
LOG_SEQ_CHUNK = SEQ_STRIDE * 1024

PLURAL = {"insert": "inserts", "update": "updates", "same": "same", "stale": "stale", "reject": "rejects"}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their keyed state in RocksDB, not in memory."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Many small stores would else reserve several MB of disk each.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def read_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = 1) -> DataFrame:
    """A Parquet folder as a stream, ``files_per_batch`` files per micro-batch.

    With None a micro-batch takes every file that landed since the last one.  Each micro-batch
    brings the whole state of the keys it meets up to date, so a backlog of many files is
    then worked through once, not once per file.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


# ---- change feed --------------------------------------------------------------------


def run_change_feed(spark: SparkSession, feed: DataFrame, catalog: DataFrame, root: str,
                    outputs: set[str], buckets: int = DEFAULT_BUCKETS) -> BucketedStore:
    """Apply a streamed change feed to a stored catalogue.

    ``outputs`` picks what each micro-batch keeps current: ``labels`` (every version's
    label), ``parts`` (label counts per bucket and sync batch) and ``catalog`` (the
    upserted snapshot, with each batch's rejected versions quarantined).  Without the
    snapshot, only the columns that labels depend on are read and landed.
    """
    if "catalog" not in outputs:
        feed = feed.select(*LABEL_FIELDS)
    store = BucketedStore(spark, root, feed.schema.toDDL(), lambda: F.col("id"), buckets)
    tagged = catalog.withColumn("_bucket", bucket_of(F.col("id"), buckets))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store.land(batch, batch_id)
        store.seal(batch_id)
        if not touched:
            return
        versions = store.landed(touched).drop("_bucket")
        base = tagged.where(F.col("_bucket").isin(touched)).drop("_bucket")
        labelled = label_versions(base, versions).withColumn("_bucket", bucket_of(F.col("id"), buckets))
        if "labels" in outputs:
            store.advance("labels", batch_id, touched, labelled.select("seq", "batch_id", "id", "ts", "label", "_bucket"))
        if "parts" in outputs:
            parts = labelled.groupBy("_bucket", "batch_id").agg(
                *[F.count_if(F.col("label") == lab).alias(PLURAL[lab]) for lab in PLURAL]
            )
            store.advance("parts", batch_id, touched, parts)
        if "catalog" in outputs:
            if not store.done("quarantine", batch_id):
                own = batch.select("seq").distinct()
                rejects = labelled.where(F.col("label") == "reject").join(own, "seq", "left_semi")
                rejects.select("seq", "batch_id", "id", "updated_at", "reason").write.parquet(
                    f"{root}/quarantine/{batch_id:012d}-{uuid.uuid4().hex}"
                )
            merged = merge_versions(base, labelled.where(F.col("label").isin(*ACCEPTED)))
            store.advance("catalog", batch_id, touched,
                          merged.withColumn("_bucket", bucket_of(F.col("id"), buckets)), initial=tagged)

    drain(feed, handle, f"{root}/checkpoint", f"change-feed-{uuid.uuid4().hex[:8]}")
    return store


def classify_stream(spark: SparkSession, feed: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    store = run_change_feed(spark, feed, catalog, root, {"labels"})
    latest = store.latest("labels")
    if latest is None:
        return spark.createDataFrame([], "seq BIGINT, batch_id STRING, id STRING, ts TIMESTAMP, label STRING")
    return latest.select("seq", "batch_id", "id", "ts", "label")


def summary_stream(spark: SparkSession, feed: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    store = run_change_feed(spark, feed, catalog, root, {"parts"})
    parts = store.latest("parts")
    if parts is None:
        return spark.createDataFrame([], "batch_id STRING, " + ", ".join(f"{c} BIGINT" for c in PLURAL.values()))
    return parts.groupBy("batch_id").agg(*[F.sum(c).cast("long").alias(c) for c in PLURAL.values()])


def upsert_stream(spark: SparkSession, feed: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    store = run_change_feed(spark, feed, catalog, root, {"catalog"})
    latest = store.latest("catalog")
    return (latest if latest is not None else catalog).select(*CATALOG_COLUMNS)


# ---- interactions ---------------------------------------------------------------------


def trending_stream(spark: SparkSession, interactions: DataFrame, root: str, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` artworks that most users turned to: day, rank, artwork_id, users.

    Keyed state on disk holds every (day, artwork, user) met and every artwork's users of a
    day.  It never expires, so rows count for their own day however late, and once however
    often.  Each micro-batch adds the counts that it raised to ``root/counts``.  Counts only
    rise, so the highest is the current one, also where a batch was run again.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    turns = interactions.where("artwork_id IS NOT NULL").select(day.alias("day"), "artwork_id", "user_id").dropDuplicates()
    counts = turns.groupBy("day", "artwork_id").agg(F.count(F.lit(1)).alias("users"))
    with state_on_disk(spark):
        query = counts.writeStream.outputMode("update").foreachBatch(lambda raised, _: raised.write.mode("append").parquet(f"{root}/counts"))
        query.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    layout = "day DATE, artwork_id STRING, users BIGINT"
    found = spark.read.schema(layout).parquet(f"{root}/counts") if sinks.is_complete(spark, f"{root}/counts") else spark.createDataFrame([], layout)
    current = found.groupBy("day", "artwork_id").agg(F.max("users").alias("users"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("users"), "artwork_id"))
    return current.withColumn("rank", place).where(F.col("rank") <= k).select("day", "rank", "artwork_id", "users")


# ---- response log -----------------------------------------------------------------


def _log_store(spark: SparkSession, root: str, key, buckets: int) -> BucketedStore:
    return BucketedStore(spark, root, RESPONSES_DDL, key, buckets)


def run_audit_stream(spark: SparkSession, log: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per-run crawl audit kept current as responses land (runs are the buckets' keys)."""
    store = _log_store(spark, root, lambda: F.col("run_id"), buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store.land(batch, batch_id)
        store.seal(batch_id)
        if touched:
            audit = crawl_ops.audit_page_chain(store.landed(touched).drop("_bucket"))
            store.advance("audit", batch_id, touched, audit.withColumn("_bucket", bucket_of(F.col("run_id"), buckets)))

    drain(log, handle, f"{root}/checkpoint", f"run-audit-{uuid.uuid4().hex[:8]}")
    latest = store.latest("audit")
    cols = ["run_id", "pages", "rows", "failed", "malformed", "complete"]
    if latest is None:
        return spark.createDataFrame([], "run_id STRING, pages BIGINT, rows BIGINT, failed BIGINT, malformed BIGINT, complete BOOLEAN")
    return latest.select(*cols)


def _hour():
    """The UTC hour of ``fetched_at``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.col("fetched_at").cast("long") / 3600) * 3600)


def fetch_failures_stream(spark: SparkSession, log: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Attempts and failed attempts per kind and UTC hour; late rows still count."""
    store = _log_store(spark, root, _hour, buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store.land(batch, batch_id)
        store.seal(batch_id)
        if touched:
            rows = store.landed(touched).dropDuplicates(["fetch_seq", "attempt"])
            counts = rows.groupBy("kind", _hour().alias("hour")).agg(
                F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") != 200).alias("failures")
            )
            store.advance("hourly", batch_id, touched, counts.withColumn("_bucket", bucket_of(F.col("hour"), buckets)))

    drain(log, handle, f"{root}/checkpoint", f"fetch-failures-{uuid.uuid4().hex[:8]}")
    latest = store.latest("hourly")
    if latest is None:
        return spark.createDataFrame([], "kind STRING, hour TIMESTAMP, attempts BIGINT, failures BIGINT")
    return latest.select("kind", "hour", "attempts", "failures")


def versions_from_log(log: DataFrame) -> DataFrame:
    """Every element of the parseable artworks pages as a change version.

    Its present keys are its top-level keys that the catalogue has; seq is
    fetch_seq * 1000000 + position.
    """
    rows = typed_elements(page_elements(log))
    known = F.array(*[F.lit(k) for k in VERSION_FIELDS])
    return rows.select(
        (F.col("fetch_seq") * F.lit(SEQ_STRIDE) + F.col("pos")).alias("seq"),
        F.col("run_id").alias("batch_id"),
        *VERSION_FIELDS,
        F.array_sort(F.array_intersect("keys", known)).alias("present"),
    )


def sync_from_log_stream(spark: SparkSession, log: DataFrame, catalog: DataFrame, root: str,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Keep the catalogue current from crawled pages as they land, by the upsert rules."""
    store = _log_store(spark, root, lambda: F.col("fetch_seq"), buckets)
    tagged = catalog.withColumn("_bucket", bucket_of(F.col("id"), buckets))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store.land(batch, batch_id)
        store.seal(batch_id)
        if not touched:
            return
        before = store.latest("versions")
        fresh = versions_from_log(store.landed(touched).drop("_bucket"))
        fresh = fresh.withColumn("_bucket", bucket_of(F.floor(F.col("seq") / SEQ_STRIDE), buckets)).withColumn(
            "_ib", bucket_of(F.col("id"), buckets)
        )
        ids = fresh.select("_ib")
        if before is not None:
            ids = ids.unionByName(before.where(F.col("_bucket").isin(touched)).select("_ib"))
        touched_ids = sorted(r[0] for r in ids.distinct().collect())
        store.advance("versions", batch_id, touched, fresh)
        versions = store.latest("versions").where(F.col("_ib").isin(touched_ids)).drop("_bucket", "_ib")
        base = tagged.where(F.col("_bucket").isin(touched_ids)).drop("_bucket")
        labelled = label_versions(base, versions, chunk=LOG_SEQ_CHUNK)
        merged = merge_versions(base, labelled.where(F.col("label").isin(*ACCEPTED)))
        store.advance("catalog", batch_id, touched_ids,
                      merged.withColumn("_bucket", bucket_of(F.col("id"), buckets)), initial=tagged)

    drain(log, handle, f"{root}/checkpoint", f"sync-log-{uuid.uuid4().hex[:8]}")
    latest = store.latest("catalog")
    return (latest if latest is not None else catalog).select(*CATALOG_COLUMNS)


def load_stream(spark: SparkSession, log: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The full load as pages land; returns every row as all of the log landed so far gives it.

    A row is settled when its artists response of the same crawl has landed, or when
    it has no artists link.  Each micro-batch appends the newly settled rows to
    ``root/catalog``, in a folder of its own that counts only once it is complete, so no row is
    appended twice.  A late attempt or artists response can still change a row: the result
    joins the current rows with the current credits, whatever was appended before.
    """
    store = _log_store(spark, root, lambda: F.col("fetch_seq"), buckets)

    def latest_credits() -> DataFrame:
        return store.latest("credits").groupBy("run_id", "url").agg(
            F.max_by(F.struct("fetch_seq", "artists"), "fetch_seq").alias("c")
        ).select("run_id", "url", F.col("c.artists").alias("artists"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = store.land(batch, batch_id)
        store.seal(batch_id)
        if not touched:
            return
        landed = store.landed(touched).drop("_bucket")
        bodies = materialize(successful_bodies(landed))
        if not store.done("quarantine", batch_id):
            own = batch.select("fetch_seq").distinct()
            bad = crawl_ops.malformed_responses(landed, bodies).join(own, "fetch_seq", "left_semi")
            bad.write.mode("errorifexists").parquet(f"{root}/quarantine/{batch_id:012d}-{uuid.uuid4().hex}")
        rows = artwork_rows(landed, bodies).withColumn("_bucket", bucket_of(F.floor(F.col("seq") / SEQ_STRIDE), buckets))
        store.advance("rows", batch_id, touched, rows)
        credits = parsed_bodies(landed, "artists", bodies).select(
            "run_id", "url", "fetch_seq", artists_of(F.col("body")).alias("artists")
        ).withColumn("_bucket", bucket_of(F.col("fetch_seq"), buckets))
        store.advance("credits", batch_id, touched, credits)

        new_keys = credits.select("run_id", F.col("url").alias("artists_href")).distinct()
        all_rows = store.latest("rows")
        candidates = all_rows.where(F.col("_bucket").isin(touched)).unionByName(
            all_rows.join(new_keys, ["run_id", "artists_href"], "left_semi")
        ).drop("_bucket").dropDuplicates(["seq"])
        enriched = attach_artists(candidates, latest_credits(), by_run=True)
        settled = enriched.where(F.col("enriched") | F.col("_links.artists.href").isNull())
        store.append("catalog", batch_id, settled.select(*CATALOG_COLUMNS), "seq")

    drain(log, handle, f"{root}/checkpoint", f"load-{uuid.uuid4().hex[:8]}")
    rows = store.latest("rows")
    if rows is None:
        return spark.createDataFrame([], ARTWORKS_DDL)
    return attach_artists(rows, latest_credits(), by_run=True).select(*CATALOG_COLUMNS)
