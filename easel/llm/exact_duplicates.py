"""Exact duplicates by a stateful stream: one keyed state per text digest, never expired.

The stream reads the table in micro-batches.  Its state, kept on disk in RocksDB, holds
for every digest the number of rows seen and the largest id with its locator (file and
row of the table), so a later batch meets everything before it, and a restart goes on
where it stopped.  Digests with several rows are hits: their full texts are compared with
the text that stays, so equal digests of different texts never drop a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from easel.llm.staging import Stages
from easel.session import new_folder, stream_path, table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would else reserve several MB of disk each.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def plain_lower(text: Column) -> Column:
    """A-Z as a-z and nothing else; null as empty.  Pure ASCII takes the faster path."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_state(spark: SparkSession, path: str, schema: StructType, digest: Callable[[Column], Column], root: str, batch_bytes: int) -> DataFrame:
    """Run the stream over what has landed since the last run; the latest state of each digest.

    Every batch writes the states it changed to a folder of its own, so a batch that is
    run again after a failure replaces its own output.
    """

    def write(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(f"{root}/changed/{batch:09d}")

    rows = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(stream_path(path))
    rows = rows.select(digest(plain_lower(F.col("text"))).alias("digest"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"))
    state = rows.groupBy("digest").agg(F.count("*").alias("n"), F.max("at.doc_id").alias("keep_id"), F.max_by("at", "at.doc_id").alias("locator"))
    before = {k: spark.conf.get(k, None) for k in STATE}
    for k, v in STATE.items():
        spark.conf.set(k, v)
    try:
        state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    return spark.read.schema("digest string, n long, keep_id long, locator struct<doc_id: long, file: string, row: long>, batch int").parquet(f"{root}/changed/*")


def exact_duplicates(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256, batch_bytes: int = 256 << 30, root: str | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row of a Parquet table.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as
    empty.  Of equal texts the row with the largest ``doc_id`` stays.  Rows that repeat the
    largest id are all marked kept; rows without an id stay only if their whole group has
    none.  An empty table gives no rows; columns but ``doc_id`` and ``text`` are ignored.
    ``root`` keeps the stream's state for a later run over a grown table.
    """
    stages = Stages(spark, "exact_duplicates")
    schema = spark.read.parquet(path).schema
    states = update_state(spark, path, schema, digest, root or new_folder(spark, "exact_duplicates"), batch_bytes)
    latest = states.groupBy("digest").agg(F.max_by(F.struct("n", "keep_id", "locator"), "batch").alias("s")).select("digest", "s.*")
    latest = stages.save(latest)
    docs = spark.read.parquet(path).select(F.col("doc_id").cast("long").alias("doc_id"), plain_lower(F.col("text")).alias("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = docs.withColumn("digest", digest(F.col("text")))
    hits = latest.where("n > 1").select("digest", "n", "keep_id", "locator")
    met = docs.join(hits, "digest", "left")
    is_held = F.col("file").eqNullSafe(F.col("locator.file")) & F.col("row").eqNullSafe(F.col("locator.row"))
    met = stages.save(met.select("doc_id", "digest", "n", "keep_id", is_held.alias("is_held"), F.when(F.col("n").isNotNull(), F.col("text")).alias("text"), sha256(F.col("text")).alias("text_sha256")))
    held = met.where("is_held").select(F.col("digest").alias("of"), F.col("text").alias("held_text"))
    compared = met.where("n is not null").join(held, F.col("digest") == F.col("of"), "left").withColumn("same", F.col("text").eqNullSafe(F.col("held_text")))
    columns = ["doc_id", "digest", "n", "keep_id", "same", "text_sha256"]
    rows = stages.save(met.where("n is null").withColumn("same", F.lit(True)).select(columns).union(compared.select(columns)))
    stages.drop(met, latest)
    # Other texts under a held digest: none with SHA-256, but counted apart all the same.
    odd = rows.where("not same")
    less = odd.groupBy("digest").agg(F.count("*").alias("others"))
    good = rows.where("same").join(less, "digest", "left").select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), (F.coalesce("n", F.lit(1)) - F.coalesce("others", F.lit(0))).alias("group_size"), "text_sha256")
    apart = odd.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    apart = odd.select("doc_id", "text_sha256").join(apart, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return good.union(apart).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group and the kept row of every document."""
    return exact_duplicates(spark, table_path(folder, "documents"))
