"""Which labelled rows a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most ``limit`` labelled documents that are not held out.

    The rows are taken in the order of a hash of the id.  The bound keeps the labels small
    enough to send to every task, so the documents are only scanned.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").alias("_of"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("_of"), "_of").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_of")).select("text", "label")
