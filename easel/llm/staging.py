"""Intermediate tables in the shared checkpoint folder, removed once they are used up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.session import new_folder


class Stages:
    """Writes tables that a job reads several times, and drops those it is done with.

    A written table cuts the lineage and survives lost executors.  ``drop`` only removes
    folders that this object wrote itself.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.job = spark, job
        self._folders: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame) -> DataFrame:
        folder = new_folder(self.spark, self.job)
        df.write.parquet(folder)
        saved = self.spark.read.schema(df.schema).parquet(folder)
        self._folders[id(saved)] = (saved, folder)
        return saved

    def drop(self, *saved: DataFrame) -> None:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for df in saved:
            _, folder = self._folders.pop(id(df))
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


MARKS = 1 << 22


def bit_map(places: DataFrame, size: int) -> np.ndarray:
    """A packed map of ``size`` bits with those set whose numbers stand in column ``bit``.

    Tasks put 64 bits into one row, so the driver gets ``size`` / 4 bytes at most.
    """
    words = places.groupBy(F.expr("shiftright(cast(bit as long), 6)").alias("word"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint8)


def is_set(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether a map of ``bit_map`` has the bits of these numbers set."""
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def marks(ids: DataFrame, column: str) -> np.ndarray:
    """A bit map of fixed size (half a MB) with a bit set for the hash of every id.

    Tasks use it to leave out rows that a later join would drop; false hits are harmless.
    """
    return bit_map(ids.select(F.pmod(F.hash(column), F.lit(MARKS)).alias("bit")), MARKS)


def marked(docs: DataFrame, column: str, bits: np.ndarray) -> DataFrame:
    """The rows of ``docs`` whose id may be among those of ``marks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = is_set(bits, batch.column(batch.num_columns - 1).to_numpy())
            yield batch.select(batch.schema.names[:-1]).filter(pa.array(keep))

    return docs.withColumn("_bit", F.pmod(F.hash(column), F.lit(MARKS))).mapInArrow(run, docs.schema)
