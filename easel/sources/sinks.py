"""Writers: snapshots to new folders, appends with a row count, JSON exports.

A Parquet folder that is being read must never be overwritten, so every snapshot goes
to a folder no one has written, and readers pick the newest complete one.  Counts are
taken with ``observe`` during the write itself, not by a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from easel.schemas import ARTWORKS_DDL


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds a finished write (its ``_SUCCESS`` marker)."""
    fs, path = _fs(spark, folder.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(path))


def list_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the sub-folders of ``parent``; empty when it does not exist."""
    fs, path = _fs(spark, parent)
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def write_snapshot(df: DataFrame, folder: str) -> int:
    """Write ``df`` as Parquet into a new folder; returns the rows written."""
    seen = Observation("snapshot")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(folder)
    return int(seen.get["rows"])


def bulk_append(df: DataFrame, path: str) -> int:
    """Append rows to a catalogue folder without deduplicating; returns the rows added.

    An empty batch writes nothing and reports 0.
    """
    seen = Observation("append")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(seen.get["rows"])


def export_json(df: DataFrame, folder: str) -> int:
    """Write JSON lines with null fields kept; returns the objects written."""
    seen = Observation("export")
    (
        df.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .json(folder)
    )
    return int(seen.get["rows"])


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """A catalogue snapshot, read with the catalogue schema."""
    return spark.read.schema(ARTWORKS_DDL).parquet(folder)
