"""From raw documents to packed training sequences, in five stages.

Toxic documents go, later near-duplicate lines are cut out, one document of each
near-duplicate group stays, documents with benchmark passages go, and the rest is packed.
Every stage is ``(spark, docs, folder) -> DataFrame``; its result is written as Parquet and
read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm import decontaminate, line_duplicates, near_duplicates, packing, toxicity
from easel.llm.staging import Stages
from easel.session import table_path

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays below the limit."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one nearly repeats; those left with none go."""
    cut = line_duplicates.without_similar_lines(docs)
    left = cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return docs.join(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontaminate.benchmark_matches(docs, spark.read.parquet(table_path(folder, "benchmark")))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; the packed pieces."""
    stages = Stages(spark, "pipeline")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = stages.save(stage(spark, docs, folder))
    return docs
