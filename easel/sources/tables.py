"""Readers for the catalogue tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from easel.schemas import ARTWORKS_DDL, TABLES
from easel.session import table_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of a data folder, read with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def scan_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every stored artwork of a catalogue folder (Parquet, or JSON lines for exports)."""
    reader = spark.read.schema(ARTWORKS_DDL)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def artworks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "artworks")


def artwork_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "artwork_changes")


def responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "responses")


def browse_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "browse_requests")


def search_queries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_queries")


def similar_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "similar_requests")


def user_interactions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_interactions")
