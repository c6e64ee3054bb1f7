"""Streaming jobs over a data folder: each reads its table as a stream and returns
the state kept current after the whole input has been read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from easel.schemas import CHANGES_DDL, INTERACTIONS_DDL, RESPONSES_DDL
from easel.session import new_folder, stream_path, table_path
from easel.sources import tables
from easel.streaming import feeds


def _changes(spark: SparkSession, base: str) -> DataFrame:
    return feeds.read_stream(spark, stream_path(table_path(base, "artwork_changes")), CHANGES_DDL, files_per_batch=None)


def _log(spark: SparkSession, base: str) -> DataFrame:
    return feeds.read_stream(spark, stream_path(table_path(base, "responses")), RESPONSES_DDL, files_per_batch=None)


def stream_classify_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Labels of the change feed, kept current as it streams in."""
    root = out or new_folder(spark, "stream_classify_changes")
    return feeds.classify_stream(spark, _changes(spark, base), tables.artworks(spark, base), root)


def stream_sync_summary(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per sync batch label counts, kept current as the change feed streams in."""
    root = out or new_folder(spark, "stream_sync_summary")
    return feeds.summary_stream(spark, _changes(spark, base), tables.artworks(spark, base), root)


def stream_upsert_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The upserted catalogue snapshot, kept current as the change feed streams in."""
    root = out or new_folder(spark, "stream_upsert_changes")
    return feeds.upsert_stream(spark, _changes(spark, base), tables.artworks(spark, base), root)


def stream_run_audit(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-crawl audit kept current as responses land."""
    root = out or new_folder(spark, "stream_run_audit")
    return feeds.run_audit_stream(spark, _log(spark, base), root)


def stream_fetch_failures(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Hourly attempts and failures per request kind, counted as the log streams in."""
    root = out or new_folder(spark, "stream_fetch_failures")
    return feeds.fetch_failures_stream(spark, _log(spark, base), root)


def sync_stream(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The catalogue kept current from crawled pages read as a stream."""
    root = out or new_folder(spark, "sync_stream")
    return feeds.sync_from_log_stream(spark, _log(spark, base), tables.artworks(spark, base), root)


def stream_load_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The full load, appending catalogue rows as pages and credits land."""
    root = out or new_folder(spark, "stream_load_catalog")
    return feeds.load_stream(spark, _log(spark, base), root)


def stream_trending_artworks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each day's ten artworks with the most users, kept current as interactions stream in."""
    root = out or new_folder(spark, "stream_trending_artworks")
    rows = feeds.read_stream(spark, stream_path(table_path(base, "user_interactions")), INTERACTIONS_DDL, files_per_batch=None)
    return feeds.trending_stream(spark, rows, root)


TRENDING_ARTWORKS_SQL = """
SELECT CAST(ts AS DATE) AS day, row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY count(DISTINCT user_id) DESC, artwork_id) AS rank,
       artwork_id, count(DISTINCT user_id) AS users
FROM user_interactions WHERE artwork_id IS NOT NULL GROUP BY CAST(ts AS DATE), artwork_id QUALIFY rank <= 10
"""
