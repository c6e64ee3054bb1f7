"""Load, enrichment and export jobs.  Outputs go to new folders under the shared root."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from easel.operators import crawl
from easel.operators.browse import project_artwork
from easel.operators.load import enrich_catalog, load_rows
from easel.schemas import ARTWORKS_DDL, CATALOG_COLUMNS, CREDITS, DIMENSIONS, SERVED_LINKS
from easel.session import materialize, new_folder
from easel.sources import sinks, tables
from easel.sources.responses import successful_bodies

log = logging.getLogger(__name__)

SERVED_DDL = (
    "id STRING, slug STRING, title STRING, category STRING, additional_information STRING, "
    f"medium STRING, date STRING, dimensions {DIMENSIONS}, artists {CREDITS}, _links {SERVED_LINKS}"
)


def load_catalog_from(log_df: DataFrame, catalog_path: str, quarantine_path: str) -> int:
    """Append every element of the landed pages to a catalogue folder, enriched.

    200 bodies that are not valid JSON are written to ``quarantine_path`` first.  The
    log's retries are resolved once, and the quarantine, the pages and the artists
    responses all read that one table.
    Returns the number of rows appended (0 for an empty load).
    """
    bodies = materialize(successful_bodies(log_df))
    sinks.write_snapshot(crawl.malformed_responses(log_df, bodies), quarantine_path)
    appended = sinks.bulk_append(load_rows(log_df, bodies).select(*CATALOG_COLUMNS), catalog_path)
    log.info("appended %d artworks to %s", appended, catalog_path)
    return appended


def load_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Full load of the landed pages into a new catalogue folder; returns its rows."""
    root = out or new_folder(spark, "load_catalog")
    catalog_path, quarantine_path = f"{root}/catalog", f"{root}/quarantine"
    load_catalog_from(tables.responses(spark, base), catalog_path, quarantine_path)
    return spark.read.schema(ARTWORKS_DDL).parquet(catalog_path)


def enrich_artists(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Re-attach credits from landed artists responses; writes the enriched snapshot."""
    folder = out or new_folder(spark, "enrich_artists")
    enriched = enrich_catalog(tables.artworks(spark, base), tables.responses(spark, base))
    sinks.write_snapshot(enriched, folder)
    return spark.read.parquet(folder).select("id", "seq", "artists", "enriched")


def export_catalog_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Export the served projection as JSON lines with nulls kept; returns the read-back."""
    folder = out or new_folder(spark, "export_catalog_json")
    sinks.export_json(project_artwork(tables.artworks(spark, base)), folder)
    return spark.read.schema(SERVED_DDL).json(folder)
