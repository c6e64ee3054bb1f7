"""Full load and credit enrichment: landed pages become catalogue rows.

Every element of a parseable artworks page becomes one row, in page order, keyed by
``seq = fetch_seq * 1000000 + position``.  Its artists come from the artists response of
the same crawl whose URL is the element's artists link: a left equi-join on
(run_id, url), replacing one serial HTTP call per artwork.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.json_text import extra_text
from easel.schemas import CATALOG_COLUMNS, CREDITS, DOCUMENT_FIELDS
from easel.sources.responses import ingest_artist_pages, page_elements, typed_elements

SEQ_STRIDE = 1_000_000


def extra_fields(elem: Column) -> Column:
    """Top-level keys outside the catalogue schema, as JSON text, in document order.

    A JSON null value reads as a null entry; no such keys gives a null map.
    """
    return extra_text(elem, DOCUMENT_FIELDS)


def artwork_rows(log: DataFrame, bodies: DataFrame | None = None) -> DataFrame:
    """Catalogue rows of every page element, before enrichment (artists null).

    Adds ``run_id`` and ``artists_href`` for the enrichment join.
    """
    rows = typed_elements(page_elements(log, bodies))
    return rows.select(
        "run_id",
        F.col("_links.artists.href").alias("artists_href"),
        *[c for c in DOCUMENT_FIELDS if c != "artists"],
        F.lit(None).cast(CREDITS).alias("artists"),
        (F.col("fetch_seq") * F.lit(SEQ_STRIDE) + F.col("pos")).alias("seq"),
        F.col("keys").alias("present"),
        extra_fields(F.col("elem")).alias("extra"),
    )


def attach_artists(rows: DataFrame, artist_pages: DataFrame, by_run: bool = True) -> DataFrame:
    """Left join of rows to artists responses on their artists link.

    A match sets ``artists`` (``[]`` for a response without the list) and adds
    ``artists`` to ``present``; rows without link or response keep null.
    """
    keys = ["run_id", "url"] if by_run else ["url"]
    pages = artist_pages.select(*keys, F.col("artists").alias("_credits"), F.lit(True).alias("_matched"))
    cond = [rows["artists_href"] == pages["url"]]
    if by_run:
        cond.append(rows["run_id"] == pages["run_id"])
    joined = rows.join(pages, cond, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = []
    for c in CATALOG_COLUMNS:
        if c == "artists":
            out.append(F.when(matched, F.col("_credits")).otherwise(rows["artists"]).alias("artists"))
        elif c == "present":
            out.append(
                F.when(matched, F.array_sort(F.array_distinct(F.concat(rows["present"], F.array(F.lit("artists"))))))
                .otherwise(rows["present"]).alias("present")
            )
        else:
            out.append(rows[c])
    return joined.select(*out, matched.alias("enriched"))


def load_rows(log: DataFrame, bodies: DataFrame | None = None) -> DataFrame:
    """Catalogue rows of a full load: every page element, enriched from its own crawl.

    ``bodies`` may hold the log's successful bodies, already resolved.
    """
    rows = artwork_rows(log, bodies)
    pages = ingest_artist_pages(log, per_run=True, bodies=bodies)
    return attach_artists(rows, pages, by_run=True).drop("enriched")


def enrich_catalog(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Stored rows with credits re-attached from the latest landed artists response.

    Adds ``enriched``; rows without a response keep their stored artists.
    """
    rows = catalog.withColumn("artists_href", F.col("_links.artists.href")).withColumn("run_id", F.lit(None))
    pages = ingest_artist_pages(log, per_run=False)
    return attach_artists(rows, pages, by_run=False)
