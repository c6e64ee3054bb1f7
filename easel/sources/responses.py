"""The landed response log: one row per HTTP attempt against the upstream API.

A request is one ``fetch_seq``; identical log rows count once.  It succeeds with the
body of its lowest attempt from 1 to 3 whose status is 200, and fails otherwise.  The
functions here resolve attempts into requests and turn successful bodies into rows.
Every step is a projection, a generator or a per-request aggregate, so the log is read
once, filtered by kind at the scan, and shuffled only on ``fetch_seq`` or ``url``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions import id_from_href, is_json, json_keys, query_param
from easel.schemas import (
    ARTISTS_BODY,
    CREDITS,
    ELEMENT_BODY,
    PAGE_BODY,
    PROFILE_BODY,
    SEARCH_BODY,
    SIMILAR_BODY,
    SIMILAR_ELEMENT,
)

MAX_ATTEMPTS = 3


def _of_kind(log: DataFrame, kinds: Iterable[str] | None) -> DataFrame:
    if kinds is None:
        return log
    return log.where(F.col("kind").isin(list(kinds)))


def _usable(log: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("attempt").between(1, MAX_ATTEMPTS)


def resolve_fetches(log: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """One row per request: attempts logged, whether it succeeded, and the body used.

    Columns: run_id, fetch_seq, kind, url, attempts, ok, used_attempt, body.
    Bodies of failed attempts never reach the shuffle: the request summary and the
    chosen body are two aggregates on ``fetch_seq`` that join without a new exchange.
    """
    log = _of_kind(log, kinds)
    summary = log.groupBy("fetch_seq").agg(
        F.min("run_id").alias("run_id"),
        F.min("kind").alias("kind"),
        F.min("url").alias("url"),
        F.count_distinct("attempt").cast("int").alias("attempts"),
    )
    chosen = (
        log.where(_usable(log))
        .groupBy("fetch_seq")
        .agg(
            F.min("attempt").alias("used_attempt"),
            F.min_by("body", "attempt").alias("body"),
        )
    )
    return summary.join(chosen, "fetch_seq", "left").select(
        "run_id", "fetch_seq", "kind", "url", "attempts",
        F.col("used_attempt").isNotNull().alias("ok"), "used_attempt", "body",
    )


def successful_bodies(log: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """Successful requests with their chosen body and whether it is valid JSON.

    Columns: run_id, fetch_seq, kind, url, used_attempt, body, parses.
    """
    log = _of_kind(log, kinds)
    return (
        log.where(_usable(log))
        .groupBy("fetch_seq")
        .agg(F.min_by(F.struct("attempt", "run_id", "kind", "url", "body"), "attempt").alias("r"))
        .select(
            F.col("r.run_id").alias("run_id"), "fetch_seq", F.col("r.kind").alias("kind"),
            F.col("r.url").alias("url"), F.col("r.attempt").alias("used_attempt"),
            F.col("r.body").alias("body"), is_json("r.body").alias("parses"),
        )
    )


def parsed_bodies(log: DataFrame, kind: str, bodies: DataFrame | None = None) -> DataFrame:
    """Successful requests of one kind whose body is valid JSON.

    ``bodies`` may hold ``successful_bodies`` already resolved, so several readers
    of one log share a single resolution.
    """
    if bodies is not None:
        return bodies.where((F.col("kind") == kind) & F.col("parses")).drop("parses")
    return successful_bodies(log, [kind]).where("parses").drop("parses")


def latest_per(bodies: DataFrame, key: Column | str, name: str = "key") -> DataFrame:
    """Per key, the request with the highest ``fetch_seq`` (a partial aggregate)."""
    cols = [c for c in bodies.columns]
    return (
        bodies.withColumn(name, key if isinstance(key, Column) else F.col(key))
        .groupBy(name)
        .agg(F.max_by(F.struct(*cols), "fetch_seq").alias("r"))
        .select(name, *[F.col(f"r.{c}").alias(c) for c in cols if c != name])
    )


# ---- artwork pages --------------------------------------------------------------


def page_elements(log: DataFrame, bodies: DataFrame | None = None) -> DataFrame:
    """One row per element of ``_embedded.artworks`` of every parseable page, in order.

    Columns: run_id, fetch_seq, url, pos, elem (the element's raw JSON text).
    """
    pages = parsed_bodies(log, "artworks", bodies)
    return pages.select(
        "run_id", "fetch_seq", "url",
        F.posexplode(F.from_json("body", PAGE_BODY).getField("_embedded").getField("artworks")),
    ).select("run_id", "fetch_seq", "url", F.col("pos").cast("int").alias("pos"), F.col("col").alias("elem"))


def page_links(log: DataFrame) -> DataFrame:
    """Per artworks request: success, parseability, element count and next link.

    Columns: run_id, fetch_seq, url, ok, parses, rows, next_href.
    """
    requests = resolve_fetches(log, ["artworks"])
    body = F.from_json("body", PAGE_BODY)
    parses = F.col("ok") & is_json("body")
    return requests.select(
        "run_id", "fetch_seq", "url", "ok",
        F.coalesce(parses, F.lit(False)).alias("parses"),
        F.when(parses, F.coalesce(F.size(body.getField("_embedded").getField("artworks")), F.lit(0)))
        .otherwise(0).alias("rows"),
        F.when(parses, body.getField("_links").getField("next").getField("href")).alias("next_href"),
    ).withColumn("rows", F.greatest(F.col("rows"), F.lit(0)))


def typed_elements(elements: DataFrame) -> DataFrame:
    """Adds the typed document fields of each raw element and its sorted keys."""
    parsed = F.from_json("elem", ELEMENT_BODY)
    fields = [parsed.getField(f).alias(f) for f in ELEMENT_BODY_FIELDS]
    return elements.select("*", *fields, json_keys("elem").alias("keys"))


ELEMENT_BODY_FIELDS = [
    "id", "slug", "title", "category", "medium", "date", "additional_information",
    "dimensions", "_links", "created_at", "updated_at",
]


def ingest_artwork_pages(log: DataFrame) -> DataFrame:
    """Flatten landed artwork pages: one row per element, with its sorted key list."""
    rows = typed_elements(page_elements(log))
    return rows.select(
        "run_id", "fetch_seq", "pos", "id", "slug", "title", "category", "medium", "date",
        "created_at", "updated_at",
        F.col("_links.artists.href").alias("artists_href"), "keys",
    )


# ---- artists responses -------------------------------------------------------------


def reduce_credits(raw: Column) -> Column:
    """Upstream artist objects reduced to the eight stored credit fields, in order."""
    return F.transform(
        raw,
        lambda a: F.struct(
            a.getField("id").alias("id"), a.getField("name").alias("name"),
            a.getField("gender").alias("gender"), a.getField("birthday").alias("birthday"),
            a.getField("deathday").alias("deathday"), a.getField("nationality").alias("nationality"),
            a.getField("_links").getField("artworks").getField("href").alias("artworks"),
            a.getField("_links").getField("similar_artists").getField("href").alias("similar_artists"),
        ),
    )


def artists_of(body: Column) -> Column:
    """The credit list of an artists body; a missing path gives an empty list."""
    raw = F.from_json(body, ARTISTS_BODY).getField("_embedded").getField("artists")
    return F.coalesce(reduce_credits(raw), F.array().cast(CREDITS))


def ingest_artist_pages(log: DataFrame, per_run: bool = False, bodies: DataFrame | None = None) -> DataFrame:
    """One ordered credit list per artists URL, from its latest parseable response.

    Columns: [run_id,] url, fetch_seq, artists.  With ``per_run`` the latest response
    is chosen per (run_id, url), as a load attaches credits from its own crawl.
    """
    parsed = parsed_bodies(log, "artists", bodies)
    key = F.struct("run_id", "url") if per_run else F.col("url")
    latest = latest_per(parsed, key, "_key").drop("_key")
    cols = (["run_id"] if per_run else []) + ["url", "fetch_seq"]
    return latest.select(*cols, artists_of(F.col("body")).alias("artists"))


# ---- search, profile and similar responses ------------------------------------------


def search_hits(searches: DataFrame) -> DataFrame:
    """Ranked hit rows of search responses (run_id, fetch_seq, q, type_param, body)."""
    hits = F.from_json("body", SEARCH_BODY).getField("_embedded").getField("results")
    return (
        searches.select("run_id", "fetch_seq", "q", "type_param", F.posexplode(hits))
        .select(
            "run_id", "fetch_seq", "q", "type_param", (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("col.type").alias("type"), F.col("col.title").alias("title"),
            F.col("col._links.self.href").alias("href"),
        )
        .withColumn("ref_id", id_from_href("href"))
    )


def ingest_search_results(log: DataFrame) -> DataFrame:
    """Ranked hit rows of every parseable search response, with its query text."""
    return search_hits(parsed_bodies(log, "search").select(
        "run_id", "fetch_seq", query_param("url", "q").alias("q"), query_param("url", "type").alias("type_param"), "body"))


def similar_seed(url: Column | str) -> Column:
    """The seed artwork id of a similar request, from either URL form."""
    url = F.col(url) if isinstance(url, str) else url
    path = F.regexp_extract(url, r"/artworks/([^/?#]+)/similar", 1)
    return F.when(path != "", path).otherwise(query_param(url, "similar_to_artwork_id"))


def similar_elements(log: DataFrame) -> DataFrame:
    """Elements of every parseable similar response, raw, with seed and rank.

    Columns: run_id, fetch_seq, src_id, rank, elem.
    """
    bodies = parsed_bodies(log, "similar")
    elements = F.from_json("body", SIMILAR_BODY).getField("_embedded").getField("artworks")
    return bodies.select(
        "run_id", "fetch_seq", similar_seed("url").alias("src_id"), F.posexplode(elements)
    ).select("run_id", "fetch_seq", "src_id", (F.col("pos") + 1).cast("int").alias("rank"),
             F.col("col").alias("elem"))


def ingest_similar_results(log: DataFrame) -> DataFrame:
    """Ranked edges from seed to neighbour of every parseable similar response."""
    parsed = F.from_json("elem", SIMILAR_ELEMENT)
    names = F.transform(
        parsed.getField("_embedded").getField("artists"),
        lambda a: F.get_json_object(a, "$.name"),
    )
    return similar_elements(log).select(
        "run_id", "fetch_seq", "src_id", "rank",
        parsed.getField("id").alias("dst_id"), parsed.getField("title").alias("title"),
        names.alias("artist_names"),
    )


def profile_bodies(log: DataFrame) -> DataFrame:
    """Latest parseable profile response per artist id (the URL's last segment).

    Columns: artist_id, fetch_seq, body.
    """
    from easel.functions import last_path_segment

    bodies = parsed_bodies(log, "profile").select(
        last_path_segment("url").alias("artist_id"), "fetch_seq", "body"
    )
    return latest_per(bodies, "artist_id", "artist_id")


def profile_fields(body: Column) -> dict[str, Column]:
    """Name, and biography, birthday and nationality with defaults for absent keys."""
    from easel.functions import DEFAULT_BIOGRAPHY, DEFAULT_BIRTHDAY, DEFAULT_NATIONALITY, has_key

    parsed = F.from_json(body, PROFILE_BODY)
    out = {"name": parsed.getField("name")}
    for field, default in (
        ("biography", DEFAULT_BIOGRAPHY),
        ("birthday", DEFAULT_BIRTHDAY),
        ("nationality", DEFAULT_NATIONALITY),
    ):
        out[field] = F.when(has_key(body, field), parsed.getField(field)).otherwise(F.lit(default))
    return out
