"""Response-log jobs: request resolution, ingestion, crawl audits and discovery replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.operators import crawl, credits, discover
from easel.sources import responses as rs
from easel.sources import tables

API = "https://api.example.invalid/api"


def _log(spark: SparkSession, base: str) -> DataFrame:
    return tables.responses(spark, base)


def resolve_fetches(spark: SparkSession, base: str) -> DataFrame:
    """One row per request with the attempt and body that answered it."""
    return rs.resolve_fetches(_log(spark, base))


def ingest_artwork_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per element of every parseable artworks page."""
    return rs.ingest_artwork_pages(_log(spark, base))


def ingest_artist_pages(spark: SparkSession, base: str) -> DataFrame:
    """One ordered credit list per artists URL."""
    return rs.ingest_artist_pages(_log(spark, base))


def ingest_search_results(spark: SparkSession, base: str) -> DataFrame:
    """Ranked hits of every parseable search response."""
    return rs.ingest_search_results(_log(spark, base))


def ingest_similar_results(spark: SparkSession, base: str) -> DataFrame:
    """Ranked seed-to-neighbour edges of every parseable similar response."""
    return rs.ingest_similar_results(_log(spark, base))


def audit_page_chain(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: pages, rows, failures and whether the cursor chain is whole."""
    return crawl.audit_page_chain(_log(spark, base))


def page_chain_order(spark: SparkSession, base: str) -> DataFrame:
    """Each crawl's pages numbered along its cursor chain."""
    return crawl.page_chain_order(_log(spark, base))


def crawl_run_diff(spark: SparkSession, base: str) -> DataFrame:
    """Artwork ids added, removed or updated between consecutive crawls."""
    return crawl.crawl_run_diff(_log(spark, base))


def fetch_failure_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run and kind: requests, successes, failures, retries and attempts."""
    return crawl.fetch_failure_summary(_log(spark, base))


def attempt_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Success rate of each attempt number per request kind."""
    return crawl.attempt_outcomes(_log(spark, base))


def malformed_responses(spark: SparkSession, base: str) -> DataFrame:
    """Successful responses whose body is not valid JSON."""
    return crawl.malformed_responses(_log(spark, base))


def artist_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Artist details from landed profiles, with default texts for absent fields."""
    return discover.artist_profiles(_log(spark, base))


def crawl_latency_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fetch latency percentiles per run and request kind."""
    return crawl.latency_summary(_log(spark, base))


def crawl_repair_list(spark: SparkSession, base: str) -> DataFrame:
    """Every link that a crawl still has to fetch to be complete, with the reason."""
    return crawl.repair_list(_log(spark, base))


def find_artist_profile(spark: SparkSession, base: str) -> DataFrame:
    """Name search to first artist hit to profile, for every landed artist search."""
    return discover.find_artist_profile(_log(spark, base))


def recommend_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Title search to first hit to similar-artwork cards, for every landed search."""
    return discover.recommend_by_title(_log(spark, base))


def discovery_fetch_plan(spark: SparkSession, base: str, api: str = API) -> DataFrame:
    """The fetcher's work list: every request still needed to answer the users' name searches."""
    return discover.fetch_plan(_log(spark, base), tables.search_queries(spark, base), api)


def build_artist_dim(spark: SparkSession, base: str) -> DataFrame:
    """Artist dimension: usual credit attributes, artwork count and biography."""
    catalog = tables.artworks(spark, base)
    attrs = credits.modal_values(catalog)
    counts = credits.artist_artwork_counts(catalog).select("artist_id", "artworks")
    profiles = discover.artist_profiles(_log(spark, base)).select("artist_id", "biography")
    return (
        counts.join(attrs, "artist_id", "left")
        .join(profiles, "artist_id", "left")
        .select("artist_id", "name", "gender", "birthday", "deathday", "nationality",
                F.col("artworks").cast("long").alias("artworks"), "biography")
    )


# Reference SQL (DuckDB) for the request-resolution jobs.

_REQUESTS = """
WITH d AS (SELECT DISTINCT ON (fetch_seq, attempt) * FROM responses),
r AS (SELECT fetch_seq, min(run_id) AS run_id, min(kind) AS kind, min(url) AS url,
             count(DISTINCT attempt) AS attempts,
             min(attempt) FILTER (WHERE status = 200 AND attempt BETWEEN 1 AND 3) AS used_attempt
      FROM d GROUP BY fetch_seq),
q AS (SELECT r.*, d.body FROM r LEFT JOIN d ON d.fetch_seq = r.fetch_seq AND d.attempt = r.used_attempt)
"""

RESOLVE_FETCHES_SQL = _REQUESTS + """
SELECT run_id, fetch_seq, kind, url, CAST(attempts AS INTEGER) AS attempts, used_attempt IS NOT NULL AS ok,
       CAST(used_attempt AS INTEGER) AS used_attempt, body FROM q
"""

FETCH_FAILURE_SUMMARY_SQL = _REQUESTS + """
SELECT run_id, kind, count(*) AS requests, count(used_attempt) AS succeeded,
       count(*) - count(used_attempt) AS failed, count(*) FILTER (WHERE used_attempt > 1) AS retried,
       CAST(sum(attempts) AS BIGINT) AS attempts
FROM q GROUP BY run_id, kind
"""

MALFORMED_RESPONSES_SQL = _REQUESTS + """
SELECT run_id, fetch_seq, kind, url, CAST(length(body) AS INTEGER) AS body_chars
FROM q WHERE used_attempt IS NOT NULL AND NOT coalesce(json_valid(body), false)
"""

ATTEMPT_OUTCOMES_SQL = """
WITH d AS (SELECT DISTINCT ON (fetch_seq, attempt) * FROM responses)
SELECT kind, attempt, count(*) AS attempts, count(*) FILTER (WHERE status = 200) AS successes,
       CAST(count(*) FILTER (WHERE status = 200) AS DOUBLE) / count(*) AS success_rate
FROM d GROUP BY kind, attempt
"""

CRAWL_LATENCY_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT ON (fetch_seq, attempt) * FROM responses),
l AS (SELECT run_id, kind, CASE WHEN lag(status) OVER w = 200 THEN epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER w END AS latency
      FROM a WINDOW w AS (PARTITION BY run_id ORDER BY fetched_at, fetch_seq, attempt)),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, kind ORDER BY latency NULLS LAST) AS r, count(latency) OVER (PARTITION BY run_id, kind) AS n FROM l)
SELECT run_id, kind, max(n) AS latencies, max(latency) FILTER (WHERE r = (n * 50 + 99) // 100) AS p50_us,
       max(latency) FILTER (WHERE r = (n * 90 + 99) // 100) AS p90_us, max(latency) FILTER (WHERE r = (n * 99 + 99) // 100) AS p99_us
FROM r GROUP BY run_id, kind
"""

DISCOVERY_FETCH_PLAN_SQL = _REQUESTS.rstrip() + f""",
u AS (SELECT kind, url, fetch_seq, CAST(body AS JSON) AS body, url_decode(regexp_extract(url, '[?&]q=([^&#]*)', 1)) AS text,
             regexp_extract(url, '[?&]type=([^&#]*)', 1) AS form FROM q WHERE used_attempt IS NOT NULL AND coalesce(json_valid(body), false)),
asked AS (SELECT q AS text, '' AS form FROM search_queries WHERE q <> '' AND (type IS NULL OR type = 'artist')
          UNION SELECT q, 'artwork' FROM search_queries WHERE q <> '' AND (type IS NULL OR type = 'artwork')),
hits AS (SELECT fetch_seq, form, unnest(CAST(body->'$._embedded.results' AS JSON[])) AS hit,
                generate_subscripts(CAST(body->'$._embedded.results' AS JSON[]), 1) AS place FROM u WHERE kind = 'search'),
firsts AS (SELECT form, regexp_extract(hit->>'$._links.self.href', '[^/]*$') AS ref FROM hits
           WHERE form = 'artwork' OR (form = '' AND hit->>'$.type' = 'artist')
           QUALIFY row_number() OVER (PARTITION BY fetch_seq ORDER BY place) = 1)
SELECT 'search' AS kind, '{API}/search?q=' || url_encode(text) || CASE form WHEN '' THEN '' ELSE '&type=artwork' END AS url
FROM asked WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.kind = 'search' AND u.text = asked.text AND u.form = asked.form)
UNION SELECT 'profile', '{API}/artists/' || ref FROM firsts
WHERE form = '' AND ref <> '' AND ref NOT IN (SELECT regexp_extract(url, '[^/]*$') FROM u WHERE kind = 'profile')
UNION SELECT 'similar', '{API}/artworks?similar_to_artwork_id=' || ref FROM firsts
WHERE form = 'artwork' AND ref <> '' AND ref NOT IN (
    SELECT regexp_extract(url, '(similar_to_artwork_id=|/artworks/)([^/&?#]+)(/similar)?$', 2) FROM u WHERE kind = 'similar')
"""
