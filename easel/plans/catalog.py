"""Catalogue read jobs.  Each takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from easel.functions import year_range
from easel.operators import browse, credits, quality
from easel.session import new_folder
from easel.sources import sinks, tables
from easel.sources.responses import ingest_artist_pages

FEATURED_ARTWORK = "5d0f3a1ea7fe9b41c2000001"


def normalize_dates(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue row's free-text date as a range of years."""
    rows = tables.artworks(spark, base).select("id", "seq", year_range("date").alias("years"))
    return rows.select("id", "seq", "years.*")


def lookup_artwork(spark: SparkSession, base: str, artwork_id: str = FEATURED_ARTWORK) -> DataFrame:
    """The served projection of one artwork, by exact id."""
    return browse.lookup_artwork(tables.artworks(spark, base), artwork_id)


def list_artists(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct (name, id) artist credited in the catalogue."""
    return browse.distinct_artists(tables.artworks(spark, base))


def list_categories(spark: SparkSession, base: str) -> DataFrame:
    """The distinct category values, null and empty text included."""
    return browse.distinct_categories(tables.artworks(spark, base))


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per category value: the category listing's count."""
    return browse.category_counts(tables.artworks(spark, base))


def facet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per exact (category, medium) pair."""
    return browse.facet_counts(tables.artworks(spark, base))


def batch_browse(spark: SparkSession, base: str) -> DataFrame:
    """Answers the whole browse request table in one job."""
    return browse.batch_browse(tables.artworks(spark, base), tables.browse_requests(spark, base))


def browse_by_years(spark: SparkSession, base: str) -> DataFrame:
    """Answers the period requests by the years that dates stand for."""
    return browse.browse_by_years(tables.artworks(spark, base), tables.browse_requests(spark, base))


def page_index_category(spark: SparkSession, base: str) -> DataFrame:
    """Page and slot of every row in its category listing."""
    return browse.page_index_category(tables.artworks(spark, base))


def page_index_artist(spark: SparkSession, base: str) -> DataFrame:
    """Page and slot of every credited row in each artist's listing."""
    return browse.page_index_artist(tables.artworks(spark, base))


def unwind_artists(spark: SparkSession, base: str) -> DataFrame:
    """The artwork-artist bridge table, one row per credit."""
    return browse.unwind_artists(tables.artworks(spark, base))


def artist_credit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Credits per (name, id) pair."""
    return credits.artist_credit_counts(tables.artworks(spark, base))


def artist_artwork_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct artworks and credits per artist id."""
    return credits.artist_artwork_counts(tables.artworks(spark, base))


def top_artists(spark: SparkSession, base: str) -> DataFrame:
    """The ten artists on the most distinct artworks."""
    return credits.top_artists(tables.artworks(spark, base))


def artist_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Artist ids credited under more than one spelling."""
    return credits.artist_name_variants(tables.artworks(spark, base))


def duplicate_artworks(spark: SparkSession, base: str) -> DataFrame:
    """Ids stored more than once, with whether the copies agree."""
    return quality.duplicate_artworks(tables.artworks(spark, base))


def dedupe_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the lowest-seq row of every id as a new snapshot and reads it back."""
    folder = out or new_folder(spark, "dedupe_catalog")
    sinks.write_snapshot(quality.dedupe_catalog(tables.artworks(spark, base)), folder)
    return sinks.read_catalog(spark, folder)


def dimension_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Measures whose centimetre value disagrees with the inch value."""
    return quality.dimension_mismatches(tables.artworks(spark, base))


def refetch_artist_links(spark: SparkSession, base: str) -> DataFrame:
    """Artist links to fetch again: credits missing and no landed answer."""
    pages = ingest_artist_pages(tables.responses(spark, base))
    return quality.refetch_artist_links(tables.artworks(spark, base), pages)


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# the simpler jobs return; the test suite compares each job with its statement.

_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*"

NORMALIZE_DATES_SQL = r"""
WITH t AS (SELECT id, seq, lower(regexp_replace(date, '^{space}|{space}$', '', 'g')) AS d FROM artworks),
c AS (SELECT id, seq, regexp_matches(d, '^ca?\.') AS circa, regexp_replace(d, '^ca?\.{space}', '') AS d FROM t),
y AS (SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{4}') THEN [CAST(d AS INT), CAST(d AS INT)]
                     WHEN regexp_full_match(d, '[0-9]{4}{space}[-/–]{space}[0-9]{4}') THEN [CAST(d[:4] AS INT), CAST(d[-4:] AS INT)]
                     WHEN regexp_full_match(d, '[0-9]{3}0s') THEN [CAST(d[:4] AS INT), CAST(d[:4] AS INT) + 9]
                     WHEN regexp_full_match(d, '([1-9]|1[0-9]|2[01])(st|nd|rd|th) century')
                     THEN [CAST(regexp_extract(d, '^[0-9]+') AS INT) * 100 - 100, CAST(regexp_extract(d, '^[0-9]+') AS INT) * 100 - 1] END AS r FROM c)
SELECT id, seq, CASE WHEN r[1] <= r[2] THEN r[1] END AS from_year, CASE WHEN r[1] <= r[2] THEN r[2] END AS to_year,
       CASE WHEN r[1] <= r[2] THEN circa END AS circa
FROM y
""".replace("{space}", _SPACE)

LIST_ARTISTS_SQL = """
SELECT DISTINCT a.name AS name, a.id AS id
FROM (SELECT unnest(artists) AS a FROM artworks)
"""

LIST_CATEGORIES_SQL = "SELECT DISTINCT category FROM artworks"

CATEGORY_COUNTS_SQL = "SELECT category, count(*) AS artworks FROM artworks GROUP BY category"

FACET_COUNTS_SQL = "SELECT category, medium, count(*) AS artworks FROM artworks GROUP BY category, medium"

UNWIND_ARTISTS_SQL = """
SELECT id, seq, CAST(pos - 1 AS INTEGER) AS pos, a.id AS artist_id, a.name AS name
FROM (SELECT id, seq, unnest(artists) AS a, unnest(generate_series(1, len(artists))) AS pos FROM artworks)
"""

ARTIST_CREDIT_COUNTS_SQL = """
SELECT a.name AS name, a.id AS id, count(*) AS credits
FROM (SELECT unnest(artists) AS a FROM artworks) GROUP BY a.name, a.id
"""

ARTIST_ARTWORK_COUNTS_SQL = """
SELECT a.id AS artist_id, count(DISTINCT id) AS artworks, count(*) AS credits
FROM (SELECT id, unnest(artists) AS a FROM artworks) WHERE a.id IS NOT NULL GROUP BY a.id
"""

TOP_ARTISTS_SQL = """
WITH c AS (SELECT id, unnest(artists) AS a FROM artworks),
counts AS (SELECT a.id AS artist_id, count(DISTINCT id) AS artworks FROM c WHERE a.id IS NOT NULL GROUP BY 1),
names AS (SELECT a.id AS artist_id, a.name AS name, count(*) AS n FROM c
          WHERE a.id IS NOT NULL AND a.name IS NOT NULL GROUP BY 1, 2),
best AS (SELECT artist_id, name FROM names
         QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, name) = 1),
top AS (SELECT row_number() OVER (ORDER BY artworks DESC, artist_id) AS rank, artist_id, artworks FROM counts
        QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, artist_id, best.name AS name, artworks
FROM top LEFT JOIN best USING (artist_id)
"""

ARTIST_NAME_VARIANTS_SQL = """
WITH c AS (SELECT a.id AS artist_id, a.name AS name FROM (SELECT unnest(artists) AS a FROM artworks)
           WHERE a.id IS NOT NULL)
SELECT artist_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names, count(*) AS credits
FROM c GROUP BY artist_id HAVING count(DISTINCT name) > 1
"""

DIMENSION_MISMATCHES_SQL = """
SELECT id, seq, m.measure AS measure, m.in_value AS in_value, m.cm_value AS cm_value FROM (
  SELECT id, seq, unnest([
    {'measure': 'height', 'in_value': dimensions['in']['height'], 'cm_value': dimensions['cm']['height']},
    {'measure': 'width', 'in_value': dimensions['in']['width'], 'cm_value': dimensions['cm']['width']},
    {'measure': 'depth', 'in_value': dimensions['in']['depth'], 'cm_value': dimensions['cm']['depth']},
    {'measure': 'diameter', 'in_value': dimensions['in']['diameter'], 'cm_value': dimensions['cm']['diameter']}
  ]) AS m FROM artworks)
WHERE m.in_value IS NOT NULL AND m.cm_value IS NOT NULL
  AND abs(m.cm_value - 2.54 * m.in_value) > 0.1 + 0.0254 * m.in_value
"""

PAGE_INDEX_CATEGORY_SQL = """
SELECT category, id, seq,
  CAST((row_number() OVER w - 1) // 10 + 1 AS INTEGER) AS page,
  CAST((row_number() OVER w - 1) % 10 + 1 AS INTEGER) AS pos
FROM artworks WINDOW w AS (PARTITION BY category ORDER BY id, seq)
"""

PAGE_INDEX_ARTIST_SQL = """
WITH r AS (SELECT DISTINCT a.id AS artist_id, id, seq FROM (SELECT id, seq, unnest(artists) AS a FROM artworks)
           WHERE a.id IS NOT NULL)
SELECT artist_id, id, seq,
  CAST((row_number() OVER w - 1) // 10 + 1 AS INTEGER) AS page,
  CAST((row_number() OVER w - 1) % 10 + 1 AS INTEGER) AS pos
FROM r WINDOW w AS (PARTITION BY artist_id ORDER BY id, seq)
"""

LOOKUP_ARTWORK_SQL = f"""
SELECT id, slug, title, category, additional_information, medium, date, dimensions, artists,
  {{'thumbnail': _links.thumbnail, 'self': _links.self, 'similar_artworks': _links.similar_artworks}} AS _links
FROM artworks WHERE id = '{FEATURED_ARTWORK}' ORDER BY seq LIMIT 1
"""

BATCH_BROWSE_SQL = r"""
WITH r AS (SELECT request_id, facet, value, coalesce(page, 1) AS page, string_split(value, '-') AS parts
           FROM browse_requests),
e AS (SELECT *, CASE WHEN facet IS NULL OR facet NOT IN ('all', 'id', 'category', 'artist', 'period') THEN 'bad_facet'
                     WHEN facet = 'period' AND value IS NOT NULL AND len(parts) <> 2 THEN 'bad_period'
                     WHEN facet <> 'id' AND page < 1 THEN 'bad_page' END AS error,
             regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS lo,
             regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS hi
      FROM r),
credited AS (SELECT DISTINCT u.a.id AS artist_id, id, seq FROM (SELECT id, seq, unnest(artists) AS a FROM artworks) u),
m AS (
  SELECT e.request_id, a.id, a.seq FROM e JOIN artworks a ON e.facet = 'all' WHERE e.error IS NULL
  UNION ALL
  SELECT e.request_id, a.id, a.seq FROM e JOIN artworks a ON e.facet = 'category' AND a.category = e.value
  WHERE e.error IS NULL
  UNION ALL
  SELECT e.request_id, c.id, c.seq FROM e JOIN credited c ON e.facet = 'artist' AND c.artist_id = e.value
  WHERE e.error IS NULL
  UNION ALL
  SELECT e.request_id, a.id, a.seq FROM e JOIN artworks a
    ON e.facet = 'period' AND len(e.parts) = 2 AND a.date BETWEEN e.lo AND e.hi WHERE e.error IS NULL),
ranked AS (SELECT request_id, id, seq, row_number() OVER (PARTITION BY request_id ORDER BY id, seq) AS rn FROM m),
agg AS (SELECT e.request_id, e.page, count(ranked.rn) AS cnt,
               list({'id': ranked.id, 'seq': ranked.seq} ORDER BY ranked.rn)
                 FILTER (WHERE ranked.rn > (e.page - 1) * 10 AND ranked.rn <= e.page * 10) AS rows
        FROM e LEFT JOIN ranked USING (request_id)
        WHERE e.error IS NULL AND e.facet <> 'id' GROUP BY e.request_id, e.page),
lowest AS (SELECT id, min(seq) AS seq FROM artworks GROUP BY id)
SELECT request_id, NULL::VARCHAR AS error, cnt AS count, page * 10 < cnt AS next, page > 1 AS previous,
       coalesce(rows, []::STRUCT(id VARCHAR, seq BIGINT)[]) AS results
FROM agg
UNION ALL
SELECT e.request_id, NULL, CASE WHEN l.seq IS NULL THEN 0 ELSE 1 END, false, false,
       CASE WHEN l.seq IS NULL THEN []::STRUCT(id VARCHAR, seq BIGINT)[] ELSE [{'id': l.id, 'seq': l.seq}] END
FROM e LEFT JOIN lowest l ON l.id = e.value WHERE e.error IS NULL AND e.facet = 'id'
UNION ALL
SELECT request_id, error, NULL, NULL, NULL, NULL FROM e WHERE error IS NOT NULL
"""
