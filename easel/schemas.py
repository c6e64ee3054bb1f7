"""Spark DDL for the catalogue tables, the response log and the JSON bodies it carries.

Every reader in the library uses these explicit schemas: nothing is inferred, so a
file with a missing column reads as nulls instead of failing a long job halfway.
"""

from pyspark.sql.types import StructType

MEASURES = "text STRING, height DOUBLE, width DOUBLE, depth DOUBLE, diameter DOUBLE"
DIMENSIONS = f"STRUCT<`in`: STRUCT<{MEASURES}>, cm: STRUCT<{MEASURES}>>"
LINKS = (
    "STRUCT<thumbnail: STRUCT<href: STRING>, self: STRUCT<href: STRING>, "
    "similar_artworks: STRUCT<href: STRING>, artists: STRUCT<href: STRING>>"
)
SERVED_LINKS = (
    "STRUCT<thumbnail: STRUCT<href: STRING>, self: STRUCT<href: STRING>, "
    "similar_artworks: STRUCT<href: STRING>>"
)
CREDIT = (
    "STRUCT<id: STRING, name: STRING, gender: STRING, birthday: STRING, deathday: STRING, "
    "nationality: STRING, artworks: STRING, similar_artists: STRING>"
)
CREDITS = f"ARRAY<{CREDIT}>"

# Top-level document fields of an artwork, in catalogue column order.
DOCUMENT_FIELDS = [
    "id", "slug", "title", "category", "medium", "date", "additional_information",
    "dimensions", "_links", "artists", "created_at", "updated_at",
]
# Fields a change version can carry (everything but the enrichment).
VERSION_FIELDS = [f for f in DOCUMENT_FIELDS if f != "artists"]

ARTWORKS_DDL = (
    "id STRING, slug STRING, title STRING, category STRING, medium STRING, date STRING, "
    f"additional_information STRING, dimensions {DIMENSIONS}, _links {LINKS}, "
    f"artists {CREDITS}, created_at STRING, updated_at STRING, seq BIGINT, "
    "present ARRAY<STRING>, extra MAP<STRING, STRING>"
)
CATALOG_COLUMNS = DOCUMENT_FIELDS + ["seq", "present", "extra"]

CHANGES_DDL = (
    "seq BIGINT, batch_id STRING, id STRING, slug STRING, title STRING, category STRING, "
    "medium STRING, date STRING, additional_information STRING, "
    f"dimensions {DIMENSIONS}, _links {LINKS}, created_at STRING, updated_at STRING, "
    "present ARRAY<STRING>"
)

INTERACTIONS_DDL = "interaction_id BIGINT, user_id BIGINT, artwork_id STRING, action STRING, ts TIMESTAMP"

RESPONSES_DDL = (
    "run_id STRING, fetch_seq BIGINT, kind STRING, url STRING, attempt INT, status INT, "
    "body STRING, fetched_at TIMESTAMP"
)
BROWSE_REQUESTS_DDL = "request_id BIGINT, facet STRING, value STRING, page INT"
SEARCH_QUERIES_DDL = "query_id BIGINT, q STRING, type STRING"
SIMILAR_REQUESTS_DDL = "request_id BIGINT, target STRING, ref_id STRING"

TABLES = {
    "artworks": ARTWORKS_DDL,
    "artwork_changes": CHANGES_DDL,
    "responses": RESPONSES_DDL,
    "browse_requests": BROWSE_REQUESTS_DDL,
    "search_queries": SEARCH_QUERIES_DDL,
    "similar_requests": SIMILAR_REQUESTS_DDL,
    "user_interactions": INTERACTIONS_DDL,
}

# JSON bodies.  Page elements stay raw JSON text so that their keys can be listed.
PAGE_BODY = "_embedded STRUCT<artworks: ARRAY<STRING>>, _links STRUCT<next: STRUCT<href: STRING>>"
ELEMENT_BODY = (
    "id STRING, slug STRING, title STRING, category STRING, medium STRING, date STRING, "
    f"additional_information STRING, dimensions {DIMENSIONS}, _links {LINKS}, "
    "created_at STRING, updated_at STRING"
)
RAW_ARTIST = (
    "STRUCT<id: STRING, name: STRING, gender: STRING, birthday: STRING, deathday: STRING, "
    "nationality: STRING, _links: STRUCT<artworks: STRUCT<href: STRING>, "
    "similar_artists: STRUCT<href: STRING>>>"
)
ARTISTS_BODY = f"_embedded STRUCT<artists: ARRAY<{RAW_ARTIST}>>"
SEARCH_BODY = (
    "_embedded STRUCT<results: ARRAY<STRUCT<type: STRING, title: STRING, "
    "_links: STRUCT<self: STRUCT<href: STRING>>>>>"
)
PROFILE_BODY = "name STRING, biography STRING, birthday STRING, nationality STRING"
SIMILAR_BODY = "_embedded STRUCT<artworks: ARRAY<STRING>>"
SIMILAR_ELEMENT = "id STRING, title STRING, _embedded STRUCT<artists: ARRAY<STRING>>"


def struct_type(ddl: str) -> StructType:
    """Parse a column DDL string into a StructType."""
    return StructType.fromDDL(ddl)
