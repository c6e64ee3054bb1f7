"""Sync jobs: version checks, labels, the upsert itself and its history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from easel.operators import changes as ch
from easel.operators import history, training
from easel.session import new_folder
from easel.sources import sinks, tables

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return tables.artworks(spark, base), tables.artwork_changes(spark, base)


def reject_bad_versions(spark: SparkSession, base: str) -> DataFrame:
    """Incoming versions the upsert cannot apply, with the reason."""
    return ch.reject_bad_versions(tables.artwork_changes(spark, base))


def classify_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each incoming version labelled as the upsert treats it in arrival order."""
    return ch.classify_changes(*_inputs(spark, base))


def new_artworks(spark: SparkSession, base: str) -> DataFrame:
    """Valid incoming versions of ids not in the catalogue."""
    return ch.new_artworks(*_inputs(spark, base))


def changed_artworks(spark: SparkSession, base: str) -> DataFrame:
    """Valid incoming versions strictly newer than the stored row."""
    return ch.changed_artworks(*_inputs(spark, base))


def latest_version_per_id(spark: SparkSession, base: str) -> DataFrame:
    """The newest valid version of every id in the change feed."""
    return ch.latest_version_per_id(tables.artwork_changes(spark, base))


def catalog_staleness(spark: SparkSession, base: str) -> DataFrame:
    """Per category: stored artworks and those the change feed would update."""
    return ch.catalog_staleness(*_inputs(spark, base))


def sync_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per sync batch: label counts."""
    return ch.sync_change_summary(*_inputs(spark, base))


def sync_catalog_to(catalog: DataFrame, changes: DataFrame, out: str) -> dict[str, int]:
    """Run one upsert: every version's label to ``out/labels``, rejects to
    ``out/quarantine`` and the snapshot to ``out/snapshot``.

    The labels are written once and both outputs read them back, so the feed is
    labelled a single time.  ``out`` must be a folder no one has written; the input
    is never overwritten.
    """
    spark = catalog.sparkSession
    sinks.write_snapshot(ch.label_versions(catalog, changes), f"{out}/labels")
    labelled = spark.read.parquet(f"{out}/labels")
    snapshot, rejects = ch.upsert_from_labels(catalog, labelled, stage=False)
    rejected = sinks.write_snapshot(rejects, f"{out}/quarantine")
    rows = sinks.write_snapshot(snapshot, f"{out}/snapshot")
    log.info("sync wrote %d rows, quarantined %d versions", rows, rejected)
    return {"rows": rows, "rejected": rejected}


def sync_catalog(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Periodic upsert of the change feed into a new catalogue snapshot; returns it."""
    folder = out or new_folder(spark, "sync_catalog")
    sync_catalog_to(*_inputs(spark, base), folder)
    return sinks.read_catalog(spark, f"{folder}/snapshot")


def catalog_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state each artwork passes through, with the interval it was current."""
    return history.catalog_history(*_inputs(spark, base))


def changed_fields_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per field: how often accepted updates carry it and really change it."""
    return history.changed_fields_summary(*_inputs(spark, base))


def interaction_features(spark: SparkSession, base: str) -> DataFrame:
    """Training table: every user action with its artwork's features as they stood at that moment."""
    return training.interaction_features(*_inputs(spark, base), tables.user_interactions(spark, base))


# Reference SQL (DuckDB) for the version checks and labels.


def _instant_sql(col: str) -> str:
    pattern = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})$"
    parsed = f"try_strptime(regexp_replace({col}, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')"
    return f"CASE WHEN regexp_matches({col}, '{pattern}') THEN timezone('UTC', {parsed}) END"


_VERSIONS = f"""
WITH v AS (SELECT DISTINCT ON (seq) * FROM artwork_changes ORDER BY seq),
p AS (SELECT seq, batch_id, id, updated_at, created_at,
             {_instant_sql('updated_at')} AS ts, {_instant_sql('created_at')} AS cts FROM v),
c AS (SELECT *, CASE WHEN id IS NULL THEN 'missing_id' WHEN updated_at IS NULL THEN 'missing_updated_at'
                     WHEN ts IS NULL THEN 'bad_updated_at' WHEN created_at IS NULL THEN 'missing_created_at'
                     WHEN cts IS NULL THEN 'bad_created_at' END AS reason FROM p),
s AS (SELECT id, seq AS base_seq, updated_at AS stored_text FROM artworks
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
st AS (SELECT id, base_seq, {_instant_sql('stored_text')} AS stored_ts FROM s)
"""

REJECT_BAD_VERSIONS_SQL = _VERSIONS + """
SELECT seq, batch_id, id, updated_at, reason FROM c WHERE reason IS NOT NULL
"""

NEW_ARTWORKS_SQL = _VERSIONS + """
SELECT seq, id, batch_id, updated_at FROM c WHERE reason IS NULL AND id NOT IN (SELECT id FROM artworks)
"""

CHANGED_ARTWORKS_SQL = _VERSIONS + """
SELECT c.seq, c.id, st.stored_ts, c.ts FROM c JOIN st USING (id)
WHERE c.reason IS NULL AND (st.stored_ts IS NULL OR c.ts > st.stored_ts)
"""

LATEST_VERSION_PER_ID_SQL = _VERSIONS + """
SELECT id, seq, ts, batch_id FROM c WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq) = 1
"""

_LABELS = _VERSIONS + """,
w AS (SELECT c.*, st.stored_ts,
             max(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM c LEFT JOIN st USING (id) WHERE reason IS NULL),
cur AS (SELECT *, CASE WHEN stored_ts IS NULL THEN prev WHEN prev IS NULL THEN stored_ts
                       ELSE greatest(stored_ts, prev) END AS current FROM w),
labelled AS (
  SELECT seq, batch_id, id, ts, CASE WHEN current IS NULL THEN 'insert' WHEN ts > current THEN 'update'
                                     WHEN ts = current THEN 'same' ELSE 'stale' END AS label FROM cur
  UNION ALL
  SELECT seq, batch_id, id, NULL AS ts, 'reject' AS label FROM c WHERE reason IS NOT NULL)
"""

CLASSIFY_CHANGES_SQL = _LABELS + "SELECT * FROM labelled"

SYNC_CHANGE_SUMMARY_SQL = _LABELS + """
SELECT batch_id, count(*) FILTER (WHERE label = 'insert') AS inserts, count(*) FILTER (WHERE label = 'update') AS updates,
       count(*) FILTER (WHERE label = 'same') AS same, count(*) FILTER (WHERE label = 'stale') AS stale,
       count(*) FILTER (WHERE label = 'reject') AS rejects
FROM labelled GROUP BY batch_id
"""

CATALOG_STALENESS_SQL = _VERSIONS + """,
newest AS (SELECT id, max(ts) AS newest FROM c WHERE reason IS NULL GROUP BY id),
rows AS (SELECT id, category, {stored} AS stored_ts FROM artworks
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT category, count(*) AS artworks,
       count(*) FILTER (WHERE newest IS NOT NULL AND (stored_ts IS NULL OR newest > stored_ts)) AS behind,
       CAST(count(*) FILTER (WHERE newest IS NOT NULL AND (stored_ts IS NULL OR newest > stored_ts)) AS DOUBLE)
         / count(*) AS behind_share
FROM rows LEFT JOIN newest USING (id) GROUP BY category
""".replace("{stored}", _instant_sql("updated_at"))

INTERACTION_FEATURES_SQL = _LABELS.rstrip() + """,
states AS (
  SELECT id, seq, true AS stored, {stored} AS since, {'v': category} AS category, {'v': medium} AS medium,
         list_transform(artists, lambda a: a.id) AS artist_ids
  FROM artworks QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
  UNION ALL
  SELECT id, seq, false, ts, CASE WHEN list_contains(present, 'category') THEN {'v': category} END,
         CASE WHEN list_contains(present, 'medium') THEN {'v': medium} END, NULL
  FROM (SELECT DISTINCT ON (seq) seq, present, category, medium FROM artwork_changes) JOIN labelled USING (seq) WHERE label IN ('insert', 'update')),
held AS (
  SELECT id, since, lead(since) OVER w AS until, CAST(row_number() OVER w - 1 AS INTEGER) AS version, last_value(category IGNORE NULLS) OVER w AS category,
         last_value(medium IGNORE NULLS) OVER w AS medium, last_value(artist_ids IGNORE NULLS) OVER w AS artist_ids
  FROM states WINDOW w AS (PARTITION BY id ORDER BY stored DESC, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
actions AS (SELECT DISTINCT ON (interaction_id) * FROM user_interactions)
SELECT interaction_id, user_id, artwork_id, action, a.ts, version, held.category.v AS category, held.medium.v AS medium, artist_ids
FROM actions a LEFT JOIN held ON id = artwork_id AND (since IS NULL OR since <= a.ts) AND (until IS NULL OR until > a.ts)
""".replace("{stored}", _instant_sql("updated_at"))
