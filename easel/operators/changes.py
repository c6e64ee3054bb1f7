"""The periodic upsert: incoming artwork versions against the stored catalogue.

Rules.  A version is valid when id, created_at and updated_at are present and both
timestamps are ISO text with an offset.  Valid versions apply in seq order.  For an id
stored several times only its lowest-seq copy is compared and updated.  A version is
accepted when its id is new, or when its updated_at is strictly later than every
earlier state of the id; ties and older versions change nothing.  An accepted version
sets every key it carries, explicit nulls included, and keeps every other field.

Because the current instant before a version is the greatest of the stored instant and
the instants of all earlier valid versions, acceptance is a running maximum in seq
order, computed by ``prior_aggregate`` so a hot id spreads over many tasks.  The merged
row is then one aggregate per id: for each field, the value of the last accepted
version carrying it (``max_by`` over seq), which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.functions import parse_instant
from easel.operators.ordering import DEFAULT_CHUNK, prior_aggregate
from easel.schemas import CATALOG_COLUMNS, VERSION_FIELDS
from easel.session import materialize

LABELS = ("insert", "update", "same", "stale", "reject")
ACCEPTED = ("insert", "update")

#: All that a version's label depends on; a feed's wide columns need not be read for it.
LABEL_FIELDS = ("seq", "batch_id", "id", "created_at", "updated_at")


def validate_versions(changes: DataFrame) -> DataFrame:
    """Distinct versions (one per seq) with parsed instants and a rejection reason."""
    uts, cts = parse_instant("updated_at"), parse_instant("created_at")
    reason = (
        F.when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.col("updated_at").isNull(), F.lit("missing_updated_at"))
        .when(uts.isNull(), F.lit("bad_updated_at"))
        .when(F.col("created_at").isNull(), F.lit("missing_created_at"))
        .when(cts.isNull(), F.lit("bad_created_at"))
    )
    return changes.dropDuplicates(["seq"]).withColumn("ts", uts).withColumn("reason", reason)


def reject_bad_versions(changes: DataFrame) -> DataFrame:
    """The versions the upsert cannot apply, with the first reason that holds."""
    return validate_versions(changes).where(F.col("reason").isNotNull()).select(
        "seq", "batch_id", "id", "updated_at", "reason"
    )


def stored_state(catalog: DataFrame) -> DataFrame:
    """Per stored id: the seq and parsed updated_at of its lowest-seq copy."""
    return catalog.groupBy("id").agg(
        F.min("seq").alias("base_seq"),
        F.min_by("updated_at", "seq").alias("_stored_text"),
    ).select("id", "base_seq", parse_instant("_stored_text").alias("stored_ts"))


def label_versions(catalog: DataFrame, changes: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Every distinct version with its label, keeping all version columns.

    Adds ts, reason, label, base_seq (null for ids not stored) and stored_ts.
    ``chunk`` is the seq width of one running-maximum chunk: dense seqs keep the
    default; sparse ones (``fetch_seq * 1000000 + position``) need a wider chunk so a
    hot id's chunks stay few.
    """
    versions = materialize(validate_versions(changes))
    valid = versions.where(F.col("reason").isNull())
    state = stored_state(catalog)
    with_prev = prior_aggregate(valid, ["id"], "seq", "ts", "_prev", how="max", chunk=chunk)
    joined = with_prev.join(state, "id", "left")
    current = F.greatest(F.col("stored_ts"), F.col("_prev"))
    label = (
        F.when(current.isNull(), F.lit("insert"))
        .when(F.col("ts") > current, F.lit("update"))
        .when(F.col("ts") == current, F.lit("same"))
        .otherwise(F.lit("stale"))
    )
    labelled = joined.withColumn("label", label).drop("_prev")
    rejected = (
        versions.where(F.col("reason").isNotNull())
        .withColumn("ts", F.lit(None).cast("timestamp"))
        .withColumn("label", F.lit("reject"))
        .withColumn("base_seq", F.lit(None).cast("long"))
        .withColumn("stored_ts", F.lit(None).cast("timestamp"))
    )
    return labelled.unionByName(rejected)


def classify_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each distinct version insert, update, same, stale or reject."""
    return label_versions(catalog, changes.select(*LABEL_FIELDS)).select("seq", "batch_id", "id", "ts", "label")


def summarize_labels(labelled: DataFrame) -> DataFrame:
    """Per sync batch: the number of versions with each label."""
    plural = {"insert": "inserts", "update": "updates", "same": "same", "stale": "stale", "reject": "rejects"}
    return labelled.groupBy("batch_id").agg(
        *[F.count_if(F.col("label") == lab).alias(plural[lab]) for lab in LABELS]
    )


def sync_change_summary(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Per sync batch: inserts, updates, same, stale and rejects."""
    return summarize_labels(classify_changes(catalog, changes))


def new_artworks(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Valid versions whose id matches no stored id."""
    valid = validate_versions(changes).where(F.col("reason").isNull())
    stored = catalog.select("id").distinct()
    return valid.join(stored, "id", "left_anti").select("seq", "id", "batch_id", "updated_at")


def changed_artworks(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Valid versions strictly newer than the lowest-seq stored row of their id."""
    valid = validate_versions(changes).where(F.col("reason").isNull())
    state = stored_state(catalog)
    return (
        valid.join(state, "id")
        .where(F.col("stored_ts").isNull() | (F.col("ts") > F.col("stored_ts")))
        .select("seq", "id", "stored_ts", "ts")
    )


def catalog_staleness(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Per category of the stored (lowest-seq) rows: stored ids, and those with a valid
    feed version strictly newer than the stored row (an invalid stored instant counts
    as older), i.e. how far the catalogue lags the feed before the next sync."""
    valid = validate_versions(changes).where(F.col("reason").isNull())
    newest = valid.groupBy("id").agg(F.max("ts").alias("_newest"))
    stored = catalog.groupBy("id").agg(F.min_by(F.struct("category", "updated_at"), "seq").alias("r")).select(
        "id", F.col("r.category").alias("category"), parse_instant("r.updated_at").alias("_stored_ts")
    )
    behind = newest["_newest"].isNotNull() & (F.col("_stored_ts").isNull() | (newest["_newest"] > F.col("_stored_ts")))
    return stored.join(newest, "id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("artworks"), F.count_if(behind).alias("behind"),
    ).withColumn("behind_share", (F.col("behind") / F.col("artworks")).cast("double"))


def latest_version_per_id(changes: DataFrame) -> DataFrame:
    """The newest valid version of every id; among equal instants the lowest seq."""
    valid = validate_versions(changes).where(F.col("reason").isNull())
    return valid.groupBy("id").agg(
        F.max_by(F.struct("seq", "ts", "batch_id"), F.struct("ts", (-F.col("seq")).alias("neg_seq"))).alias("v")
    ).select("id", "v.seq", "v.ts", "v.batch_id")


def merge_versions(catalog: DataFrame, accepted: DataFrame, stage: bool = True) -> DataFrame:
    """Apply accepted versions to the catalogue; returns the whole new snapshot.

    ``accepted`` holds versions labelled insert or update, with their present lists.
    Stored rows other than an id's lowest-seq copy pass through unchanged.  The
    versions are read twice, so they are staged once unless ``stage`` is False
    (when they already come from a written table).
    """
    fields = [f for f in VERSION_FIELDS if f != "id"]
    accepted = accepted.select(*VERSION_FIELDS, "seq", "present")
    if stage:
        accepted = materialize(accepted)
    sets = [
        F.max_by(F.struct(F.col(f).alias("v")), F.when(F.array_contains("present", f), F.col("seq"))).alias(f"_set_{f}")
        for f in fields
    ]
    merged = accepted.groupBy("id").agg(F.min("seq").alias("_first_seq"), *sets)
    keys = (
        accepted.select("id", F.explode("present").alias("k")).distinct()
        .groupBy("id").agg(F.collect_list("k").alias("_keys"))
    )
    state = catalog.groupBy("id").agg(F.min("seq").alias("_base_seq"))
    targets = merged.join(keys, "id", "left").join(state, "id", "left")

    c, t = catalog.alias("c"), targets.alias("t")
    hit = t["_first_seq"].isNotNull()
    updated = c.join(t, (F.col("c.id") == F.col("t.id")) & (F.col("c.seq") == F.col("t._base_seq")), "left")
    up_cols = []
    for col in CATALOG_COLUMNS:
        if col in fields:
            chosen = F.when(F.col(f"t._set_{col}").isNotNull(), F.col(f"t._set_{col}.v")).otherwise(F.col(f"c.{col}"))
            up_cols.append(chosen.alias(col))
        elif col == "present":
            union = F.array_sort(F.array_union(F.col("c.present"), F.coalesce(F.col("t._keys"), F.array())))
            up_cols.append(F.when(hit, union).otherwise(F.col("c.present")).alias(col))
        else:
            up_cols.append(F.col(f"c.{col}").alias(col))
    kept = updated.select(*up_cols)

    fresh = targets.where(F.col("_base_seq").isNull())
    ins_cols = []
    for col in CATALOG_COLUMNS:
        if col in fields:
            ins_cols.append(F.col(f"_set_{col}.v").alias(col))
        elif col == "id":
            ins_cols.append(F.col("id"))
        elif col == "seq":
            ins_cols.append(F.col("_first_seq").alias("seq"))
        elif col == "present":
            ins_cols.append(F.array_sort(F.coalesce(F.col("_keys"), F.array().cast("array<string>"))).alias("present"))
        else:
            ins_cols.append(F.lit(None).cast(catalog.schema[col].dataType).alias(col))
    inserted = fresh.select(*ins_cols)
    return kept.unionByName(inserted)


def upsert_from_labels(catalog: DataFrame, labelled: DataFrame, stage: bool = True) -> tuple[DataFrame, DataFrame]:
    """The new snapshot and the rejected versions, from already labelled versions."""
    accepted = labelled.where(F.col("label").isin(*ACCEPTED))
    rejects = labelled.where(F.col("label") == "reject").select("seq", "batch_id", "id", "updated_at", "reason")
    return merge_versions(catalog, accepted, stage=stage), rejects


def upsert_catalog(catalog: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new snapshot and the rejected versions of one upsert run."""
    return upsert_from_labels(catalog, label_versions(catalog, changes))
