"""Version history of the upsert: the states each artwork passes through, and which
fields accepted updates really change.

Both are running computations in seq order per id (and per field), done with
``prior_aggregate`` so a hot id is split into seq chunks rather than one window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.functions import parse_instant
from easel.operators.changes import ACCEPTED, label_versions, stored_state
from easel.operators.ordering import prior_aggregate
from easel.schemas import VERSION_FIELDS
from easel.session import materialize

# The stored row is an id's first state, whatever its seq.
STORED_ORDER = -(1 << 62)
UNTRACKED = ("id", "created_at", "updated_at")


def catalog_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Per id: each accepted state, numbered from 0, with valid_from and valid_to."""
    stored = stored_state(catalog).select("id", F.col("base_seq").alias("seq"), F.col("stored_ts").alias("valid_from"), F.lit(STORED_ORDER).alias("_order"))
    accepted = label_versions(catalog, changes).where(F.col("label").isin(*ACCEPTED)).select(
        "id", "seq", F.col("ts").alias("valid_from"), F.col("seq").alias("_order")
    )
    states = materialize(stored.unionByName(accepted))
    numbered = prior_aggregate(states, ["id"], "_order", F.lit(1), "_before", how="sum")
    nexts = prior_aggregate(
        numbered, ["id"], "_order", F.struct("_order", "valid_from"), "_next", how="min", following=True
    )
    return nexts.select(
        "id", F.coalesce("_before", F.lit(0)).cast("int").alias("version"), "seq", "valid_from",
        F.col("_next.valid_from").alias("valid_to"),
    )


def artwork_states(catalog: DataFrame, changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The states of :func:`catalog_history` with what they hold: id, version, valid_from, ``fields``, artist_ids.

    A version only sets the fields it carries, explicit nulls included; versions never carry
    credits, so those stay as stored.
    """
    artist_ids = F.transform("artists", lambda a: a["id"]).alias("artist_ids")
    stored = catalog.where("id IS NOT NULL").groupBy("id").agg(F.min_by(F.struct("updated_at", artist_ids, *fields), "seq").alias("r")).select(
        "id", parse_instant("r.updated_at").alias("valid_from"), F.lit(STORED_ORDER).alias("_order"), "r.artist_ids",
        *[F.struct(F.lit(STORED_ORDER).alias("at"), F.col(f"r.{f}").alias("v")).alias(f) for f in fields])
    credits = stored.select("id", "artist_ids")
    versions = changes.select("seq", "batch_id", "id", "created_at", "updated_at", "present", *fields)
    accepted = label_versions(catalog, versions).where(F.col("label").isin(*ACCEPTED)).select(
        "id", F.col("ts").alias("valid_from"), F.col("seq").alias("_order"),
        *[F.when(F.array_contains("present", f), F.struct(F.col("seq").alias("at"), F.col(f).alias("v"))).alias(f) for f in fields])
    states = materialize(stored.drop("artist_ids").unionByName(accepted))
    states = prior_aggregate(states, ["id"], "_order", F.lit(1), "_before", how="sum")
    for f in fields:
        states = prior_aggregate(states, ["id"], "_order", f, f"_earlier_{f}")
    return states.join(credits, "id", "left").select(
        "id", F.coalesce("_before", F.lit(0)).cast("int").alias("version"), "valid_from",
        *[F.coalesce(f, f"_earlier_{f}")["v"].alias(f) for f in fields], "artist_ids")


def _value_text(field: str):
    """A comparable text of a field value; whole structs and lists compare by value."""
    return F.to_json(F.struct(F.col(field).alias("v")), {"ignoreNullFields": "false"})


def changed_fields_summary(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Per field: accepted updates carrying it, and those that change its value."""
    fields = [f for f in VERSION_FIELDS if f not in UNTRACKED]
    labelled = label_versions(catalog, changes)
    accepted = labelled.where(F.col("label").isin(*ACCEPTED))

    stored = catalog.join(stored_state(catalog).select("id", F.col("base_seq").alias("seq")), ["id", "seq"])
    base_events = stored.select(
        "id", "seq", F.lit(False).alias("is_update"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), _value_text(f).alias("value")) for f in fields])).alias("e"),
    )
    # A version of an id not stored starts from an empty row: carried fields take its
    # value, the rest are null.  Any other accepted version only sets what it carries
    # (a stored row whose updated_at is not valid is merged into, not replaced).
    version_events = accepted.select(
        "id", "seq", (F.col("label") == "update").alias("is_update"),
        F.explode(F.array(*[
            F.struct(
                F.lit(f).alias("field"),
                F.when(F.array_contains("present", f), _value_text(f))
                .otherwise(F.when((F.col("label") == "insert") & F.col("base_seq").isNull(), F.to_json(F.struct(F.lit(None).cast("string").alias("v")),
                                                                      {"ignoreNullFields": "false"}))).alias("value"),
                F.array_contains("present", f).alias("carried"),
            )
            for f in fields
        ])).alias("e"),
    ).where(F.col("e.value").isNotNull() | F.col("e.carried"))
    events = base_events.select("id", F.lit(STORED_ORDER).alias("seq"), "is_update", "e.field", "e.value", F.lit(False).alias("carried")).unionByName(
        version_events.select("id", "seq", "is_update", "e.field", "e.value", "e.carried")
    )
    events = materialize(events)
    with_prev = prior_aggregate(events, ["id", "field"], "seq", F.struct("seq", "value"), "_prev", how="max")
    updates = with_prev.where(F.col("is_update") & F.col("carried"))
    return updates.groupBy("field").agg(
        F.count(F.lit(1)).alias("carried"),
        F.count_if(~F.col("value").eqNullSafe(F.col("_prev.value"))).alias("changed"),
    )
