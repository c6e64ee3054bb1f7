"""Training rows for recommendation models: user actions with the artwork as it stood then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.operators.history import artwork_states
from easel.operators.ordering import prior_aggregate, rank_within

FEATURES = ("category", "medium")


def interaction_features(catalog: DataFrame, changes: DataFrame, interactions: DataFrame) -> DataFrame:
    """Each action once, with the version, features and artist ids its artwork had at ``ts``.

    Nothing that was set later shows up, so a model never learns from the future.  An action
    without an artwork, with an unknown one, or before the artwork's first state keeps its row
    with nulls.

    States and actions are put in one order per artwork, and an action takes the last state
    before it.  Neither step gathers an artwork into one task or pairs its states with its actions.
    """
    features = ["version", *FEATURES, "artist_ids"]
    own = ["interaction_id", "user_id", "artwork_id", "action", "ts"]
    states = artwork_states(catalog, changes, FEATURES).select(
        "id", F.col("valid_from").alias("at"), F.lit(0).alias("is_action"), F.col("version").cast("long").alias("tie"), F.struct(*features).alias("state"))
    actions = interactions.dropDuplicates(["interaction_id"]).select(
        F.col("artwork_id").alias("id"), F.col("ts").alias("at"), F.lit(1).alias("is_action"), F.col("interaction_id").alias("tie"), *own)
    placed = rank_within(states.unionByName(actions, allowMissingColumns=True), ["id"], ["at", "is_action", "tie"], out="place")
    state = F.when(F.col("is_action") == 0, F.struct("place", "state"))
    met = prior_aggregate(placed, ["id"], "place", state, "_last", chunk=1 << 16)
    return met.where("is_action = 1").select(*own, *[F.col(f"_last.state.{f}").alias(f) for f in features])
