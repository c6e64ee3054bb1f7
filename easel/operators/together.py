"""Artworks that the same users turned to: an exact top-k join on shared users.

A user who turned to very many artworks would link them all with each other, so pairs are not
simply counted.  Users are put in one order, the busiest last.  Two artworks with at least
``n`` users in common share one even if each leaves out its last ``n - 1`` users, so a round for
``n`` joins only the users before those.  The first round has the highest bound; artworks that
fill their list in it are done.  In the end only artworks are left that lack partners with two
common users.  Any partner is as good as the next there, so the first few ids of each user do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from easel.operators.ordering import rank_within
from easel.session import materialize

#: Common users that the rounds look for.  They steer the work, never the result; 2 comes last.
BOUNDS = (32, 8, 2)


def _user_lists(ids: DataFrame, interactions: DataFrame) -> DataFrame:
    """Every artwork's users once: id, user_id, its place from the quietest user on, and n in all."""
    turned = materialize(interactions.select(F.col("artwork_id").alias("id"), "user_id").distinct().join(ids, "id"))
    busy = turned.groupBy("user_id").agg(F.count(F.lit(1)).alias("artworks"))
    placed = rank_within(turned.join(busy, "user_id"), ["id"], ["artworks", "user_id"], out="place")
    return materialize(placed.join(turned.groupBy("id").agg(F.count(F.lit(1)).alias("n")), "id").select("id", "user_id", "place", "n"))


def _common_users(lists: DataFrame, waiting: DataFrame, least: int) -> DataFrame:
    """All partners of the waiting artworks with ``least`` common users or more: seed_id, id, users."""
    early = lists.where(F.col("place") <= F.col("n") - least).join(waiting.withColumn("waits", F.lit(True)), "id", "left")
    a, b = early.alias("a"), early.alias("b")
    enough = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) >= least
    met = a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.id") < F.col("b.id")) & enough & F.coalesce("a.waits", "b.waits", F.lit(False)))
    # The artwork with fewer users brings them, so a popular one is only looked up.
    fewer = F.col("a.n") <= F.col("b.n")
    pairs = met.select(F.when(fewer, F.col("a.id")).otherwise(F.col("b.id")).alias("id"), F.when(fewer, F.col("b.id")).otherwise(F.col("a.id")).alias("other")).distinct()
    users = pairs.join(lists.select("id", "user_id"), "id").join(lists.select(F.col("id").alias("other"), "user_id"), ["other", "user_id"])
    counted = materialize(users.groupBy("id", "other").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least))
    both = counted.select(F.col("id").alias("seed_id"), F.col("other").alias("id"), "users").unionByName(
        counted.select(F.col("other").alias("seed_id"), "id", "users"))
    return both.join(waiting.select(F.col("id").alias("seed_id")), "seed_id", "left_semi")


def _best(partners: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("seed_id").orderBy(F.desc("users"), "id")
    return partners.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def also_viewed(ids: DataFrame, interactions: DataFrame, k: int = 10, bounds: tuple[int, ...] = BOUNDS) -> DataFrame:
    """The ``k`` artworks that most users of each artwork also turned to: seed_id, rank, id, users.

    ``ids``: the catalogue's artwork ids, each once; others don't count.  ``interactions``:
    user_id and artwork_id, in any number of repeats.  Ties go to the lower id.  An artwork that
    shares no user with another gives no rows.
    """
    lists = _user_lists(ids, interactions)
    waiting = materialize(lists.select("id").distinct())
    done = []
    for least in bounds:
        found = materialize(_best(_common_users(lists, waiting, least), k))
        full = materialize(found.where(F.col("rank") == k).select(F.col("seed_id").alias("id")))
        done.append(found.join(full.select(F.col("id").alias("seed_id")), "seed_id", "left_semi"))
        waiting = materialize(waiting.join(full, "id", "left_anti"))
    # ``found`` now holds every partner with two common users of those that still wait, under k each.
    some = found.join(waiting.select(F.col("id").alias("seed_id")), "seed_id", "left_semi").select("seed_id", "id", "users")
    first = Window.partitionBy("user_id").orderBy("id")
    heads = lists.select("user_id", "id").withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= 2 * k).drop("_r")
    one = lists.join(waiting, "id", "left_semi").select(F.col("id").alias("seed_id"), "user_id").join(heads, "user_id").where("seed_id <> id")
    one = one.select("seed_id", "id").distinct().join(some, ["seed_id", "id"], "left_anti").withColumn("users", F.lit(1).cast("long"))
    done.append(_best(some.unionByName(one), k))
    return reduce(DataFrame.unionByName, done).select("seed_id", F.col("rank").cast("int").alias("rank"), "id", "users")
