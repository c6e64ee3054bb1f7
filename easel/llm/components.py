"""Connected components by alternating large-star and small-star steps.

Both steps reconnect a node's neighbours to the smallest node around it.  A node's
minimum is a partial aggregate and the neighbours stay separate rows, so a node that a
third of all links meet is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.llm.staging import Stages


def _large_star(links: DataFrame) -> DataFrame:
    """Links (a > b): every larger neighbour of a node meets the node's minimum."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    return (
        both.join(least, both.a == least.node)
        .where("b > a")
        .select(F.col("b").alias("a"), F.least("least", "node").alias("b"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Links (a > b): a node and its smaller neighbours all meet the smallest of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(least, links.a == least.node).where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("node", "least")).distinct()


def components(links: DataFrame, stages: Stages) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    ``links`` has integer columns ``a`` and ``b`` in any order; loops are ignored.  The
    steps repeat until the links no longer change, however long the chains are.
    """
    now = stages.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        new = stages.save(_small_star(_large_star(now)))
        stages.drop(now)
        now = new
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(seen)
