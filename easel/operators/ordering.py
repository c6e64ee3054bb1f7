"""Order-dependent building blocks that stay balanced when one key holds a third of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
The two helpers here split a hot key first:

* ``prior_aggregate`` — an aggregate (max, min or sum) over the earlier (or later) rows
  of the same key.  Rows are cut into chunks of the ordering column; each chunk is one
  window partition, and a small per-(key, chunk) table carries the running value across
  chunk borders.
* ``rank_within`` — the 0-based rank of each row inside its group.  The data is range
  partitioned and sorted on (group, order), so a hot group spans many tasks; each task
  numbers its rows, and a table with one row per (task, group) turns the numbers into
  ranks.  The numbered rows are materialized once, so the counts and the final join
  read the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from easel.session import materialize

DEFAULT_CHUNK = 1 << 20

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def prior_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column | str,
    out: str,
    how: str = "max",
    following: bool = False,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Adds ``out``: ``how`` of ``value`` over rows of the same keys strictly before
    (or, with ``following``, strictly after) this row in ``order``.

    ``order`` must be a unique integral column within each key.  Null values are
    ignored, as by the SQL aggregates; rows with nothing before them get null.
    """
    agg = _AGGS[how]
    value = F.col(value) if isinstance(value, str) else value
    keys = list(keys)
    work = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk))).withColumn("_v", value)
    if following:
        inner = Window.partitionBy(*keys, "_chunk").orderBy(F.col(order)).rowsBetween(1, Window.unboundedFollowing)
        outer = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    else:
        inner = Window.partitionBy(*keys, "_chunk").orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
        outer = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    local = work.withColumn("_local", agg("_v").over(inner))
    chunks = (
        work.groupBy(*keys, "_chunk").agg(agg("_v").alias("_chunk_v"))
        .withColumn("_carry", agg("_chunk_v").over(outer))
        .drop("_chunk_v")
    )
    joined = local.join(chunks, [*keys, "_chunk"], "left")
    if how == "sum":
        combined = F.when(
            F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)
        ).otherwise(F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
    elif how == "max":
        combined = F.greatest("_local", "_carry")
    else:
        combined = F.least("_local", "_carry")
    return joined.withColumn(out, combined).drop("_chunk", "_v", "_local", "_carry")


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out``: the 0-based position of each row in its group, by ``order``.

    ``order`` must make rows unique within a group.  The ranking never gathers a
    group into one task, so a group as large as the table still spreads evenly.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups, order = list(groups), list(order)
    by = [F.col(c).asc_nulls_first() for c in groups + order]
    ranged = df.repartitionByRange(n, *by).sortWithinPartitions(*by)
    local = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()))
    local = local.withColumn("_part", F.shiftright("_at", 33))
    counts = (
        local.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    join_cond = [F.col("l._part") == F.col("c._part")] + [
        F.col(f"l.{g}").eqNullSafe(F.col(f"c.{g}")) for g in groups
    ]
    ranked = local.alias("l").join(counts.alias("c"), join_cond, "inner")
    keep = [F.col(f"l.{c}") for c in df.columns]
    return ranked.select(*keep, (F.col("c._offset") + F.col("l._at") - F.col("c._first")).cast("long").alias(out))
