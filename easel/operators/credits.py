"""Artist credits: counts, top artists, spelling variants and the artist dimension.

Credits sit in an ordered array inside each artwork.  Every aggregate here groups the
exploded credits with partial (map-side) aggregation, so an artist credited on a large
share of artworks is pre-combined in every task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from easel.operators.browse import unwind_artists

CREDIT_ATTRIBUTES = ("name", "gender", "birthday", "deathday", "nationality")


def credits(df: DataFrame) -> DataFrame:
    """One row per credit element: id, seq, pos and the eight credit fields."""
    return df.select("id", "seq", F.posexplode("artists")).select(
        "id", "seq", F.col("pos").cast("int").alias("pos"),
        F.col("col.id").alias("artist_id"), *[F.col(f"col.{a}").alias(a) for a in CREDIT_ATTRIBUTES],
    )


def artist_credit_counts(df: DataFrame) -> DataFrame:
    """Credits per exact (name, id) pair, repeated rows included."""
    return (
        unwind_artists(df)
        .groupBy("name", F.col("artist_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("credits"))
    )


def artist_artwork_counts(df: DataFrame) -> DataFrame:
    """Per non-null artist id: distinct artwork ids crediting it, and credit elements."""
    return (
        unwind_artists(df)
        .where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(F.count_distinct("id").alias("artworks"), F.count(F.lit(1)).alias("credits"))
    )


def modal_values(df: DataFrame, attributes=CREDIT_ATTRIBUTES) -> DataFrame:
    """Per artist id, the most frequent non-null value of each attribute.

    Ties go to the lowest value in code-point order.  The attributes are unpivoted
    so that one (artist, attribute, value) count serves all of them.
    """
    stacked = credits(df).where(F.col("artist_id").isNotNull()).select(
        "artist_id",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in attributes])).alias("kv"),
    ).select("artist_id", "kv.attr", "kv.value").where(F.col("value").isNotNull())
    counted = stacked.groupBy("artist_id", "attr", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("artist_id", "attr").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("value")
    )
    return best.groupBy("artist_id").agg(
        *[F.max(F.when(F.col("attr") == a, F.col("value"))).alias(a) for a in attributes]
    )


def top_artists(df: DataFrame, k: int = 10) -> DataFrame:
    """The k artists credited on the most distinct artworks, with their usual name."""
    counts = artist_artwork_counts(df).select("artist_id", "artworks")
    top = counts.orderBy(F.col("artworks").desc(), F.col("artist_id").asc()).limit(k)
    names = modal_values(df, ("name",))
    ranked = top.join(names, "artist_id", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("artworks").desc(), "artist_id")).cast("int").alias("rank"),
        "artist_id", "name", "artworks",
    )


def artist_name_variants(df: DataFrame) -> DataFrame:
    """Artist ids credited under more than one distinct non-null spelling."""
    rows = unwind_artists(df).where(F.col("artist_id").isNotNull())
    total = rows.groupBy("artist_id").agg(F.count(F.lit(1)).alias("credits"))
    spellings = rows.where(F.col("name").isNotNull()).select("artist_id", "name").distinct()
    variants = (
        spellings.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("_n") > 1)
    )
    return variants.join(total, "artist_id").select("artist_id", "names", "credits")
