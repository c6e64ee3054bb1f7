"""Catalogue hygiene: repeated loads, deduplication, unit mismatches, missing credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.operators.browse import lowest_seq_rows

MEASURE_NAMES = ("height", "width", "depth", "diameter")
CM_PER_INCH = 2.54


def _fingerprint(df: DataFrame):
    """A comparable value of every column but seq; maps become sorted entry lists."""
    parts = []
    for c in df.columns:
        if c == "seq":
            continue
        if c == "extra":
            parts.append(F.array_sort(F.map_entries(F.col(c))).alias(c))
        else:
            parts.append(F.col(c))
    return F.struct(*parts)


def duplicate_artworks(df: DataFrame) -> DataFrame:
    """Ids held by more than one row: copies, seq range, and whether copies agree."""
    fp = _fingerprint(df)
    return (
        df.select("id", "seq", fp.alias("_fp"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"), F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"),
            F.min("_fp").alias("_lo"), F.max("_fp").alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select("id", "copies", "min_seq", "max_seq", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def dedupe_catalog(df: DataFrame) -> DataFrame:
    """One row per id: its lowest-seq row, all columns unchanged."""
    return lowest_seq_rows(df)


def dimension_mismatches(df: DataFrame, tolerance: float = 0.1, relative: float = 0.0254) -> DataFrame:
    """Measures whose centimetre value disagrees with 2.54 times the inch value.

    Flags |cm - 2.54 in| > tolerance + relative * in, per row and measure.
    """
    stacked = df.select(
        "id", "seq",
        F.explode(F.array(*[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"dimensions.in.{m}").alias("in_value"),
                F.col(f"dimensions.cm.{m}").alias("cm_value"),
            )
            for m in MEASURE_NAMES
        ])).alias("m"),
    ).select("id", "seq", "m.*")
    both = stacked.where(F.col("in_value").isNotNull() & F.col("cm_value").isNotNull())
    off = F.abs(F.col("cm_value") - F.lit(CM_PER_INCH) * F.col("in_value"))
    return both.where(off > F.lit(tolerance) + F.lit(relative) * F.col("in_value"))


def refetch_artist_links(df: DataFrame, artist_pages: DataFrame) -> DataFrame:
    """Rows without credits whose artists link no parseable landed response answers."""
    missing = df.where(F.col("artists").isNull() & F.col("_links.artists.href").isNotNull()).select(
        "id", "seq", F.col("_links.artists.href").alias("href")
    )
    answered = artist_pages.select(F.col("url").alias("href")).distinct()
    return missing.join(answered, "href", "left_anti").select("id", "seq", "href")
