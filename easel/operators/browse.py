"""Catalogue reads: projection, lookup, facet filters, listings, counts and paging.

A listing orders matching rows by (id, seq) and serves pages of ten.  Rather than one
count and one sorted scan per page request, the listings rank every matching row once
(``page_index``) and answer any number of requests by joining on (filter, page).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions import page_flags, period_bounds, year_range
from easel.operators.ordering import rank_within
from easel.session import materialize

PAGE_SIZE = 10
FACETS = ("all", "id", "category", "artist", "period")
# Most distinct period filters broadcast to the range join; more are split into rounds.
PERIOD_BROADCAST_LIMIT = 50_000


def project_artwork(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The served projection: nine fields and three links, nesting intact."""
    return df.select(
        *keep, "id", "slug", "title", "category", "additional_information", "medium", "date",
        "dimensions", "artists",
        F.when(F.col("_links").isNotNull(), F.struct(
            F.col("_links.thumbnail").alias("thumbnail"),
            F.col("_links.self").alias("self"),
            F.col("_links.similar_artworks").alias("similar_artworks"),
        )).alias("_links"),
    )


def lowest_seq_rows(df: DataFrame) -> DataFrame:
    """One row per id: its lowest-seq copy, as lookups and updates use it.

    A per-id partial aggregate, so an id stored many times never gathers in one task.
    """
    cols = df.columns
    return (
        df.groupBy("id")
        .agg(F.min_by(F.struct(*cols), "seq").alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def lookup_artwork(df: DataFrame, artwork_id: str) -> DataFrame:
    """At most one projected row: the lowest-seq row with exactly that id."""
    hit = df.where(F.col("id") == F.lit(artwork_id)).orderBy("seq").limit(1)
    return project_artwork(hit)


def filter_category(df: DataFrame, category: str) -> DataFrame:
    """Rows whose category equals the value exactly (case and spaces count)."""
    return df.where(F.col("category") == F.lit(category))


def filter_artist(df: DataFrame, artist_id: str) -> DataFrame:
    """Rows with any credit carrying the id; each row once."""
    return df.where(F.array_contains(F.col("artists.id"), F.lit(artist_id)))


def filter_period(df: DataFrame, period: str) -> DataFrame:
    """Rows whose date lies between the two stripped parts of the period, as text."""
    parts = period.split("-")
    if len(parts) != 2:
        raise ValueError(f"a period needs exactly one '-': {period!r}")
    lo, hi = (p.strip() for p in parts)
    return df.where(F.col("date").between(F.lit(lo), F.lit(hi)))


def count_artworks(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Exact count of rows, optionally under a predicate."""
    if predicate is None:
        return df.agg(F.count(F.lit(1)).alias("count"))
    return df.agg(F.count_if(predicate).alias("count"))


def paginate(df: DataFrame, page: int, size: int = PAGE_SIZE, order_by=("id", "seq")) -> DataFrame:
    """Rows of one page: skip (page - 1) * size rows in total order, take size."""
    if page < 1:
        raise ValueError("page must be at least 1")
    return df.orderBy(*order_by).offset((page - 1) * size).limit(size)


def result_page(df: DataFrame, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """One row ``{count, next, previous, results}`` for a filtered catalogue.

    The count is a partial aggregate and the page a bounded top-k; the page rows are
    gathered (at most ``size`` of them) and meet the count in a one-row join.
    """
    counted = count_artworks(df).withColumn("_k", F.lit(1))
    rows = paginate(df, page, size)
    served = project_artwork(rows, keep=("seq",))
    gathered = (
        served.select(
            F.struct("id", "seq").alias("_key"),
            F.struct(*[c for c in served.columns if c != "seq"]).alias("_served"),
        )
        .agg(F.array_sort(F.collect_list(F.struct("_key", "_served"))).alias("_rows"))
        .withColumn("_k", F.lit(1))
    )
    out = counted.join(gathered, "_k", "left")
    return out.select(
        F.col("count").cast("long").alias("count"),
        (F.lit(page * size) < F.col("count")).alias("next"),
        F.lit(page > 1).alias("previous"),
        F.coalesce(F.transform("_rows", lambda r: r["_served"]), F.array()).alias("results"),
    )


def unwind_artists(df: DataFrame) -> DataFrame:
    """One row per credit, with its position; null and empty lists give none."""
    return df.select("id", "seq", F.posexplode("artists")).select(
        "id", "seq", F.col("pos").cast("int").alias("pos"),
        F.col("col.id").alias("artist_id"), F.col("col.name").alias("name"),
    )


def distinct_artists(df: DataFrame) -> DataFrame:
    """Distinct (name, id) pairs over all credits; names compare exactly."""
    return unwind_artists(df).select("name", F.col("artist_id").alias("id")).distinct()


def distinct_categories(df: DataFrame) -> DataFrame:
    """Distinct category values, null and empty text included."""
    return df.select("category").distinct()


def category_counts(df: DataFrame) -> DataFrame:
    """Rows per exact category value, null and empty included."""
    return df.groupBy("category").agg(F.count(F.lit(1)).alias("artworks"))


def facet_counts(df: DataFrame) -> DataFrame:
    """Rows per exact (category, medium) pair."""
    return df.groupBy("category", "medium").agg(F.count(F.lit(1)).alias("artworks"))


def page_index(matches: DataFrame, groups: list[str], size: int = PAGE_SIZE) -> DataFrame:
    """Page and slot (both from 1) of every row in its group's (id, seq) listing."""
    ranked = rank_within(matches, groups, ["id", "seq"], out="_rank")
    return ranked.select(
        *matches.columns,
        (F.floor(F.col("_rank") / size) + 1).cast("int").alias("page"),
        (F.col("_rank") % size + 1).cast("int").alias("pos"),
    )


def page_index_category(df: DataFrame) -> DataFrame:
    """Every row's page and slot in its category listing (null and empty included)."""
    return page_index(df.select("category", "id", "seq"), ["category"])


def artist_rows(df: DataFrame) -> DataFrame:
    """Distinct (artist_id, id, seq): each row once per credited non-null artist id."""
    return (
        df.select("id", "seq", F.explode(F.array_distinct(F.col("artists.id"))).alias("artist_id"))
        .where(F.col("artist_id").isNotNull())
        .select("artist_id", "id", "seq")
    )


def page_index_artist(df: DataFrame) -> DataFrame:
    """Every credited row's page and slot in each of its artists' listings."""
    return page_index(artist_rows(df), ["artist_id"])


# ---- many requests in one job ----------------------------------------------------


def _request_errors(requests: DataFrame) -> DataFrame:
    facet, value = F.col("facet"), F.col("value")
    page = F.coalesce(F.col("page"), F.lit(1)).cast("long")
    bounds = period_bounds(value)
    error = (
        F.when(~facet.isin(*FACETS) | facet.isNull(), F.lit("bad_facet"))
        .when((facet == "period") & value.isNotNull() & ~bounds["ok"], F.lit("bad_period"))
        .when((facet != "id") & (page < 1), F.lit("bad_page"))
    )
    return requests.select(
        "request_id", "facet", "value", page.alias("page"), error.alias("error"),
        bounds["lo"].alias("lo"), bounds["hi"].alias("hi"),
    )


def _period_dates(df: DataFrame, periods: DataFrame, first: Column, last: Column) -> DataFrame:
    """The distinct date texts that meet each distinct period (lo to hi): value, date, rows.

    ``first`` and ``last`` are what a date covers, both the text itself or its years.  The range condition meets distinct texts only, never rows: the distinct period filters
    are counted first, and split into rounds beyond the broadcast limit.
    """
    periods = periods.select("value", "lo", "hi").distinct()
    n = periods.count()
    dates = df.where(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    dates = dates.select("date", "rows", first.alias("first"), last.alias("last"))
    if n <= PERIOD_BROADCAST_LIMIT:
        rounds = [periods]
    else:
        k = -(-n // PERIOD_BROADCAST_LIMIT)
        tagged = periods.withColumn("_round", F.pmod(F.xxhash64("value"), F.lit(k)))
        rounds = [tagged.where(F.col("_round") == i).drop("_round") for i in range(k)]
    hits = None
    for part in rounds:
        joined = dates.join(
            F.broadcast(part), (F.col("last") >= F.col("lo")) & (F.col("first") <= F.col("hi"))
        ).select("value", "date", "rows")
        hits = joined if hits is None else hits.unionByName(joined)
    return materialize(hits)


def _period_matches(df: DataFrame, listing: DataFrame, size: int, first: Column, last: Column) -> tuple[DataFrame, DataFrame]:
    """The rows that the wanted pages of each period can hold, and every period's count.

    A period's count is the sum of its dates' counts.  The first n rows of a period are among
    the first n of each of its dates, so no more than those are read, however many match.
    """
    listing = listing.where(F.col("facet") == "period")
    hits = _period_dates(df, listing, first, last)
    counts = hits.groupBy("value").agg(F.sum("rows").alias("count"))
    within = listing.join(counts, "value").where((F.col("page") - 1) * size < F.col("count"))
    needed = within.groupBy("value").agg((F.max("page") * size).alias("needed"))
    wanted = materialize(hits.join(needed, "value").select("value", "date", "needed"))
    rows = df.select("id", "seq", "date").join(wanted.select("date").distinct(), "date", "left_semi")
    placed = rank_within(rows, ["date"], ["id", "seq"], out="place")
    matches = placed.join(wanted, "date").where(F.col("place") < F.col("needed"))
    facet = F.lit("period").alias("facet")
    return matches.select(facet, "value", "id", "seq"), counts.select(facet, "value", "count")


def _listed(listing: DataFrame, matches: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """The answers to requests without errors: their pages of ``matches``, and the counts."""
    deepest = listing.groupBy("facet", "value").agg(F.max("page").alias("_deepest"))
    ranked = page_index(matches, ["facet", "value"], size)
    wanted = ranked.join(deepest, ["facet", "value"]).where(F.col("page") <= F.col("_deepest"))

    key = [F.col("r.facet") == F.col("w.facet"), F.col("r.value") == F.col("w.value"),
           F.col("r.page") == F.col("w.page")]
    pages = (
        listing.alias("r").join(wanted.alias("w"), key, "inner")
        .groupBy(F.col("r.request_id").alias("request_id"))
        .agg(F.array_sort(F.collect_list(F.struct(F.col("w.pos").alias("pos"), F.col("w.id").alias("id"),
                                                   F.col("w.seq").alias("seq")))).alias("_rows"))
    )
    cnt_key = [F.col("r.facet") == F.col("c.facet"), F.col("r.value") == F.col("c.value")]
    return (
        listing.alias("r").join(counts.alias("c"), cnt_key, "left")
        .select(F.col("r.request_id").alias("request_id"), F.col("r.page").alias("page"),
                F.coalesce(F.col("c.count"), F.lit(0)).alias("count"))
        .join(pages, "request_id", "left")
        .select(
            "request_id", F.lit(None).cast("string").alias("error"), F.col("count").cast("long").alias("count"),
            page_flags("page", "count", size)["next"].alias("next"), page_flags("page", "count", size)["previous"].alias("previous"),
            F.coalesce(F.transform("_rows", lambda r: F.struct(r["id"].alias("id"), r["seq"].alias("seq"))),
                       F.array().cast("array<struct<id:string,seq:bigint>>")).alias("results"),
        )
    )


def _refused(requests: DataFrame) -> DataFrame:
    """The answers to requests with an error: nothing else."""
    return requests.where(F.col("error").isNotNull()).select(
        "request_id", "error", F.lit(None).cast("long").alias("count"), F.lit(None).cast("boolean").alias("next"),
        F.lit(None).cast("boolean").alias("previous"),
        F.lit(None).cast("array<struct<id:string,seq:bigint>>").alias("results"),
    )


def batch_browse(df: DataFrame, requests: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Answer a table of browse requests in one job.

    Output per request: error, count, next, previous and the (id, seq) of its page rows.
    Each distinct filter is matched and ranked once, however many pages ask for it.
    """
    reqs = _request_errors(requests)
    valid = reqs.where(F.col("error").isNull())
    # The 'all' listing has no value; an empty key keeps every join a plain equi-join.
    listing = valid.where(F.col("facet") != "id").withColumn(
        "value", F.when(F.col("facet") == "all", F.lit("")).otherwise(F.col("value"))
    )
    filters = listing.select("facet", "value", "lo", "hi").distinct()

    base = df.select("id", "seq", "category", "date", "artists")
    all_rows = base.select(F.lit("all").alias("facet"), F.lit("").alias("value"), "id", "seq")
    cat_filters = filters.where(F.col("facet") == "category").select("value")
    by_category = base.join(cat_filters, base["category"] == cat_filters["value"], "inner").select(
        F.lit("category").alias("facet"), "value", "id", "seq"
    )
    art_filters = filters.where(F.col("facet") == "artist").select("value")
    credited = artist_rows(base)
    by_artist = credited.join(art_filters, credited["artist_id"] == art_filters["value"], "inner").select(
        F.lit("artist").alias("facet"), "value", "id", "seq"
    )
    by_period, period_counts = _period_matches(base, listing, size, F.col("date"), F.col("date"))
    wants_all = filters.where(F.col("facet") == "all").limit(1).count() > 0
    matches = by_category.unionByName(by_artist).unionByName(by_period)
    if wants_all:
        matches = matches.unionByName(all_rows)

    matches = materialize(matches)
    counts = matches.where(F.col("facet") != "period").groupBy("facet", "value").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.unionByName(period_counts)
    listed = _listed(listing, matches, counts, size)

    lowest = df.groupBy("id").agg(F.min("seq").alias("seq"))
    ids = valid.where(F.col("facet") == "id")
    by_id = ids.join(lowest, ids["value"] == lowest["id"], "left").select(
        "request_id", F.lit(None).cast("string").alias("error"),
        F.when(lowest["seq"].isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("count"),
        F.lit(False).alias("next"), F.lit(False).alias("previous"),
        F.when(lowest["seq"].isNotNull(), F.array(F.struct(lowest["id"].alias("id"), lowest["seq"].alias("seq"))))
        .otherwise(F.array().cast("array<struct<id:string,seq:bigint>>")).alias("results"),
    )
    return listed.unionByName(by_id).unionByName(_refused(reqs))


def browse_by_years(df: DataFrame, requests: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Answer the period requests by year: a period finds every date that shares a year with it.

    Both are read by :func:`easel.functions.year_range`.  A period that can't be read is an
    error; a date that can't matches nothing.  The answers have the form of ``batch_browse``.
    """
    years, page = year_range("value"), F.coalesce("page", F.lit(1)).cast("long")
    asked = requests.where(F.col("facet") == "period").select(
        "request_id", "facet", "value", page.alias("page"), years["from_year"].alias("lo"), years["to_year"].alias("hi"))
    asked = asked.withColumn("error", F.when(F.col("value").isNotNull() & F.col("lo").isNull(), "bad_period").when(F.col("page") < 1, "bad_page"))
    listing = asked.where(F.col("error").isNull())
    covered = year_range("date")
    matches, counts = _period_matches(df.select("id", "seq", "date"), listing, size, covered["from_year"], covered["to_year"])
    return _listed(listing, matches, counts, size).unionByName(_refused(asked))


# ---- single-request routes ---------------------------------------------------------


def browse_all(df: DataFrame, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Result page over the whole catalogue."""
    return result_page(df, page, size)


def browse_category(df: DataFrame, category: str, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Result page of one exact category."""
    return result_page(filter_category(df, category), page, size)


def browse_artist(df: DataFrame, artist_id: str, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Result page of the rows crediting one artist id."""
    return result_page(filter_artist(df, artist_id), page, size)


def browse_period(df: DataFrame, period: str, page: int, size: int = PAGE_SIZE) -> DataFrame:
    """Result page of the rows whose date lies in a text period such as ``1900-1907``."""
    return result_page(filter_period(df, period), page, size)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns read null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
