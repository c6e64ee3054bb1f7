"""Crawl bookkeeping over the response log: failures, malformed bodies, cursor chains
and run-to-run differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from easel.functions import is_json
from easel.operators.ordering import prior_aggregate, rank_within
from easel.schemas import PAGE_BODY
from easel.session import materialize
from easel.sources.responses import page_elements, page_links, resolve_fetches, successful_bodies, typed_elements


def fetch_failure_summary(log: DataFrame) -> DataFrame:
    """Per (run, kind): requests, successes, failures, retried successes, attempts."""
    req = resolve_fetches(log)
    return req.groupBy("run_id", "kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if("ok").alias("succeeded"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok") & (F.col("used_attempt") > 1)).alias("retried"),
        F.sum("attempts").cast("long").alias("attempts"),
    )


def attempt_outcomes(log: DataFrame) -> DataFrame:
    """Per request kind and attempt number: attempts logged, successes and their rate.

    Shows whether later retries still pay off, for tuning the retry policy.
    """
    attempts = log.dropDuplicates(["fetch_seq", "attempt"])
    return attempts.groupBy("kind", "attempt").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == 200).alias("successes")
    ).withColumn("success_rate", (F.col("successes") / F.col("attempts")).cast("double"))


def malformed_responses(log: DataFrame, bodies: DataFrame | None = None) -> DataFrame:
    """Successful requests whose chosen body is not valid JSON: the quarantine list."""
    resolved = bodies if bodies is not None else successful_bodies(log)
    return resolved.where(~F.col("parses")).select(
        "run_id", "fetch_seq", "kind", "url", F.length("body").cast("int").alias("body_chars")
    )


def audit_page_chain(log: DataFrame) -> DataFrame:
    """Per crawl run: pages, rows, failures, malformed pages and chain completeness.

    A chain is complete when some parseable page has no next link and every next link
    of a parseable page names a successful page of the same run.
    """
    links = materialize(page_links(log))
    landed = links.where("ok").select("run_id", F.col("url").alias("next_href")).distinct()
    dangling = (
        links.where(F.col("parses") & F.col("next_href").isNotNull())
        .join(landed, ["run_id", "next_href"], "left_anti")
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("_dangling"))
    )
    per_run = links.groupBy("run_id").agg(
        F.count_if("ok").alias("pages"),
        F.sum(F.when(F.col("parses"), F.col("rows")).otherwise(0)).cast("long").alias("rows"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_if(F.col("ok") & ~F.col("parses")).alias("malformed"),
        F.max(F.col("parses") & F.col("next_href").isNull()).alias("_ended"),
    )
    return per_run.join(dangling, "run_id", "left").select(
        "run_id", "pages", "rows", "failed", "malformed",
        (F.coalesce(F.col("_ended"), F.lit(False)) & (F.coalesce(F.col("_dangling"), F.lit(0)) == 0)).alias("complete"),
    )


def chain_successors(links: DataFrame) -> DataFrame:
    """Per parseable page, the next page of its chain: the successful request of the same
    run whose url is its next link, with the smallest fetch_seq above its own.

    ``links`` comes from ``page_links``.  Columns: run_id, node, nxt.
    """
    links = links.where("ok")
    src = links.where(F.col("parses") & F.col("next_href").isNotNull()).select(
        "run_id", F.col("fetch_seq").alias("node"), F.col("next_href").alias("url")
    )
    dst = links.select("run_id", "url", F.col("fetch_seq").alias("cand"))
    return (
        src.join(dst, ["run_id", "url"])
        .where(F.col("cand") > F.col("node"))
        .groupBy("run_id", "node").agg(F.min("cand").alias("nxt"))
    )


def page_chain_order(log: DataFrame) -> DataFrame:
    """Number the pages of each crawl's cursor chain from its first request.

    List ranking by pointer doubling: after round k every page within 2^k steps of the
    start is numbered, so a chain of L pages takes about log2(L) joins, not L.  Each
    round's new pages and doubled jumps are written as tables under the shared
    checkpoint folder, so lineage stays a shallow union of those tables.
    """
    links = materialize(page_links(log))
    firsts = links.groupBy("run_id").agg(F.min_by(F.struct("fetch_seq", "ok"), "fetch_seq").alias("f"))
    reached = materialize(firsts.where("f.ok").select(
        "run_id", F.col("f.fetch_seq").alias("fetch_seq"), F.lit(1).alias("position")
    ))
    jump = materialize(chain_successors(links).select("node", "nxt"))
    step = 1
    while True:
        # Pages at positions 1..step are known; one jump of `step` reaches step+1..2*step.
        advanced = reached.join(jump, reached["fetch_seq"] == jump["node"]).select(
            "run_id", F.col("nxt").alias("fetch_seq"), (F.col("position") + step).alias("position")
        )
        advanced = materialize(advanced)
        if advanced.isEmpty():
            break
        reached = reached.unionByName(advanced)
        ahead = jump.select(F.col("node").alias("_mid"), F.col("nxt").alias("_far"))
        jump = materialize(
            jump.join(ahead, jump["nxt"] == ahead["_mid"]).select("node", F.col("_far").alias("nxt"))
        )
        step *= 2
    urls = links.select("fetch_seq", "url")
    return reached.join(urls, "fetch_seq").select(
        "run_id", "fetch_seq", F.col("position").cast("int").alias("position"), "url"
    )


def run_artworks(log: DataFrame) -> DataFrame:
    """Per crawl run, every non-null artwork id with the updated_at of its last element."""
    items = typed_elements(page_elements(log)).where(F.col("id").isNotNull())
    return items.groupBy("run_id", "id").agg(
        F.max_by("updated_at", F.struct("fetch_seq", "pos")).alias("updated_at")
    )


def crawl_run_diff(log: DataFrame) -> DataFrame:
    """Per crawl run against the previous one: added, removed and updated artwork ids."""
    runs = (
        log.where(F.col("kind") == "artworks").groupBy("run_id").agg(F.min("fetch_seq").alias("_first"))
        .withColumn("prev_run_id", F.lag("run_id").over(Window.orderBy("_first", "run_id")))
    )
    follows = runs.where(F.col("prev_run_id").isNotNull()).select("run_id", "prev_run_id")
    items = materialize(run_artworks(log))
    cur = items.join(follows, "run_id").select("run_id", "prev_run_id", "id", F.col("updated_at").alias("_now"))
    prev = items.join(
        follows.select(F.col("prev_run_id").alias("run_id"), F.col("run_id").alias("_next")), "run_id"
    ).select(F.col("_next").alias("run_id"), F.col("run_id").alias("prev_run_id"), "id",
             F.col("updated_at").alias("_before"))
    return _diff(cur, prev)


def _diff(cur: DataFrame, prev: DataFrame) -> DataFrame:
    cur = cur.withColumn("_in_now", F.lit(True))
    prev = prev.withColumn("_in_before", F.lit(True))
    both = cur.join(prev, ["run_id", "prev_run_id", "id"], "full_outer")
    change = (
        F.when(F.col("_in_now").isNull(), F.lit("removed"))
        .when(F.col("_in_before").isNull(), F.lit("added"))
        .when(~F.col("_now").eqNullSafe(F.col("_before")), F.lit("updated"))
    )
    return both.select("run_id", "prev_run_id", "id", change.alias("change")).where(F.col("change").isNotNull())


def latency_summary(log: DataFrame) -> DataFrame:
    """Per run and request kind: how many fetches were timed, and their latency percentiles.

    A run's attempts follow each other by fetched_at, fetch_seq and attempt.  The time since
    the attempt before is the latency, in microseconds, of any attempt but a run's first and
    those after a failure, which the crawler pauses for.  A percentile is the smallest latency
    that this share of the group doesn't exceed.  Neither the order nor the percentiles bring a
    run together in one task.
    """
    attempts = log.select("run_id", "kind", "fetch_seq", "attempt", "status", F.unix_micros("fetched_at").alias("at")).dropDuplicates(["fetch_seq", "attempt"])
    placed = rank_within(attempts, ["run_id"], ["at", "fetch_seq", "attempt"], out="place")
    timed = prior_aggregate(placed, ["run_id"], "place", F.struct("place", "at", "status"), "before", chunk=1 << 16)
    latency = F.when(F.col("before.status") == 200, F.col("at") - F.col("before.at"))
    timed = materialize(timed.select("run_id", "kind", "fetch_seq", "attempt", latency.alias("latency")))

    groups = timed.groupBy("run_id", "kind").agg(F.count("latency").alias("latencies"))
    ranked = rank_within(timed.where("latency IS NOT NULL"), ["run_id", "kind"], ["latency", "fetch_seq", "attempt"], out="place")
    last = lambda share: F.floor((F.col("latencies") * share + 99) / 100) - 1
    wanted = groups.select("run_id", "kind", F.explode(F.array(*[F.struct(F.lit(p).alias("share"), last(p).alias("place")) for p in (50, 90, 99)])).alias("w"))
    found = ranked.join(wanted.select("run_id", "kind", "w.*"), ["run_id", "kind", "place"]).groupBy("run_id", "kind").agg(
        *[F.max(F.when(F.col("share") == p, F.col("latency"))).alias(f"p{p}_us") for p in (50, 90, 99)])
    return groups.join(found, ["run_id", "kind"], "left")


def repair_list(log: DataFrame) -> DataFrame:
    """Links that each crawl still has to fetch to be complete: run_id, kind, url, reason.

    Wanted are all pages and credits that a crawl requested, and those that its pages link to.
    A link is done once a request of the same run and kind brought valid JSON from it.
    ``reason`` is malformed, failed or never_requested.
    """
    requests = resolve_fetches(log, ["artworks", "artists"]).withColumn("parses", F.coalesce(F.col("ok") & is_json("body"), F.lit(False)))
    page = F.from_json(F.when(F.col("parses") & (F.col("kind") == "artworks"), F.col("body")), PAGE_BODY)
    credits = F.transform(page["_embedded"]["artworks"], lambda e: F.from_json(e, "_links struct<artists: struct<href: string>>")["_links"]["artists"]["href"])
    requests = materialize(requests.select(
        "run_id", "kind", "url", "ok", "parses", page["_links"]["next"]["href"].alias("next"), credits.alias("credits")))
    links = requests.select("run_id", F.lit("artworks").alias("kind"), F.col("next").alias("url")).unionByName(
        requests.select("run_id", F.lit("artists").alias("kind"), F.explode("credits").alias("url"))).where("url IS NOT NULL").distinct()
    asked = requests.groupBy("run_id", "kind", "url").agg(F.max("ok").alias("ok"), F.max("parses").alias("parses"))
    crawls = requests.where("kind = 'artworks'").select("run_id").distinct()
    reason = F.when(F.col("ok"), "malformed").when(F.col("ok").isNotNull(), "failed").otherwise("never_requested")
    return links.join(asked, ["run_id", "kind", "url"], "full").where(~F.coalesce("parses", F.lit(False))).join(
        crawls, "run_id", "left_semi").select("run_id", "kind", "url", reason.alias("reason"))
