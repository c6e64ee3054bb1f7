"""Crawl edge cases on a small made-up response log."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from easel.operators import crawl
from easel.operators.load import load_rows
from easel.plans import crawl as plans
from easel.schemas import RESPONSES_DDL, struct_type
from easel.sources.responses import resolve_fetches
from tests import logref

API = "https://api.example.invalid/api"
T0 = dt.datetime(2024, 1, 1)


def _page(ids, nxt=None, embedded=True):
    body = {"_links": {"self": {"href": "x"}}}
    if nxt:
        body["_links"]["next"] = {"href": nxt}
    if embedded:
        body["_embedded"] = {"artworks": [
            {"id": i, "title": f"t{i}", "_links": {"artists": {"href": f"{API}/artists?artwork_id={i}"}}} for i in ids
        ]}
    return json.dumps(body)


def _row(run, seq, kind, url, attempt, status, body):
    return (run, seq, kind, url, attempt, status, body, T0 + dt.timedelta(seconds=seq * 10 + attempt))


@pytest.fixture(scope="module")
def log(spark):
    # Made-up crawls: run "a" retries page 1 twice, has a page without _embedded, then
    # loses page 3 after three failures; run "b" ends normally.
    rows = [
        _row("a", 1, "artworks", f"{API}/artworks?size=10", 1, 500, None),
        _row("a", 1, "artworks", f"{API}/artworks?size=10", 2, 429, '{"type":"error"}'),
        _row("a", 1, "artworks", f"{API}/artworks?size=10", 3, 200, _page(["w1", "w2"], f"{API}/p2")),
        _row("a", 2, "artists", f"{API}/artists?artwork_id=w1", 1, 200,
             json.dumps({"_embedded": {"artists": [{"id": "x1", "name": "Ann"}]}})),
        _row("a", 3, "artists", f"{API}/artists?artwork_id=w2", 1, 200, '{"total_count":0}'),
        _row("a", 4, "artworks", f"{API}/p2", 1, 200, _page([], f"{API}/p3", embedded=False)),
        _row("a", 5, "artworks", f"{API}/p3", 1, 503, None),
        _row("a", 5, "artworks", f"{API}/p3", 2, 503, None),
        _row("a", 5, "artworks", f"{API}/p3", 3, 503, None),
        _row("b", 6, "artworks", f"{API}/artworks?size=10", 1, 200, _page(["w3"], f"{API}/q2")),
        _row("b", 7, "artworks", f"{API}/q2", 1, 200, _page(["w4"])),
        _row("b", 7, "artworks", f"{API}/q2", 1, 200, _page(["w4"])),
    ]
    return spark.createDataFrame(rows, struct_type(RESPONSES_DDL))


def test_third_attempt_answers(log):
    req = {r.fetch_seq: r for r in resolve_fetches(log).collect()}
    assert (req[1].ok, req[1].used_attempt, req[1].attempts) == (True, 3, 3)
    assert (req[5].ok, req[5].used_attempt) == (False, None)
    assert req[7].attempts == 1


def test_cut_chain_is_reported(log):
    audit = {r.run_id: r for r in crawl.audit_page_chain(log).collect()}
    assert (audit["a"].pages, audit["a"].rows, audit["a"].failed, audit["a"].complete) == (2, 2, 1, False)
    assert (audit["b"].pages, audit["b"].rows, audit["b"].failed, audit["b"].complete) == (2, 2, 0, True)
    chain = sorted((r.run_id, r.position, r.fetch_seq) for r in crawl.page_chain_order(log).collect())
    assert chain == [("a", 1, 1), ("a", 2, 4), ("b", 1, 6), ("b", 2, 7)]


def test_load_keeps_partial_crawl_and_credits(log):
    rows = {r.id: r for r in load_rows(log).collect()}
    assert set(rows) == {"w1", "w2", "w3", "w4"}
    assert [a.name for a in rows["w1"].artists] == ["Ann"]
    assert rows["w2"].artists == [] and "artists" in rows["w2"].present
    assert rows["w3"].artists is None and "artists" not in rows["w3"].present
    assert rows["w1"].seq == 1_000_000 and rows["w2"].seq == 1_000_001


def _missing(rows):
    """Links to fetch again, by reading the log request by request."""
    found = logref.requests(rows).values()
    crawls = {r["run_id"] for r in found if r["kind"] == "artworks"}
    wanted = {(r["run_id"], r["kind"], r["url"]) for r in found if r["kind"] in ("artworks", "artists")}
    for r in found:
        if r["kind"] == "artworks" and r["parses"]:
            wanted.add((r["run_id"], "artworks", logref.dig(r["parsed"], "_links", "next", "href")))
            for e in logref.dig(r["parsed"], "_embedded", "artworks") or []:
                wanted.add((r["run_id"], "artists", logref.dig(e, "_links", "artists", "href")))
    out = set()
    for key in wanted:
        same = [r for r in found if (r["run_id"], r["kind"], r["url"]) == key]
        if key[0] in crawls and key[2] is not None and not any(r["parses"] for r in same):
            out.add((*key, "malformed" if any(r["ok"] for r in same) else "failed" if same else "never_requested"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_list_matches_plain_reading(spark, data_root, folder):
    found = [tuple(r) for r in plans.crawl_repair_list(spark, f"{data_root}/{folder}").collect()]
    assert len(found) == len(set(found)) > 0
    assert set(found) == _missing(logref.load(f"{data_root}/{folder}/responses.parquet"))


def test_repair_list_tells_why(spark):
    rows = [
        _row("c", 1, "artworks", f"{API}/p1", 1, 200, _page(["w1", "w2", "w3", "w4"], f"{API}/p2")),
        _row("c", 2, "artists", f"{API}/artists?artwork_id=w1", 1, 200, '{"total_count":0}'),
        _row("c", 3, "artists", f"{API}/artists?artwork_id=w2", 1, 200, '{"total_'),
        _row("c", 4, "artists", f"{API}/artists?artwork_id=w3", 1, 503, None),
        _row("c", 5, "artworks", f"{API}/p2", 1, 500, None),
        _row("c", 6, "artworks", f"{API}/p2", 1, 200, _page([])),
        _row("other", 7, "artists", f"{API}/artists?artwork_id=w4", 1, 500, None),
    ]
    found = crawl.repair_list(spark.createDataFrame(rows, struct_type(RESPONSES_DDL)))
    assert {(r.run_id, r.url[-2:], r.reason) for r in found.collect()} == {("c", "w2", "malformed"), ("c", "w3", "failed"), ("c", "w4", "never_requested")}
