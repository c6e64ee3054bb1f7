"""Catalogue jobs that combine stored rows and landed responses, against plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from easel.plans import crawl, load
from easel.sources import tables
from tests import logref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    rows = [r.asDict(recursive=True) for r in tables.artworks(spark, base).collect()]
    reqs = logref.requests(logref.load(f"{base}/responses.parquet"))
    return base, rows, reqs


def test_build_artist_dim(spark, data):
    base, rows, reqs = data
    attrs = ("name", "gender", "birthday", "deathday", "nationality")
    values = defaultdict(lambda: defaultdict(Counter))
    works = defaultdict(set)
    for r in rows:
        for a in r["artists"] or []:
            if a["id"] is None:
                continue
            works[a["id"]].add(r["id"])
            for f in attrs:
                if a[f] is not None:
                    values[a["id"]][f][a[f]] += 1
    profiles = {}
    for seq, q in sorted(reqs.items()):
        if q["kind"] == "profile" and q["parses"]:
            p = q["parsed"]
            profiles[logref.last_segment(q["url"])] = p["biography"] if "biography" in p else "No biography available"
    expected = set()
    for aid, ids in works.items():
        modal = []
        for f in attrs:
            counts = values[aid][f]
            modal.append(min(counts, key=lambda v: (-counts[v], v)) if counts else None)
        expected.add((aid, *modal, len(ids), profiles.get(aid)))
    assert {tuple(x) for x in crawl.build_artist_dim(spark, base).collect()} == expected
