"""Sketch bounds, the category model, exports, enrichment and deduplication."""

from __future__ import annotations

import glob
import json
import os

import pytest

from easel.plans import catalog, load
from easel.sources import tables


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def rows(spark, base):
    return tables.artworks(spark, base).collect()


def test_enrich_adds_artists_to_present(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    out = os.path.join(scratch, "enrich")
    load.enrich_artists(spark, base, out=out)
    snap = spark.read.parquet(out).collect()
    assert len(snap) == tables.artworks(spark, base).count()
    for r in snap:
        if r.enriched:
            assert "artists" in r.present and r.artists is not None


def test_dedupe_keeps_lowest_seq(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    got = catalog.dedupe_catalog(spark, base, out=os.path.join(scratch, "dedupe")).collect()
    lowest = {}
    for r in tables.artworks(spark, base).collect():
        if r.id not in lowest or r.seq < lowest[r.id]:
            lowest[r.id] = r.seq
    assert {r.id: r.seq for r in got} == lowest


def test_release_stages_removes_only_staged_tables(spark, scratch):
    from easel.session import materialize, release_stages

    df = materialize(spark.range(5))
    assert df.count() == 5
    assert release_stages(spark) >= 1
    assert release_stages(spark) == 0
