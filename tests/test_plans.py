"""Physical plans: filters reach the Parquet scan, scans read only needed columns, and
the main jobs run without Python UDF nodes."""

from __future__ import annotations

import os

import pytest

from easel.operators import browse
from easel.plans import catalog, crawl, sync
from easel.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_pushes_the_id_filter(spark, base):
    plan = _plan(catalog.lookup_artwork(spark, base))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,5d0f3a1ea7fe9b41c2000001)]" in plan


def test_category_and_period_filters_are_pushed(spark, base):
    art = tables.artworks(spark, base)
    assert "EqualTo(category,Print)" in _plan(browse.filter_category(art, "Print"))
    plan = _plan(browse.filter_period(art, "1900-1907"))
    assert "GreaterThanOrEqual(date,1900)" in plan and "LessThanOrEqual(date,1907)" in plan


def test_counts_read_one_column(spark, base):
    plan = _plan(catalog.category_counts(spark, base))
    assert "ReadSchema: struct<category:string>" in plan


def test_response_jobs_prune_bodies_by_kind(spark, base):
    plan = _plan(crawl.ingest_search_results(spark, base))
    assert "EqualTo(kind,search)" in plan or "In(kind, [search])" in plan


@pytest.mark.parametrize("job", [catalog.batch_browse, sync.classify_changes, sync.sync_catalog,
                                  crawl.audit_page_chain])
def test_no_python_in_hot_paths(spark, base, job):
    plan = _plan(job(spark, base))
    assert not any(node in plan for node in PYTHON_NODES)
