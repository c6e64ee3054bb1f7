"""Rules at their edges: JSON validity, long chains, large pages, late stored rows, folder tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from easel.functions import is_json
from easel.operators import browse, history
from easel.schemas import ARTWORKS_DDL, CHANGES_DDL, RESPONSES_DDL
from easel.sources import tables
from easel.streaming import jobs

#: Made-up bodies and whether they are valid JSON.
BODIES = {
    '{"a": 1}': True, '{"a": 1, "a": 2}': True, "[1, 2]": True, '"text"': True, "null": True, ' {"a": [{}]} ': True,
    '{"a": 1} <html>': False, "{'a': 1}": False, '{"a": 1} {"b": 2}': False, '{"a": 1}, {"b": 2}': False, '{"a": "x\ny"}': False,
    '{"a": 1}}': False, "[1]]": False, '{"a": NaN}': False, "NaN": False, "[-Infinity]": False, '{"a": ': False, "": False, "<html>": False,
}


def test_only_whole_values_are_json(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string").select("body", is_json("body").alias("ok")).collect()
    assert {r["body"]: r["ok"] for r in rows} == BODIES


def test_the_largest_page_number_is_only_past_the_end(spark, sf001):
    requests = spark.createDataFrame([(1, "all", None, 2147483647)], "request_id long, facet string, value string, page int")
    row = browse.batch_browse(tables.artworks(spark, sf001), requests).first()
    assert (row["next"], row["previous"], row["results"]) == (False, True, [])


def _artwork(spark, ddl, **fields):
    columns = spark.createDataFrame([], ddl).schema
    fields["created_at"] = "2000-01-01T00:00:00+00:00"
    fields["present"] = [*fields["present"], "created_at"]
    return spark.createDataFrame([tuple(fields.get(f.name) for f in columns)], columns)


def test_the_stored_row_is_the_first_state(spark):
    old, new = "2020-01-01T00:00:00+00:00", "2021-01-01T00:00:00+00:00"
    stored = _artwork(spark, ARTWORKS_DDL, id="a", seq=500, updated_at=old, title="A", present=["id", "title", "updated_at"])
    change = _artwork(spark, CHANGES_DDL, id="a", seq=100, batch_id="b", updated_at=new, title="B", present=["id", "title", "updated_at"])
    states = {r["version"]: r["seq"] for r in history.catalog_history(stored, change).collect()}
    assert states == {0: 500, 1: 100}


def test_an_update_leaves_fields_it_does_not_carry(spark):
    make = lambda seq, year, present, **f: _artwork(spark, CHANGES_DDL, id="a", seq=seq, batch_id="b", updated_at=f"{year}-01-01T00:00:00+00:00", present=["id", "updated_at", *present], **f)
    changes = make(1, 2001, ["title"], title="A").union(make(2, 2002, ["medium"], medium="oil")).union(make(3, 2003, ["title"], title="A"))
    summary = history.changed_fields_summary(spark.createDataFrame([], ARTWORKS_DDL), changes)
    assert {r["field"]: r["changed"] for r in summary.collect()}["title"] == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_folder_tables(spark, sf001, scratch, parts):
    log = tables.responses(spark, sf001).limit(200)
    log.repartition(parts).write.parquet(f"{scratch}/responses.parquet")
    stream = jobs.stream_fetch_failures(spark, scratch)
    assert stream.agg(F.sum("attempts")).first()[0] == spark.read.schema(RESPONSES_DDL).parquet(f"{scratch}/responses.parquet").dropDuplicates(["fetch_seq", "attempt"]).count()
