"""A backlog of many files is worked through once; files that land later are added to it."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from easel.schemas import ARTWORKS_DDL, CHANGES_DDL, INTERACTIONS_DDL, RESPONSES_DDL
from easel.streaming import jobs


def _interaction(i: int) -> dict:
    return {"interaction_id": i, "user_id": i, "artwork_id": "a", "action": "view", "ts": dt.datetime(2024, 1, 1 + i)}


STAMPS = {"created_at": "2024-01-01T00:00:00+00:00", "updated_at": "2024-01-02T00:00:00+00:00"}


def _version(i: int) -> dict:
    return {"seq": i + 1, "batch_id": f"sync-{i}", "id": f"w{i}", "present": ["id", *STAMPS], **STAMPS}


def _response(i: int) -> dict:
    page = {"_embedded": {"artworks": [{"id": f"w{i}", **STAMPS}]}}
    return {"run_id": f"r{i}", "fetch_seq": i + 1, "kind": "artworks", "url": "https://api.example.invalid/api/artworks",
            "attempt": 1, "status": 200, "body": json.dumps(page), "fetched_at": dt.datetime(2024, 1, 1, i)}


# Made-up rows, each of which gives one row of the result.
CASES = [
    (jobs.stream_trending_artworks, "user_interactions", INTERACTIONS_DDL, _interaction),
    (jobs.stream_classify_changes, "artwork_changes", CHANGES_DDL, _version),
    (jobs.stream_sync_summary, "artwork_changes", CHANGES_DDL, _version),
    (jobs.stream_upsert_changes, "artwork_changes", CHANGES_DDL, _version),
    (jobs.sync_stream, "responses", RESPONSES_DDL, _response),
    (jobs.stream_load_catalog, "responses", RESPONSES_DDL, _response),
    (jobs.stream_run_audit, "responses", RESPONSES_DDL, _response),
    (jobs.stream_fetch_failures, "responses", RESPONSES_DDL, _response),
]


@pytest.mark.parametrize("job, table, schema, row", CASES, ids=[c[0].__name__ for c in CASES])
def test_a_backlog_is_one_micro_batch(spark, scratch, job, table, schema, row):
    spark.createDataFrame([], ARTWORKS_DDL).write.parquet(f"{scratch}/artworks.parquet")

    def land(numbers: range) -> None:
        for i in numbers:
            spark.createDataFrame([row(i)], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")

    def batches() -> list[str]:
        return sorted(name for name in os.listdir(f"{scratch}/out/checkpoint/commits") if name.isdigit())

    land(range(3))
    assert job(spark, scratch, f"{scratch}/out").count() == 3
    assert batches() == ["0"]
    land(range(3, 5))
    assert job(spark, scratch, f"{scratch}/out").count() == 5
    assert batches() == ["0", "1"]


@pytest.mark.parametrize("job", [jobs.stream_classify_changes, jobs.stream_sync_summary])
def test_labels_land_only_the_columns_they_need(spark, scratch, job):
    spark.createDataFrame([], ARTWORKS_DDL).write.parquet(f"{scratch}/artworks.parquet")
    spark.createDataFrame([_version(1)], CHANGES_DDL).write.parquet(f"{scratch}/artwork_changes.parquet")
    assert job(spark, scratch, f"{scratch}/out").count() == 1
    landed = spark.read.parquet(f"{scratch}/out/landed/*")
    assert set(landed.columns) == {"seq", "batch_id", "id", "created_at", "updated_at", "_bucket"}
