"""The upsert, its labels and its history against a row-by-row fold of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from easel.operators import changes as ch
from easel.operators import history
from easel.schemas import CHANGES_DDL, struct_type
from easel.sources import tables
from tests.folds import FIELDS, fold, instant


def _plain(v):
    if isinstance(v, Row):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def _rows(df):
    return [{k: _plain(v) for k, v in r.asDict().items()} for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    catalog, changes = tables.artworks(spark, base), tables.artwork_changes(spark, base)
    expected, labels = fold(_rows(catalog), _rows(changes))
    return catalog, changes, expected, labels


def test_labels_match_fold(feed):
    catalog, changes, _, labels = feed
    got = {r.seq: r.label for r in ch.classify_changes(catalog, changes).collect()}
    assert got == labels


def test_snapshot_matches_fold(feed):
    catalog, changes, expected, _ = feed
    snapshot, _ = ch.upsert_catalog(catalog, changes)
    got = {r["seq"]: r for r in _rows(snapshot)}
    assert set(got) == set(expected)
    for seq, row in expected.items():
        for f in FIELDS + ["artists", "extra", "present"]:
            assert got[seq][f] == row[f], (seq, f)


def test_rerun_changes_nothing(feed, spark):
    catalog, changes, _, _ = feed
    once, _ = ch.upsert_catalog(catalog, changes)
    once = spark.createDataFrame(once.collect(), catalog.schema)
    twice, _ = ch.upsert_catalog(once, changes)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_history_follows_accepted_states(feed):
    catalog, changes, _, labels = feed
    rows = history.catalog_history(catalog, changes).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    for states in by_id.values():
        states.sort(key=lambda r: r.version)
        assert [s.version for s in states] == list(range(len(states)))
        assert [s.seq for s in states] == sorted(s.seq for s in states)
        for a, b in zip(states, states[1:]):
            assert a.valid_to == b.valid_from
        assert states[-1].valid_to is None
    accepted = sum(1 for lab in labels.values() if lab in ("insert", "update"))
    stored_ids = {r.id for r in catalog.select("id").distinct().collect()}
    assert len(rows) == accepted + len(stored_ids)


def test_reject_reasons(spark):
    schema = struct_type(CHANGES_DDL)
    base = {f.name: None for f in schema.fields}
    # Made-up versions covering each rejection reason, in order of precedence.
    made_up = [
        dict(base, seq=1, batch_id="b", id=None, created_at="2024-01-01T00:00:00Z", updated_at="2024-01-01T00:00:00Z", present=[]),
        dict(base, seq=2, batch_id="b", id="x", created_at="2024-01-01T00:00:00Z", updated_at=None, present=[]),
        dict(base, seq=3, batch_id="b", id="x", created_at="2024-01-01T00:00:00Z", updated_at="2024-01-01 00:00:00", present=[]),
        dict(base, seq=4, batch_id="b", id="x", created_at=None, updated_at="2024-01-01T00:00:00+0100", present=[]),
        dict(base, seq=5, batch_id="b", id="x", created_at="2024-01-01T00:00:00.5Z", updated_at="2024-01-01T00:00:00-05:00", present=[]),
        dict(base, seq=6, batch_id="b", id="x", created_at="2024-01-01T00:00:00Z", updated_at="2024-01-01T00:00:00Z", present=[]),
        dict(base, seq=6, batch_id="b", id="x", created_at="2024-01-01T00:00:00Z", updated_at="2024-01-01T00:00:00Z", present=[]),
    ]
    df = spark.createDataFrame(made_up, schema)
    got = {r.seq: r.reason for r in ch.reject_bad_versions(df).collect()}
    assert got == {1: "missing_id", 2: "missing_updated_at", 3: "bad_updated_at", 4: "missing_created_at",
                   5: "bad_created_at"}
    assert instant("2024-01-01T00:00:00+0100") is not None


def test_changed_fields_match_fold(feed):
    catalog, changes, _, labels = feed
    from tests.folds import fold as run_fold

    stored = _rows(catalog)
    versions = {v["seq"]: v for v in _rows(changes)}
    carried, changed = {}, {}
    # Replay the fold one accepted version at a time, comparing each update with the
    # state just before it.
    accepted = [s for s in sorted(versions) if labels[s] in ("insert", "update")]
    state, _ = run_fold(stored, [])
    by_id = {}
    for r in sorted(state.values(), key=lambda r: r["seq"]):
        by_id.setdefault(r["id"], r)
    for s in accepted:
        v = versions[s]
        row = by_id.get(v["id"])
        if labels[s] == "update":
            for k in v["present"]:
                if k in ("id", "created_at", "updated_at"):
                    continue
                carried[k] = carried.get(k, 0) + 1
                changed[k] = changed.get(k, 0) + (row is None or row.get(k) != v[k])
        if row is None:
            row = {f: None for f in FIELDS}
            by_id[v["id"]] = row
        for k in v["present"]:
            row[k] = v[k]
    got = {r.field: (r.carried, r.changed) for r in history.changed_fields_summary(catalog, changes).collect()}
    assert got == {k: (carried[k], changed[k]) for k in carried}


def test_upsert_rules_on_made_up_versions(spark):
    from easel.schemas import ARTWORKS_DDL

    def day(d):
        return f"2024-01-0{d}T00:00:00Z"

    cat_schema = struct_type(ARTWORKS_DDL)
    chg_schema = struct_type(CHANGES_DDL)
    blank_c = {f.name: None for f in cat_schema.fields}
    blank_v = {f.name: None for f in chg_schema.fields}
    # Made-up catalogue: every id but u4 stored at day 2 with title A and medium M.
    stored = [dict(blank_c, id=i, seq=n, title="A", medium="M", created_at=day(1), updated_at=day(2),
                   present=["created_at", "id", "medium", "title", "updated_at"])
              for n, i in enumerate(["u1", "u2", "u3", "u5", "u6", "u7"], 1)]
    versions = []

    def version(i, d, **fields):
        seq = 100 + len(versions)
        keys = ["id", "created_at", "updated_at", *fields]
        versions.append(dict(blank_v, seq=seq, batch_id="b", id=i, created_at=day(1), updated_at=day(d),
                             present=keys, **fields))

    version("u1", 3, title="B")
    version("u2", 2, title="B")
    version("u3", 1, title="B")
    version("u4", 1, title="B")
    version("u4", 1, title="C")
    version("u5", 3, medium=None)
    version("u6", 3, medium="N")
    version("u6", 5, title="C")
    version("u6", 4, medium="O")
    snapshot, rejects = ch.upsert_catalog(spark.createDataFrame(stored, cat_schema),
                                          spark.createDataFrame(versions, chg_schema))
    got = {r.id: (r.updated_at[8:10], r.title, r.medium) for r in snapshot.collect()}
    assert got == {
        "u1": ("03", "B", "M"), "u2": ("02", "A", "M"), "u3": ("02", "A", "M"), "u4": ("01", "B", None),
        "u5": ("03", "A", None), "u6": ("05", "C", "N"), "u7": ("02", "A", "M"),
    }
    assert rejects.count() == 0


def test_sync_job_writes_snapshot_and_quarantine(spark, data_root, scratch):
    import os

    from easel.plans import sync as sync_job

    base = os.path.join(data_root, "odd")
    catalog, changes = tables.artworks(spark, base), tables.artwork_changes(spark, base)
    out = os.path.join(scratch, "sync")
    written = sync_job.sync_catalog(spark, base, out=out)
    expected, _ = ch.upsert_catalog(catalog, changes)
    assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, ch.reject_bad_versions(changes).collect()))
