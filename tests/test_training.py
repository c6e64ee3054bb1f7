"""Training rows and the discovery work list on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

from easel.operators import training
from easel.schemas import ARTWORKS_DDL, CHANGES_DDL, INTERACTIONS_DDL, struct_type

API = "https://api.example.invalid/api"


def _table(spark, ddl, rows):
    schema = struct_type(ddl)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_actions_see_only_what_was_known(spark):
    day = lambda n: f"2024-01-{n:02d}T00:00:00Z"
    at = lambda n: dt.datetime(2024, 1, n)
    stored = [{"id": "a", "seq": 1, "updated_at": day(5), "category": "Painting", "medium": "Oil", "artists": [{"id": "x"}, {"id": None}, {"id": "x"}], "present": []},
              {"id": "a", "seq": 2, "updated_at": day(1), "category": "Copy", "present": []},
              {"id": "b", "seq": 3, "updated_at": "yesterday", "category": "Print", "present": []}]
    version = lambda seq, i, n, **carried: {"seq": seq, "batch_id": "s", "id": i, "created_at": day(1), "updated_at": day(n), "present": sorted(carried), **carried}
    changes = [version(10, "a", 10, medium="Ink"), version(11, "a", 8, medium="Late"), version(12, "a", 12, category=None), version(13, "b", 9, medium="Wood"), version(14, "new", 7, medium="Clay")]
    seen = [(1, "a", 4), (2, "a", 5), (3, "a", 9), (4, "a", 10), (5, "a", 20), (6, "b", 1), (7, "b", 9), (8, "new", 6), (9, "new", 7), (10, None, 9), (11, "gone", 9), (5, "a", 20)]
    actions = [{"interaction_id": n, "user_id": 1, "artwork_id": i, "action": "view", "ts": at(d)} for n, i, d in seen]
    found = training.interaction_features(_table(spark, ARTWORKS_DDL, stored), _table(spark, CHANGES_DDL, changes), _table(spark, INTERACTIONS_DDL, actions))
    credits = ["x", None, "x"]
    assert {r.interaction_id: tuple(r)[5:] for r in found.collect()} == {
        1: (None,) * 4, 2: (0, "Painting", "Oil", credits), 3: (0, "Painting", "Oil", credits), 4: (1, "Painting", "Ink", credits), 5: (2, None, "Ink", credits),
        6: (0, "Print", None, None), 7: (1, "Print", "Wood", None), 8: (None,) * 4, 9: (0, None, "Clay", None), 10: (None,) * 4, 11: (None,) * 4}
    assert found.count() == 11
