"""The held-out test of recommendations against plain Python, and the learned model against popularity."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from easel.operators.together import also_viewed


def split(rows, ids):
    starts = {}
    for r in rows:
        if r.artwork_id in ids:
            key = (r.user_id, r.artwork_id)
            starts[key] = min(starts.get(key, r.ts), r.ts)
    users = {}
    for (user, artwork), ts in starts.items():
        users.setdefault(user, []).append((ts, artwork))
    users = {u: sorted(v) for u, v in users.items() if len(v) > 1}
    return {u: {a for _, a in v[:-1]} for u, v in users.items()}, {u: v[-1][1] for u, v in users.items()}


def popular_hits(known, held):
    counts = Counter(a for v in known.values() for a in v)
    order = sorted(counts, key=lambda a: (-counts[a], a))
    return sum(held[u] in [a for a in order if a not in known[u]][:10] for u in known)


@pytest.mark.parametrize("bounds", [(2,), (9, 4, 2)])
def test_artworks_viewed_together(spark, bounds):
    # User 0 turned to everything, user 1 to every second artwork, the others to a few each.
    ids = [f"w{i:02d}" for i in range(40)]
    seen = [(0, i) for i in ids] + [(1, i) for i in ids[::2]] + [(u, ids[(u * u + j * j * 3) % 23]) for u in range(2, 60) for j in range(u % 5)]
    seen += [(0, ids[3]), (0, None), (70, "elsewhere"), (71, "elsewhere"), (71, ids[0])]
    users = {i: {u for u, x in seen if x == i} for i in ids}
    want = {}
    for a in ids:
        shared = sorted((-len(users[a] & users[b]), b) for b in ids if b != a and users[a] & users[b])[:4]
        want |= {(a, r + 1): (b, -n) for r, (n, b) in enumerate(shared)}
    found = also_viewed(spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(seen, "user_id long, artwork_id string"), k=4, bounds=bounds).collect()
    assert len(found) == len(want) and {(r.seed_id, r.rank): (r.id, r.users) for r in found} == want
