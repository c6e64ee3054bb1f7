"""A plain-Python reading of the response log, to check the Spark jobs against."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from urllib.parse import unquote

import pyarrow.parquet as pq


def load(path):
    rows = {}
    for r in pq.read_table(path).to_pylist():
        rows.setdefault((r["fetch_seq"], r["attempt"]), r)
    return list(rows.values())


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def requests(rows):
    """fetch_seq -> dict(run_id, kind, url, attempts, used, body, parsed, ok)."""
    by = defaultdict(list)
    for r in rows:
        by[r["fetch_seq"]].append(r)
    out = {}
    for seq, attempts in by.items():
        good = sorted((a for a in attempts if a["status"] == 200 and 1 <= a["attempt"] <= 3), key=lambda a: a["attempt"])
        first = attempts[0]
        body = good[0]["body"] if good else None
        out[seq] = dict(run_id=first["run_id"], kind=first["kind"], url=first["url"],
                        attempts=len({a["attempt"] for a in attempts}), ok=bool(good),
                        used=good[0]["attempt"] if good else None, body=body,
                        parsed=parse(body) if good else None, parses=good and parse(body) is not None)
    return out


def dig(obj, *path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return None
        obj = obj[p]
    return obj


def param(url, name):
    m = re.search(rf"[?&]{name}=([^&#]*)", url)
    return unquote(m.group(1)) if m else None


def similar_seed(url):
    m = re.search(r"/artworks/([^/?#]+)/similar", url)
    return m.group(1) if m else param(url, "similar_to_artwork_id")


def last_segment(href):
    return None if href is None else href.rsplit("/", 1)[-1]
