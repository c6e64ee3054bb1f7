"""Row-by-row reference folds of the upsert rules, used to check the Spark jobs."""

from __future__ import annotations

import re
from datetime import datetime

FIELDS = ["id", "slug", "title", "category", "medium", "date", "additional_information",
          "dimensions", "_links", "created_at", "updated_at"]
INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}|[+-]\d{4})$")


def instant(text):
    if text is None or not INSTANT.match(text):
        return None
    try:
        return datetime.strptime(text.replace("Z", "+00:00"), "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None


def reason(v):
    if v["id"] is None:
        return "missing_id"
    if v["updated_at"] is None:
        return "missing_updated_at"
    if instant(v["updated_at"]) is None:
        return "bad_updated_at"
    if v["created_at"] is None:
        return "missing_created_at"
    if instant(v["created_at"]) is None:
        return "bad_created_at"
    return None


def fold(stored_rows, version_rows):
    """Apply versions in seq order; returns (snapshot rows by seq, label by seq)."""
    rows = {r["seq"]: dict(r) for r in stored_rows}
    base = {}
    for r in sorted(stored_rows, key=lambda r: r["seq"]):
        base.setdefault(r["id"], r["seq"])
    current = {i: instant(rows[s]["updated_at"]) for i, s in base.items()}
    versions = {v["seq"]: v for v in version_rows}
    labels = {}
    seen = {}
    for seq in sorted(versions):
        v = versions[seq]
        if reason(v) is not None:
            labels[seq] = "reject"
            continue
        ts = instant(v["updated_at"])
        vid = v["id"]
        prior = [t for t in (current.get(vid), seen.get(vid)) if t is not None]
        cur = max(prior) if prior else None
        if cur is None:
            labels[seq] = "insert"
        elif ts > cur:
            labels[seq] = "update"
        elif ts == cur:
            labels[seq] = "same"
        else:
            labels[seq] = "stale"
        seen[vid] = ts if seen.get(vid) is None else max(seen[vid], ts)
        if labels[seq] not in ("insert", "update"):
            continue
        if vid in base:
            row = rows[base[vid]]
        elif vid in {r["id"] for r in rows.values() if r.get("_inserted")}:
            row = next(r for r in rows.values() if r.get("_inserted") and r["id"] == vid)
        else:
            row = {f: None for f in FIELDS}
            row.update(id=vid, seq=seq, artists=None, extra=None, present=[], _inserted=True)
            rows[seq] = row
        for k in v["present"]:
            if k in FIELDS:
                row[k] = v[k]
        row["present"] = sorted(set(row["present"] or []) | set(v["present"]))
    for r in rows.values():
        r.pop("_inserted", None)
    return rows, labels
