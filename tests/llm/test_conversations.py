"""Conversation repair against a search over all ways to repair.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from easel.llm import conversations as c

SPACE = " \t\n\x0b\x0c\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows: list[tuple]) -> tuple:
    """Faults, cost, changes and digest, by trying changes in the order of cost and letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        stays = i < len(rows) and faults[i] in ("", "truncated")
        short = int(stays and faults[i] == "truncated")
        for k in "ua":
            if k in NEXT[last]:
                heapq.heappush(heap, (cost + 2, audit + "I", i, k, (*out, NAMES[k] + ":")))
                if stays:
                    heapq.heappush(heap, (cost + 2 + short, audit + "R", i + 1, k, (*out, NAMES[k] + ":" + rows[i][2])))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            k = rows[i][1][:1]
            if stays and k and k in NEXT[last]:
                heapq.heappush(heap, (cost + short, audit + "K", i + 1, k, (*out, rows[i][1] + ":" + rows[i][2])))


def invented(seed: int, conversations: int, rows: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant", "system", "tool", "", " "]
    texts = ["Yes.", "No!", "cut of", "", " \n", "Why? \t", "ünd", *[f"Answer {i}." for i in range(rows * 2)]]
    return [
        (conv, None if rng.random() < 0.05 else turn + 3 * (rng.random() < 0.1), rng.choices(roles, [9, 9, 3, 1, 1, 1])[0], rng.choice(texts))
        for conv in range(conversations) for turn in range(rng.randint(1, rows))
    ]


@pytest.mark.parametrize("run,conversations,rows", [(4096, 150, 9), (5, 40, 40)])
def test_repair_equals_search(spark, monkeypatch, run, conversations, rows):
    monkeypatch.setattr(c, "RUN", run)
    made = invented(run, conversations, rows)
    found = c.repair_conversations(spark.createDataFrame([(*r, "x") for r in made], "conv_id long, turn long, role string, text string, pos string"))
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    for conv in range(conversations):
        of = sorted([r[1:] for r in made if r[0] == conv], key=lambda r: (r[0] is not None, r))
        assert got[conv] == cheapest(of), of


def test_nulls_and_empty_table(spark):
    layout = "conv_id long, turn long, role string, text string"
    assert c.repair_conversations(spark.createDataFrame([], layout)).collect() == []
    row = c.repair_conversations(spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi.")], layout)).first()
    assert (row.conv_id, row.gaps, row.blank, row.audit, row.cost) == (None, 0, 1, "DKI", 5)


def test_long_text(spark):
    text = "word " * 400_000 + "."
    row = c.repair_conversations(spark.createDataFrame([(1, 0, "user", text)], "conv_id long, turn long, role string, text string")).first()
    assert (row.audit, row.cost, row.repaired_sha256) == ("KI", 2, hashlib.sha256(f"user:{text}\nassistant:".encode()).hexdigest())
