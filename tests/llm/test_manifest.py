"""Manifests against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from easel.llm import manifest as m


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def path(tree: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    out = []
    for level in tree[:-1]:
        start = at - at % 3
        out.append((level[start:at], level[at + 1 : start + 3]))
        at //= 3
    return out


def expected(rows: list[tuple]) -> set[tuple]:
    groups = sorted({g for g, *_ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    of = {g: sorted([r[1:] for r in rows if r[0] == g], key=lambda r: (r[0] is not None, r)) for g in groups}
    trees = {g: levels([leaf for _, leaf, _ in of[g]]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    out = set()
    for j, g in enumerate(groups):
        for i, (row_id, leaf, now) in enumerate(of[g]):
            steps = path(trees[g], i) + path(top, j)
            for left, right in steps:
                now = digest(*left, now, *right)
            out.add((row_id, leaf, trees[g][-1][0], top[-1][0], digest(*[d for a, b in steps for d in a + b]), now))
    return out


@pytest.mark.parametrize("depth", [1, 2, 7])
def test_manifest_equals_plain_tree(spark, monkeypatch, depth):
    monkeypatch.setattr(m, "LEVELS", depth)
    monkeypatch.setattr(m, "BLOCK", m.WIDTH**depth)
    sizes = {None: 1, "": 3, "a": 28, "é": 2, "z": 9, "B": 10}
    rows = [(g, i * 7 % 100, digest(str(g), str(i)), digest(str(g), str(i - i % 4))) for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "group string, row_id long, leaf string, now string")
    found = m.manifest(leaves)
    assert {tuple(r) for r in found.collect()} == expected(rows)
    changed = {(g, r) for g, r, leaf, now in rows if leaf != now}
    assert found.where("folded_root <> root").count() == len(changed) > 0


def test_repeated_and_missing_ids(spark):
    rows = [("g", None, "aa", "aa"), ("g", 5, "cc", "cc"), ("g", 5, "bb", "bb"), ("g", 5, "bb", "bb")]
    leaves = spark.createDataFrame([(*r, 1) for r in rows], "group string, row_id long, leaf string, now string, root int")
    found = m.manifest(leaves).collect()
    assert len(found) == 4 and {r.folded_root for r in found} == {r.root for r in found}
    assert {r.root for r in found} == {digest(digest("aa", "bb", "bb"), digest("cc"))}


def test_one_leaf_and_none(spark):
    layout = "group string, row_id long, leaf string, now string"
    assert m.manifest(spark.createDataFrame([], layout)).collect() == []
    row = m.manifest(spark.createDataFrame([(None, 1, "aa", "bb")], layout)).first()
    assert (row.root, row.subroot, row.folded_root, row.proof_sha256) == ("aa", "aa", "bb", digest(""))


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(7, None, "é", "-")], "a long, b string, c string, d string")
    assert row.select(m.row_digest(*[row[c] for c in "abcd"])).first()[0] == digest("1:7", "-", "2:é", "1:-")
