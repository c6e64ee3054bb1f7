"""A Merkle manifest of a dataset: one digest that stands for every row, and proofs by row.

Rows are leaves.  Per group, every ``WIDTH`` neighbouring nodes become their parent, level
by level, until one node is left, the group's root; the group roots, in group order, become
the dataset's root in the same way.  A parent's digest is the SHA-256 of its children's
digests as hexadecimal text, one after another.

The tree is built in blocks of neighbouring nodes, each in one call, so a group may hold any
share of the rows.  Only a block's own root goes on to the next round.  A parent keeps a copy
of its hash state from before each child.  To see what the root becomes with another leaf,
``fold`` resumes those states with the new digest and the siblings to its right; nothing on
the left is hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.llm.staging import Stages
from easel.operators.ordering import rank_within

WIDTH = 3
#: Levels of the tree that one block holds.
LEVELS = 7
BLOCK = WIDTH**LEVELS

PATH = "left array<string>, right array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its byte length, a colon and its text; null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """The tree over neighbouring nodes, with every parent's hash states and digests.

    ``alone`` says that the group has no other block; the tree then ends with its root.
    Otherwise it has all levels, and a node without neighbours still gets a parent.
    """

    def __init__(self, digests: Sequence[str], alone: bool):
        self.levels = [list(digests)]
        self.states: list[list] = []
        while len(self.levels) <= LEVELS and not (alone and len(self.levels[-1]) == 1):
            below, above, states = self.levels[-1], [], []
            for at in range(0, len(below), WIDTH):
                state = hashlib.sha256()
                for digest in below[at : at + WIDTH]:
                    states.append(state.copy())
                    state.update(digest.encode())
                above.append(state.hexdigest())
            self.levels.append(above)
            self.states.append(states)

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, at: int) -> tuple[list[str], list[str]]:
        """Per level, the digests to the left and to the right of the path from leaf ``at``."""
        left, right = [], []
        for level in self.levels[: len(self.states)]:
            start = at - at % WIDTH
            left.append("".join(level[start:at]))
            right.append("".join(level[at + 1 : start + WIDTH]))
            at //= WIDTH
        return left, right

    def fold(self, at: int, digest: str) -> str:
        """This block's root if leaf ``at`` had this digest."""
        for level, states in zip(self.levels, self.states, strict=False):
            state = states[at].copy()
            state.update((digest + "".join(level[at + 1 : at - at % WIDTH + WIDTH])).encode())
            digest = state.hexdigest()
            at //= WIDTH
        return digest


def _block(nodes: pa.Table) -> tuple[Block, pa.Table]:
    nodes = nodes.sort_by("pos")
    alone = nodes["pos"][0].as_py() == 0 and len(nodes) < BLOCK
    return Block(nodes["digest"].to_pylist(), alone), nodes


def _roots(nodes: DataFrame) -> DataFrame:
    """The root of every block, as a node of the next round."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, _ = _block(table)
        return pa.table({"part": [key[0].as_py()], "pos": [key[1].as_py()], "digest": [block.root]})

    blocks = nodes.select("part", "pos", "digest", _of_block("pos").alias("block")).groupBy("part", "block")
    return blocks.applyInArrow(run, "part string, pos long, digest string")


def _of_block(pos: str) -> Column:
    return F.floor(F.col(pos) / BLOCK)


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Every node's siblings up to the root; ``above`` holds those of the blocks' roots."""

    def run(table: pa.Table, up: pa.Table) -> pa.Table:
        block, table = _block(table)
        head = up.to_pylist()[0]
        found = [block.siblings(i) for i in range(len(table))]
        return pa.table({
            "part": table["part"], "pos": table["pos"], "digest": table["digest"],
            "left": pa.array([a + head["left"] for a, _ in found], pa.list_(pa.string())),
            "right": pa.array([b + head["right"] for _, b in found], pa.list_(pa.string())),
            "subroot": [head["subroot"]] * len(table), "root": [head["root"]] * len(table),
        })

    return _with_blocks(nodes, above).applyInArrow(run, f"part string, pos long, digest string, {PATH}, subroot string, root string")


def _with_blocks(nodes: DataFrame, above: DataFrame):
    left = nodes.withColumn("block", _of_block("pos")).groupBy("part", "block")
    return left.cogroup(above.withColumn("block", F.col("pos")).groupBy("part", "block"))


def _folded(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Every leaf's proof and the root that its present digest leads to."""

    def run(table: pa.Table, up: pa.Table) -> pa.Table:
        block, table = _block(table)
        head = up.to_pylist()[0]
        over = "".join(a + b for a, b in zip(head["left"], head["right"], strict=True))
        states = [(hashlib.sha256(a.encode()), b.encode()) for a, b in zip(head["left"], head["right"], strict=True)]
        proofs, folded = [], []
        for i, now in enumerate(table["now"].to_pylist()):
            left, right = block.siblings(i)
            proofs.append(hashlib.sha256(("".join(a + b for a, b in zip(left, right, strict=True)) + over).encode()).hexdigest())
            digest = block.fold(i, now)
            for before, after in states:
                state = before.copy()
                state.update(digest.encode() + after)
                digest = state.hexdigest()
            folded.append(digest)
        return pa.table({
            "row_id": table["row_id"], "leaf": table["digest"], "subroot": [head["subroot"]] * len(table),
            "root": [head["root"]] * len(table), "proof_sha256": proofs, "folded_root": folded,
        })

    return _with_blocks(leaves, above).applyInArrow(
        run, "row_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")


def _climb(stages: Stages, nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every round, up to one node for each part."""
    rounds = [nodes]
    while rounds[-1].agg(F.max("pos")).first()[0]:
        rounds.append(stages.save(_roots(rounds[-1])))
    return rounds


def manifest(leaves: DataFrame) -> DataFrame:
    """Roots, proof and present state of every row.

    ``leaves``: ``group`` (text, may be null), ``row_id`` (long, orders a group's rows; may be
    null or repeat, equal ids then stand in the order of their digests), ``leaf`` (the row's
    digest when the manifest was made) and ``now`` (its digest today).  More columns are
    ignored; an empty table gives an empty result.

    Returns row_id, leaf, subroot (the group's root), root, proof_sha256 (the digest of the
    path's siblings, from the leaf up, each level from left to right) and folded_root, which
    equals root only if ``now`` equals ``leaf``.  Groups stand in the order of their names'
    bytes, null first.
    """
    stages = Stages(leaves.sparkSession, "manifest")
    part = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    rows = leaves.select(part.alias("part"), "row_id", F.col("leaf").alias("digest"), "now")
    ranked = stages.save(rank_within(rows, ["part"], ["row_id", "digest", "now"], out="pos"))
    by_group = _climb(stages, ranked)

    subroots = rank_within(by_group[-1].select(F.lit("").alias("all"), "part", "digest"), ["all"], ["part"], out="pos")
    subroots = stages.save(subroots.select("part", "digest", "pos"))
    by_root = _climb(stages, subroots.select(F.lit("").alias("part"), "pos", "digest"))

    none = F.array().cast("array<string>")
    paths = by_root[-1].select("part", "pos", none.alias("left"), none.alias("right"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(by_root[:-1]):
        paths = _paths(nodes, paths)
    heads = subroots.join(paths.drop("part", "digest"), "pos").select(
        "part", F.lit(0).cast("long").alias("pos"), "left", "right", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(by_group[1:-1]):
        heads = _paths(nodes, heads)
    return _folded(ranked, heads)
