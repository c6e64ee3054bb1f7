"""Conversations brought back to a valid order of speakers by the fewest changes.

A valid conversation may open with a system row and then alternates between user and
assistant, ending with the assistant.  Blank rows and repeated ones must go; a row may also be
deleted, be given another speaker, or be preceded by a new empty row, each at a cost.

The cheapest changes follow from cost vectors: what is left to pay from a row on, for each
state of the conversation so far.  Up to a common part only 16 such vectors exist, so
the step over every block of ``BLOCK`` rows from every vector is worked out once, and a
conversation is read from its end by looking up block after block.  Only then are the blocks
opened, each from the vector behind it, to read the changes off in order.

A conversation of any length is cut into runs of ``RUN`` rows that carry one character per
row.  Costs pass from run to run backwards, the state forwards.  Only the digest of the
repaired text, which no hash can compute in parts, reads a conversation's rows in one task; it
keeps none of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.llm.staging import Stages
from easel.operators.ordering import rank_within

RUN = 4096
BLOCK = 3

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1
#: States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The speaker that each state can be followed by, besides a system row at the start.
FOLLOWS = (USER, USER, ASSISTANT, USER)
#: Costs at the end of a conversation: it may be empty or end with the assistant.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: A row's symbol: its speaker (other, system, user, assistant) + 4 * its fault.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
SYMBOLS = 16


def _after(state: int, speaker: int) -> int | None:
    """The state after this speaker, or None where the order forbids it."""
    if speaker and (speaker == FOLLOWS[state] or (state, speaker) == (START, SYSTEM)):
        return speaker
    return None


def _choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(change, cost, next state) for a row: K keep, R another speaker, D delete."""
    fault, speaker = divmod(symbol, 4)
    yield "D", DELETE, state
    if fault < DUPLICATE:
        short = CUT_SHORT if fault == TRUNCATED else 0
        if _after(state, speaker) is not None:
            yield "K", KEEP + short, speaker
        yield "R", REROLE + short, FOLLOWS[state]


def _before(symbol: int, behind: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a row, given those behind it."""
    costs = [min(cost + behind[state] for _, cost, state in _choices(symbol, at)) for at in range(4)]
    for _ in range(3):  # new rows lead on to another state, at most round all of them
        costs = [min(c, INSERT + costs[FOLLOWS[at]]) for at, c in enumerate(costs)]
    return tuple(costs)


class Tables:
    """All cost vectors less their smallest cost, and the steps between them.

    ``step[v, s]`` and ``block[v, b]`` hold the vector before a row or a block of rows with
    symbols s or b, ``plus`` and ``block_plus`` the cost that its smallest part gained.
    """

    def __init__(self) -> None:
        self.vectors = [AT_END]
        self._change: dict[tuple[int, int, int], tuple[str, int]] = {}
        number, step, plus = {AT_END: 0}, [], []
        for vector in self.vectors:  # grows while it is read
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                step.append(number[costs])
                plus.append(least)
        self.step, self.plus = (np.array(x).reshape(-1, SYMBOLS) for x in (step, plus))
        self.block = np.tile(np.arange(len(self.vectors))[:, None], SYMBOLS**BLOCK)
        self.block_plus = np.zeros_like(self.block)
        rows = np.array(list(product(range(SYMBOLS), repeat=BLOCK)))
        for symbol in rows.T[::-1]:
            self.block_plus += self.plus[self.block, symbol]
            self.block = self.step[self.block, symbol].astype(np.uint8)

    def behind(self, symbols: np.ndarray, vector: int) -> tuple[list[int], int, int]:
        """The vectors behind every block of a run, the one before the run, and its cost.

        The first block takes the rows that fill no block of their own.
        """
        odd = len(symbols) % BLOCK
        codes = symbols[odd:].reshape(-1, BLOCK) @ (SYMBOLS ** np.arange(BLOCK - 1, -1, -1))
        found, cost = [], 0
        for code in codes[::-1].tolist():
            found.append(vector)
            cost += int(self.block_plus[vector, code])
            vector = int(self.block[vector, code])
        if odd:
            found.append(vector)
            for symbol in symbols[:odd][::-1].tolist():
                cost += int(self.plus[vector, symbol])
                vector = int(self.step[vector, symbol])
        return found[::-1], vector, cost

    def change(self, symbol: int, behind: int, state: int) -> tuple[str, int]:
        """The cheapest change to one row, given the vector behind it, and the next state."""
        if (symbol, behind, state) not in self._change:
            self._change[symbol, behind, state] = self._cheapest(symbol, self.vectors[behind], state)
        return self._change[symbol, behind, state]

    def _cheapest(self, symbol: int, then: tuple[int, ...], state: int) -> tuple[str, int]:
        here, entry = _before(symbol, then), ""
        while True:
            best = {c: to for c, cost, to in _choices(symbol, state) if cost + then[to] == here[state]}
            if "D" in best or INSERT + here[FOLLOWS[state]] != here[state]:
                change = min(best)
                return entry + (" SUA"[best[change]] if change == "R" else change), best[change]
            state = FOLLOWS[state]
            entry += " sua"[state]

    def changes(self, symbols: np.ndarray, vector: int, state: int, last: bool) -> tuple[list[str], int]:
        """The changes to every row of a run, and the state after it.

        Of equally cheap ones, those come first whose letters (D, I for a new row, K, R) do.
        A row's entry lists u or a for every new row before it, then K, D, or U or A for
        its new speaker; new rows at the end of a conversation follow its last row.
        """
        behind, _, _ = self.behind(symbols, vector)
        out, at = [], 0
        size = len(symbols) % BLOCK or BLOCK
        for vector in behind:
            rows, after = symbols[at : at + size].tolist(), [vector]
            for symbol in rows[:0:-1]:
                after.append(int(self.step[after[-1], symbol]))
            for symbol, then in zip(rows, reversed(after), strict=True):
                entry, state = self.change(symbol, then, state)
                out.append(entry)
            at, size = at + size, BLOCK
        while last and state not in (START, ASSISTANT):
            state = FOLLOWS[state]
            out[-1] += " sua"[state]
        return out, state


def _symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8).astype(np.int64) - 65


def _costs_behind(tables: Tables, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the vector behind every run; a conversation's runs come last one first."""
    conversation, vector = object(), 0
    for batch in batches:
        found = []
        for conv, text in zip(batch["conv_id"].to_pylist(), batch["symbols"].to_pylist(), strict=True):
            last = conv != conversation
            vector = 0 if last else vector
            found.append((vector, last))
            conversation = conv
            _, vector, _ = tables.behind(_symbols(text), vector)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([v for v, _ in found], pa.int32()), pa.array([e for _, e in found], pa.bool_())],
            [*batch.schema.names, "behind", "last"])


def _changes(tables: Tables, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The changes to every row; a conversation's runs come first one first."""
    state = START
    rows: list[tuple[int | None, int, str]] = []

    def batch_of(rows: list[tuple[int | None, int, str]]) -> pa.RecordBatch:
        columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["conv_id", "pos", "change"])

    for batch in batches:
        for conv, run, text, behind, last in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if run == 0:
                state = START
            found, state = tables.changes(_symbols(text), behind, state, last)
            rows += [(conv, run * RUN + i, change) for i, change in enumerate(found)]
            if len(rows) > 10 * RUN:
                yield batch_of(rows)
                rows = []
    if rows:
        yield batch_of(rows)


class _Summary:
    """Counts, changes and repaired text of one conversation, fed row by row."""

    LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

    def __init__(self, conv: int):
        self.conv, self.faults, self.illegal, self.cost = conv, [0] * 4, 0, 0
        self.previous, self.letters, self.hash, self.rows = None, [], hashlib.sha256(), 0

    def _write(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.rows else "") + role + ":" + text).encode())
        self.rows += 1

    def add(self, symbol: int, change: str, role: str, text: str) -> None:
        fault, speaker = divmod(symbol, 4)
        self.faults[fault] += 1
        self.illegal += self.previous is not None and (self.previous, speaker) not in self.LEGAL
        self.previous = speaker
        for c in change:
            if c in "ua":
                self.cost += INSERT
                self._write("user" if c == "u" else "assistant", "")
            elif c == "D":
                self.cost += DELETE
            else:
                self.cost += (KEEP if c == "K" else REROLE) + (CUT_SHORT if fault == TRUNCATED else 0)
                self._write({"K": role, "U": "user", "A": "assistant"}[c], text)
        self.letters.append(change.translate(str.maketrans("uaUA", "IIRR")))

    def result(self) -> tuple:
        return (self.conv, self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal, self.cost,
                "".join(self.letters), self.hash.hexdigest())


REPORT = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from its rows in order."""
    names = [f.split()[0] for f in REPORT.split(", ")]
    types = [pa.int64()] * 6 + [pa.string()] * 2

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    now = None
    for batch in batches:
        done = []
        columns = [batch[c].to_pylist() for c in ("conv_id", "symbol", "change", "role", "text")]
        for conv, symbol, change, role, text in zip(*columns, strict=True):
            if now is None or conv != now.conv:
                if now is not None:
                    done.append(now.result())
                now = _Summary(conv)
            now.add(symbol, change, role, text)
        if done:
            yield rows(done)
    if now is not None:
        yield rows([now.result()])


def _symbol(first: Column) -> Column:
    """A row's speaker and its first fault."""
    solid = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(solid == "", BLANK).when(~first, DUPLICATE).when(~solid.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    speaker = F.position(F.left("role", F.lit(1)), F.lit("sua"))
    return (F.when(F.col("role") == "", 0).otherwise(speaker) + 4 * fault).cast("int")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``rows``: conv_id (long), turn, role, text; more columns are ignored.  A conversation's
    rows stand in the order of turn, null first, then role and text.  A null role or text
    counts as one space, a null conv_id as a conversation of its own.

    Returns conv_id; gaps (turns missing between the lowest and the highest); blank, duplicate
    and truncated (rows whose first fault this is); illegal (neighbours in a wrong order); cost;
    audit, the repair's letters in order (Keep, Rerole, Delete, Insert), the first in ASCII
    order of the cheapest; and repaired_sha256, over the repaired ``role:text`` lines.
    """
    stages, tables = Stages(rows.sparkSession, "conversations"), Tables()
    text = lambda c: F.coalesce(F.col(c), F.lit(" "))
    known = rows.select("conv_id", "turn", text("role").alias("role"), text("text").alias("text"))
    known = known.withColumns({"start": F.left("text", F.lit(64)), "digest": F.sha2("text", 256)})
    ranked = rank_within(known, ["conv_id"], ["turn", "role", "start", "digest"], out="pos").drop("start")

    first = ranked.groupBy("conv_id", "role", "digest").agg(F.min("pos").alias("pos")).select(
        F.col("conv_id").alias("_conv"), F.col("pos").alias("_pos"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("pos") == F.col("_pos"))
    marked = stages.save(ranked.join(first, same, "left").select(
        "conv_id", "pos", "turn", "role", "text", _symbol(F.col("_pos").isNotNull()).alias("symbol")))

    runs = marked.groupBy("conv_id", F.floor(F.col("pos") / RUN).alias("run")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "symbol"))).alias("of"))
    runs = runs.select("conv_id", "run", F.array_join(F.transform("of", lambda r: F.char(r["symbol"] + 65)), "").alias("symbols"))
    layout = "conv_id long, run long, symbols string"
    behind = runs.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("run")).mapInArrow(
        partial(_costs_behind, tables), f"{layout}, behind int, last boolean")
    changes = behind.repartition("conv_id").sortWithinPartitions("conv_id", "run").mapInArrow(
        partial(_changes, tables), "conv_id long, pos long, change string").select(F.col("conv_id").alias("_conv"), F.col("pos").alias("_pos"), "change")

    repaired = marked.join(changes, same).select("conv_id", "pos", "symbol", "change", "role", "text")
    report = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "pos").mapInArrow(_report, REPORT)
    turns = marked.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("_conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    return report.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", *report.columns[1:])
