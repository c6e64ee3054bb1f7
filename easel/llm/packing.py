"""Packing documents into fixed-length training sequences: shortest pack first.

Texts become token ids, closed by an end id, and are cut into pieces of at most one
sequence.  Only the histogram of piece lengths goes to the driver: at most ``length``
numbers, however many documents there are.  There the lengths are placed longest first;
each goes to the packs that are shortest so far, provided it still fits, and equal packs
are handled as one pattern with a count.  Each pattern then says which ranks of each
length it takes, and the pieces find their sequence by their own rank.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from easel.llm.staging import Stages
from easel.llm.words import by_size
from easel.session import table_path

END = 1
#: Where byte-level tokenizers cut a text before they merge bytes.
UNITS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns (number of packs, lengths in each) for a histogram of lengths.

    Longest first; each length joins the shortest packs that have room, else opens packs.
    """
    packs: list[tuple[int, int, tuple[int, ...], int]] = []  # filled, order, lengths, packs
    order = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if packs and packs[0][0] + length <= size:
                filled, _, lengths, n = heapq.heappop(packs)
                if n > left:
                    heapq.heappush(packs, (filled, order := order + 1, lengths, n - left))
                n = min(n, left)
            else:
                filled, lengths, n = 0, (), max(1, -(-left // max(1, size // length)))
            heapq.heappush(packs, (filled + length, order := order + 1, (*lengths, length), n))
            left -= n
    return [(n, lengths) for _, _, lengths, n in packs]


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Tokens by id, if the file is a plain byte-level vocabulary with ids in order of merging."""
    cut, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if spec.get("normalizer") or model["type"] != "BPE" or cut != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": cut.get("trim_offsets"), "use_regex": True}:
        return None
    merged = [model["vocab"].get("".join(m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    if merged != list(range(256, 256 + len(merged))) or len(model["vocab"]) != 256 + len(merged):
        return None
    # Such files write each byte as a printable character: itself, or one from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items()}


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """Maps a text to the token ids of a tokenizer file; no special tokens are added to it.

    A special token written out in the text becomes that token.  Plain byte-level vocabularies run in ``tiktoken``, which gives the same ids several
    times faster; all others in ``tokenizers``.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks, added = _merge_ranks(spec), spec.get("added_tokens") or []
    if ranks and not any(t.get(k) for t in added for k in ("single_word", "lstrip", "rstrip")):
        special = {t["content"]: t["id"] for t in added}
        fast = tiktoken.Encoding("byte level", pat_str=UNITS, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: np.array(fast.encode(text, allowed_special="all") if any(t in text for t in special) else fast.encode_ordinary(text), "<u4")
    whole = Tokenizer.from_file(path)
    return lambda text: np.array(whole.encode(text, add_special_tokens=False).ids, "<u4")


def _pieces(tokenizer: str, size: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(tokenizer), np.zeros(size + 1, np.int64)
        for batch in by_size(batches):
            out: list[tuple] = []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END)).astype("<u4").tobytes()
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[4 * start : 4 * (start + size)]
                    n = len(piece) // 4
                    out.append((row, start, n, zlib.crc32(piece), total, int(seen[n]), piece if keep_ids else None))
                    seen[n] += 1
            row, *rest = zip(*out, strict=True)
            arrays = [pa.array(x, pa.int64()) for x in rest[:5]] + [pa.array(rest[5], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *arrays], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "place", "ids"])

    return run


def _seats(patterns: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, ...]:
    """For each length, in order of rank: where a run of equal seats starts, its first sequence and its offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for n, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length] = rank + n
            offset += length
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return (table[:, 0] << 48) + table[:, 1], table[:, 1], table[:, 2], table[:, 3]


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences.

    ``tokenizer`` is a tokenizer file that every executor can read.  One row per piece:
    doc_id, start (ids of its text before it), length, ids_crc32, doc_tokens, sequence_id,
    offset; with ``keep_ids`` also ``ids``, little-endian 32-bit integers.  A null or empty
    text is its end id alone.  Each row of a repeated or null ``doc_id`` is packed on its
    own.  An empty table gives no sequences; other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "packing")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, place long, ids binary"
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pieces(tokenizer, size, keep_ids), schema)
    pieces = stages.save(pieces.withColumn("part", F.spark_partition_id()))
    # A piece's rank among those of its length: its place in its own task, after those of earlier tasks.
    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = parts.select("length", "part", (F.expr("sum(n) over (partition by length order by part)") - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    keys, ranks, sequences, offsets = _seats(pack_lengths(counts, size))

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            i = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequences[i] + rank - ranks[i]), pa.array(offsets[i])], [*batch.schema.names[:-1], "sequence_id", "offset"])

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    ranked = pieces.join(before, ["length", "part"]).select(*columns, (F.col("place") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(seat, ranked.select(*columns, F.col("rank").alias("sequence_id"), F.col("rank").alias("offset")).schema)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), default_tokenizer())
