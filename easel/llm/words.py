"""Vectorised word and shingle hashing over Arrow text columns.

Words are maximal runs of bytes other than space and the ASCII control spaces; A-Z count
as a-z.  A word's hash is a polynomial of its bytes, read off one running sum over the
whole chunk, so no step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Separators for plain words: every ASCII byte but letters and digits.
_PLAIN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A random-looking 64-bit value for each byte, so that short words do not collide.
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next chunk."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's offset; null counts as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def by_size(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``limit`` bytes of text, or one long row."""
    for batch in batches:
        _, at = text_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


class Words:
    """The words of a chunk of texts: hash, byte span, and each row's first word.

    With ``lines`` every line of a text is a row of its own; ``line_of`` and ``number``
    then hold the text that it stands in and its number there.  With ``plain`` ASCII
    punctuation separates words too.
    """

    def __init__(self, texts: pa.Array, lines: bool = False, plain: bool = False):
        data, self.rows = text_buffer(texts)
        if lines:
            texts_at = self.rows
            full = texts_at[:-1][np.diff(texts_at) > 0]
            breaks = np.flatnonzero(data == 10) + 1
            starts = np.union1d(full, breaks[~np.isin(breaks, texts_at)])
            self.line_of = np.searchsorted(texts_at, starts, "right") - 1
            self.number = np.arange(len(starts)) - np.searchsorted(self.line_of, self.line_of)
            self.rows = np.append(starts, len(data))
        self.data = LOWER[data]
        n = len(data)
        solid = ~(_PLAIN if plain else _SPACE)[data]
        edge = np.zeros(n + 1, bool)
        edge[self.rows] = True
        before = np.concatenate([[False], solid[:-1]]) if n else solid
        after = np.concatenate([solid[1:], [False]]) if n else solid
        self.start = np.flatnonzero(solid & (~before | edge[:n]))
        self.end = np.flatnonzero(solid & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.rows)
        self._total = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUE[self.data] * _power(_BASE, n), out=self._total[1:])
        self.hash = self._between(self.end)

    def _between(self, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[self.start]) * _power(_INVERSE, len(self._total))[self.start])

    def prefix(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes."""
        return self._between(np.minimum(self.start + size, self.end))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every row's k-word shingles, and each row's first one.

        A row of fewer words has its whole sequence as one shingle; a row without words
        has none.
        """
        count = np.diff(self.first)
        many = np.where(count >= k, count - k + 1, np.minimum(count, 1))
        at = np.concatenate([[0], np.cumsum(many)])
        source = np.repeat(self.first[:-1] - at[:-1], many) + np.arange(at[-1])
        padded = np.concatenate([self.hash, np.zeros(k, np.uint64)])
        out = np.zeros(at[-1], np.uint64)
        for j in range(k):
            out = out * np.uint64(_BASE) + padded[source + j]
        out = mix(out)
        for row in np.flatnonzero((count > 0) & (count < k)):
            h = int(count[row])
            for w in self.hash[self.first[row] : self.first[row + 1]]:
                h = (h * _INVERSE + int(w)) & 0xFFFFFFFFFFFFFFFF
            out[at[row]] = h
        return out, at


def distinct_sets(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's hashes sorted and without repeats, and the new row offsets."""
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else hashes[:0]), np.concatenate([[0], np.cumsum(sizes)])
