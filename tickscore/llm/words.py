"""Words of a text, in Spark expressions and as 64-bit hashes of whole Arrow columns.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  The hashes let word sequences of
millions of texts be compared with numpy, without one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_BLOCK = 1 << 20  # bytes hashed at once
_BASE = 0x9E3779B97F4A7C17

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE = np.random.default_rng(20240304).integers(0, 1 << 64, 256, dtype=np.uint64)


def word_count(text: Column) -> Column:
    """Number of words; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can order or bucket them."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def raw_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string column, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cut(raw: np.ndarray, bounds: np.ndarray, at: int) -> int:
    """The first place from ``at`` on that is inside no word."""
    stop = int(bounds[np.searchsorted(bounds, at)])
    while at < stop:
        space = np.flatnonzero(_SPACE[raw[at:min(at + _BLOCK, stop)]])
        if len(space):
            return at + int(space[0])
        at = min(at + _BLOCK, stop)
    return stop


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of a text column, and the offsets at which each text's words begin.

    Equal words have equal hashes; different words differ but for a chance of
    about 2^-60.  ``fold_case`` treats A-Z as a-z.  NULL and empty texts have no words.
    """
    raw, bounds = raw_text(texts)
    hashes, starts, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(raw):
        end = len(raw) if at + _BLOCK >= len(raw) else _cut(raw, bounds, at + _BLOCK)
        block = raw[at:end]
        seams = bounds[np.searchsorted(bounds, at, "right"):np.searchsorted(bounds, end)] - at
        inside = ~_SPACE[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        first[seams] = inside[seams]
        last[seams - 1] = inside[seams - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(max(_BLOCK * 2, 1 << (len(block) - 1).bit_length()))
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE[_LOWER[block] if fold_case else block] * up[:len(block)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        starts.append(s + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each position on; the last ``n - 1`` positions have none.

    Built by doubling: two overlapping runs of 2^k words cover ``n`` words, so
    the cost grows with log n.
    """
    if len(words) < n:
        return np.zeros(0, np.uint64)
    run, span = words, 1
    while span * 2 <= n:
        run, span = mix(run[:-span] * np.uint64(3) + run[span:]), span * 2
    if span < n:
        run = mix(run[:span - n] * np.uint64(5) + run[n - span:])
    return run


def text_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of about ``most_bytes`` of text, so that hashing it needs little memory."""
    _, bounds = raw_text(batch.column(column))
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
