"""Fill-in-the-middle training texts: move the middle of a text to its end.

A text is cut at two line borders into prefix, middle and suffix.  Marks are put in
front of the parts, and the parts change places inside one buffer: two neighbouring
blocks are exchanged by reversing each and then both together.  The same exchange
undoes it, so the text can be restored from the result alone.

Where a text is cut, and in which order its parts stand, depends only on its key and the seed.
A NULL text counts as an empty one, and a NULL key as an empty string.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"

_BLOCK = 1 << 20  # bytes searched or reversed at once


@dataclass(frozen=True)
class Recipe:
    """``percent`` of the texts are rearranged, and ``suffix_first`` percent of those start with the suffix."""

    seed: int = 7
    percent: int = 100
    suffix_first: int = 50


def line_count(text: bytes) -> int:
    """Lines, each with its line feed; the last one may lack it."""
    return text.count(b"\n") + (not text.endswith(b"\n") and text != b"")


def line_end(text: bytes, lines: int) -> int:
    """Where the first ``lines`` lines end."""
    at = 0
    while lines and at < len(text):
        here = text.count(b"\n", at, at + _BLOCK)
        if lines <= here:
            feeds = np.flatnonzero(np.frombuffer(text, np.uint8, min(_BLOCK, len(text) - at), at) == ord("\n"))
            return at + int(feeds[lines - 1]) + 1
        lines, at = lines - here, at + _BLOCK
    return min(at, len(text))


def _reverse(view: np.ndarray) -> None:
    """Reverse bytes in place, a block from either end at a time."""
    start, stop = 0, len(view)
    while stop - start > 1:
        size = min(_BLOCK, (stop - start) // 2)
        left = view[start:start + size].copy()
        view[start:start + size] = view[stop - size:stop][::-1]
        view[stop - size:stop] = left[::-1]
        start, stop = start + size, stop - size


def exchange(buffer: bytearray, start: int, border: int) -> None:
    """Let the block from ``border`` to the end and the one from ``start`` to ``border`` change places."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:border], view[border:], view[start:]):
        _reverse(block)


def rearrange(text: bytes, key: str, recipe: Recipe) -> tuple[str, int, int, bytearray]:
    """The form of a text (``plain``, ``psm`` or ``spm``), where its prefix and middle end, and the rearranged text.

    ``psm`` is prefix, suffix, middle and ``spm`` suffix, prefix, middle.  A text
    that is empty or contains a mark stays plain.
    """
    digest = hashlib.sha256(f"{recipe.seed}:{key}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    buffer = bytearray(text)
    if not text or chosen % 100 >= recipe.percent or any(mark in text for mark in (PREFIX, MIDDLE, SUFFIX)):
        return "plain", 0, 0, buffer
    places = line_count(text) + 1
    first, second = (line_end(text, lines) for lines in sorted((one % places, other % places)))
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    suffix = second + len(PREFIX + MIDDLE)
    form = "spm" if order % 100 < recipe.suffix_first else "psm"
    exchange(buffer, 0 if form == "spm" else first + len(PREFIX), suffix)
    return form, first, second, buffer


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``rearrange`` was given."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    start, border = (0, output.index(PREFIX)) if form == "spm" else (output.index(SUFFIX), output.index(MIDDLE))
    exchange(buffer, start, border)
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at:at + len(mark)]
    return buffer


def infilled(text: Column, key: Column, recipe: Recipe = Recipe()) -> Column:
    """``lines, form, prefix_chars, middle_chars, output`` of every text; the two lengths are NULL for plain texts."""
    def rows(texts: pa.Array, keys: pa.Array) -> pa.Array:
        found = []
        for value, name in zip(texts, keys, strict=True):
            body = value.as_buffer().to_pybytes()
            form, first, second, output = rearrange(body, name.as_py(), recipe)
            cut = form != "plain"
            found.append((line_count(body), form, len(body[:first].decode()) if cut else None,
                          len(body[first:second].decode()) if cut else None, output))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
        columns[4] = columns[4].cast(pa.string())
        return pa.StructArray.from_arrays(columns, ["lines", "form", "prefix_chars", "middle_chars", "output"])

    rows.__annotations__ = {"texts": pa.Array, "keys": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(rows, "lines long, form string, prefix_chars long, middle_chars long, output string")
    return udf(F.coalesce(text, F.lit("")), F.coalesce(key.cast("string"), F.lit("")))


def restored(infill: Column) -> Column:
    """The original texts, rebuilt from the ``output`` and ``form`` of ``infilled``."""
    def texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs, forms, strict=True)
        return pa.array([restore(o.as_buffer().to_pybytes(), f.as_py()) for o, f in pairs], pa.binary()).cast(pa.string())

    texts.__annotations__ = {"outputs": pa.Array, "forms": pa.Array, "return": pa.Array}
    return F.arrow_udf(texts, "string")(infill["output"], infill["form"])
