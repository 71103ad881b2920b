"""Byte-level BPE encoding and decoding of whole text columns.

A long text is read in chunks that overlap.  Each chunk is split into pre-tokens on its own, from
an arbitrary place, so its first ones may be wrong.  But two splits that have one border in common agree from there
on.  So the text is cut at the first border that a chunk shares with the chunk before it, and
the pieces between the cuts are encoded; the ids of a text are those of its pieces in order.

A run of one kind of character that is longer than the overlap, such as a million spaces, hides all
borders.  It is followed to its end and is encoded as one piece.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same pattern with the white space of the tokenizer, which is not all that Python's \s matches.
_PRE_TOKEN = regex.compile(PRE_TOKENS.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

CHUNK_CHARS = 1 << 16


def read_ranks(path: str) -> bytes:
    """The content of a rank file (base64 token and rank per line), read where the job is started."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> list[bytes]:
    """The bytes of each token id."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    by_bytes = {token: rank for rank, token in enumerate(vocabulary(ranks)) if token}
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=by_bytes, special_tokens={})


def _ids(text: str, ranks: bytes, longest: int) -> np.ndarray:
    """The token ids of a piece; one longer than ``longest`` is a long run, which the tokenizer's own splitting can't take."""
    encoding = _encoding(ranks)
    if len(text) <= longest:
        return encoding.encode_to_numpy(text, disallowed_special=())
    return np.concatenate([encoding._encode_single_piece(token.group()) for token in _PRE_TOKEN.finditer(text)]).astype(np.uint32)


def decode_tokens(tokens: list[int], ranks: bytes) -> bytes:
    """The raw bytes of the tokens, concatenated; a chunk's bytes may end inside a character."""
    return b"".join(map(vocabulary(ranks).__getitem__, tokens))


def _ends(text: str, start: int, stop: int) -> list[int]:
    """Where the pre-tokens of a part of a text end, without those that more text could change.

    These are the last one and a quote before it: with one more letter, ``'l`` can become ``'ll``.
    """
    ends = [token.end() for token in _PRE_TOKEN.finditer(text, start, stop)]
    return ends if stop >= len(text) else [end for end in ends if end < stop - 1]


def _safe(text: str, end: int) -> bool:
    """Whether the text before ``end`` has the same pre-tokens without what follows; white space depends on the next character."""
    return end == len(text) or not text[end - 1].isspace()


def cuts(text: str, chunk_chars: int = CHUNK_CHARS) -> list[int]:
    """Where the pieces of a text start and, last, where it ends."""
    overlap = chunk_chars // 8 + 1
    found, known = [0], _ends(text, 0, chunk_chars + overlap)
    start = chunk_chars
    while start < len(text):
        ends = _ends(text, start, start + chunk_chars + overlap)
        shared = set(known).intersection(ends)
        cut = next((end for end in ends if end in shared and _safe(text, end)), None)
        if cut is None:  # a long run
            found.append(max((end for end in known if _safe(text, end)), default=found[-1]))
            cut = max([found[-1], *known])
            while cut == found[-1] or cut <= start or not _safe(text, cut):
                cut = _PRE_TOKEN.match(text, cut).end()
            start = cut - cut % chunk_chars
            ends = _ends(text, cut, start + chunk_chars + overlap)
        found.append(cut)
        known = [end for end in ends if end > cut]
        start += chunk_chars
    return sorted({*found, len(text)})


def encode(docs: DataFrame, ranks: bytes, text: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the text column replaced by ``chunk`` and ``tokens``: one row per piece of a text, numbered from 0.

    Special tokens are never produced: their strings are ordinary text.  The pieces of a text follow
    one another in the same partition.  A NULL or empty text gives one piece without tokens.
    """
    def joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return offsets, np.concatenate([*parts, np.zeros(0, np.uint32)], dtype=np.int32, casting="same_kind")

    def ids(column: pa.Array) -> pa.Array:
        found, pieces = [], [0]
        for value in column:
            whole = value.as_py()
            places = cuts(whole, chunk_chars) if len(whole) > chunk_chars else [0, len(whole)]
            found += [_ids(whole[a:b], ranks, 2 * chunk_chars) for a, b in zip(places, places[1:], strict=False)]
            pieces.append(len(found))
        return pa.ListArray.from_arrays(np.array(pieces, np.int32), pa.ListArray.from_arrays(*joined(found)))

    ids.__annotations__ = {"column": pa.Array, "return": pa.Array}
    tokens = F.arrow_udf(ids, "array<array<int>>")(F.coalesce(F.col("doc")[text], F.lit("")))
    rows = docs.select(F.struct("*").alias("doc")).select("doc", tokens.alias("pieces"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in (text, "chunk", "tokens")]
    # Every text has a piece; the outer form only keeps Spark from computing the tokens once more to filter on their number.
    return rows.select(*kept, F.posexplode_outer("pieces").alias("chunk", "tokens"))
