"""Resample documents so that they resemble a target collection.

Documents and target texts are described by the word runs they hold, counted in hashed
buckets.  A bucket gains a document weight if it is more frequent in the target than among
the documents.  Weight plus Gumbel noise orders the documents, so taking the first ones
draws without replacement, in proportion to the exponent of the weight.  The noise depends
only on the seed and the document's key: reruns draw the same documents.

Buckets are CRC-32 values, computed for all runs of a batch at once.  CRC-32 is linear:
a byte adds a value that depends only on it and on its distance from the end of its run.
These values come from a table and are joined by exclusive or.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscore.llm.words import raw_text, text_slices
from tickscore.plans.common import shared, sized_broadcast

BUCKETS = 10_000
SCALE = 1000  # weights and scores count thousandths

_REACH = 1024  # distances from the end that the table covers
_BLOCK = 1 << 20  # bytes gathered at once
_SPACE = 0x20

# Every byte as it is compared: digits, lower-case letters and all bytes outside ASCII; anything else separates words.
_FOLD = np.full(256, _SPACE, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
    _FOLD[_low:_high] = np.arange(_low, _high)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC-32 by its distance from the end, and the CRC-32 of zero bytes by their number."""
    zero = zlib.crc32(b"\0")
    adds = np.empty((_REACH, 256), np.uint32)
    adds[0] = [zlib.crc32(bytes([byte])) ^ zero for byte in range(256)]
    for distance in range(1, _REACH):
        adds[distance] = (adds[distance - 1] >> np.uint32(8)) ^ adds[0][adds[distance - 1] & np.uint32(255)]
    zeros = [0]
    for _ in range(_REACH):
        zeros.append(zlib.crc32(b"\0", zeros[-1]))
    return adds, np.array(zeros, np.uint32)


def _long_crc(run: np.ndarray) -> int:
    """The CRC-32 of a run longer than the table reaches, folded block by block.

    What the blocks so far add up to acts on the next block like bytes joined to its first four.
    """
    adds, _ = _tables()
    seen, head = np.uint32(0), len(run) % _REACH or _REACH
    for start in range(head - _REACH, len(run), _REACH):
        block = np.zeros(_REACH, np.uint8)
        block[max(0, -start):] = run[max(0, start):start + _REACH]
        block[:4] ^= np.frombuffer(np.array([seen], "<u4").tobytes(), np.uint8)
        seen = np.bitwise_xor.reduce(adds[np.arange(_REACH - 1, -1, -1), block])
    return int(seen) ^ zlib.crc32(bytes(len(run)))


def span_crcs(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``raw``; spans hold at least one byte and may overlap."""
    adds, zeros = _tables()
    sizes = ends - starts
    crcs = np.empty(len(starts), np.uint32)
    far = sizes > _REACH
    for i in np.flatnonzero(far):
        crcs[i] = _long_crc(raw[starts[i]:ends[i]])
    near = np.flatnonzero(~far)
    total = np.concatenate([[0], np.cumsum(sizes[near])])
    begin = 0
    while begin < len(near):
        stop = max(begin + 1, int(np.searchsorted(total, total[begin] + _BLOCK, "right")) - 1)
        part, size = near[begin:stop], sizes[near[begin:stop]]
        first = total[begin:stop] - total[begin]
        distance = np.repeat(first + size, size) - np.arange(1, total[stop] - total[begin] + 1)
        added = adds[distance, raw[np.repeat(ends[part], size) - 1 - distance]]
        crcs[part] = np.bitwise_xor.reduceat(added, first) ^ zeros[size]
        begin = stop
    return crcs


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, the text it is in, and the number of words of each text."""
    large = pa.large_string()
    spaced = pc.binary_join_element_wise(texts.cast(large).fill_null(""), pa.scalar("", large), pa.scalar(" ", large))  # each text ends in a space
    raw, bounds = raw_text(spaced)
    raw = _FOLD[raw]
    keep = raw != _SPACE
    keep[1:] |= keep[:-1].copy()  # a word and one space after it
    place = np.concatenate([[0], np.cumsum(keep)])
    raw, bounds = raw[keep], place[bounds]
    ends = np.flatnonzero(raw == _SPACE)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    text = np.searchsorted(bounds, starts, "right") - 1
    found, owner = [], []
    for more in range(min(longest, len(ends))):
        last = len(ends) - more
        whole = text[:last] == text[more:]
        found.append(span_crcs(raw, starts[:last][whole], ends[more:][whole]) % np.uint32(buckets))
        owner.append(text[:last][whole])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found]).astype(np.int64), np.concatenate([none, *owner]), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                seen += np.bincount(_features(part.column(0), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["bucket", "features"])

    rows = texts.select(text).mapInArrow(counts, "bucket long, features long").groupBy("bucket").agg(F.sum("features"))
    total = np.zeros(buckets, np.int64)
    for bucket, features in rows.collect():  # at most one row per bucket
        total[bucket] = features
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: the logarithm of its frequency in the target over that in the source.

    One more feature per bucket is counted on either side, so no frequency is zero.
    """
    size, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1.0) * (all_source + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(text: Column, gain: np.ndarray, longest: int = 1) -> Column:
    """``n_words, n_features, weight`` of every text; the weight is the mean gain of its features, rounded down.

    Texts without words, and NULL ones, have weight 0.
    """
    def rows(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0):
            bucket, owner, words = _features(part.column(0), longest, len(gain))
            features = np.bincount(owner, minlength=len(part))
            ends = np.concatenate([[0], np.cumsum(gain[bucket[np.argsort(owner, kind="stable")]])])[np.cumsum(features)]
            parts.append(np.stack([words, features, np.diff(ends, prepend=0) // np.maximum(features, 1)]))
        columns = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    rows.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(rows, "n_words long, n_features long, weight long")(text)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise drawn from the seed and the key; NULL for a NULL key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every document's key, the columns to ``keep``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` numbers the documents drawn, from 1, and is NULL for all others.  Drawn are the
    ``percent`` best scores of the documents with at least ``least_words`` words; ties go to the smaller key.
    Documents without a key have no score and are not drawn; repeated rows are drawn as separate documents.

    Ranks are counted without sorting all documents: one row per different score tells how many
    documents lie above it (scores are whole numbers within some ten thousands), and
    only documents of equal score are put in order.
    """
    gain = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, text, longest, buckets))
    found = docs.select(key, *keep, weighed(F.col(text), gain, longest).alias("found")).select(key, *keep, "found.*")
    scored = shared(found.withColumn("score", F.col("weight") + noise(F.col(key), seed)))
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    levels = scored.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("docs"))
    above = F.sum("docs").over(Window.orderBy(F.desc("score"))) - F.col("docs")
    quota = F.floor(F.sum("docs").over(Window.partitionBy()) * percent / 100)
    levels = shared(levels.select("score", above.alias("above"), quota.alias("quota")).where("above < quota"))
    placed = scored.join(sized_broadcast(levels.withColumnRenamed("score", "level")), able & (F.col("score") == F.col("level")), "left")
    in_order = Window.partitionBy("score").orderBy(key, "n_features", "weight")
    rank = F.col("above") + F.row_number().over(in_order)
    drawn = placed.where("above IS NOT NULL").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("quota"), F.col("rank")))
    others = placed.where("above IS NULL").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).select(key, *keep, "n_words", "n_features", "weight", "score", "rank")
