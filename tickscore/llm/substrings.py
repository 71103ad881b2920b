"""Find and remove word sequences that repeat anywhere in a collection.

Documents are cut into blocks, and the blocks of all documents are sorted and
compared with their neighbours.  A block is a run of neighbouring windows of
``WINDOW`` words that share an anchor, the ``ANCHOR``-word sequence with the smallest
hash in the window.  Where text repeats, the same anchors are chosen, so
equal text falls into equal blocks.

* All windows of a block that occurs elsewhere as a whole repeat.
* Where an anchor has different blocks, some of their windows may still repeat.  There,
  single windows are compared.

Words are compared by 64-bit hashes: two different windows match with a chance of about 2^-60 if
they share an anchor, and otherwise only if the hashes of their anchors are equal as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscore.llm.words import ngram_hashes, text_slices, word_hashes
from tickscore.plans.common import materialize
from tickscore.session import new_run_folder

WINDOW = 35
ANCHOR = 10


def _anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """Position of the smallest of each ``span`` neighbouring hashes, the first of equal ones."""
    least, at, done = hashes, np.arange(len(hashes)), 1
    while done < span:
        step = min(done, span - done)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        done += step
    return at


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``anchor, doc, start, prints`` of every block: its anchor's hash, its first window, an 8-byte print per window."""
    for whole in batches:
        for batch in text_slices(whole, 1):
            words, bounds = word_hashes(batch.column(1))
            if len(words) < WINDOW:
                continue
            runs = ngram_hashes(words, ANCHOR)
            at = _anchors(runs, WINDOW - ANCHOR + 1)
            doc = np.repeat(np.arange(len(batch)), np.diff(bounds))[:len(at)]
            inside = np.arange(len(at)) + WINDOW <= bounds[doc + 1]
            first = inside.copy()
            first[1:] &= (at[1:] != at[:-1]) | (doc[1:] != doc[:-1])
            starts = np.flatnonzero(first)
            windows = np.flatnonzero(inside)
            edges = np.append(np.searchsorted(windows, starts), len(windows)).astype(np.int32) * 8
            prints = ngram_hashes(words, WINDOW)[windows]
            yield pa.RecordBatch.from_arrays([
                pa.array(runs[at[starts]].view(np.int64)),
                batch.column(0).take(pa.array(doc[starts])),
                pa.array((starts - bounds[doc[starts]]).astype(np.int32)),
                pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges), pa.py_buffer(prints)]),
            ], ["anchor", "doc", "start", "prints"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare blocks that are sorted by anchor and prints.

    Blocks equal to a neighbour give a finished span (``window`` is NULL).  Where
    an anchor has different blocks, their windows are returned for comparison.  An
    anchor at either end of a batch may go on in another batch or task, so its
    blocks are returned as well; no state is kept, and a very common
    anchor can be spread over many tasks.  Of equal blocks, one stands for
    all, without a ``doc``.
    """
    for batch in batches:
        if not len(batch):
            continue
        anchor, doc, start = (batch.column(i).to_numpy() for i in range(3))
        prints = batch.column(3)
        new_anchor = np.append(True, anchor[1:] != anchor[:-1])
        new_block = new_anchor.copy()
        new_block[1:] |= ~pc.equal(prints[1:], prints[:-1]).to_numpy(zero_copy_only=False)
        repeated = ~new_block
        repeated[:-1] |= ~new_block[1:]
        group = np.cumsum(new_anchor) - 1
        unsettled = np.bincount(group, new_block) > 1
        unsettled[[0, -1]] = True

        data = np.frombuffer(prints.buffers()[2] or b"", np.int64)
        edges = np.frombuffer(prints.buffers()[1], np.int32)[prints.offset:prints.offset + len(prints) + 1] // 8
        length = np.diff(edges)
        check = np.flatnonzero(unsettled[group] & new_block)
        row = np.repeat(check, length[check])
        nth = np.arange(len(row)) - np.repeat(np.cumsum(length[check]) - length[check], length[check])
        span = np.flatnonzero(repeated)
        whole = np.append(np.ones(len(span), bool), np.zeros(len(row), bool))
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(anchor[span], anchor[row]), mask=whole),
            pa.array(np.append(np.zeros(len(span), np.int64), data[edges[row] + nth]), mask=whole),
            pa.array(np.append(doc[span], doc[row]), mask=np.append(np.zeros(len(span), bool), repeated[row])),
            pa.array(np.append(start[span], start[row] + nth).astype(np.int32)),
            pa.array(np.append(start[span] + length[span] - 1, start[row] + nth).astype(np.int32) + np.int32(WINDOW)),
        ], ["anchor", "window", "doc", "start", "stop"])


def repeated_spans(docs: DataFrame, row: str, text: str) -> DataFrame:
    """``doc, spans``: for documents with repeated text, the word ranges that repeated windows cover.

    ``row`` is a LONG column that tells documents apart.  Spans may overlap.
    """
    folder = new_run_folder(docs.sparkSession, "repeated_spans")
    blocks = docs.select(row, text).where(F.col(text).isNotNull()).mapInArrow(
        _blocks, "anchor long, doc long, start int, prints binary")
    order = ("anchor", "prints", "doc")
    matched = materialize(blocks.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _match, "anchor long, window long, doc long, start int, stop int"), folder)
    windows = matched.where("window IS NOT NULL")
    twice = windows.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window")
    found = windows.where("doc IS NOT NULL").join(twice, ["anchor", "window"]).select("doc", "start", "stop")
    spans = matched.where("window IS NULL").select("doc", "start", "stop").unionByName(found)
    return spans.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _without(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's word count, the number of words inside its spans, and the other words joined by single spaces."""
    rows = []
    for body, ranges in zip(text, spans, strict=True):
        words = (body.as_py() or "").encode().split()
        kept = words
        if ranges.is_valid:
            steps = np.zeros(len(words) + 1, np.int32)
            bounds = ranges.values.flatten()
            np.add.at(steps, bounds[0].to_numpy(), 1)
            np.add.at(steps, bounds[1].to_numpy(), -1)
            kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    columns = zip(*rows, strict=True) if rows else [[], [], []]
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)],
        ["n_words", "n_removed", "text"])


_without.__annotations__ = {"text": pa.Array, "spans": pa.Array, "return": pa.Array}


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of every ``WINDOW``-word sequence that also starts anywhere else.

    All occurrences go, the first included, also those within one document.
    ``text`` becomes the kept words joined by single spaces (empty if none),
    ``n_words`` and ``n_removed`` are added, replacing columns of those names.
    Rows that repeat a key are told apart by their text.
    """
    added = ("n_words", "n_removed", text)
    doc = F.col("row")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("doc"), F.col(text).alias("body"))
    spans = repeated_spans(rows, "doc", "body")
    shorten = F.arrow_udf(_without, "n_words long, n_removed long, text string")
    done = rows.join(spans, "doc", "left").select("row", shorten("body", "spans").alias("result"))
    return done.select(*[doc[c].alias(c) for c in docs.columns if c not in added],
                       "result.n_words", "result.n_removed", F.col("result.text").alias(text))
