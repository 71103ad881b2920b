"""Fingerprints, resampling and fill-in-the-middle texts, against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickscore.llm import imatch, importance, infill
from tests.llm.conftest import prose

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def rearranged(text: str, key: object, percent: int = 100) -> tuple:
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = LINE.findall(text)
    first, second = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_texts_are_rearranged_and_restored(spark, documents, odd_documents, no_documents, percent, monkeypatch):
    monkeypatch.setattr(infill, "_BLOCK", 7)  # many blocks in every text
    rng = random.Random(1)
    lines = [(100 + i, "\n" * (i % 3) + "\n".join(prose(rng, rng.randrange(9)) for _ in range(i)), "s", "x", 1) for i in range(60)]
    marks = [(200, "a <M> b\nc\n", "s", "x", 1), (201, "<P<S\nM>P>\n>", "s", "x", 1)]
    docs = [*odd_documents, *lines, *marks]
    cut = infill.infilled(F.col("text"), F.col("doc_id"), infill.Recipe(percent=percent))
    found = spark.createDataFrame(docs, documents.schema).select("doc_id", "text", cut.alias("cut"))
    rows = found.select("doc_id", "text", "cut.*", infill.restored(F.col("cut")).alias("restored")).collect()
    assert all(row.restored == (row.text or "") for row in rows)
    assert Counter((r.doc_id, r.lines, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows) == Counter(
        (d[0], *rearranged(d[1] or "", d[0], percent)) for d in docs)
    assert no_documents.select(cut).isEmpty()


def test_table_gives_the_crc_of_every_span():
    rng = np.random.default_rng(3)
    raw = rng.integers(0, 256, 20_000, dtype=np.uint8)
    starts = np.concatenate([rng.integers(0, 10_000, 500), np.arange(5)])
    ends = starts + np.concatenate([rng.integers(1, 60, 490), [1, 1023, 1024, 1025, 1026, 1028, 2047, 2048, 2049, 9000], np.full(5, 1024)])
    assert importance.span_crcs(raw, starts, ends).tolist() == [zlib.crc32(raw[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_documents_like_the_target_are_drawn(spark, documents, odd_documents, no_documents, longest):
    rng = random.Random(7)
    docs = [*odd_documents, *((1000 + i, prose(rng, 10 + i % 30), "s", "x", 1) for i in range(300))]
    target = [(1, prose(rng, 100) + " river river Tale-é"), (2, None), (3, "")]
    counted, wanted = [features(d[1], longest) for d in docs], [features(t[1], longest) for t in target]
    source, goal = Counter(b for _, found in counted for b in found), Counter(b for _, found in wanted for b in found)
    gain = [math.floor(1000 * math.log((goal[b] + 1) * (source.total() + 500) / ((source[b] + 1) * (goal.total() + 500)))) for b in range(500)]
    expected = []
    for doc, (words, found) in zip(docs, counted, strict=True):
        weight = sum(gain[b] for b in found) // max(1, len(found))
        drawn = int(hashlib.sha256(f"2024:{doc[0]}".encode()).hexdigest()[:8], 16)
        score = None if doc[0] is None else weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        expected.append((doc[0], words, len(found), weight, score))
    able = sorted((-e[4], e[0], e[2], e[3]) for e in expected if e[1] >= 20 and e[4] is not None)
    first = Counter((e[1], e[2], e[3], -e[0]) for e in able[:len(able) * 30 // 100])
    rows = importance.resample(spark.createDataFrame(docs, documents.schema), spark.createDataFrame(target, "id LONG, text STRING"),
                               percent=30, longest=longest, buckets=500).collect()
    assert Counter(tuple(r)[:5] for r in rows) == Counter(expected)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in rows if r["rank"]) == first
    in_order = sorted((r["rank"], -r.score, r.doc_id) for r in rows if r["rank"])
    assert [r[0] for r in in_order] == list(range(1, first.total() + 1)) and in_order == sorted(in_order, key=lambda r: r[1:])
    assert importance.resample(no_documents, no_documents).isEmpty()


def test_every_row_gets_the_next_one(spark, documents, odd_documents, no_documents):
    docs = [*odd_documents, *((1000 + i * i, f"text {i}", "s", "x", 1) for i in range(200))]
    for blocks in (1, 7, 400):
        rows = imatch.with_next(spark.createDataFrame(docs, documents.schema).select("doc_id", "text"), "doc_id", ("text",), blocks).collect()
        in_order = sorted(((d[0] is not None, d[0] or 0), d[1] is not None, d[1] or "") for d in docs)
        start = next(i for i, d in enumerate(in_order) if d[0][0])
        following = [*in_order[1:], in_order[start]]
        expected = Counter((a[0][1] if a[0][0] else None, a[2] if a[1] else None, b[2] if b[1] else None)
                           for a, b in zip(in_order, following, strict=True))
        assert Counter((r.doc_id, r.text, r.next.text) for r in rows) == expected
    assert imatch.with_next(no_documents.select("doc_id", "text"), "doc_id", ("text",), 5).isEmpty()


def test_fingerprints_hold_the_sorted_terms_of_random_subsets(spark, documents, odd_documents, no_documents):
    rng = random.Random(9)
    vocabulary = [f"term{i}" for i in range(3000)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([30, 200, 2000]))), "s", "x", 1) for i in range(100, 300)]
    shuffled = [(d[0] + 1000, " ".join(sorted(d[1].upper().split(), reverse=True)), "s", "x", 1) for d in docs]
    table = spark.createDataFrame([*odd_documents, *docs, *shuffled], documents.schema)
    known = imatch.lexicon(table, least=0.001, most=0.9)
    used = Counter(word for d in [*odd_documents, *docs, *shuffled] for word in set(re.findall(r"[^\x20\x09-\x0D]+", (d[1] or "").lower())))
    total = table.count()
    band = {word for word, count in used.items() if 2 <= count <= 0.9 * total}
    words = spark.createDataFrame([(word,) for word in used], "word STRING")
    assert {r.word for r in words.where(known.holds(F.xxhash64("word"))).collect()} == band
    prints = {r.doc_id: r.print for r in table.select("doc_id", imatch.fingerprint(F.col("text"), known).alias("print")).collect()}
    for doc_id, text, *_ in docs:
        assert prints[doc_id] == prints[doc_id + 1000]  # the same terms in another order and case
        subsets = [value >> 32 for value in prints[doc_id]]
        assert subsets == sorted(set(subsets)) and 0 <= subsets[0] and subsets[-1] < imatch.SUBSETS
    assert prints[0] == prints[1] and len(prints[0]) == 1  # NULL and empty
    edited = [(d[0], d[1], " ".join(d[1].split()[:-len(d[1].split()) // 10]), docs[i - 1][1]) for i, d in enumerate(docs)]
    texts = spark.createDataFrame(edited, "id LONG, a STRING, b STRING, c STRING")
    printed = texts.select(*[imatch.fingerprint(F.col(c), known).alias(c) for c in "abc"])
    likeness = printed.select(*[imatch.likeness(F.col("a"), F.col(c)).alias(c) for c in "abc"]).toPandas()
    assert (likeness.a == 1).all() and likeness.b.mean() > 0.7 and likeness.c.mean() < 0.3
    assert imatch.lexicon(no_documents).places.strip(b"\0") == b""
