"""Operators that compare documents with each other, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group
from tickscore.llm import jaccard, mixture, substrings
from tickscore.llm.words import word_count
from tests.llm.conftest import prose


def ascii_lower(text: str | None) -> list[bytes]:
    return bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()).split()


def shingles(text: str | None) -> frozenset:
    words = ascii_lower(text)
    return frozenset([tuple(words)] if 0 < len(words) < 5 else [tuple(words[i:i + 5]) for i in range(len(words) - 4)])


def components(docs: list[tuple]) -> Counter:
    sets, parent = [shingles(d[1]) for d in docs], list(range(len(docs)))

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 80 * (len(a) + len(sets[j]) - shared):
                parent[root(i)] = root(j)
    least = defaultdict(list)
    for i, d in enumerate(docs):
        least[root(i)].append(d[0])
    return Counter((d[0], len(sets[i]), min((k for k in least[root(i)] if k is not None), default=None)) for i, d in enumerate(docs))


@pytest.fixture(scope="module")
def copies(odd_documents) -> list[tuple]:
    """Many edited copies of one text, some of them linked only through others, and texts that share a passage."""
    rng = random.Random(3)
    original, passage = prose(rng, 150).split(), prose(rng, 60)
    edited = []
    for i in range(120):
        words = list(original)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
        edited.append((1000 + i, " ".join(words), "s", "x", 1))
    shared = [(2000 + i, f"{prose(rng, 40 + i)} {passage} {prose(rng, 50)}", "s", "x", 1) for i in range(40)]
    return [*odd_documents, *edited, *shared]


def test_similar_documents_equal_brute_force(spark, documents, copies, no_documents, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_DOCS", 25)  # several groups for one set of copies
    found = jaccard.similar_documents(spark.createDataFrame(copies, documents.schema))
    assert Counter(map(tuple, found.collect())) == components(copies)
    assert jaccard.similar_documents(no_documents).isEmpty()


def test_copies_of_a_leader_do_not_hide_links(spark, documents, monkeypatch):
    """Pairs that resemble a much copied text, but are linked only with each other."""
    monkeypatch.setattr(jaccard, "GROUP_DOCS", 3)
    monkeypatch.setattr(jaccard, "OPEN_GROUPS", 2)
    rng = random.Random(11)
    copied = [f"copied{i}" for i in range(100)]
    texts = [" ".join(copied)] * 150
    for pair in range(40):
        at = rng.randrange(70)
        words = [*copied[:at], *(f"pair{pair}-{i}" for i in range(30)), *copied[at + 30:]]
        texts += [" ".join(words), " ".join([*words, "end"])]
    rng.shuffle(texts)
    docs = [(None if i % 50 == 7 else i, text, "s", "x", 1) for i, text in enumerate(texts)]
    found = jaccard.similar_documents(spark.createDataFrame(docs, documents.schema))
    assert Counter(map(tuple, found.collect())) == components(docs)


def test_a_repeated_id_loses_only_its_near_duplicates(spark, documents, tmp_path):
    rng = random.Random(13)
    a, b, c = (prose(rng, 80) for _ in range(3))
    docs = [(1, a), (5, a + " end"), (5, b), (9, c), (9, c + " end"), (9, c)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame([(*d, "s", "x", 1) for d in docs], documents.schema), str(tmp_path))
    rows = sorted((r.doc_id, r.text) for r in kept.collect())
    assert rows[:2] == [(1, a), (5, b)]
    assert len(rows) == 3 and rows[2] in docs[3:]


def test_repeated_windows_are_removed(spark, documents, copies, no_documents):
    found = substrings.remove_repeated(spark.createDataFrame(copies, documents.schema)).select("doc_id", "n_words", "n_removed", "text")
    windows = Counter()
    split = [(d[0], (d[1] or "").encode().split()) for d in copies]
    for _, words in split:
        windows.update(tuple(words[i:i + 35]) for i in range(len(words) - 34))
    expected = Counter()
    for key, words in split:
        gone = {i + j for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for j in range(35)}
        expected[key, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    assert Counter(map(tuple, found.collect())) == expected
    assert substrings.remove_repeated(no_documents).isEmpty()


def test_windows_with_like_hashes_are_kept(spark, documents):
    """Two windows that share their anchor and half of their hash, but not their last word."""
    start = " ".join(f"word{i}" for i in range(34))
    docs = [(i, f"{start} {last}", "s", "x", 1) for i, last in enumerate((115787, 206153))]
    found = substrings.remove_repeated(spark.createDataFrame(docs, documents.schema))
    assert [r.n_removed for r in found.collect()] == [0, 0]


def filled(sizes: dict, weights: tuple = (5, 2, 1)) -> dict:
    """Targets by sharing what is left among sources that are not full, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, target, free = 1.5 * sum(sizes.values()), dict.fromkeys(sizes, 0.0), set(sizes)
    while left > 1e-9 and free:
        part = left / sum(weight[s] for s in free)
        for s in list(free):
            target[s] += part * weight[s]
        left = sum(max(0, target[s] - 2 * sizes[s]) for s in free)
        for s in [s for s in free if target[s] >= 2 * sizes[s]]:
            target[s] = 2 * sizes[s]
            free.discard(s)
    return target


def test_sources_are_mixed_to_their_targets(documents, odd_documents, no_documents):
    placed = mixture.place(documents, word_count(F.col("doc")["text"])).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, source, *_ in odd_documents:
        sizes[source] += len((text or "").encode().split())
    target = filled(sizes)
    for row in placed:
        assert 0 <= row.taken <= 2 * row.size and len(row.positions) <= 2 and all(0 <= p <= 1 for p in row.positions)
        assert row.target == pytest.approx(target[row.source])
        taken[row.source] += row.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = mixture.place(documents.repartition(7), word_count(F.col("doc")["text"])).collect()
    assert Counter(map(str, again)) == Counter(map(str, placed))
    assert mixture.place(no_documents, word_count(F.col("doc")["text"])).isEmpty()


def test_training_order_follows_the_schedule(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(4000)], "doc_id LONG, source STRING")
    order = [r.source for r in mixture.training_order(mixture.place(docs, F.lit(10), ramps=(-1.0, 1.0), weights=(1, 1))).collect()]
    assert order[:1000].count("a") > 800 and order[-1000:].count("b") > 800
