"""Operators that look at one document at a time, against plain Python on whole texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tickscore.llm import bpe, pii, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
    lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(covered)


def test_quality_measures(documents, odd_documents, no_documents):
    found = quality.measure(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == Counter((d[0], *measures(d[1])) for d in odd_documents)
    assert quality.measure(no_documents).isEmpty()


def test_quality_verdict_names_the_broken_rules(documents):
    judged = quality.measure(documents).select("doc_id", quality.verdict().alias("kept"), quality.failed_rules().alias("broken"))
    by_id = {r.doc_id: r for r in judged.collect()}
    assert by_id[8].kept and by_id[8].broken == []
    assert not by_id[0].kept and "length" in by_id[0].broken
    assert not by_id[11].kept and {"repeated words", "repeated lines"} <= set(by_id[11].broken)


# Made-up personal data: none of it belongs to anyone.
PRIVATE = (
    "mail a.b+c@mail.example.com, x@y or @z; hosts 10.0.0.255 and 10.0.0.256, é 日本 card 4111 1111 1111 1111 not 4111 1111 1111 1112, "
    "call +1 (606) 555-7814 or +12; iban DE89 3704 0044 0532 0130 00 not DE88 3704 0044 0532 0130 00, password=7602ad27cf5550de1c hash 7602ad27cf5550de1c"
    + " nothing else to see here" * 3)


def test_personal_data_is_found_and_masked(spark):
    docs = spark.createDataFrame([(1, PRIVATE), (2, None), (3, ""), (4, "12 " * 4000 + "a@b.c")], "doc_id LONG, text STRING")
    spans = {r.doc_id: r.spans for r in docs.select("doc_id", pii.find_spans(F.col("text")).alias("spans")).collect()}
    assert [(s.kind, PRIVATE[s.start:s.end]) for s in spans[1]] == [
        ("email", "a.b+c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (606) 555-7814"),
        ("iban", "DE89 3704 0044 0532 0130 00"), ("secret", "7602ad27cf5550de1c"), ]
    assert not spans[2] and not spans[3] and [s.kind for s in spans[4]] == ["email"]
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked[1].startswith("mail <EMAIL>, x@y or @z; hosts <IP> and 10.0.0.256, é 日本 card <CARD> not 4111 1111 1111 1112,")
    assert masked[2] is None and masked[3] == "" and masked[4] == "12 " * 4000 + "<EMAIL>"


def test_very_many_matches_in_one_text(spark):
    # Made-up addresses, each after a text of another length.
    text = "".join(f"{'é' * (i % 7)} 10.{i % 300}.0.1" for i in range(60_000))
    found = spark.createDataFrame([(text,)], "text STRING").select(pii.find_spans(F.col("text")).alias("spans")).first().spans
    valid = [m.span() for m in re.finditer(r"[0-9.]+", text) if int(m[0].split(".")[1]) < 256]
    assert [(s.start, s.end) for s in found] == valid


def test_tokens_of_chunks_equal_those_of_whole_texts(documents, odd_documents, no_documents):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding, found = bpe._encoding(ranks), {}
    rows = bpe.encode(documents.where("doc_id <> 3"), ranks, chunk_chars=100).collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.chunk)):
        found.setdefault(row.doc_id, {})[row.chunk] = row.tokens
    for doc_id, text, *_ in odd_documents:
        if doc_id not in (None, 3):
            tokens = [t for _, part in sorted(found[doc_id].items()) for t in part]
            assert tokens == encoding.encode_ordinary(text or "")
            assert bpe.decode_tokens(tokens, ranks).decode() == (text or "")
    assert len(found[13]) > 100 and bpe.encode(no_documents, ranks).isEmpty()


def test_pieces_of_any_text_have_the_tokens_of_the_whole():
    # Made-up fragments in which the next characters decide where a pre-token ends.
    parts = ["a", "bc", "'s", "'ll", " ", "  ", "\n", "!", "!!'", "12", "é", "日本", "\x1c", "\x85", " x", "\t", "a" * 28, " " * 40, "\n" * 33, "'" * 30]
    ranks, rng = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), random.Random(8)
    whole = bpe._encoding(ranks).encode_ordinary
    for _ in range(1500):
        text = "".join(rng.choice(parts) * rng.choice([1, 1, 2, 9]) for _ in range(rng.randrange(1, 40)))
        for size in (1, 7, 50):
            places = bpe.cuts(text, size)
            assert [t for a, b in zip(places, places[1:], strict=False) for t in bpe._ids(text[a:b], ranks, 2 * size).tolist()] == whole(text)


def test_runs_of_a_million_characters_are_encoded(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [" " * 1_200_000 + "a", "x  \n" + "ab" * 500_000 + " end"]
    rows = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"), ranks).collect()
    for doc_id, text in enumerate(texts):
        tokens = [t for r in sorted(rows, key=lambda r: r.chunk) if r.doc_id == doc_id for t in r.tokens]
        assert bpe.decode_tokens(tokens, ranks).decode() == text
    space = bpe._encoding(ranks)._encode_single_piece(" " * 1_199_999)
    assert [t for r in rows if r.doc_id == 0 for t in r.tokens] == [*space, *bpe._encoding(ranks).encode_ordinary(" a")]
