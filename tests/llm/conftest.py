"""Small made-up documents with the forms that break text jobs, and a random generator for larger sets."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id LONG, text STRING, source STRING, size STRING, words INT"  # the last two only clash with names used inside jobs


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("the of and a tale night river stone glass window paper lamp".split()) + rng.choice(["", "s", "ly"])
                    for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents() -> list[tuple]:
    rng = random.Random(5)
    text = prose(rng, 80)
    texts = [None, "", " \t\n\x0b\x0c\r", "one", "ONE", "a b c d", "x" * 3000, " é 日本 \U0001f600 " * 20, text, text, text + " end",
             "the same line\n" * 60, "no. 5\n\n" + prose(rng, 60), prose(rng, 30_000), "<|end|> </s> 's don't", "a " * 500]
    docs = [(i, t, ("s", None, "")[i % 3], "x", 1) for i, t in enumerate(texts)]
    return [*docs, docs[8], (None, "nobody's text", "s", "x", 1), (3, "another text", "s", "x", 1)]


@pytest.fixture(scope="session")
def documents(spark, odd_documents):
    return spark.createDataFrame(odd_documents, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
