"""Vector search, web archives, conversation formats, toxicity, and the whole corpus pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose
from tickscore.llm import chat, neighbours, toxicity, warc
from tickscore.session import new_run_folder


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(range(8), range(8), range(8)), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: v for i, v in enumerate(rng.standard_normal((600, 6)).round(1).tolist())}
    vectors |= {i: vectors[0] for i in range(300, 420)}  # ties with query 0
    unusable = [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6), (1000, [None] * 6), (903, [])]
    table = spark.createDataFrame([*vectors.items(), (7, vectors[7]), *unusable], "vec_id LONG, embedding ARRAY<FLOAT>")
    exact = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items()}
    expected = []
    for q in range(0, 600, 100):
        near = sorted((float(np.sqrt(np.square(v - exact[q]).sum())), i) for i, v in exact.items() if i != q)[:10]
        expected += [(q, rank, i) for rank, (_, i) in enumerate(near, 1)]
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found.collect()) == expected
    assert neighbours.nearest(table.limit(0), F.lit(True)).isEmpty()


def test_archives_hold_equal_payloads_once(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\n\r\n" + "x" * 100
    pages = [(5, "http://a/\r\n", page), (3, "http://b/", page), (4, None, page), (1, "u", None), (2, "u", ""), (6, "u", "short"), (7, "u", "short")]
    folder = f"{new_run_folder(spark, 'archive-test')}/warc"
    warc.write_archives(warc.records(warc.resolve_revisits(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"))), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {4: ("revisit", 3), 5: ("revisit", 3)}
    assert {i: r.payload.decode() for i, r in found.items()} == {
        1: "", 2: "", 3: page, 4: "", 5: "", 6: "short", 7: "short"}
    assert found[5].url == "http://a/" and found[4].url is None


def test_conversations_read_back_unchanged(spark):
    # Made-up turns: control strings inside texts, a wrong order, missing parts.
    turns = [(1, 0, "system", "be <|end|>\n kind"), (1, 1, "user", "<\\|end|>\n<|user|>\n"), (1, 2, "assistant", "ok <|"), (2, 0, "assistant", "hi"),
             (2, 1, None, None), (2, 1, None, None), (3, 0, "a|>\nb", "x")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING")).collect()
    back = sorted((r.conv_id, r.turn, *turn) for r in rows for turn in chat.read_turns("".join(s.text for s in r.segments)))
    assert back == sorted((c, t, role or "", text or "") for c, t, role, text in turns)
    assert [r.in_order for r in sorted(rows, key=lambda r: (r.conv_id, r.turn))] == [True, True, True, False, False, False, False]
    assert [chat.unescape(s.text) for r in rows for s in r.segments if s.loss and r.conv_id == 1] == ["ok <|"]


def test_toxicity_tells_held_out_documents_apart(spark):
    # Made-up insults among ordinary words.
    rng = random.Random(2)
    insults = ["blockheadish", "nincompoopery", "scoundrelous", "twit", "dolt"]

    def text(toxic: bool) -> str:
        words = prose(rng, 120).split()
        for _ in range(6 * toxic):
            words[rng.randrange(120)] = rng.choice(insults)
        return " ".join(words)

    docs = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(docs, "doc_id LONG, text STRING, toxic INT")
    model = toxicity.fit(table, table.where("doc_id < 450").select("doc_id", "toxic"))
    held_out = table.where("doc_id >= 450").select("doc_id", "text").union(spark.createDataFrame([(900, None), (901, "")], "doc_id LONG, text STRING"))
    scores = {r.doc_id: r.score for r in toxicity.score(held_out, model).collect()}
    assert scores[900] == scores[901] == 0
    assert np.mean([(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in docs[450:]]) > 0.95
    assert model.score("twit") >= 0.5  # short words count, also at the end of a text
    assert toxicity.train([], ["text"]).score("anything") == 0


def test_corpus_pipeline_keeps_columns_and_applies_every_stage(spark, odd_dir, documents):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).withColumn("n_words", F.lit("clash"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before, docs = docs, stage(spark, docs, odd_dir)
        if number < 4:
            assert docs.columns == before.columns
        docs = spark.read.schema(docs.schema).parquet(_written(docs))
        if number == 1:
            assert docs.count() == docs.select("doc_id", "text").distinct().count() < before.count()
    assert docs.where(F.size("tokens") > 0).count() > 500
    empty = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, odd_dir)
        assert empty.isEmpty()


def _written(docs) -> str:
    folder = f"{new_run_folder(docs.sparkSession, 'stage')}/docs"
    docs.write.parquet(folder)
    return folder
