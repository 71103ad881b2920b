"""Kafka source and sink settings, and the record layout the Kafka sink expects (no broker needed)."""

from __future__ import annotations

import re

import pytest

from tickscore.sources.kafka import as_kafka_records, sink_options, source_options


def test_source_subscribes_to_whole_input_topic_names():
    opts = source_options("broker:9092", strategies=["a", "D", "a"], starting_offsets="earliest",
                          max_offsets_per_trigger=5000)
    pattern = re.compile(opts["subscribePattern"])
    assert [t for t in ["A_input", "D_input", "AD_input", "D_input_ready", "a_input", "B_input"]
            if pattern.fullmatch(t)] == ["A_input", "D_input"]
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "5000"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"


def test_source_with_explicit_topics_and_defaults():
    opts = source_options("b:1", topics=["C_output", "D_input"])
    assert opts["subscribe"] == "C_output,D_input"
    assert opts["startingOffsets"] == "latest" and "subscribePattern" not in opts
    with pytest.raises(ValueError):
        source_options("b:1")


def test_sink_routes_by_topic_column_unless_fixed():
    assert "topic" not in sink_options("b:1", "/ckpt")
    assert sink_options("b:1", "/ckpt", "D_input_ready")["topic"] == "D_input_ready"


def test_records_are_utf8_bytes(spark):
    df = spark.createDataFrame([("A_output", "user-１", '{"result":2}'), ("A_output", None, "{}")],
                               "topic STRING, key STRING, value STRING")
    rows = as_kafka_records(df).collect()
    assert [r.key for r in rows] == ["user-１".encode(), None]
    assert bytes(rows[0].value) == b'{"result":2}'
    assert dict(as_kafka_records(df).dtypes) == {"topic": "string", "key": "binary", "value": "binary"}
