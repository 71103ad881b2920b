"""Decode raw messages into typed readings and scores.

The decoders are pure projections over a message log (batch or stream).  They
keep the message coordinates so every later result can name its source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscore.functions.payloads import parse_reading_json, parse_score_json, reading_fields, utf8_text
from tickscore.functions.times import millis_to_time
from tickscore.sources.logs import one_per_message

def _fields_barrier(typed: Column) -> Column:
    """Emit the typed payload fields through a one-row generator.

    A filter on a decoded field (strategy, ts, event time) placed anywhere
    above would otherwise be pushed by Catalyst through the projections - and
    through a whole-row ``distinct`` - into the scan, where it parses the
    payload a second time.  Predicates on a generator's output stay above it,
    so each payload is parsed exactly once.
    """
    return F.inline(F.array(typed))


def decode_readings(messages: DataFrame) -> DataFrame:
    """Every message as a reading: coordinates, broker time, key text and payload fields.

    The payload is parsed once into a struct column, and the typed fields are
    taken from it in a second projection.  Copies are not removed here (see
    ``parse_readings``), so this also works on a stream without state.
    """
    parsed = messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        utf8_text("key").alias("key"),
        parse_reading_json(utf8_text("value")).alias("_payload"),
    )
    fields = reading_fields(F.col("_payload"))
    typed = F.struct(*[c.alias(n) for n, c in fields.items()])
    return parsed.select(
        "topic", "partition", "offset", "broker_time", "key", _fields_barrier(typed)
    ).withColumn("event_time", millis_to_time(F.col("ts")))


def decode_scores(messages: DataFrame) -> DataFrame:
    """Every message as a score: coordinates, broker time, key text, result and ts."""
    parsed = messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        utf8_text("key").alias("key"),
        parse_score_json(utf8_text("value")).alias("_payload"),
    )
    typed = F.struct(F.col("_payload.result").alias("result"), F.col("_payload.ts").alias("ts"))
    return parsed.select(
        "topic", "partition", "offset", "broker_time", "key", _fields_barrier(typed)
    ).withColumn("event_time", millis_to_time(F.col("ts")))


def parse_readings(messages: DataFrame) -> DataFrame:
    """Readings, one row per message (copies once)."""
    return one_per_message(decode_readings(messages))


def parse_scores(messages: DataFrame) -> DataFrame:
    """Scores, one row per message (copies once)."""
    return one_per_message(decode_scores(messages))
