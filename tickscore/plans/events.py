"""Jobs that turn the events table into readings, as a producer would publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.functions.names import input_topic_col, output_topic_col
from tickscore.functions.payloads import reading_json
from tickscore.functions.scoring import tiered_score
from tickscore.plans.common import publish_topics
from tickscore.session import new_run_folder
from tickscore.sources.events import OTHER_STRATEGY, event_readings, event_ticks
from tickscore.sources.logs import EVENTS_TABLE, read_table


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, EVENTS_TABLE)


def publish_event_readings(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Encode each event as a keyed JSON reading and publish it to its strategy's input topic.

    Values are written in the producer's layout; the messages land in
    ``<S>_input`` folders as UTF-8 key and value bytes (with ``event_id`` as
    a header) and are returned as written.
    """
    readings = event_readings(_events(spark, base))
    messages = readings.select(
        "event_id",
        input_topic_col(F.col("strategy")).alias("topic"),
        "key",
        reading_json(F.col("strategy"), F.col("value"), F.col("ts")).alias("value"),
    )
    root = output or f"{new_run_folder(spark, 'publish_event_readings')}/topics"
    return publish_topics(spark, messages, root, headers=["event_id"]).select("event_id", "topic", "key", "value")


def fan_out_event_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Four readings per event (A to D, one key), the dense input for pairing."""
    return event_ticks(_events(spark, base))


def score_event_readings(spark: SparkSession, base: str) -> DataFrame:
    """Score and route readings made from events for strategies A to D (E readings are dropped)."""
    readings = event_readings(_events(spark, base)).where(F.col("strategy") != OTHER_STRATEGY)
    return readings.select(
        "event_id",
        output_topic_col(F.col("strategy")).alias("topic"),
        "key",
        tiered_score(F.col("value")).alias("result"),
        "ts",
    )
