"""Message-level jobs: reading one topic or a strategy's topics, decoding envelopes, projecting and sinking.

These are the transport steps every pipeline is built from, run over the
whole logs so each can be inspected on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.functions.names import PAIR_TOPIC, subscribe_pattern
from tickscore.functions.payloads import score_json, utf8_text
from tickscore.functions.scoring import DEFAULT_TIERS, tier_name
from tickscore.operators.decode import decode_readings
from tickscore.operators.pairs import pair_messages
from tickscore.plans.common import read_log_once, scored_readings
from tickscore.plans.correlation import c_d_pairs
from tickscore.session import new_run_folder
from tickscore.sources.logs import (
    MESSAGE_COLUMNS,
    READINGS_TABLE,
    SCORES_TABLE,
    first_of_resends,
    one_per_message,
    read_all_messages,
    read_reading_log,
)
from tickscore.sources.sinks import read_topics_as_text, write_topic


def source_topic(spark: SparkSession, base: str, topic: str = "D_input") -> DataFrame:
    """The raw messages of one topic, exactly as the log holds them (whichever log carries it)."""
    return read_all_messages(spark, base).where(F.col("topic") == topic).select(*MESSAGE_COLUMNS)


def source_topic_pattern(spark: SparkSession, base: str, strategies: Iterable[str] | str | None = None) -> DataFrame:
    """The raw messages of every reading topic whose whole name matches the strategies' subscription pattern.

    The pattern is the anchored, escaped regex a Kafka ``subscribePattern``
    would use, applied to the topic column, so ``AD_input``, ``a_input`` and
    ``D_input_ready`` never match ``A`` to ``D``.
    """
    return read_reading_log(spark, base).where(F.col("topic").rlike(subscribe_pattern(strategies))).select(
        *MESSAGE_COLUMNS
    )


def decode_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Every message of both logs once, as key text and value text with its coordinates; broker metadata dropped."""
    messages = read_log_once(spark, base, READINGS_TABLE).unionByName(read_log_once(spark, base, SCORES_TABLE))
    return messages.select("topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("text"))


def tier_predicates(spark: SparkSession, base: str) -> DataFrame:
    """Every decoded reading once with its value and one boolean per score tier (NULL for a NULL value)."""
    readings = one_per_message(
        decode_readings(read_reading_log(spark, base)).select("topic", "partition", "offset", "value")
    )
    tier = tier_name(F.col("value"))
    flags = [F.when(F.col("value").isNotNull(), tier == t.name).alias(f"is_{t.name}") for t in DEFAULT_TIERS]
    return readings.select("topic", "partition", "offset", "value", *flags)


def project_message(spark: SparkSession, base: str, strategies: Iterable[str] | str | None = None) -> DataFrame:
    """Each score message narrowed to its body: ``key`` and JSON ``value``, the routing column dropped."""
    scored = scored_readings(spark, base, strategies)
    return scored.select("key", score_json(F.col("result"), F.col("ts")).alias("value"))


def sink_topic(spark: SparkSession, base: str, topic: str = PAIR_TOPIC, output: str | None = None) -> DataFrame:
    """Append the C-D pair messages to one topic folder as UTF-8 key and value bytes; return them as written."""
    root = output or f"{new_run_folder(spark, 'sink_topic')}/topics"
    write_topic(pair_messages(c_d_pairs(spark, base)).drop("topic"), root, topic)
    return read_topics_as_text(spark, root).select("topic", "key", "value")


def dedupe_score_retries(spark: SparkSession, base: str) -> DataFrame:
    """Collapse score messages rewritten by sink retries (same topic, key and value bytes) into the first copy.

    As for producer retries: the first copy has the earliest broker time, then
    the smaller partition and offset; ``copies`` counts the group.
    """
    return first_of_resends(read_log_once(spark, base, SCORES_TABLE))
