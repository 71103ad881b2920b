"""Strategy selection, scoring and routing of readings to output topics."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscore.functions.names import input_topics, normalize_strategies, output_topic_col
from tickscore.functions.payloads import score_json
from tickscore.functions.scoring import DEFAULT_TIERS, Tier, tier_name, tiered_score


def select_input_topics(messages: DataFrame, strategies: Iterable[str] | str | None = None) -> DataFrame:
    """Messages of exactly the ``<L>_input`` topics of the requested labels.

    An ``IN`` list on the topic column: Parquet scans push it down and a
    topic-partitioned layout prunes whole folders.
    """
    return messages.where(F.col("topic").isin(input_topics(strategies)))


def keep_strategies(readings: DataFrame, strategies: Iterable[str] | str | None = None) -> DataFrame:
    """Readings whose payload strategy is exactly one of the requested labels.

    Requested labels are upper-cased; payload labels are compared as written,
    so 'a', ' A' and NULL never match.  The carrying topic plays no part.
    """
    return readings.where(F.col("strategy").isin(normalize_strategies(strategies)))


def with_score(readings: DataFrame, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> DataFrame:
    """Add ``tier`` and ``result`` computed from ``value``."""
    return readings.withColumn("tier", tier_name(F.col("value"), tiers)).withColumn(
        "result", tiered_score(F.col("value"), tiers)
    )


def route_scores(scored: DataFrame, *extra: str) -> DataFrame:
    """Score messages for output: source coordinates, ``<strategy>_output`` topic, key and JSON value.

    ``extra`` names further columns of ``scored`` to carry along.
    """
    return scored.select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        output_topic_col(F.col("strategy")).alias("topic"),
        F.col("key"),
        score_json(F.col("result"), F.col("ts")).alias("value"),
        *[F.col(c) for c in extra],
    )
