"""Producer ticks put together again from their scattered readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.functions.names import DEFAULT_STRATEGIES
from tickscore.operators.windows import session_starts
from tickscore.plans.common import scored_readings, shared

TICK_PAUSE_MS = 1000  # a producer waits this long between two ticks


def assemble_ticks(spark: SparkSession, base: str, pause_ms: int = TICK_PAUSE_MS) -> DataFrame:
    """One row per tick of a key, with the scores of all four strategies side by side.

    A producer sends the readings of a tick within milliseconds and then pauses.  ``readings`` counts all messages
    of the tick, retries included; each score is that of the strategy's first reading.
    """
    readings = scored_readings(spark, base).where("key IS NOT NULL AND ts IS NOT NULL").select(
        "key", "ts", "broker_time", "topic", "partition", "offset", "strategy", "result")
    first = F.struct("ts", "broker_time", "topic", "partition", "offset", "result")
    ticks = session_starts(shared(readings), "key", "ts", pause_ms).groupBy("key", F.col("session_start").alias("tick_ts")).agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.min(F.when(F.col("strategy") == s, first)).alias(s) for s in DEFAULT_STRATEGIES])
    return ticks.select("key", "tick_ts", "readings", *[F.col(s)["result"].alias(f"{s.lower()}_result") for s in DEFAULT_STRATEGIES])
