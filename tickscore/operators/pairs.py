"""The C-D pair: a scored C reading next to a raw D reading of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscore.functions.names import PAIR_TOPIC
from tickscore.functions.payloads import pair_json
from tickscore.operators.bandjoin import DEFAULT_BAND_MS, band_join

PAIR_COLUMNS = ("c_partition", "c_offset", "d_partition", "d_offset", "key", "c_val", "d_val", "ts", "value")


def pair_sides(c_side: DataFrame, d_side: DataFrame, band_ms: int = DEFAULT_BAND_MS) -> DataFrame:
    """Join prepared sides into pairs.

    ``c_side``: ``key, c_ms, c_val`` plus any ``c_*`` columns; ``d_side``:
    ``key, d_ms, d_val`` plus any ``d_*`` columns.  Adds ``ts``, the later of
    the two event times as a TIMESTAMP, and the pair's JSON ``value``.
    """
    joined = band_join(c_side, d_side, "key", "c_ms", "d_ms", band_ms)
    ts = F.timestamp_millis(F.greatest(F.col("c_ms"), F.col("d_ms")))
    return joined.withColumn("ts", ts).withColumn("value", pair_json(F.col("c_val"), F.col("d_val"), F.col("ts")))


def pair_messages(pairs: DataFrame) -> DataFrame:
    """Pairs as messages for the pair topic: ``topic, key, value``."""
    return pairs.select(F.lit(PAIR_TOPIC).alias("topic"), "key", "value")
