"""Readings derived from an ``events`` table.

``events(event_id, ts TIMESTAMP_NTZ, user_id, event_type, value DOUBLE, ...)``
becomes readings in two ways:

* one reading per event, its strategy picked by the event type - the input
  a producer publishes to the ``<S>_input`` topics;
* a tick of four readings per event (strategies A to D, one key), the dense
  input the pairing job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscore.functions.names import user_key
from tickscore.functions.times import MINUTE_MS, wall_clock_millis

# Event type -> strategy label; every other type, NULL included, becomes E.
EVENT_TYPE_STRATEGY = {"view": "A", "signup": "B", "click": "C", "purchase": "D"}
OTHER_STRATEGY = "E"

# Tick slots: strategy and slot number.
TICK_SLOTS = (("A", 0), ("B", 1), ("C", 2), ("D", 3))

INT_LIMIT = 2_147_483_648  # 2^31


def strategy_of_event_type(event_type: Column) -> Column:
    expr = None
    for etype, label in EVENT_TYPE_STRATEGY.items():
        cond = event_type == etype
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_STRATEGY))


def truncated_int(value: Column) -> Column:
    """A DOUBLE truncated toward zero as INT; NULL if NULL, NaN, infinite or outside 32 bits."""
    in_range = (value > -(INT_LIMIT + 1)) & (value < INT_LIMIT)
    return F.when(value.isNotNull() & ~F.isnan(value) & in_range, value.cast("int"))


def event_readings(events: DataFrame) -> DataFrame:
    """One reading per event: ``event_id, key, strategy, value, ts`` (epoch ms)."""
    return events.select(
        "event_id",
        user_key(F.col("user_id")).alias("key"),
        strategy_of_event_type(F.col("event_type")).alias("strategy"),
        truncated_int(F.col("value")).alias("value"),
        wall_clock_millis(F.col("ts")).alias("ts"),
    )


def event_ticks(events: DataFrame) -> DataFrame:
    """Four readings per event, A to D with one key.

    value = (event_id * 37 + slot * 11) mod 100 + 1, always in 1..100; D's
    time is shifted by (event_id mod 15 - 7) minutes, which puts D readings
    inside, outside and exactly on a five-minute band around the others.
    The expansion is a generator in the same stage - no shuffle.
    """
    slots = F.array(*[F.struct(F.lit(s).alias("strategy"), F.lit(n).alias("slot")) for s, n in TICK_SLOTS])
    base = events.select(
        "event_id",
        user_key(F.col("user_id")).alias("key"),
        wall_clock_millis(F.col("ts")).alias("base_ts"),
        F.inline(slots),
    )
    eid = F.col("event_id").cast("long")
    shift = (F.pmod(eid, F.lit(15).cast("long")) - 7) * MINUTE_MS
    return base.select(
        "event_id",
        "key",
        "strategy",
        (F.pmod(eid * 37 + F.col("slot") * 11, F.lit(100).cast("long")) + 1).cast("int").alias("value"),
        (F.col("base_ts") + F.when(F.col("strategy") == "D", shift).otherwise(F.lit(0).cast("long"))).alias("ts"),
    )
