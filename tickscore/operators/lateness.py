"""What a watermark join of two sides would drop and hold, worked out from the order in which messages arrived.

The clock of a watermark is the newest event time seen, taken from the slower
of the two sides.  It never goes back, which makes both questions simple:

* How far a message is behind the clock when it arrives decides for every
  delay at once whether it is late.
* A message held in memory enters at one clock reading and leaves at another,
  so what is held at most is the largest overlap of such spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscore.functions.times import MINUTE_MS, floor_div, time_to_millis

# Stands for the clock before both sides have brought an event time: earlier than any.
NO_CLOCK = -(2**62)


def arrival_clocks(
    rows: DataFrame, first_side: Column, arrival: str, ms: str, block_ms: int = MINUTE_MS
) -> DataFrame:
    """``rows`` with the clock (epoch milliseconds) just before each arrived and right after.

    ``first_side`` is true for rows of one side and false for those of the other.  Rows with equal
    ``arrival`` arrive together: none of them counts in ``clock_before``, all count in
    ``clock_after``.  Both are NULL until either side has a row.

    Running maxima are taken per block of arrival time; one row per block then carries the maxima of all
    earlier blocks.  ``rows`` are read twice: pass a written table.
    """
    sides = {"_a": F.when(first_side, F.col(ms)), "_b": F.when(~first_side, F.col(ms))}
    blocked = rows.withColumns({**sides, "_block": floor_div(time_to_millis(F.col(arrival)), block_ms), "_at": F.unix_micros(arrival)})
    inside = Window.partitionBy("_block").orderBy("_at")
    before = inside.rangeBetween(Window.unboundedPreceding, -1)
    after = inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy("_block").agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    carried = blocks.select("_block", F.max("_a").over(earlier).alias("_a_carried"), F.max("_b").over(earlier).alias("_b_carried"))

    def clock(when: str) -> Column:
        a, b = (F.greatest(f"{side}_{when}", f"{side}_carried") for side in ("_a", "_b"))
        return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))

    maxima = {f"{side}_{when}": F.max(side).over(frame) for side in ("_a", "_b") for when, frame in (("before", before), ("after", after))}
    seen = blocked.withColumns(maxima).join(carried, "_block")
    return seen.select(*rows.columns, clock("before").alias("clock_before"), clock("after").alias("clock_after"))


def largest_overlap(spans: DataFrame, group: str, begin: str, end: str, block: int) -> DataFrame:
    """Per ``group``, the largest number of spans from ``begin`` up to, not including, ``end`` that share a point.

    Begins and ends at the same point are added up first, then summed in order per block of points, and
    one row per block is carried on.  Spans that end where they begin, or before, count nowhere.
    """
    ends = F.inline(F.array(
        F.struct(F.col(begin).alias("_point"), F.lit(1).alias("_step")), F.struct(F.col(end).alias("_point"), F.lit(-1).alias("_step"))))
    steps = spans.where(F.col(begin) < F.col(end)).select(group, ends).groupBy(group, "_point").agg(F.sum("_step").alias("_step"))
    running = Window.partitionBy(group, "_block").orderBy("_point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = steps.withColumn("_block", floor_div(F.col("_point"), block)).withColumn("_level", F.sum("_step").over(running))
    blocks = levels.groupBy(group, "_block").agg(F.max("_level").alias("_peak"), F.sum("_step").alias("_change"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    height = F.col("_peak") + F.coalesce(F.sum("_change").over(earlier), F.lit(0))
    return blocks.select(group, height.alias("overlap")).groupBy(group).agg(F.max("overlap").alias("overlap"))


def held_spans(rows: DataFrame, ms: str, delays_ms: Sequence[int], band_ms: int) -> DataFrame:
    """For each delay and row that is not late, the clock readings between which a join holds the row.

    ``rows`` come from ``arrival_clocks`` and have ``behind``, how far each was behind the clock on arrival.
    """
    spans = F.explode(F.array(*[
        F.struct(F.lit(delay).alias("delay_ms"), (F.col(ms) + (delay + band_ms)).alias("leaves")) for delay in delays_ms]))
    held = rows.select(F.coalesce("clock_after", F.lit(NO_CLOCK)).alias("enters"), "behind", spans.alias("span"))
    on_time = F.col("behind").isNull() | (F.col("behind") < F.col("span.delay_ms"))
    return held.where(on_time).select("span.delay_ms", "enters", "span.leaves")
