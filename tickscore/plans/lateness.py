"""Choose the watermark delay of the C-D pairing from what each delay would have cost on the logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.functions.times import MINUTE_MS
from tickscore.operators.bandjoin import DEFAULT_BAND_MS, band_totals
from tickscore.operators.lateness import arrival_clocks, held_spans, largest_overlap
from tickscore.plans.common import c_scores, d_readings, shared

DELAY_MINUTES = (1, 5, 10, 30, 60, 120, 180)
# Clock readings per task when held messages are counted: at most 900,000 different milliseconds.
CLOCK_BLOCK_MS = 15 * MINUTE_MS


def watermark_delay_tradeoff(
    spark: SparkSession, base: str, delays: Sequence[int] = DELAY_MINUTES, band_ms: int = DEFAULT_BAND_MS
) -> DataFrame:
    """Per watermark delay: late messages of each side, pairs kept and lost, and messages held at most.

    A long delay loses few pairs but holds many messages in memory.  Messages arrive in the order of
    their broker times, and those of equal time together; how a stream cuts them into batches is left
    out.  Pairs are counted from running totals, so the work grows with the messages and not with the
    pairs.  Every delay has a row, also without any message.
    """
    delays = sorted(set(delays))
    columns = ["partition", "offset", "key", "ts", "broker_time"]
    both = c_scores(spark, base).select(F.lit(True).alias("is_c"), *columns).unionByName(
        d_readings(spark, base).select(F.lit(False).alias("is_c"), *columns))
    clocked = arrival_clocks(shared(both), F.col("is_c"), "broker_time", "ts")
    behind = (F.col("clock_before") - F.col("ts")).alias("behind")
    rows = shared(clocked.select("is_c", "partition", "offset", "key", "ts", "clock_after", behind))

    def late(delay: int) -> F.Column:
        return F.coalesce(F.col("behind") >= delay * MINUTE_MS, F.lit(False))

    def per_delay(*names: str) -> F.Column:
        return F.inline(F.array(*[
            F.struct(F.lit(d).alias("delay_minutes"), *[F.col(f"{name}_{d}").alias(name) for name in names]) for d in delays]))

    late_rows = rows.agg(
        *[F.count_if(F.col("is_c") & late(d)).alias(f"late_c_{d}") for d in delays],
        *[F.count_if(~F.col("is_c") & late(d)).alias(f"late_d_{d}") for d in delays]).select(per_delay("late_c", "late_d"))

    partners = rows.where(~F.col("is_c")).select(
        "key", "ts", F.lit(1).alias("all"), *[(~late(d)).cast("int").alias(f"timely{d}") for d in delays])
    asking = rows.where("is_c").select("key", "ts", "partition", "offset", "behind")
    found = band_totals(asking, partners, "key", "ts", "ts", (-band_ms, band_ms + 1), ["all", *[f"timely{d}" for d in delays]])
    kept = {d: F.coalesce(F.sum(F.when(~late(d), F.col(f"timely{d}_0"))), F.lit(0)) for d in delays}
    pairs = found.agg(
        *[kept[d].alias(f"pairs_kept_{d}") for d in delays],
        *[(F.coalesce(F.sum("all_0"), F.lit(0)) - kept[d]).alias(f"pairs_lost_{d}") for d in delays],
    ).select(per_delay("pairs_kept", "pairs_lost"))

    spans = held_spans(rows, "ts", [d * MINUTE_MS for d in delays], band_ms)
    peaks = largest_overlap(spans, "delay_ms", "enters", "leaves", CLOCK_BLOCK_MS).select(
        (F.col("delay_ms") / MINUTE_MS).cast("int").alias("delay_minutes"), F.col("overlap").alias("peak_held"))
    return late_rows.join(pairs, "delay_minutes").join(peaks, "delay_minutes", "left").select(
        "delay_minutes", "late_c", "late_d", "pairs_kept", "pairs_lost", F.coalesce("peak_held", F.lit(0)).cast("long").alias("peak_held"))
