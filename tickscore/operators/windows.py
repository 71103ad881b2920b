"""Running computations over event or arrival time, cut into blocks so no task holds a whole group.

A window partitioned by a key alone puts a hot key (or a whole topic) into a
single task.  These operators add a time block to the partition key and carry
what a block needs from earlier blocks explicitly, which keeps results exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscore.functions.times import MINUTE_MS, floor_div, time_to_millis
from tickscore.sources.logs import one_per_message


def trailing_totals(
    rows: DataFrame,
    keys: list[str],
    ms: str,
    value: str,
    window_ms: int,
    block_ms: int,
    may_repeat: bool = False,
) -> DataFrame:
    """Per row, the count of rows with the same ``keys`` and ``ms`` in [ms - window, ms], and the sum of ``value``.

    Ties are inside each other's window; the sum is NULL when every value is
    NULL.  Rows are cut into blocks of ``block_ms`` (at least ``window_ms``);
    a row within ``window_ms`` of the next block's start is copied there as
    context, so each block's windows are complete.  Adds ``window_rows`` and
    ``window_sum``.  With ``may_repeat`` the rows are messages that may have
    copies; each message is returned and counted once.
    """
    if block_ms < window_ms:
        raise ValueError("block_ms must be at least window_ms")
    own = floor_div(F.col(ms), block_ms)
    near_next = F.pmod(F.col(ms), F.lit(block_ms)) >= block_ms - window_ms
    blocks = F.when(near_next, F.array(own, own + 1)).otherwise(F.array(own))
    blocked = rows.select("*", F.explode(blocks).alias("_block"))
    if may_repeat:
        blocked = one_per_message(blocked, [*keys, "_block"], [ms])
    w = Window.partitionBy(*keys, "_block").orderBy(ms).rangeBetween(-window_ms, 0)
    rolled = blocked.select(
        "*",
        F.count(F.lit(1)).over(w).alias("window_rows"),
        F.sum(value).over(w).cast("long").alias("window_sum"),
    )
    return rolled.where(F.col("_block").eqNullSafe(own)).drop("_block")


def prior_maximum(
    rows: DataFrame,
    group: str,
    order: list[str],
    time: str,
    value: str,
    block_ms: int,
) -> DataFrame:
    """Per row, the largest ``value`` among rows of its ``group`` strictly earlier in ``order``.

    ``order`` starts with the TIMESTAMP column ``time`` and must be a total
    order within a group.  Rows are cut into blocks of ``time``: a running
    maximum inside each block plus the maximum of all earlier blocks, taken
    from a small per-block table.  Adds ``prior_max`` (NULL for the first row).
    """
    blocked = rows.withColumn("_block", floor_div(time_to_millis(F.col(time)), block_ms))
    inside = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_inner = blocked.withColumn("_inner", F.max(value).over(inside))
    per_block = blocked.groupBy(group, "_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(group, "_block", F.max("_block_max").over(earlier).alias("_carry"))
    joined = with_inner.join(carried, [group, "_block"], "left")
    return joined.withColumn("prior_max", F.greatest("_inner", "_carry")).drop("_block", "_inner", "_carry")


def session_starts(rows: DataFrame, key: str, time: str, gap_ms: int, block_ms: int = 15 * MINUTE_MS) -> DataFrame:
    """``rows`` with ``session_start``: the time of the first row of the session each row belongs to.

    In order of time, a row belongs to the session of the row of its key before it if it is less than
    ``gap_ms`` later.  Sessions are found per key and time block, so a hot key is spread over its blocks.
    A session that crosses a block border is then joined up from one row per key and
    block.  ``rows`` are read twice: pass a written table.
    """
    if block_ms < gap_ms:
        raise ValueError("a block must be at least as long as the gap")
    in_order = Window.partitionBy(key, "_block").orderBy(time)
    before = F.lag(time).over(in_order)
    first = F.when(before.isNull() | (F.col(time) - before >= gap_ms), F.col(time))
    found = rows.withColumn("_block", floor_div(F.col(time), block_ms)).withColumn("_first", first).withColumn(
        "_start", F.max("_first").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_first")

    blocks = found.groupBy(key, "_block").agg(
        F.min(time).alias("_start"), F.max(time).alias("_end"), F.max("_start").alias("_last"))
    by_block = Window.partitionBy(key).orderBy("_block")
    # Distant blocks may lie further apart than a BIGINT can tell; their difference is NULL.
    goes_on = F.coalesce(F.try_subtract("_start", F.lag("_end").over(by_block)) < gap_ms, F.lit(False))
    linked = blocks.withColumn("_goes_on", goes_on)
    # A block that is all one session, begun earlier, passes on the start it was handed.
    own = F.when(~F.col("_goes_on") | (F.col("_last") > F.col("_start")), F.col("_last"))
    so_far = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = linked.withColumn("_own", own).withColumn("_open", F.last("_own", ignorenulls=True).over(so_far))
    handed = linked.withColumn("session_start", F.lag("_open").over(by_block)).where("_goes_on").select(
        key, "_block", "_start", "session_start")
    joined = found.join(handed, [key, "_block", "_start"], "left")
    return joined.select(*rows.columns, F.coalesce("session_start", "_start").alias("session_start"))
