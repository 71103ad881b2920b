"""Statistics over scored readings: summaries, tiers, per-key totals, rankings, windows, sketches.

All start from the readings a scoring run for strategies A to D scores (one
per message) and aggregate with map-side partial aggregation, so a hot key is
collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscore.functions.times import MINUTE_MS, floor_div, utc_date
from tickscore.operators.routing import select_input_topics
from tickscore.operators.windows import trailing_totals
from tickscore.plans.common import materialize, read_if_exists, score_selected, scored_readings, sized_broadcast
from tickscore.session import new_run_folder
from tickscore.sources.logs import read_reading_log


def _scored(spark: SparkSession, base: str, once: bool = True) -> DataFrame:
    return scored_readings(spark, base, once=once)


def score_summary_by_strategy(spark: SparkSession, base: str) -> DataFrame:
    """Per strategy: readings, distinct keys, missing results, and total, mean, min and max score."""
    return _scored(spark, base).groupBy("strategy").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("key").alias("keys"),
        F.count_if(F.col("result").isNull()).alias("null_results"),
        F.sum("result").cast("long").alias("sum_result"),
        F.avg("result").alias("avg_result"),
        F.min("result").alias("min_result"),
        F.max("result").alias("max_result"),
    )


def tier_counts(spark: SparkSession, base: str) -> DataFrame:
    """Scored readings and total score per strategy and formula tier (NULL tier included)."""
    return _scored(spark, base).groupBy("strategy", "tier").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("result").cast("long").alias("sum_result")
    )


def key_score_totals(spark: SparkSession, base: str) -> DataFrame:
    """Each key's total score per strategy with its reading count and first and last event time."""
    return _scored(spark, base).groupBy("key", "strategy").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("result").cast("long").alias("sum_result"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def top_keys_by_score(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The keys with the highest total score in each strategy, ranked 1 to ``top``.

    Ties go to the smaller key in code-point order.  The rank filter lets
    Spark keep only the top rows of each strategy before the window's
    shuffle, so no task collects all keys of a strategy.
    """
    totals = _scored(spark, base).where(F.col("key").isNotNull()).groupBy("strategy", "key").agg(
        F.coalesce(F.sum("result"), F.lit(0)).cast("long").alias("total"),
        F.count(F.lit(1)).alias("readings"),
    )
    w = Window.partitionBy("strategy").orderBy(F.col("total").desc(), F.col("key").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("strategy", F.col("rank").cast("int").alias("rank"), "key", "total", "readings")


def latest_scores(scored: DataFrame) -> DataFrame:
    """The newest reading per (key, strategy) by event time.

    Ties go to the later broker time, then the larger partition, then the
    larger offset, so a late reading with an older ``ts`` never wins.  One
    hash aggregate over a max of structs.
    """
    newest = F.max(F.struct("ts", "broker_time", "partition", "offset", "topic", "result")).alias("newest")
    return (
        scored.where(F.col("key").isNotNull() & F.col("ts").isNotNull())
        .groupBy("key", "strategy")
        .agg(newest)
        .select(
            "key", "strategy",
            F.col("newest.ts").alias("ts"),
            F.col("newest.result").alias("result"),
            F.col("newest.topic").alias("src_topic"),
            F.col("newest.partition").alias("src_partition"),
            F.col("newest.offset").alias("src_offset"),
            F.col("newest.broker_time").alias("broker_time"),
        )
    )


LATEST_COLUMNS = ("key", "strategy", "ts", "result", "src_topic", "src_partition", "src_offset")


def merge_latest(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold newly scored readings into a latest-score state table keyed by (key, strategy)."""
    as_readings = state.select(
        "key", "strategy", "ts", "result",
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"), "broker_time",
    )
    fresh = updates.select("key", "strategy", "ts", "result", "topic", "partition", "offset", "broker_time")
    return latest_scores(as_readings.unionByName(fresh))


STATE_SCHEMA = ("key STRING, strategy STRING, ts BIGINT, result INT, src_topic STRING, src_partition INT, "
                "src_offset BIGINT, broker_time TIMESTAMP")


def unread_messages(messages: DataFrame, ends: DataFrame) -> DataFrame:
    """Messages at or past the ``end_offset`` of their partition; partitions without one are unread."""
    reached = messages.join(sized_broadcast(ends), ["topic", "partition"], "left")
    return reached.where(F.col("offset") >= F.coalesce("end_offset", F.lit(0))).select(*messages.columns)


def latest_score_per_key(spark: SparkSession, base: str, state: str | None = None) -> DataFrame:
    """Update the current-state table of each key's newest score per strategy, and return it.

    ``state`` is the table's folder; without one, a new table is made.  An
    update decodes only the messages past the offsets the table has seen.  It
    writes the table's next version and then its new offsets, which make the
    version current; a failed update leaves the current one in force and is repeated.
    """
    state = state or f"{new_run_folder(spark, 'latest_score_per_key')}/state"
    seen = read_if_exists(spark, f"{state}/offsets", "topic STRING, partition INT, end_offset BIGINT, version INT")
    version = None if seen is None else seen.agg(F.max("version")).first()[0]
    messages = select_input_topics(read_reading_log(spark, base))
    if version is None:
        merged, following, ends = latest_scores(score_selected(messages)), 0, None
    else:
        following, ends = version + 1, seen.where(F.col("version") == version).drop("version")
        messages = unread_messages(messages, ends)
        merged = merge_latest(spark.read.schema(STATE_SCHEMA).parquet(f"{state}/version={version}"), score_selected(messages))
    updated = materialize(merged, f"{state}/version={following}")
    # From the same list of files as the scores, so that messages arriving meanwhile are left to the next update.
    log = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    reached = log if ends is None else log.unionByName(ends).groupBy("topic", "partition").agg(F.max("end_offset").alias("end_offset"))
    reached.write.mode("overwrite").parquet(f"{state}/offsets/version={following}")
    return updated.select(*LATEST_COLUMNS)


ROLLING_WINDOW_MS = 5 * MINUTE_MS
# Block of event time per window task: a hot key's readings are cut into
# 15-minute pieces; each piece also holds the previous 5 minutes as context
# (at most a third more rows).
ROLLING_BLOCK_MS = 15 * MINUTE_MS


def rolling_key_score(
    spark: SparkSession, base: str, window_ms: int = ROLLING_WINDOW_MS, block_ms: int = ROLLING_BLOCK_MS
) -> DataFrame:
    """For each scored reading, the count and total score of its key and strategy over [ts - window, ts].

    Computed per (key, strategy, 15-minute event-time block) with the previous block's
    tail as context (``operators.windows.trailing_totals``), so a hot key is
    spread over its blocks instead of landing in one task.  Copies are removed
    there too, so the readings are shuffled once.
    """
    scored = _scored(spark, base, once=False).where(F.col("key").isNotNull() & F.col("ts").isNotNull()).select(
        "topic", "partition", "offset", "key", "strategy", "ts", "result"
    )
    rolled = trailing_totals(scored, ["key", "strategy"], "ts", "result", window_ms, block_ms, may_repeat=True)
    return rolled.select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "key", "strategy", "ts",
        F.col("window_rows").alias("window_readings"),
        "window_sum",
    )


def _daily(spark: SparkSession, base: str) -> DataFrame:
    scored = _scored(spark, base).where(F.col("key").isNotNull() & F.col("event_time").isNotNull())
    return scored.withColumn("day", utc_date(F.col("event_time")))


def daily_active_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct active keys (exact text) and readings per strategy per UTC day of event time."""
    return _daily(spark, base).groupBy("strategy", "day").agg(
        F.count_distinct("key").alias("active_keys"), F.count(F.lit(1)).alias("readings")
    )


# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is a 5-sigma event.
APPROX_DISTINCT_RSD = 0.01


def approx_daily_active_keys(spark: SparkSession, base: str, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active keys per strategy per day from a HyperLogLog++ sketch.

    Sketch registers merge by maximum, so the estimate does not depend on row
    order or on how the input is split; only sketches cross the shuffle.
    """
    return _daily(spark, base).groupBy("strategy", "day").agg(
        F.approx_count_distinct("key", rsd).alias("active_keys_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )


# percentile_approx accuracy: its rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_score_quantiles(spark: SparkSession, base: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per strategy (rank error <= n / accuracy)."""
    scored = _scored(spark, base).where(F.col("result").isNotNull())
    q = F.percentile_approx("result", [0.5, 0.9, 0.99], accuracy)
    agg = scored.groupBy("strategy").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return agg.select(
        "strategy", "readings",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def scores_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Per strategy and one-minute event-time window: readings, missing results, total and max score."""
    scored = _scored(spark, base).where(F.col("event_time").isNotNull())
    start = F.timestamp_millis(floor_div(F.col("ts"), MINUTE_MS) * MINUTE_MS)
    return scored.groupBy("strategy", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("result").isNull()).alias("null_results"),
        F.sum("result").cast("long").alias("sum_result"),
        F.max("result").alias("max_result"),
    )
