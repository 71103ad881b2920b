"""Jobs about the message logs themselves: validation, copies, retries, topics, offsets, arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscore.functions.payloads import utf8_text
from tickscore.functions.times import HOUR_MS, MINUTE_MS, floor_time, time_to_millis
from tickscore.operators.decode import decode_readings, decode_scores
from tickscore.operators.offsets import (
    latest_commits,
    offset_gaps as find_offset_gaps,
    query_topic_table,
    regressions,
)
from tickscore.operators.quality import classify_messages, key_class, payload_fields, with_reasons
from tickscore.operators.windows import prior_maximum
from tickscore.plans.common import materialize, read_log_once, shared, sized_broadcast
from tickscore.session import new_run_folder
from tickscore.sources.logs import (
    CATALOG_TABLE,
    COMMITS_TABLE,
    MESSAGE_COLUMNS,
    READINGS_TABLE,
    first_of_resends,
    one_per_message,
    read_all_messages,
    read_reading_log,
    read_score_log,
    read_table,
)

# Retention applied to topics without a catalog value.
DEFAULT_RETENTION_HOURS = 168

# --- validation and quarantine ------------------------------------------------------------------


def classify_readings(spark: SparkSession, base: str) -> DataFrame:
    """Every reading message once with its validation reason, typed if valid and raw if quarantined."""
    return one_per_message(classify_messages(read_reading_log(spark, base)))


def validate_readings(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Split the reading log into typed valid readings and quarantined raw messages, one reason each.

    One pass and one write: the table under ``output`` is partitioned by
    ``kind``, so ``kind=valid`` holds the typed readings of 'ok' messages and
    ``kind=quarantine`` the raw key and value bytes of the rest, each with its
    reason.  Returns ``topic, partition, offset, reason`` for every message,
    read back from the written table.
    """
    output = output or f"{new_run_folder(spark, 'validate_readings')}/readings"
    written = materialize(classify_readings(spark, base), output, partition_by=["kind"])
    return written.select("topic", "partition", "offset", "reason")


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Messages per topic and validation reason, with distinct keys and the share of the topic."""
    reasons = one_per_message(
        with_reasons(read_reading_log(spark, base).select("topic", "partition", "offset", "key", "value"))
        .select("topic", "partition", "offset", utf8_text("key").alias("key"), "reason")
    )
    counts = reasons.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("keys")
    )
    w = Window.partitionBy("topic")
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(w))


# --- copies and retries -------------------------------------------------------------------------


def dedupe_replayed_rows(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The reading log with each message once (copies of a replayed segment removed), written as a table."""
    clean = read_log_once(spark, base, READINGS_TABLE)
    output = output or f"{new_run_folder(spark, 'dedupe_replayed_rows')}/reading_messages"
    return materialize(clean, output).select(*MESSAGE_COLUMNS)


def dedupe_producer_retries(spark: SparkSession, base: str) -> DataFrame:
    """Collapse messages resent with byte-identical key and value to one topic into the first copy.

    The first copy has the earliest broker timestamp, then the smaller
    partition, then the smaller offset.  Grouping compares the raw bytes, with
    NULL equal to NULL; partial aggregation collapses retries map-side.
    """
    return first_of_resends(read_log_once(spark, base, READINGS_TABLE))


def strategy_topic_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Reading messages whose payload strategy differs from the label in their ``<L>_input`` topic name."""
    raw = read_reading_log(spark, base).where(F.col("topic").endswith("_input"))
    expected = F.expr("substring(topic, 1, length(topic) - 6)")
    readings = one_per_message(decode_readings(raw).select("topic", "partition", "offset", "strategy"))
    mismatched = readings.withColumn("expected", expected).where(
        F.col("strategy").isNull() | (F.col("strategy") != F.col("expected"))
    )
    return mismatched.select("topic", "partition", "offset", "expected", "strategy")


# --- payload and key forms ----------------------------------------------------------------------


def payload_field_census(spark: SparkSession, base: str) -> DataFrame:
    """Which top-level JSON fields and value types occur in each topic's payloads."""
    fields = payload_fields(read_all_messages(spark, base))
    return fields.groupBy("topic", "field", "json_type").agg(F.count(F.lit(1)).alias("messages"))


def key_hygiene_report(spark: SparkSession, base: str) -> DataFrame:
    """Message keys per topic by form (canonical, padded, upper case, non-ASCII, other, null)."""
    keys = one_per_message(
        read_all_messages(spark, base).select("topic", "partition", "offset", utf8_text("key").alias("key"))
    )
    return keys.groupBy("topic", key_class(F.col("key")).alias("key_class")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("key").alias("keys")
    )


def key_skew_report(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """The heaviest keys of each topic and their share of its messages.

    Counts are pre-aggregated per (topic, key) map-side; the ranking window
    keeps only the top rows per topic before its shuffle (window group limit).
    """
    keys = one_per_message(
        read_all_messages(spark, base).select("topic", "partition", "offset", utf8_text("key").alias("key"))
    )
    counts = shared(keys.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages")))
    totals = counts.groupBy("topic").agg(F.sum("messages").alias("total"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key").asc())
    ranked = counts.where(F.col("key").isNotNull()).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= top
    )
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "key", "messages",
        (F.col("messages") / F.col("total")).alias("share"),
    )


# --- topics -------------------------------------------------------------------------------------


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return sized_broadcast(read_table(spark, base, CATALOG_TABLE))


def unknown_topics(spark: SparkSession, base: str) -> DataFrame:
    """Topics carrying messages that the topic catalog does not register."""
    messages = one_per_message(read_all_messages(spark, base).select("topic", "partition", "offset", "key", "timestamp"))
    unknown = messages.join(_catalog(spark, base).select("topic"), "topic", "left_anti")
    return unknown.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("keys"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def topic_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: catalog role, message count, offset and time ranges, keys and payload bytes."""
    messages = one_per_message(read_all_messages(spark, base).select(
        "topic", "partition", "offset", "key", "timestamp", F.coalesce(F.length("value"), F.lit(0)).alias("bytes")))
    stats = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("key").alias("keys"),
        F.sum("bytes").cast("long").alias("value_bytes"),
    )
    return stats.join(_catalog(spark, base).select("topic", "role"), "topic", "left").select(
        "topic", "partition", "role", "messages", "min_offset", "max_offset", "first_seen", "last_seen",
        "keys", "value_bytes",
    )


def throughput_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Messages, payload bytes and distinct keys per topic per broker-time minute."""
    messages = one_per_message(read_all_messages(spark, base).select(
        "topic", "partition", "offset", "key", floor_time(F.col("timestamp"), MINUTE_MS).alias("minute"),
        F.coalesce(F.length("value"), F.lit(0)).alias("bytes")))
    return messages.groupBy("topic", "minute").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("bytes").cast("long").alias("value_bytes"),
        F.count_distinct("key").alias("keys"),
    )


def retention_expiry(spark: SparkSession, base: str) -> DataFrame:
    """Per topic, messages its retention would already have deleted at the log's newest broker time."""
    messages = one_per_message(read_all_messages(spark, base).select("topic", "partition", "offset", "timestamp"))
    now = read_all_messages(spark, base).select(F.max("timestamp")).scalar()
    catalog = _catalog(spark, base).select("topic", "retention_hours")
    with_ret = messages.join(catalog, "topic", "left").withColumn(
        "retention_hours", F.coalesce(F.col("retention_hours"), F.lit(DEFAULT_RETENTION_HOURS)).cast("int")
    )
    horizon = F.timestamp_micros(F.unix_micros(now) - F.col("retention_hours").cast("long") * (HOUR_MS * 1000))
    expired = F.col("timestamp") < horizon
    return with_ret.groupBy("topic", "retention_hours").agg(
        F.count_if(expired).alias("expired"),
        F.count_if(~expired).alias("kept"),
        F.min(F.when(~expired, F.col("timestamp"))).alias("oldest_kept"),
    )


# --- offsets ------------------------------------------------------------------------------------


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition of both logs."""
    return find_offset_gaps(read_all_messages(spark, base).select("topic", "partition", "offset"))


def offset_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Commits that moved a query's position in a partition backwards."""
    return regressions(read_table(spark, base, COMMITS_TABLE))


KNOWN_QUERIES = ("score_ABCD", "score_AB", "correlate_c_d")


def consumer_lag(spark: SparkSession, base: str, queries=KNOWN_QUERIES) -> DataFrame:
    """Per stopped query and partition it reads: resume position, log end and messages still unread.

    One pass over the coordinates, with the commits in force broadcast after a
    size check.  Messages already read fold into one row per partition before
    the shuffle, so only the unread tail travels, where copies are folded too.
    """
    offsets = read_all_messages(spark, base).select("topic", "partition", "offset")
    wanted = F.broadcast(query_topic_table(spark, queries))
    commits = sized_broadcast(latest_commits(read_table(spark, base, COMMITS_TABLE)))
    position = ["query", "topic", "partition", "resume_offset", "committed_at"]
    read = offsets.join(wanted, "topic").join(commits, ["query", "topic", "partition"], "left").withColumn(
        "resume_offset", F.coalesce("resume_offset", F.lit(0).cast("long")))
    unread = F.when(F.col("offset") >= F.col("resume_offset"), F.col("offset"))
    once = read.groupBy(*position, unread.alias("unread")).agg(F.max("offset").alias("last"))
    return once.groupBy(*position).agg((F.max("last") + 1).alias("log_end"), F.count("unread").alias("pending"))


# --- event time versus arrival ------------------------------------------------------------------

SKEW_BUCKETS = (
    (0, "<1s", 1_000),
    (1_000, "<1m", 60_000),
    (60_000, "<30m", 1_800_000),
    (1_800_000, "<3h", 10_800_000),
)


def event_time_skew(spark: SparkSession, base: str) -> DataFrame:
    """Messages per topic by how far broker arrival trails (or leads) payload event time."""
    readings = decode_readings(read_reading_log(spark, base)).select("topic", "partition", "offset", "broker_time", "ts", "event_time")
    scores = decode_scores(read_score_log(spark, base)).select("topic", "partition", "offset", "broker_time", "ts", "event_time")
    both = one_per_message(readings.unionByName(scores))
    delay = time_to_millis(F.col("broker_time")) - F.col("ts")
    bucket = F.when(F.col("event_time").isNull(), F.lit("no_ts")).when(delay < 0, F.lit("ahead"))
    for lo, name, hi in SKEW_BUCKETS:
        bucket = bucket.when(delay < hi, F.lit(name))
    bucket = bucket.otherwise(F.lit(">=3h"))
    return both.groupBy("topic", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))


LATE_DELAY_MS = 30 * MINUTE_MS
# Broker-time block per window task: one minute of one topic's arrivals; the
# carried table holds one row per topic and minute.
ARRIVAL_BLOCK_MS = MINUTE_MS


def late_readings_by_arrival(
    spark: SparkSession, base: str, delay_ms: int = LATE_DELAY_MS, block_ms: int = ARRIVAL_BLOCK_MS
) -> DataFrame:
    """Readings a watermark of ``delay_ms`` would call late, given broker arrival order per topic.

    ``seen_max`` is the largest event time among strictly earlier arrivals of
    the topic.  It is computed as a two-level prefix maximum: arrivals are cut
    into broker-time blocks; a running maximum inside each block, plus the
    maximum of all earlier blocks from a small per-block table.  No task
    holds a whole topic.
    """
    topics = [f"{s}_input" for s in ("A", "B", "C", "D")]
    readings = one_per_message(
        decode_readings(read_reading_log(spark, base).where(F.col("topic").isin(topics)))
        .select("topic", "partition", "offset", "broker_time", "event_time")
    ).where(F.col("event_time").isNotNull())
    seen = prior_maximum(shared(readings), "topic", ["broker_time", "partition", "offset"], "broker_time", "event_time",
                         block_ms).withColumnRenamed("prior_max", "seen_max")
    behind = time_to_millis(F.col("seen_max")) - time_to_millis(F.col("event_time"))
    late = seen.where(F.col("seen_max").isNotNull() & (behind >= delay_ms))
    return late.select("topic", "partition", "offset", "event_time", "seen_max", behind.alias("behind_ms"))
