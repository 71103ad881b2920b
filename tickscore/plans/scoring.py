"""Decode, score and route jobs over the message logs.

Each job takes the Spark session and the folder holding the tables, plus its
parameters, and returns a DataFrame.  Jobs that publish (score_and_route,
backfill, resume) also write their topics and progress under a fresh folder
in the shared work root and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.functions.names import input_topics, normalize_strategies, output_topic
from tickscore.functions.payloads import utf8_text
from tickscore.functions.times import floor_div
from tickscore.operators.decode import decode_readings, parse_readings, parse_scores
from tickscore.operators.offsets import COMMIT_COLUMNS, COMMIT_SCHEMA, next_commits, resume_points
from tickscore.operators.routing import keep_strategies, route_scores, select_input_topics, with_score
from tickscore.plans.common import materialize, read_if_exists, read_log_once, scored_readings, sized_broadcast
from tickscore.session import new_run_folder
from tickscore.sources.logs import (
    COMMITS_TABLE,
    READINGS_TABLE,
    SCORES_TABLE,
    one_per_message,
    read_reading_log,
    read_score_log,
    read_table,
)
from tickscore.sources.sinks import topic_records

SRC_COLUMNS = ("src_topic", "src_partition", "src_offset")
ROUTED_COLUMNS = (*SRC_COLUMNS, "topic", "key", "value")


def parse_reading_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message of the reading log decoded into typed reading fields (copies once)."""
    return parse_readings(read_reading_log(spark, base))


def parse_score_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every message of the score log decoded into key, result and event time (copies once)."""
    return parse_scores(read_score_log(spark, base))


def score_reading_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each decoded reading of every topic with its value, tier and three-tier score."""
    readings = with_score(parse_readings(read_reading_log(spark, base)))
    return readings.select("topic", "partition", "offset", "value", "tier", "result")


def filter_strategies(spark: SparkSession, base: str, strategies: Iterable[str] | str | None = ("A", "B")) -> DataFrame:
    """Decoded readings of any topic whose payload strategy is one of the requested labels."""
    readings = one_per_message(decode_readings(read_reading_log(spark, base)))
    return keep_strategies(readings, strategies).select("topic", "partition", "offset", "key", "strategy", "value", "ts")


def select_strategy_topics(spark: SparkSession, base: str, strategies: Iterable[str] | str | None = None) -> DataFrame:
    """The input topics a strategy list subscribes to, with their message, partition and key counts."""
    messages = select_input_topics(read_reading_log(spark, base), strategies)
    distinct = one_per_message(messages.select("topic", "partition", "offset", utf8_text("key").alias("key")))
    return distinct.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition").alias("partitions"),
        F.count_distinct("key").alias("keys"),
    )


def route(spark: SparkSession, base: str, strategies: Iterable[str] | str | None = None) -> DataFrame:
    """Score messages (``src_*``, ``topic``, ``key``, ``value``) for the requested strategies, not yet written."""
    return route_scores(scored_readings(spark, base, strategies))


def run_scoring(
    spark: SparkSession,
    base: str,
    folder: str,
    strategies: Iterable[str] | str | None = None,
    query: str | None = None,
    commits: DataFrame | None = None,
    topics: Iterable[str] | str | None = None,
) -> DataFrame:
    """One batch run of a scoring query that resumes from its committed positions; returns what it published.

    Reads the ``<L>_input`` topic of every label in ``topics`` (by default the
    ``strategies``) from the query's resume point on, and publishes the readings
    whose payload strategy is in ``strategies``.  ``commits`` are positions to start
    from when ``folder`` holds none yet.

    Runs are numbered.  A run writes its scores to ``<folder>/topics/run=<n>`` and then,
    as its commit, its new end offsets to ``<folder>/offset_commits/run=<n>``.  After a
    failure between the two the next run has the same number and overwrites
    the scores, so no message is skipped or published twice.
    """
    labels = normalize_strategies(strategies)
    query = query or "score_" + "".join(labels)
    own = read_if_exists(spark, f"{folder}/offset_commits", f"{COMMIT_SCHEMA}, run INT")
    run = 0
    if own is not None:
        last = own.agg(F.max("run")).first()[0]
        run = 0 if last is None else last + 1
        commits = own.drop("run") if commits is None else own.drop("run").unionByName(commits.select(*COMMIT_COLUMNS))
    if commits is None:
        # A first run reads everything; an empty table needs no size check to broadcast.
        points = F.broadcast(spark.createDataFrame([], "topic STRING, partition INT, resume_offset BIGINT"))
    else:
        points = sized_broadcast(resume_points(commits, query))

    wanted = input_topics(labels if topics is None else normalize_strategies(topics))
    messages = read_reading_log(spark, base).where(F.col("topic").isin(wanted))
    unread = (
        messages.join(points, ["topic", "partition"], "left")
        .where(F.col("offset") >= F.coalesce(F.col("resume_offset"), F.lit(0).cast("long")))
        .drop("resume_offset")
    )
    decoded = keep_strategies(one_per_message(decode_readings(unread)), labels)
    records = topic_records(route_scores(with_score(decoded)), SRC_COLUMNS)
    published = materialize(records, f"{folder}/topics/run={run}", partition_by=["topic"])

    # A maximum ignores copies, so the end offsets need no de-duplication.
    ends = next_commits(unread.select("topic", "partition", "offset"), query)
    ends.write.mode("overwrite").parquet(f"{folder}/offset_commits/run={run}")
    return published.select(
        *SRC_COLUMNS, "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def score_and_route(
    spark: SparkSession, base: str, strategies: Iterable[str] | str | None = None, folder: str | None = None
) -> DataFrame:
    """Score the unread readings of the requested strategies' input topics and publish them to ``<S>_output``.

    ``folder`` holds the outputs and the progress; called again with the same
    one, only new messages are read.  Without it, a new folder is used and everything is read.
    """
    return run_scoring(spark, base, folder or new_run_folder(spark, "score_and_route"), strategies)


def resume_scoring_after_stop(
    spark: SparkSession, base: str, query: str = "score_ABCD", folder: str | None = None
) -> DataFrame:
    """Restart a stopped scoring query from its committed positions and score only unread messages.

    Progress made here is kept in ``folder`` and takes precedence over the ``offset_commits`` table.
    """
    if not query.startswith("score_"):
        raise ValueError("a scoring query is named score_<labels>")
    labels = list(query[len("score_"):])
    commits = read_table(spark, base, COMMITS_TABLE)
    return run_scoring(spark, base, folder or new_run_folder(spark, "resume_scoring"), labels, query, commits)


DEFAULT_BACKFILL_START = datetime(2024, 3, 6, tzinfo=timezone.utc)
DEFAULT_BACKFILL_END = datetime(2024, 3, 7, tzinfo=timezone.utc)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_HOUR_MS = 3_600_000


def _millis(instant: datetime) -> int:
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return (instant - _EPOCH) // timedelta(milliseconds=1)


def backfill_rows(
    spark: SparkSession,
    base: str,
    start: datetime = DEFAULT_BACKFILL_START,
    end: datetime = DEFAULT_BACKFILL_END,
    strategies: Iterable[str] | str | None = None,
) -> DataFrame:
    """Routed scores, plus ``ts`` and event ``hour``, of readings whose payload ``ts`` lies in ``[start, end)``.

    Broker time plays no part, so late arrivals inside the range are included.
    """
    lo, hi = _millis(start), _millis(end)
    scored = scored_readings(spark, base, strategies).where((F.col("ts") >= lo) & (F.col("ts") < hi))
    return route_scores(scored.withColumn("hour", floor_div(F.col("ts"), _HOUR_MS)), "ts", "hour")


def backfill_scores_time_range(
    spark: SparkSession,
    base: str,
    start: datetime = DEFAULT_BACKFILL_START,
    end: datetime = DEFAULT_BACKFILL_END,
    strategies: Iterable[str] | str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Re-score the readings of an event-time range and replace just those rows in an output table.

    The output is a Parquet table partitioned by ``topic`` and event ``hour``
    (epoch hour of the score's ``ts``).  Only hours that overlap the range are
    rewritten.  In them, rows stay if they lie outside the range or come from a
    topic or strategy that is not scored again; an hour left without rows is emptied.
    Without ``output`` a fresh folder in the work root is used.  Returns
    the rows of the range as now stored.
    """
    output = output or f"{new_run_folder(spark, 'backfill')}/scores"
    labels = normalize_strategies(strategies)
    lo, hi = _millis(start), _millis(end)
    fresh = backfill_rows(spark, base, start, end, labels)
    existing = read_if_exists(spark, output, fresh.schema)
    hours = F.col("hour").between(lo // _HOUR_MS, (hi - 1) // _HOUR_MS)
    merged = fresh
    if existing is not None:
        replaced = ((F.col("ts") >= lo) & (F.col("ts") < hi) & F.col("src_topic").isin(input_topics(labels))
                    & F.col("topic").isin([output_topic(label) for label in labels]))
        merged = existing.where(hours & ~F.coalesce(replaced, F.lit(False))).unionByName(fresh)
    # Stage first: a job may not overwrite partitions it is still reading.
    staged = materialize(merged, f"{new_run_folder(spark, 'backfill')}/staged", partition_by=["topic", "hour"])
    if existing is not None:
        parts = ["topic", "hour"]
        emptied = existing.where(hours).select(*parts).distinct().join(staged.select(*parts).distinct(), parts, "left_anti")
        for part in emptied.collect():  # at most one row per output topic and hour of the range
            staged.drop(*parts).limit(0).write.mode("overwrite").parquet(f"{output}/topic={part.topic}/hour={part.hour}")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "hour").parquet(output)
    stored = spark.read.schema(fresh.schema).parquet(output)
    return stored.where((F.col("ts") >= lo) & (F.col("ts") < hi)).select(*ROUTED_COLUMNS)


def extract_topic_text(spark: SparkSession, base: str, topic: str = "D_input", output: str | None = None) -> DataFrame:
    """One topic's messages as text with coordinates and broker time, written to a folder of its own."""
    logs = read_log_once(spark, base, READINGS_TABLE).unionByName(read_log_once(spark, base, SCORES_TABLE))
    text = logs.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"))
    output = output or f"{new_run_folder(spark, 'extract')}/{topic}"
    return materialize(text, output)
