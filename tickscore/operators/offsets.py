"""Read positions of streaming queries: commits, resume points, gaps and lag.

An offset commit says that a query has processed every offset of a topic
partition below ``end_offset``.  These operators only aggregate and join
small per-partition tables with the message logs; no per-partition data is
ever pulled to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscore.functions.names import input_topics

COMMIT_COLUMNS = ("query", "topic", "partition", "end_offset", "committed_at")
COMMIT_SCHEMA = "query STRING, topic STRING, partition INT, end_offset BIGINT, committed_at TIMESTAMP"

# Offsets are grouped in blocks of this size when searching for gaps, so that a
# topic partition of any length is spread over many tasks.
GAP_BLOCK = 1 << 20


def query_topics(query: str, explicit: Mapping[str, Iterable[str]] | None = None) -> list[str]:
    """Topics a named query reads.

    ``score_<labels>`` reads the ``<L>_input`` topic of each letter, e.g.
    ``score_AB`` reads A_input and B_input; ``correlate_c_d`` reads C_output
    and D_input.  ``explicit`` overrides or extends the rule.
    """
    if explicit and query in explicit:
        return list(explicit[query])
    if query.startswith("score_"):
        return input_topics(list(query[len("score_"):]))
    if query == "correlate_c_d":
        return ["C_output", "D_input"]
    raise ValueError(f"unknown query {query!r}; pass its topics explicitly")


def query_topic_table(spark: SparkSession, queries: Iterable[str]) -> DataFrame:
    """A small literal table ``query, topic`` for the given query names."""
    rows = [(q, t) for q in queries for t in query_topics(q)]
    return spark.createDataFrame(rows, "query STRING, topic STRING")


def latest_commits(commits: DataFrame) -> DataFrame:
    """The commit in force per (query, topic, partition).

    That is the one with the latest ``committed_at``, ties taking the larger
    ``end_offset``; repeated rows count once (they cannot change a maximum).
    A hash aggregate with map-side partial aggregation.
    """
    latest = F.max(F.struct("committed_at", "end_offset")).alias("latest")
    return (
        commits.groupBy("query", "topic", "partition")
        .agg(latest)
        .select(
            "query",
            "topic",
            "partition",
            F.col("latest.end_offset").alias("resume_offset"),
            F.col("latest.committed_at").alias("committed_at"),
        )
    )


def resume_points(commits: DataFrame, query: str) -> DataFrame:
    """``topic, partition, resume_offset`` for one query."""
    return latest_commits(commits.where(F.col("query") == query)).select("topic", "partition", "resume_offset")


def next_commits(read: DataFrame, query: str) -> DataFrame:
    """Commits recording that ``query`` has read every offset up to the largest it saw, per partition."""
    return read.groupBy("topic", "partition").agg(
        F.lit(query).alias("query"),
        (F.max("offset") + 1).alias("end_offset"),
        F.current_timestamp().alias("committed_at"),
    ).select(*COMMIT_COLUMNS)


def regressions(commits: DataFrame) -> DataFrame:
    """Commits whose ``end_offset`` is below the one just before them in the same partition.

    Commits are distinct rows ordered by ``committed_at`` then ``end_offset``.
    The window holds one query's commits of one topic partition - one per
    micro-batch - which is small next to the message logs.
    """
    w = Window.partitionBy("query", "topic", "partition").orderBy("committed_at", "end_offset")
    return (
        commits.select(*COMMIT_COLUMNS)
        .distinct()
        .withColumn("previous_end_offset", F.lag("end_offset").over(w))
        .where(F.col("end_offset") < F.col("previous_end_offset"))
        .select(
            "query",
            "topic",
            "partition",
            "committed_at",
            "end_offset",
            "previous_end_offset",
            (F.col("previous_end_offset") - F.col("end_offset")).alias("reprocessed"),
        )
    )


def offset_gaps(offsets: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Runs of missing offsets strictly inside each topic partition's offset range.

    ``offsets`` holds ``topic, partition, offset`` (copies allowed).  Offsets
    are cut into fixed blocks: gaps inside a block come from a window over
    that block only, and gaps between blocks from a window over the much
    smaller per-block min/max table.  No task ever holds a whole partition.
    Copies need no removal: in offset order a copy's next offset is itself,
    never a gap, and a minimum or maximum ignores copies.  The narrow input is
    read twice rather than materialized.
    """
    def blocked_of(df: DataFrame) -> DataFrame:
        return df.withColumn("block", F.call_function("div", F.col("offset"), F.lit(block).cast("long")))

    narrow = offsets.select("topic", "partition", "offset")
    blocked = blocked_of(narrow)

    inner_w = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (
        blocked.withColumn("next_offset", F.lead("offset").over(inner_w))
        .where(F.col("next_offset") > F.col("offset") + 1)
        .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                (F.col("next_offset") - 1).alias("gap_end"))
    )

    bounds = blocked.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    outer_w = Window.partitionBy("topic", "partition").orderBy("block")
    outer = (
        bounds.withColumn("next_lo", F.lead("lo").over(outer_w))
        .where(F.col("next_lo") > F.col("hi") + 1)
        .select("topic", "partition", (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(outer).withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1)
