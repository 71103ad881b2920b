"""Message logs: tables or streams with the Kafka source schema.

A message log has the columns ``key BINARY, value BINARY, topic STRING,
partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT`` - what
``spark.read.format("kafka")`` returns, and what a Parquet replay of topics
holds.  A message is identified by its coordinates (topic, partition, offset);
rows repeating coordinates are copies of one message, for instance from a
replayed file segment, and count once everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COORDINATES = ("topic", "partition", "offset")

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

READINGS_TABLE = "reading_messages"
SCORES_TABLE = "score_messages"
COMMITS_TABLE = "offset_commits"
CATALOG_TABLE = "topic_catalog"
EVENTS_TABLE = "events"


def table_path(base: str, name: str) -> str:
    """Location of a Parquet table ``name`` under a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


# Session setting: into how many partitions the rows of each log are dealt after reading.
SCAN_PARTITIONS = "tickscore.scanPartitions"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_log(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A message log.

    Spark reads a Parquet file in as many tasks as it has row groups.  For logs
    stored in a few large ones, the session setting ``tickscore.scanPartitions``
    deals the rows out again before their payloads are parsed; unset, rows stay where they are read.
    """
    log = read_table(spark, base, name)
    partitions = spark.conf.get(SCAN_PARTITIONS, None)
    return log.repartition(int(partitions)) if partitions else log


def read_reading_log(spark: SparkSession, base: str) -> DataFrame:
    """The log of reading topics (``<S>_input``)."""
    return read_log(spark, base, READINGS_TABLE)


def read_score_log(spark: SparkSession, base: str) -> DataFrame:
    """The log of score topics (``<S>_output``)."""
    return read_log(spark, base, SCORES_TABLE)


def read_all_messages(spark: SparkSession, base: str) -> DataFrame:
    """Both logs as one (UNION ALL by name); every topic appears in one of them."""
    return read_reading_log(spark, base).unionByName(read_score_log(spark, base))


def one_per_message(df: DataFrame, partition_by: Iterable[str] = (), order_by: Iterable[str] = ()) -> DataFrame:
    """Keep one row per coordinates.

    Rows sharing coordinates are identical copies, and every column a job
    derives from a row is a function of that row, so removing whole-row
    duplicates removes exactly the copies.  ``distinct`` runs as a hash
    aggregate with map-side partial de-duplication (``dropDuplicates`` on the
    coordinates would need a sort-based aggregate for its string columns).
    Call this after projecting to the columns a job needs: the shuffle then
    carries narrow decoded rows, not raw payloads.  The coordinates are in
    every row, so rows spread evenly and there is no hot key.

    If a window over the result comes next, name the columns it partitions and
    orders by.  The rows are then shuffled and sorted for that window only, and
    copies, which the sort puts side by side, are dropped as the rows pass.
    Naming the coordinates alone saves memory where rows are wide: the aggregate
    would hold them in a hash table both before and after the shuffle.
    """
    missing = [c for c in COORDINATES if c not in df.columns]
    if missing:
        raise ValueError(f"message coordinates missing: {missing}")
    first = [*partition_by, *order_by]
    if not first:
        return df.distinct()
    copies = Window.partitionBy(*first, *[c for c in df.columns if c not in first]).orderBy("offset")
    return df.repartition(*partition_by).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def first_of_resends(messages: DataFrame) -> DataFrame:
    """Collapse resent messages - same topic, byte-identical key and value - into the first copy.

    ``messages`` holds each message once.  NULL keys equal NULL keys and NULL
    values NULL values.  The first copy has the earliest broker timestamp, then the
    smaller partition, then the smaller offset.  Returns ``topic, partition,
    offset, copies``.  Grouping compares raw bytes; partial aggregation folds
    resends together map-side before the shuffle.
    """
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    groups = messages.groupBy("topic", "key", "value").agg(first, F.count(F.lit(1)).alias("copies"))
    return groups.select(
        "topic", F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"), "copies"
    )
