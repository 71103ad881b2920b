"""Helpers shared by the jobs: scored readings, sized broadcasts, materialized outputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickscore.operators.decode import decode_readings, decode_scores
from tickscore.operators.routing import keep_strategies, select_input_topics, with_score
from tickscore.sources.logs import COORDINATES, MESSAGE_COLUMNS, one_per_message, read_reading_log, read_score_log, read_table
from tickscore.session import new_run_folder
from tickscore.sources.sinks import topic_records, write_topics

# A side is broadcast only when a count shows it has at most this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def shared(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared work folder and read it back, for a plan that reads it twice.

    Without this, two branches consuming one decoded DataFrame would each scan
    and parse the log again (column pruning makes their subtrees differ, so
    Spark cannot reuse the exchange).
    """
    return materialize(df, f"{new_run_folder(df.sparkSession, 'shared')}/rows")


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``limit`` rows, else ``df`` unchanged.

    Used for small derived tables (one row per topic partition, per query, per
    catalog topic) whose size is not bounded by construction.  The count runs
    one cheap job; beyond the limit the planner falls back to a shuffle join,
    with adaptive execution splitting any skewed partition.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def scored_readings(
    spark: SparkSession, base: str, strategies: Iterable[str] | str | None = None, once: bool = True
) -> DataFrame:
    """Readings a scoring run selects and scores, one per message.

    Reads only the ``<L>_input`` topics of the requested labels, keeps
    readings whose payload strategy is requested, and adds ``tier`` and
    ``result``.  Copies are removed on the narrow decoded rows; with ``once=False``
    they stay, for a job that removes them at a later shuffle.
    """
    return score_selected(select_input_topics(read_reading_log(spark, base), strategies), strategies, once)


def score_selected(messages: DataFrame, strategies: Iterable[str] | str | None = None, once: bool = True) -> DataFrame:
    """``scored_readings`` of messages already selected."""
    # The strategy filter may run before the copy-removal shuffle; the decoder's
    # generator keeps Catalyst from pushing it into the scan as a second parse.
    decoded = decode_readings(messages)
    return with_score(keep_strategies(one_per_message(decoded) if once else decoded, strategies))


def c_scores(spark: SparkSession, base: str) -> DataFrame:
    """Published C scores (topic C_output), one per message, with key and event time set."""
    scores = decode_scores(read_score_log(spark, base).where(F.col("topic") == "C_output"))
    return one_per_message(scores.where(F.col("key").isNotNull())).where(F.col("event_time").isNotNull())


def d_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw D readings (topic D_input, any payload strategy), one per message, key and event time set."""
    readings = decode_readings(read_reading_log(spark, base).where(F.col("topic") == "D_input"))
    return one_per_message(readings.where(F.col("key").isNotNull())).where(F.col("event_time").isNotNull())


def materialize(df: DataFrame, folder: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and return a DataFrame reading it back.

    The read-back cuts the lineage, so a lost executor later recomputes from
    the written files rather than from the raw logs.  Its schema is given, so
    a result without rows reads back as an empty table.
    """
    writer = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_if_exists(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table in ``folder``, or None if the folder does not exist; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_log_once(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A message log with each message once and all its columns, made without shuffling payloads.

    Repeated coordinates are found from the three coordinate columns alone.  Of
    those few messages, the row stored first (by file and row number) is kept;
    their places are broadcast after a size check, and the log itself is only filtered.
    """
    coordinates, folder = list(COORDINATES), new_run_folder(spark, "copies")
    rows = read_table(spark, base, name).select(
        *MESSAGE_COLUMNS, F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    repeated = rows.groupBy(*coordinates).count().where("count > 1").select(*coordinates)
    repeated = sized_broadcast(materialize(repeated, f"{folder}/coordinates"))
    first = rows.join(repeated, coordinates).groupBy(*coordinates).agg(F.min("_place").alias("_first"))
    first = sized_broadcast(materialize(first, f"{folder}/places"))
    kept = F.col("_first").isNull() | (F.col("_place") == F.col("_first"))
    return rows.join(first, coordinates, "left").where(kept).select(*MESSAGE_COLUMNS)


def publish_topics(spark: SparkSession, df: DataFrame, root: str, headers: Iterable[str] = ()) -> DataFrame:
    """Write ``topic, key, value`` rows (plus header columns) to per-topic folders; read them back as text."""
    headers = list(headers)
    write_topics(df, root, headers=headers, mode="append")
    back = spark.read.schema(topic_records(df, headers).schema).parquet(root)
    return back.select(
        *headers,
        "topic",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
