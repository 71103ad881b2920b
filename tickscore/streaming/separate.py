"""One independent scoring stream per strategy.

Every stream reads all requested topics and publishes the scores of its own strategy.
It has its own checkpoint and its own report of what it read, so a stream can be
stopped, restarted, added or left out without touching the others.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickscore.functions.names import normalize_strategies, output_topic
from tickscore.operators.decode import decode_readings
from tickscore.operators.routing import route_scores, select_input_topics, with_score
from tickscore.plans.common import read_if_exists
from tickscore.sources.sinks import topic_records
from tickscore.streaming.copies import FOLDED
from tickscore.streaming.jobs import SCORE_HEADERS, Sink, drop_copies, stream_writer

REPORT_SCHEMA = ("src_topic STRING, src_partition INT, next_offset BIGINT, messages_read BIGINT, "
                 "scores_published BIGINT, strategy STRING, batch BIGINT")


def _only_payloads_naming(label: str, messages: DataFrame) -> DataFrame:
    """Messages without the payloads that cannot have ``label`` as their strategy, so that these are not parsed.

    JSON writes a text either as it is, between quotes, or with a backslash in it.
    """
    text = F.col("value").cast("string")
    return messages.withColumn("value", F.when(text.contains(f'"{label}"') | text.contains("\\"), F.col("value")))


def start_strategy(
    messages: DataFrame,
    strategy: str,
    sink: Sink,
    folder: str,
    topics: Iterable[str] | str | None = None,
    available_now: bool = True,
    copies_within: str | None = None,
    may_repeat: bool = True,
) -> StreamingQuery:
    """Start, or resume, the stream of one strategy.

    ``topics`` are the labels whose ``<L>_input`` topics are read.  ``folder`` holds the progress of all
    strategies, each in a folder of its own; called again with the same one, the stream goes on where it stopped.

    A batch goes to ``<sink>/topic=<S>_output/batch=<n>``.  If it was cut off midway, it is run
    again under the same number and replaces what it had written, so scores appear once.
    With Kafka as the sink, the scores of such a batch may appear twice.
    """
    label = normalize_strategies([strategy])[0]
    decoded = decode_readings(_only_payloads_naming(label, select_input_topics(messages, topics)))
    own = F.col("strategy").eqNullSafe(label)
    # Readings of other strategies are only counted, so their payload need not travel.
    narrow = decoded.select("topic", "partition", "offset", *(["broker_time"] if copies_within else []),
                            *[F.when(own, F.col(c)).alias(c) for c in ("key", "value", "ts")],
                            F.when(own, 0).otherwise(1).cast("long").alias(FOLDED))
    once = drop_copies(narrow, copies_within, "broker_time") if may_repeat else narrow
    kept = F.col(FOLDED) == 0

    def publish(batch: DataFrame, number: int) -> None:
        batch.persist()
        scores = topic_records(route_scores(with_score(batch.where(kept).withColumn("strategy", F.lit(label)))), SCORE_HEADERS)
        if isinstance(sink, str):
            scores.drop("topic").write.mode("overwrite").parquet(f"{sink}/topic={output_topic(label)}/batch={number}")
        else:
            scores.write.format("kafka").options(**sink).save()
        read = batch.groupBy(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition")).agg(
            (F.max("offset") + 1).alias("next_offset"), (F.sum(FOLDED) + F.count_if(kept)).alias("messages_read"),
            F.count_if(kept).alias("scores_published"))
        read.write.mode("overwrite").parquet(f"{folder}/read/strategy={label}/batch={number}")
        batch.unpersist()

    return stream_writer(once, f"{folder}/checkpoints/{label}", available_now, f"score {label}").foreachBatch(publish).start()


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every strategy's stream has read and published so far, per partition of its topics."""
    read = read_if_exists(spark, f"{folder}/read", REPORT_SCHEMA)
    if read is None:  # no stream has had a message yet
        read = spark.createDataFrame([], REPORT_SCHEMA)
    return read.groupBy("strategy", "src_topic", "src_partition").agg(
        F.max("next_offset").alias("next_offset"), F.sum("messages_read").alias("messages_read"),
        F.sum("scores_published").alias("scores_published"))
