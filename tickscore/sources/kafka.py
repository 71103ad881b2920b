"""Kafka source and sink options.

Every job accepts any DataFrame with the Kafka source schema, so a Kafka
stream plugs in where a Parquet replay is used in tests.  These helpers build
the option maps; they need the ``spark-sql-kafka-0-10`` package matching the
Spark version on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.functions.names import subscribe_pattern


def source_options(
    bootstrap_servers: str,
    *,
    topics: Iterable[str] | None = None,
    strategies: Iterable[str] | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``.

    Give either explicit ``topics`` (``subscribe``) or ``strategies``, which
    subscribes to exactly their ``<S>_input`` topics with an anchored pattern.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    elif strategies is not None:
        opts["subscribePattern"] = subscribe_pattern(strategies)
    else:
        raise ValueError("give topics or strategies")
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def sink_options(bootstrap_servers: str, checkpoint: str, topic: str | None = None) -> dict[str, str]:
    """Options for ``writeStream.format("kafka")``.

    Without ``topic`` each row's ``topic`` column picks its destination, so
    one query can route to many topics.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "checkpointLocation": checkpoint}
    if topic is not None:
        opts["topic"] = topic
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return spark.readStream.format("kafka").options(**options).load()


def as_kafka_records(df: DataFrame, topic: str = "topic", key: str = "key", value: str = "value") -> DataFrame:
    """Columns ``topic, key, value`` with text encoded as UTF-8 bytes, as the Kafka sink expects."""
    return df.select(
        F.col(topic).alias("topic"),
        F.col(key).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
    )
