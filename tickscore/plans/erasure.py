"""Message logs rewritten without the messages of users who asked for erasure."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.functions.payloads import utf8_text
from tickscore.plans.common import materialize, sized_broadcast
from tickscore.session import new_run_folder
from tickscore.sources.logs import MESSAGE_COLUMNS, READINGS_TABLE, SCORES_TABLE, read_table

_OUTER_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def _plain(text: Column) -> Column:
    """Text without outer white space, in lower case."""
    return F.lower(F.regexp_replace(text, _OUTER_SPACE, ""))


def _composed(text: Column) -> Column:
    """Text in Unicode form NFKC, in which for instance full-width digits are ordinary ones."""
    def compose(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFKC")

    compose.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(compose, "string")(text)


def erase_users(spark: SparkSession, base: str, users: Iterable[str] = ("user-417",), output: str | None = None) -> DataFrame:
    """Write both message logs anew without the messages of ``users``, however their key is spelled.

    Keys are the same user if they are equal in Unicode form NFKC, without outer white space and
    in lower case.  Only keys with a character outside ASCII need the Unicode form: it is
    computed once for each such key, not for each message.  All other keys are compared by built-in expressions.

    Messages without a key are kept, and so are repeated rows.  ``output`` (by default a new folder) gets
    one table per log and ``erased_messages``, the number of rows left out per topic.
    """
    output = output or new_run_folder(spark, "erase_users")
    wanted = [_plain(F.lit(unicodedata.normalize("NFKC", user))) for user in users]
    logs = read_table(spark, base, READINGS_TABLE).select(F.lit(READINGS_TABLE).alias("log"), *MESSAGE_COLUMNS).unionByName(
        read_table(spark, base, SCORES_TABLE).select(F.lit(SCORES_TABLE).alias("log"), *MESSAGE_COLUMNS))
    text = utf8_text("key")
    unusual = text.rlike(r"[^\x00-\x7F]")
    spellings = logs.where(unusual).select(text.alias("_spelling")).distinct()
    spellings = materialize(spellings.where(_plain(_composed(F.col("_spelling"))).isin(wanted)), f"{output}/erased_spellings")
    marked = logs.join(sized_broadcast(spellings), unusual & (text == F.col("_spelling")), "left")
    erased = F.when(text.isNull(), F.lit(False)).when(unusual, F.col("_spelling").isNotNull()).otherwise(_plain(text).isin(wanted))

    marked.where(erased).groupBy("log", "topic").agg(F.count(F.lit(1)).alias("messages")).write.parquet(f"{output}/erased_messages")
    return materialize(marked.where(~erased).select("log", *MESSAGE_COLUMNS), f"{output}/logs", partition_by=["log"]).select(
        "log", *MESSAGE_COLUMNS)
