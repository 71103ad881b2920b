"""Mix document sources to target weights along a training run.

Every source has a target number of words and a weight schedule over training
time ``t`` in [0, 1]: its share starts at ``1 - r`` times its mean and ends at
``1 + r`` times it (``r`` is its ramp).  Integrated, the schedule says how many
words of the source are due by time t; inverted, it gives the time at which
the source's n-th word is due.  That time is a document's position, and
sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
RAMPS = (-0.5, 0.0, 0.5)
SHARE = 1.5
MAX_EPOCHS = 2
BUCKETS = 4096


def source_targets(
    sources: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    share: float = SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Words to take from each source: ``source, source_size`` plus ``target`` and ``ramp``.

    Sources in code point order, NULL last, get the weights and ramps in turn.
    They share ``share`` times all words by weight, but none gives more than
    ``max_epochs`` times its own words: what is above that is shared again
    among the others.  The end of this filling has a closed form: ordered by
    cap per weight, ``level`` (words per unit of weight if all sources before
    this one are full) is highest at the first source that is not full.

    The table has one row per source, so the windows over it are small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1).alias("turn")

    def pick(values: Sequence[float]) -> Column:
        return F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("turn") % len(values))

    cap = F.col("source_size") * float(max_epochs)
    rows = sources.select("source", "source_size", turn).select(
        "source", "source_size", pick(weights).alias("weight"), pick(ramps).alias("ramp"), cap.alias("cap")
    )
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = rows.withColumn("words", F.sum("source_size").over(everything) * share).withColumn(
        "level", (F.col("words") - before) / weight_left
    )
    level = F.max("level").over(everything)
    return levels.select(
        "source", "source_size", "ramp", F.least(F.col("cap"), level * F.col("weight")).alias("target")
    )


def due_time(part: Column, ramp: Column) -> Column:
    """The time t at which a source has given ``part`` of its target: t + ramp * (t^2 - t) = part, solved for t."""
    return F.coalesce(F.try_divide(2 * part, 1 - ramp + F.sqrt(F.pow(1 - ramp, F.lit(2)) + 4 * ramp * part)), F.lit(0.0))


def place(
    docs: DataFrame,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    buckets: int = BUCKETS,
    **targets,
) -> DataFrame:
    """Every document with the words the mix takes of it and its positions in the training order.

    Adds ``size``, ``source_size``, ``target``, ``taken`` (words, repeats
    counted) and ``positions`` (one per time the document is used, empty if it
    is not); columns of those names are replaced.  Within a source, documents
    follow a fixed pseudo-random order, as often as the target needs; the
    document in which the target is reached is taken in part.  Equal inputs
    give equal results.  NULL sources form one source, NULL sizes count 0.

    The running word count of a source is taken in ``buckets`` pieces: a small
    table says how many words precede each piece, so a source holding most of
    all rows is still spread over many tasks.
    """
    doc = F.col("doc")
    shuffled = F.xxhash64(doc[key].cast("string"), F.col("size"))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(size, F.lit(0)).cast("long").alias("size")).select(
        "doc", "size",
        F.coalesce(F.concat(F.lit("="), doc[source].cast("string")), F.lit("")).alias("stream"),
        F.pmod(shuffled, F.lit(buckets)).alias("bucket"),
        shuffled.alias("shuffled"),
    )
    pieces = rows.groupBy("stream", "bucket").agg(
        F.first(doc[source]).alias("source"), F.sum("size").alias("words"))
    sources = pieces.groupBy("stream").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    wanted = source_targets(sources, **targets).withColumn(
        "stream", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))).drop("source")
    earlier = Window.partitionBy("stream").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        "stream", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("words_before")
    ).join(wanted, "stream")

    within = Window.partitionBy("stream", "bucket").orderBy("shuffled", doc[key].cast("string"), "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.col("words_before") + running - F.col("size")
    uses = F.transform(
        F.sequence(F.lit(0), F.lit(int(targets.get("max_epochs", MAX_EPOCHS)) - 1)),
        lambda epoch: F.struct(
            F.least(F.col("size"), F.round("target").cast("long") - F.col("first") - epoch * F.col("source_size")).alias("words"),
            due_time(F.least((F.col("first") + epoch * F.col("source_size")) / F.col("target"), F.lit(1.0)), F.col("ramp")).alias("at"),
        ),
    )
    added = ("size", "source_size", "target", "taken", "positions")
    placed = rows.join(starts, ["stream", "bucket"]).withColumn("first", first).withColumn(
        "uses", F.when(F.col("target") > 0, F.filter(uses, lambda u: u["words"] > 0)).otherwise(F.filter(F.array(F.struct(
            F.lit(0).cast("long").alias("words"), F.lit(0.0).alias("at"))), lambda u: u["words"] > 0)))
    return placed.select(
        *[doc[c].alias(c) for c in docs.columns if c not in added],
        "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"]).alias("taken"),
        F.transform("uses", lambda u: u["at"]).alias("positions"),
    )


def training_order(placed: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per use of a document, range-sorted by ``position``, then ``key``; documents not taken drop out."""
    rows = placed.select(*[c for c in placed.columns if c not in ("positions", "position")],
                         F.explode("positions").alias("position"))
    return rows.orderBy("position", key)
