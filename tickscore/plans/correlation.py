"""Pairing jobs: C scores next to raw D readings of the same key within a band, and reports on the pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscore.functions.names import PAIR_TOPIC, input_topic, normalize_strategies
from tickscore.functions.payloads import score_json
from tickscore.functions.scoring import tiered_score
from tickscore.functions.times import HOUR_MS, MINUTE_MS, floor_div, utc_date_of_millis
from tickscore.operators.bandjoin import DEFAULT_BAND_MS, band_anti_join, band_totals, latest_preceding
from tickscore.operators.decode import decode_readings, decode_scores
from tickscore.operators.pairs import PAIR_COLUMNS, pair_messages, pair_sides
from tickscore.operators.routing import keep_strategies, route_scores, with_score
from tickscore.plans.common import c_scores, d_readings, materialize, publish_topics, scored_readings, shared
from tickscore.session import new_run_folder
from tickscore.sources.events import event_ticks
from tickscore.sources.logs import EVENTS_TABLE, one_per_message, read_reading_log, read_score_log, read_table

PAIR_HEADERS = ("c_partition", "c_offset", "d_partition", "d_offset", "c_val", "d_val", "ts")


def _c_side(c: DataFrame) -> DataFrame:
    return c.select(
        "key",
        F.col("partition").alias("c_partition"),
        F.col("offset").alias("c_offset"),
        F.col("result").alias("c_val"),
        F.col("ts").alias("c_ms"),
    )


def _d_side(d: DataFrame) -> DataFrame:
    return d.select(
        "key",
        F.col("partition").alias("d_partition"),
        F.col("offset").alias("d_offset"),
        F.col("value").alias("d_val"),
        F.col("ts").alias("d_ms"),
    )


def c_d_pairs(spark: SparkSession, base: str, band_ms: int = DEFAULT_BAND_MS) -> DataFrame:
    """Pairs of published C scores and raw D readings with ``c_ms`` and ``d_ms`` kept (not written)."""
    return pair_sides(_c_side(c_scores(spark, base)), _d_side(d_readings(spark, base)), band_ms)


def correlate_c_d(spark: SparkSession, base: str, band_ms: int = DEFAULT_BAND_MS, output: str | None = None) -> DataFrame:
    """Pair each published C score with every raw D reading of its key within the band; publish the pairs.

    The pairs go to the ``D_input_ready`` topic folder (key and JSON value,
    with the source coordinates as headers) and are returned as written.
    """
    pairs = c_d_pairs(spark, base, band_ms)
    root = output or f"{new_run_folder(spark, 'correlate_c_d')}/topics"
    published = publish_topics(spark, pairs.withColumn("topic", F.lit(PAIR_TOPIC)), root, PAIR_HEADERS)
    return published.select(*PAIR_COLUMNS)


def correlate_scored_with_raw(
    spark: SparkSession,
    base: str,
    left: str = "C",
    right: str = "D",
    band_minutes: int = 5,
) -> DataFrame:
    """Pair freshly scored readings of strategy ``left`` with raw readings of ``right``'s input topic."""
    left = normalize_strategies([left])[0]
    right = normalize_strategies([right])[0]
    scored = scored_readings(spark, base).where(
        (F.col("strategy") == left) & F.col("key").isNotNull() & F.col("event_time").isNotNull()
    )
    l_side = scored.select(
        "key",
        F.col("topic").alias("l_topic"),
        F.col("partition").alias("l_partition"),
        F.col("offset").alias("l_offset"),
        F.col("result").alias("c_val"),
        F.col("ts").alias("c_ms"),
    )
    raw = decode_readings(read_reading_log(spark, base).where(F.col("topic") == input_topic(right)))
    raw = one_per_message(raw.where(F.col("key").isNotNull())).where(F.col("event_time").isNotNull())
    r_side = raw.select(
        "key",
        F.col("partition").alias("r_partition"),
        F.col("offset").alias("r_offset"),
        F.col("value").alias("d_val"),
        F.col("ts").alias("d_ms"),
    )
    pairs = pair_sides(l_side, r_side, band_minutes * MINUTE_MS)
    return pairs.select(
        "l_topic", "l_partition", "l_offset", "r_partition", "r_offset", "key",
        F.col("c_val").alias("l_val"), F.col("d_val").alias("r_val"), "ts",
    )


def score_then_correlate(spark: SparkSession, base: str, band_ms: int = DEFAULT_BAND_MS) -> DataFrame:
    """Score and route A to D, then pair this run's C scores with raw D readings: all five outputs.

    The input topics are read and decoded once; that narrow table is written
    to the work folder and feeds both the scores and the D side, and the C
    scores feed the pairing straight from the scored rows.  Scores go to
    ``<S>_output`` and pairs to ``D_input_ready`` under one topic root.
    """
    folder = new_run_folder(spark, "score_then_correlate")
    labels = normalize_strategies(None)
    messages = read_reading_log(spark, base).where(F.col("topic").isin([input_topic(s) for s in labels]))
    decoded = materialize(one_per_message(decode_readings(messages)), f"{folder}/decoded")

    scored = with_score(keep_strategies(decoded, labels))
    scores = route_scores(scored).drop("src_topic", "src_partition", "src_offset")

    c = scored.where((F.col("strategy") == "C") & F.col("key").isNotNull() & F.col("event_time").isNotNull())
    d = decoded.where((F.col("topic") == "D_input") & F.col("key").isNotNull() & F.col("event_time").isNotNull())
    pairs = pair_sides(_c_side(c), _d_side(d), band_ms)

    out = scores.unionByName(pair_messages(pairs))
    return publish_topics(spark, out, f"{folder}/topics")


# --- pairs on ticks made from the events table ---------------------------------------------------

def tick_pairs(spark: SparkSession, base: str, band_ms: int = DEFAULT_BAND_MS) -> DataFrame:
    ticks = event_ticks(read_table(spark, base, EVENTS_TABLE))
    c = ticks.where(F.col("strategy") == "C").select(
        "key", tiered_score(F.col("value")).alias("c_val"), F.col("ts").alias("c_ms")
    )
    d = ticks.where(F.col("strategy") == "D").select("key", F.col("value").alias("d_val"), F.col("ts").alias("d_ms"))
    return pair_sides(c, d, band_ms)


def correlate_event_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of scored C and raw D tick readings of the same key within five minutes."""
    return tick_pairs(spark, base).select("key", "c_val", "d_val", "ts")


def score_then_correlate_event_ticks(spark: SparkSession, base: str) -> DataFrame:
    """All five outputs of the chained job on ticks: four score topics and the pair topic."""
    ticks = event_ticks(read_table(spark, base, EVENTS_TABLE))
    scores = ticks.select(
        F.concat(F.col("strategy"), F.lit("_output")).alias("topic"),
        "key",
        score_json(tiered_score(F.col("value")), F.col("ts")).alias("value"),
    )
    return scores.unionByName(pair_messages(tick_pairs(spark, base)))


# --- reports on C-D pairs ------------------------------------------------------------------------
# A key with n messages on either side of a band has n * n pairs, so the reports never list them: they add
# up running totals of either side.

def _counted_sides(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Both sides of the pairs, each with the columns ``val``, ``ms`` and what is added up: ``n``, ``set``, ``sum``."""
    def side(rows: DataFrame, value: str) -> DataFrame:
        return shared(rows.select(
            "key", "partition", "offset", F.col(value).alias("val"), F.col("ts").alias("ms"), F.lit(1).alias("n"),
            F.col(value).isNotNull().cast("int").alias("set"), F.coalesce(value, F.lit(0)).cast("long").alias("sum")))

    return side(c_scores(spark, base), "result"), side(d_readings(spark, base), "value")


def _later_messages(
    c: DataFrame, d: DataFrame, measures: Sequence[str], band_ms: int = DEFAULT_BAND_MS
) -> tuple[DataFrame, DataFrame]:
    """C and D messages with totals over their partners that are not later, so that each pair counts at its later message.

    A pair of equal times counts at its D message.
    """
    return (band_totals(c, d, "key", "ms", "ms", (-band_ms, 0), measures),
            band_totals(d, c, "key", "ms", "ms", (-band_ms, 1), measures))


def pair_counts_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Pairs per key with the distinct C and D messages involved, to expose join skew."""
    c, d = _counted_sides(spark, base)
    band = (-DEFAULT_BAND_MS, DEFAULT_BAND_MS + 1)
    none = F.lit(0)
    paired = band_totals(c, d, "key", "ms", "ms", band, ["n"]).where("n_0 > 0").select(
        "key", F.col("n_0").alias("pairs"), F.lit(1).alias("c"), none.alias("d"))
    paired = paired.unionByName(band_totals(d, c, "key", "ms", "ms", band, ["n"]).where("n_0 > 0").select(
        "key", none.cast("long").alias("pairs"), none.alias("c"), F.lit(1).alias("d")))
    return paired.groupBy("key").agg(F.sum("pairs").alias("pairs"), F.sum("c").alias("c_messages"), F.sum("d").alias("d_messages"))


def pair_hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Pairs per UTC hour of pair time: count, distinct keys, mean C score and mean D value."""
    def summed(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.where("n_0 > 0").select(
            "key", "ms", F.col("n_0").alias("pairs"),
            (F.col("n_0") * F.col("set")).alias(f"{own}_set"), (F.col("n_0") * F.col("sum")).alias(f"{own}_sum"),
            F.col("set_0").alias(f"{other}_set"), F.col("sum_0").alias(f"{other}_sum"))

    c, d = _later_messages(*_counted_sides(spark, base), ["n", "set", "sum"])
    hour = F.timestamp_millis(floor_div(F.col("ms"), HOUR_MS) * HOUR_MS).alias("hour")
    totals = ("pairs", "c_set", "c_sum", "d_set", "d_sum")
    per_key = summed(c, "c", "d").unionByName(summed(d, "d", "c")).groupBy(hour, "key").agg(*[F.sum(t).alias(t) for t in totals])
    per_hour = per_key.groupBy("hour").agg(F.count(F.lit(1)).alias("keys"), *[F.sum(t).alias(t) for t in totals])
    return per_hour.select(
        "hour", "pairs", "keys", F.try_divide("c_sum", "c_set").alias("avg_c_val"), F.try_divide("d_sum", "d_set").alias("avg_d_val"))


def pair_offset_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How far D lies from its paired C, in whole minutes (rounded down) across the band."""
    c, d = _counted_sides(spark, base)
    minutes = range(-DEFAULT_BAND_MS // MINUTE_MS, DEFAULT_BAND_MS // MINUTE_MS + 1)
    edges = [*(minute * MINUTE_MS for minute in minutes), DEFAULT_BAND_MS + 1]
    counts = band_totals(c, d, "key", "ms", "ms", edges, ["n"])
    steps = F.inline(F.array(*[F.struct(F.lit(m).alias("minute"), F.col(f"n_{i}").alias("pairs")) for i, m in enumerate(minutes)]))
    return counts.select(steps).groupBy("minute").agg(F.sum("pairs").alias("pairs")).where("pairs > 0")


def pair_value_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of pair time, the Pearson correlation of C score and D value over pairs with both set.

    Computed from exact sums; NULL when fewer than two pairs or either value is constant.
    """
    whole = "decimal(38,0)"
    sides = [side.where("val IS NOT NULL").withColumn("squares", F.col("sum").cast("decimal(19,0)") * F.col("sum"))
             for side in _counted_sides(spark, base)]

    def summed(rows: DataFrame, own: str, other: str) -> DataFrame:
        n, value = F.col("n_0").cast(whole), F.col("sum")
        return rows.where("n_0 > 0").select(
            utc_date_of_millis(F.col("ms")).alias("day"), F.col("n_0").alias("pairs"), (value * n).alias(own), (F.col("squares") * n).alias(own * 2),
            F.col("sum_0").cast(whole).alias(other), F.col("squares_0").cast(whole).alias(other * 2), (value * F.col("sum_0").cast(whole)).alias("cd"))

    c, d = _later_messages(*sides, ["n", "sum", "squares"])
    both = summed(c, "c", "d").unionByName(summed(d, "d", "c"))
    total = both.groupBy("day").agg(F.sum("pairs").alias("pairs"), *[F.sum(t).cast(whole).alias(t) for t in ("c", "d", "cc", "dd", "cd")])

    def spread(x: str, y: str) -> Column:
        products = F.col("".join(sorted(x + y)))
        return (F.col("pairs").cast(whole) * products - F.col(x) * F.col(y)).cast("double")

    defined = (spread("c", "c") > 0) & (spread("d", "d") > 0)
    pearson = F.when(defined, spread("c", "d") / F.sqrt(spread("c", "c")) / F.sqrt(spread("d", "d")))
    return total.select("day", "pairs", pearson.alias("pearson"))


def unmatched_c_scores(spark: SparkSession, base: str, band_ms: int = DEFAULT_BAND_MS) -> DataFrame:
    """Published C scores with no raw D reading of the same key within the band."""
    c = c_scores(spark, base).withColumnRenamed("ts", "c_ms")
    d = d_readings(spark, base).select("key", F.col("ts").alias("d_ms"))
    lonely = band_anti_join(c, d, "key", "c_ms", "d_ms", band_ms)
    return lonely.select("partition", "offset", "key", "event_time", "result")


def unmatched_d_readings(spark: SparkSession, base: str, band_ms: int = DEFAULT_BAND_MS) -> DataFrame:
    """Raw D readings with no published C score of the same key within the band."""
    d = d_readings(spark, base).withColumnRenamed("ts", "d_ms")
    c = c_scores(spark, base).select("key", F.col("ts").alias("c_ms"))
    lonely = band_anti_join(d, c, "key", "d_ms", "c_ms", band_ms)
    return lonely.select("partition", "offset", "key", "event_time", "value")


def nearest_c_for_d(spark: SparkSession, base: str, band_ms: int = DEFAULT_BAND_MS) -> DataFrame:
    """Each raw D reading with the latest published C score of its key at or before it, within the band."""
    d = d_readings(spark, base).select(
        F.col("partition").alias("d_partition"),
        F.col("offset").alias("d_offset"),
        "key",
        F.col("value").alias("d_val"),
        F.col("ts").alias("d_ms"),
    )
    c = c_scores(spark, base).select(
        "key",
        F.col("partition").alias("c_partition"),
        F.col("offset").alias("c_offset"),
        F.col("result").alias("c_val"),
        F.col("ts").alias("c_ms"),
    )
    found = latest_preceding(d, c, "key", "d_ms", "c_ms", ["c_partition", "c_offset"], ["c_val"], band_ms)
    return found.select(
        "d_partition", "d_offset", "key", "d_val", "c_partition", "c_offset", "c_val",
        (F.col("d_ms") - F.col("c_ms")).alias("gap_ms"),
    )


def reconcile_published_scores(spark: SparkSession, base: str) -> DataFrame:
    """Compare published C_output scores with C scores recomputed from the readings, per (key, ts).

    Both sides are reduced to distinct (key, ts, result) triples (NULL result
    is one value); status is 'match' when the result sets are equal,
    'missing' when only the recomputed side has results, 'extra' when only
    the published side has them, else 'differ'.
    """
    scores = decode_scores(read_score_log(spark, base).where(F.col("topic") == "C_output"))
    published = one_per_message(scores.where(F.col("key").isNotNull())).where(F.col("ts").isNotNull()).select(
        "key", "ts", "result", F.lit(1).alias("p"), F.lit(0).alias("c")
    )
    computed = scored_readings(spark, base).where(
        (F.col("strategy") == "C") & F.col("key").isNotNull() & F.col("ts").isNotNull()
    ).select("key", "ts", "result", F.lit(0).alias("p"), F.lit(1).alias("c"))
    triples = published.unionByName(computed).groupBy("key", "ts", "result").agg(
        F.max("p").alias("in_p"), F.max("c").alias("in_c")
    )
    per_key = triples.groupBy("key", "ts").agg(
        F.sum("in_p").cast("long").alias("published_results"),
        F.sum("in_c").cast("long").alias("computed_results"),
        F.min(F.col("in_p") * F.col("in_c")).alias("all_shared"),
    )
    status = (
        F.when(F.col("published_results") == 0, F.lit("missing"))
        .when(F.col("computed_results") == 0, F.lit("extra"))
        .when(F.col("all_shared") == 1, F.lit("match"))
        .otherwise(F.lit("differ"))
    )
    return per_key.select("key", "ts", "published_results", "computed_results", status.alias("status"))
