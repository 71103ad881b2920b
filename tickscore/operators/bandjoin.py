"""Joins on an equal key plus an event-time band.

A plain equi-join on the key sends every row of a hot key to one task and
tests the band on every same-key candidate pair.  These operators add a time
bucket to the key instead.  With buckets as wide as the band ``B``, a row at
time t can only match rows in buckets floor((t-B)/W) .. floor((t+B)/W), so
one side is copied into those (at most three) buckets and the other side
stays in its own.  Each matching pair meets in exactly one bucket, the join
key (key, bucket) spreads a hot key over all its time buckets, and adaptive
execution can still split a bucket that is itself skewed.

Times are epoch milliseconds (BIGINT) so the band test is integer arithmetic.
Both sides grow with the logs, so the joins are hinted as sort-merge joins:
neither side is broadcast on a size estimate, and adaptive execution splits
a skewed (key, bucket) partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscore.functions.times import MINUTE_MS, floor_div

DEFAULT_BAND_MS = 5 * MINUTE_MS


def _bucket(ms: str, width: int) -> F.Column:
    return floor_div(F.col(ms), width)


def _spread(df: DataFrame, ms: str, band_ms: int, width: int) -> DataFrame:
    """Copy each row into every bucket its band [t - B, t + B] touches."""
    lo = floor_div(F.col(ms) - band_ms, width)
    hi = floor_div(F.col(ms) + band_ms, width)
    return df.withColumn("_bucket", F.explode(F.sequence(lo, hi)))


def band_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    band_ms: int = DEFAULT_BAND_MS,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Inner join: equal non-NULL ``key`` and ``right_ms`` within ``left_ms`` +- ``band_ms``, both ends inclusive.

    Many-to-many: every qualifying pair is returned.  Column names of the two
    sides must not clash except for ``key``; the result has one ``key``.
    """
    width = bucket_ms or band_ms
    lhs = _spread(left.where(F.col(key).isNotNull() & F.col(left_ms).isNotNull()), left_ms, band_ms, width)
    rhs = right.where(F.col(key).isNotNull() & F.col(right_ms).isNotNull()).withColumn(
        "_bucket", _bucket(right_ms, width)
    ).withColumnRenamed(key, "_rkey")
    cond = (
        (F.col(key) == F.col("_rkey"))
        & (F.col("_bucket") == F.col("_rbucket"))
        & (F.col(right_ms) >= F.col(left_ms) - band_ms)
        & (F.col(right_ms) <= F.col(left_ms) + band_ms)
    )
    joined = lhs.hint("merge").join(rhs.withColumnRenamed("_bucket", "_rbucket"), cond, "inner")
    return joined.drop("_bucket", "_rbucket", "_rkey")


def band_anti_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    band_ms: int = DEFAULT_BAND_MS,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Rows of ``left`` (key and time set) with no ``right`` row of the same key within the band.

    Here the right side is copied into the buckets its band touches and each
    left row stays in its own bucket, so a left row is tested against every
    possible partner exactly where it lives.
    """
    width = bucket_ms or band_ms
    lhs = left.where(F.col(key).isNotNull() & F.col(left_ms).isNotNull()).withColumn(
        "_bucket", _bucket(left_ms, width)
    )
    rhs = _spread(
        right.where(F.col(key).isNotNull() & F.col(right_ms).isNotNull()).select(
            F.col(key).alias("_rkey"), F.col(right_ms).alias("_rms")
        ),
        "_rms",
        band_ms,
        width,
    ).withColumnRenamed("_bucket", "_rbucket")
    cond = (
        (F.col(key) == F.col("_rkey"))
        & (F.col("_bucket") == F.col("_rbucket"))
        & (F.col("_rms") >= F.col(left_ms) - band_ms)
        & (F.col("_rms") <= F.col(left_ms) + band_ms)
    )
    return lhs.hint("merge").join(rhs, cond, "left_anti").drop("_bucket")


def latest_preceding(
    probes: DataFrame,
    candidates: DataFrame,
    key: str,
    probe_ms: str,
    cand_ms: str,
    order: list[str],
    payload: list[str],
    band_ms: int = DEFAULT_BAND_MS,
) -> DataFrame:
    """As-of join: for each probe, the latest candidate with the same key and time in [t - band, t].

    Ties on time go to the largest ``order`` columns.  Each candidate is copied
    into its own and the next bucket (buckets as wide as the band), unioned
    with the probes, and a running ``last`` over each (key, bucket) in time
    order finds the match - a linear pass with no pair explosion.  Probes get
    the candidate's ``cand_ms``, ``order`` and ``payload`` columns (NULL
    without a match).
    """
    width = band_ms
    cand_cols = [cand_ms, *order, *payload]
    cand = candidates.where(F.col(key).isNotNull() & F.col(cand_ms).isNotNull())
    cand = cand.select(
        F.col(key).alias("_key"),
        F.col(cand_ms).alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(*[F.col(c).alias(f"_c_{c}") for c in cand_cols]).alias("_cand"),
        F.explode(F.array(_bucket(cand_ms, width), _bucket(cand_ms, width) + 1)).alias("_bucket"),
    )
    probe_fields = probes.columns
    prb = probes.where(F.col(key).isNotNull() & F.col(probe_ms).isNotNull()).select(
        F.col(key).alias("_key"),
        F.col(probe_ms).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(cand.schema["_cand"].dataType).alias("_cand"),
        _bucket(probe_ms, width).alias("_bucket"),
        F.struct(*[F.col(c) for c in probe_fields]).alias("_probe"),
    )
    cand = cand.withColumn("_probe", F.lit(None).cast(prb.schema["_probe"].dataType))
    both = cand.unionByName(prb)
    sort_cols = [F.col("_t"), F.col("_kind")] + [F.col(f"_cand._c_{c}") for c in order]
    w = (
        Window.partitionBy("_key", "_bucket")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = both.withColumn("_match", F.last("_cand", ignorenulls=True).over(w)).where(F.col("_kind") == 1)
    in_band = F.col(f"_match._c_{cand_ms}") >= F.col("_t") - band_ms
    match = F.when(in_band, F.col("_match"))
    return found.select(
        "_probe.*",
        *[match.getField(f"_c_{c}").alias(c) for c in cand_cols],
    )


def band_totals(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    edges: Sequence[int],
    measures: Sequence[str],
    bucket_ms: int = 3 * DEFAULT_BAND_MS,
) -> DataFrame:
    """What a band join of the two sides would add up to for each left row, without joining them.

    For each range ``i`` of distances ``right_ms - left_ms`` from ``edges[i]`` up to, not including,
    ``edges[i + 1]``, the column ``<measure>_<i>`` holds the sum of that right column over the partners
    in the range, 0 if there are none.  Left rows must differ from each other; keys and times must be set.

    Every left row asks for the running total of its key at each edge, and neighbouring
    answers are subtracted.  The work grows with the rows, not with the pairs.  Left rows stay in the
    time bucket they are in, and right rows are copied to the buckets they can be asked from, so a hot key is spread over its buckets.
    """
    lowest, highest = edges[0], edges[-1]
    buckets = F.sequence(floor_div(F.col(right_ms) - highest, bucket_ms), floor_div(F.col(right_ms) - lowest, bucket_ms))
    own = F.struct(*[c for c in left.columns if c != key])
    values = right.select(
        key, F.explode(buckets).alias("_bucket"), F.col(right_ms).alias("_at"), F.lit(None).cast("int").alias("_edge"),
        *[F.col(m).alias(f"_{m}") for m in measures])
    asked = left.select(
        key, _bucket(left_ms, bucket_ms).alias("_bucket"), own.alias("_row"), F.posexplode(F.array(*map(F.lit, edges))).alias("_edge", "_after"))
    asked = asked.select(key, "_bucket", (F.col("_row")[left_ms] + F.col("_after")).alias("_at"), "_edge", "_row")
    # At equal times questions come first: they ask for what lies before their edge.
    so_far = Window.partitionBy(key, "_bucket").orderBy("_at", F.col("_edge").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = values.unionByName(asked, allowMissingColumns=True).select(
        key, "_bucket", "_edge", "_row", *[F.coalesce(F.sum(f"_{m}").over(so_far), F.lit(0)).alias(f"_{m}") for m in measures])
    totals = [
        F.sum(F.when(F.col("_edge") == i + 1, F.col(f"_{m}")).when(F.col("_edge") == i, -F.col(f"_{m}"))).alias(f"{m}_{i}")
        for i in range(len(edges) - 1) for m in measures]
    return answered.where(F.col("_edge").isNotNull()).groupBy(key, "_bucket", "_row").agg(*totals).select(
        key, "_row.*", *[f"{m}_{i}" for i in range(len(edges) - 1) for m in measures])
