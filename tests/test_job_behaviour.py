"""Jobs whose result has a tolerance or a side effect: sketches, backfills, resumption, state upserts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tickscore.plans import scoring, stats
from tickscore.plans.common import scored_readings
from tickscore.session import new_run_folder


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_approx_daily_active_keys_within_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {(r.strategy, r.day): (r.active_keys, r.readings) for r in stats.daily_active_keys(spark, base).collect()}
    approx = {(r.strategy, r.day): (r.active_keys_estimate, r.readings)
              for r in stats.approx_daily_active_keys(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for group, (n, readings) in exact.items():
        est, approx_readings = approx[group]
        assert approx_readings == readings
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n), (group, n, est)


def test_approx_distinct_ignores_how_input_is_split(spark, small_dir):
    scored = scored_readings(spark, small_dir).where(F.col("key").isNotNull())
    a = scored.repartition(3).groupBy("strategy").agg(F.approx_count_distinct("key", 0.01)).collect()
    b = scored.repartition(11, "key").orderBy(F.rand(7)).groupBy("strategy").agg(
        F.approx_count_distinct("key", 0.01)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_approx_quantiles_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    results: dict[str, list[int]] = {}
    for r in scored_readings(spark, base).where(F.col("result").isNotNull()).select("strategy", "result").collect():
        results.setdefault(r.strategy, []).append(r.result)
    rows = {r.strategy: r for r in stats.approx_score_quantiles(spark, base).collect()}
    assert rows.keys() == results.keys()
    for strategy, values in results.items():
        values.sort()
        n = len(values)
        row = rows[strategy]
        assert row.readings == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (strategy, q, got)
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1, (strategy, q, got)


def _day(d: int) -> datetime:
    return datetime(2024, 3, d, tzinfo=timezone.utc)


def test_backfill_replaces_only_its_range(spark, odd_dir):
    output = f"{new_run_folder(spark, 'backfill-test')}/scores"
    first = scoring.backfill_scores_time_range(spark, odd_dir, _day(5), _day(7), output=output)
    before = sorted(map(tuple, first.collect()))
    # Re-run a narrower, partly-covered range (mid-hour boundaries); rows outside it must survive.
    start, end = datetime(2024, 3, 5, 10, 30, tzinfo=timezone.utc), datetime(2024, 3, 6, 2, 15, tzinfo=timezone.utc)
    scoring.backfill_scores_time_range(spark, odd_dir, start, end, output=output)
    after = sorted(map(tuple, spark.read.parquet(output).select(*scoring.ROUTED_COLUMNS).collect()))
    assert after == before


def test_score_and_route_resumes_from_its_progress(spark, odd_dir):
    folder = new_run_folder(spark, "progress-test")
    first = scoring.run_scoring(spark, odd_dir, folder).count()
    assert first > 0
    scoring.run_scoring(spark, odd_dir, folder)
    published = spark.read.parquet(f"{folder}/topics")
    assert published.count() == first  # the second run found nothing unread
    # Only the first run advanced the positions; the second read nothing new.
    ends = spark.read.parquet(f"{folder}/offset_commits").groupBy("topic", "partition").agg(
        F.count_distinct("end_offset").alias("ends"))
    assert ends.where(F.col("ends") != 1).count() == 0


def test_latest_state_upsert_equals_full_recompute(spark, odd_dir):
    scored = scored_readings(spark, odd_dir)
    early = scored.where(F.col("offset") % 2 == 0)
    late = scored.where(F.col("offset") % 2 == 1)
    merged = stats.merge_latest(stats.latest_scores(early), late)
    full = stats.latest_scores(scored)
    cols = list(stats.LATEST_COLUMNS)
    assert sorted(map(tuple, merged.select(*cols).collect())) == sorted(map(tuple, full.select(*cols).collect()))


def test_validate_writes_typed_valid_and_raw_quarantine(spark, odd_dir):
    from tickscore.plans import logs

    output = f"{new_run_folder(spark, 'validate-test')}/readings"
    reasons = logs.validate_readings(spark, odd_dir, output=output)
    ok = reasons.where(F.col("reason") == "ok").count()
    valid = spark.read.parquet(f"{output}/kind=valid")
    quarantine = spark.read.parquet(f"{output}/kind=quarantine")
    assert valid.count() == ok and quarantine.count() == reasons.count() - ok
    assert valid.where(F.col("raw_value").isNotNull() | F.col("strategy").isNull() | F.col("ts").isNull()).count() == 0
    assert quarantine.where(F.col("strategy").isNotNull()).count() == 0
    # Raw bytes are kept for every quarantined message that had a value.
    assert quarantine.where(F.col("raw_value").isNull() & (F.col("reason") != "no_value")).count() == 0
