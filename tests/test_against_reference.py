"""Every query with reference SQL returns exactly the rows the SQL states, on odd and small tables."""

from __future__ import annotations

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tickscore.plans import correlation, scoring
from tickscore.plans.reference_sql import reference_queries

SQL = reference_queries()


TIME_SENSITIVE = [
    "correlate_c_d", "pair_hourly_summary", "daily_active_keys", "scores_per_minute", "throughput_per_minute",
    "publish_event_readings", "event_time_skew", "retention_expiry", "backfill_scores_time_range",
]


def test_resume_scoring_for_a_two_strategy_query(spark, odd_dir):
    from tickscore.plans.reference_sql import RESUME_SCORING_AFTER_STOP

    sql = RESUME_SCORING_AFTER_STOP.replace("'score_ABCD'", "'score_AB'").replace(
        "topic IN ('A_input', 'B_input', 'C_input', 'D_input') AND strategy IN ('A', 'B', 'C', 'D')",
        "topic IN ('A_input', 'B_input') AND strategy IN ('A', 'B')",
    )
    assert sql != RESUME_SCORING_AFTER_STOP and "'score_AB'" in sql
    df = scoring.resume_scoring_after_stop(spark, odd_dir, query="score_AB")
    got = spark_rows(df, df.columns)
    want = duck_rows(duck(odd_dir), sql, df.columns)
    assert got == want, diff(got, want)


def test_pairing_with_other_strategies_and_band(spark, odd_dir):
    from tickscore.plans.reference_sql import CORRELATE_SCORED_WITH_RAW

    sql = (CORRELATE_SCORED_WITH_RAW.replace("strategy = 'C'", "strategy = 'A'")
           .replace("topic = 'D_input'", "topic = 'B_input'").replace("300000", "600000"))
    assert sql.count("600000") == 2 and "'B_input'" in sql
    df = correlation.correlate_scored_with_raw(spark, odd_dir, left="a", right="b", band_minutes=10)
    got = spark_rows(df, df.columns)
    want = duck_rows(duck(odd_dir), sql, df.columns)
    assert got == want, diff(got, want)


def test_filter_strategies_with_other_labels(spark, odd_dir):
    from tickscore.plans.reference_sql import FILTER_STRATEGIES

    sql = FILTER_STRATEGIES.replace("strategy IN ('A', 'B')", "strategy IN ('C', 'D')")
    df = scoring.filter_strategies(spark, odd_dir, strategies=["c", "D", "d"])
    got = spark_rows(df, df.columns)
    want = duck_rows(duck(odd_dir), sql, df.columns)
    assert got == want, diff(got, want)
