"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickscore.plans import correlation, events, logs, scoring, stats
from tickscore.plans.common import read_log_once, score_selected, scored_readings
from tickscore.sources.logs import read_reading_log

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_event_scoring_is_one_stage_without_python(spark, tiny_dir, capsys):
    plan = _plan(events.score_event_readings(spark, tiny_dir), capsys)
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_routing_pushes_topic_filter_and_prunes_columns(spark, tiny_dir, capsys):
    plan = _plan(scoring.route(spark, tiny_dir), capsys)
    assert "PushedFilters: [In(topic, [A_input,B_input,C_input,D_input])]" in plan
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema:"))
    assert "timestampType" not in schema and "value:binary" in schema
    assert not any(node in plan for node in PYTHON_NODES)


def test_pairs_use_a_sort_merge_join_on_key_and_bucket(spark, tiny_dir, capsys):
    plan = _plan(correlation.c_d_pairs(spark, tiny_dir), capsys)
    assert "SortMergeJoin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BroadcastHashJoin"):
        assert bad not in plan


def test_pair_reports_join_nothing(spark, tiny_dir, capsys):
    for report in (correlation.pair_counts_per_key, correlation.pair_hourly_summary, correlation.pair_offset_histogram,
                   correlation.pair_value_correlation):
        plan = _plan(report(spark, tiny_dir), capsys)
        assert "Join" not in plan and "CartesianProduct" not in plan


def test_copies_are_removed_by_a_hash_aggregate_on_decoded_rows(spark, tiny_dir, capsys):
    plan = _plan(scored_readings(spark, tiny_dir), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    # The payload is parsed in one projection only.
    assert plan.count("from_json(") == 1


def test_log_reports_scan_once_and_shuffle_no_payloads(spark, tiny_dir, capsys):
    lag = _plan(logs.consumer_lag(spark, tiny_dir), capsys)
    assert lag.count("_messages.parquet]") == 2  # one scan of each log
    resends = _plan(read_log_once(spark, tiny_dir, "reading_messages"), capsys)
    assert "hashpartitioning" not in resends and "BroadcastHashJoin" in resends
    summary = _plan(logs.quarantine_summary(spark, tiny_dir), capsys)
    assert summary.count("from_json(") == 1
    # One parse for the kinds, one for the text of numbers that need it.
    assert _plan(logs.payload_field_census(spark, tiny_dir), capsys).count("from_json(") == 2


def test_field_census_names_types_once_and_holds_no_messages_before_the_shuffle(spark, tiny_dir, capsys):
    plan = _plan(logs.payload_field_census(spark, tiny_dir), capsys)
    assert plan.count("THEN boolean") == 1
    # The tree lists the last step first: below the first shuffle there is no aggregate and no sort.
    tree = plan.split("\n\n")[0]
    before_shuffle = tree.split("Exchange")[-1]
    assert tree.count("Exchange") == 2 and "Aggregate" not in before_shuffle and "Sort" not in before_shuffle


def test_rolling_scores_are_shuffled_and_sorted_once(spark, tiny_dir, capsys):
    plan = _plan(stats.rolling_key_score(spark, tiny_dir), capsys).split("\n\n")[0]  # the tree, without the details
    assert plan.count("Exchange") == 1 and plan.count("Sort") == 1 and "Aggregate" not in plan


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_results_ignore_ansi_mode(spark, odd_dir, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        rows = scoring.route(spark, odd_dir).agg(F.count(F.lit(1)), F.sum(F.hash("value", "topic"))).collect()[0]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    baseline = scoring.route(spark, odd_dir).agg(F.count(F.lit(1)), F.sum(F.hash("value", "topic"))).collect()[0]
    assert tuple(rows) == tuple(baseline)


def test_updates_of_latest_scores_skip_read_messages_before_decoding(spark, tiny_dir, capsys):
    messages = read_reading_log(spark, tiny_dir)
    ends = messages.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset"))
    unread = score_selected(stats.unread_messages(messages, ends))
    plan = _plan(unread, capsys)
    assert plan.index("Join type: LeftOuter") < plan.index("from_json")  # the plan lists its first steps first
    assert 0 < unread.count() <= ends.count()
