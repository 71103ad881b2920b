"""Results do not depend on how a table is stored, where a run failed, or whether there is anything to write."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tickscore.functions.payloads import parse_reading_json
from tickscore.operators.quality import key_class, with_reasons
from tickscore.plans import scoring, stats
from tickscore.plans.common import read_if_exists, scored_readings
from tickscore.session import new_run_folder
from tickscore.sources.logs import MESSAGE_SCHEMA

START, END = datetime(2024, 3, 5, tzinfo=timezone.utc), datetime(2024, 3, 7, tzinfo=timezone.utc)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="session")
def parts_dir(spark, tiny_dir) -> str:
    """The message logs of the small test tables, each stored as a folder of four part files."""
    folder = new_run_folder(spark, "parts")
    for table in ("reading_messages", "score_messages"):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").repartition(4).write.parquet(f"{folder}/{table}.parquet")
    return folder


# Made-up payloads: text near to JSON that is not one JSON object, then objects with unusable fields.
NOT_ONE_OBJECT = ['{"ts": 1} {"ts": 2}', '{"ts": 1}}', '{"ts": 1}, {"ts": 2}', "{'ts': 1}", '{"value": NaN, "ts": 1}',
                  '[{"ts": 1}]', "null", "5", "", " ", "{", '{"ts": 1', None]
OBJECTS = [('{"strategy": "A", "value": 3, "ts": 1}', ("A", 3, 1)), (' {"ts":1,"value":"3","strategy":"A"}\n', ("A", None, 1)),
           ('{"value": 3.5, "ts": 1}', (None, None, 1)), ("{}", (None, None, None)), ('{"strategy": 5, "ts": 7}', (None, None, 7))]


def test_only_one_complete_json_object_is_decoded(spark):
    texts = spark.createDataFrame([(t,) for t in NOT_ONE_OBJECT], "text STRING")
    assert texts.where(parse_reading_json(F.col("text")).isNotNull()).count() == 0
    messages = spark.createDataFrame(
        [(b"user-1", t.encode(), "A_input", 0, i, None, 0) for i, (t, _) in enumerate(OBJECTS)], MESSAGE_SCHEMA)
    found = with_reasons(messages).orderBy("offset").select("_strategy", "_value", "_ts", "reason").collect()
    assert [tuple(r)[:3] for r in found] == [fields for _, fields in OBJECTS]
    assert [r.reason for r in found] == ["ok", "bad_value", "bad_strategy", "bad_strategy", "bad_strategy"]


def test_a_key_ending_in_a_newline_is_padded(spark):
    keys = spark.createDataFrame([("user-5\n",), ("user-5",)], "key STRING")
    assert [r[0] for r in keys.select(key_class(F.col("key"))).collect()] == ["padded", "canonical"]


def test_scoring_repeats_a_run_that_failed_before_its_commit(spark, odd_dir, monkeypatch):
    folder = new_run_folder(spark, "failing")
    with monkeypatch.context() as failing:
        failing.setattr(scoring, "next_commits", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            scoring.score_and_route(spark, odd_dir, folder=folder)
    once = scoring.score_and_route(spark, odd_dir, folder=folder)
    assert spark.read.parquet(f"{folder}/topics").count() == once.count() == scoring.route(spark, odd_dir).count()
    assert scoring.score_and_route(spark, odd_dir, folder=folder).isEmpty()


def test_resuming_twice_finds_nothing_new(spark, odd_dir):
    folder = new_run_folder(spark, "resumed")
    assert not scoring.resume_scoring_after_stop(spark, odd_dir, folder=folder).isEmpty()
    assert scoring.resume_scoring_after_stop(spark, odd_dir, folder=folder).isEmpty()


def test_backfill_of_one_strategy_leaves_the_others(spark, odd_dir):
    output = f"{new_run_folder(spark, 'backfill')}/scores"
    before = rows(scoring.backfill_scores_time_range(spark, odd_dir, START, END, output=output))
    scoring.backfill_scores_time_range(
        spark, odd_dir, START + timedelta(hours=10, minutes=30), START + timedelta(hours=20, minutes=30), ["A"], output)
    assert rows(spark.read.parquet(output).select(*scoring.ROUTED_COLUMNS)) == before


def test_backfill_removes_an_outdated_row_from_an_hour_without_others(spark, odd_dir):
    output, empty = f"{new_run_folder(spark, 'backfill')}/scores", START - timedelta(900)
    ms = int(empty.timestamp() * 1000)
    outdated = scoring.backfill_rows(spark, odd_dir, START, END).limit(1).withColumn("ts", F.lit(ms)).withColumn(
        "hour", F.lit(ms // 3_600_000)).withColumn("src_topic", F.lit("A_input"))
    outdated.write.partitionBy("topic", "hour").parquet(output)
    assert scoring.backfill_scores_time_range(spark, odd_dir, empty, empty + timedelta(hours=1), output=output).isEmpty()


def test_only_a_missing_folder_counts_as_no_table(spark, tmp_path):
    assert read_if_exists(spark, str(tmp_path / "none"), "a INT") is None
    with pytest.raises(Py4JJavaError, match="nosuchstore"):
        read_if_exists(spark, "nosuchstore://folder/table", "a INT")


def test_latest_scores_are_updated_in_place_from_new_messages(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/reading_messages.parquet")
    early, state = new_run_folder(spark, "early"), f"{new_run_folder(spark, 'latest')}/state"
    log.where(F.col("offset") < 100).write.parquet(f"{early}/reading_messages.parquet")
    stats.latest_score_per_key(spark, early, state)
    updated = stats.latest_score_per_key(spark, odd_dir, state)
    assert rows(updated) == rows(stats.latest_scores(scored_readings(spark, odd_dir)).select(*stats.LATEST_COLUMNS))
    assert spark.read.parquet(f"{state}/offsets").agg(F.max("version")).first()[0] == 1
