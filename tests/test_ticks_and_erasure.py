"""Sessions across block borders, users erased under any spelling, and an empty pair topic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tickscore.operators.windows import session_starts
from tickscore.plans.erasure import erase_users
from tickscore.plans.messages import sink_topic
from tickscore.session import new_run_folder
from tickscore.sources.logs import MESSAGE_SCHEMA


@pytest.mark.parametrize("block_ms", [1000, 4000, 900_000])
def test_sessions_equal_a_walk_in_order_of_time(spark, block_ms):
    rng = random.Random(4)
    rows = [("hot", rng.randrange(2_000_000)) for _ in range(6000)]  # sessions that span many blocks
    rows += [("long", 999 * i) for i in range(300)] + [("edge", t) for t in (0, 999, 1999, 2998, 2998, -1, -1001, -2001)]
    rows += [(f"k{i % 40}", rng.randrange(-5000, 60_000)) for i in range(1000)] + [("far", -(2**63) + 1), ("far", 2**63 - 1)]
    expected, last = Counter(), {}
    for key, time in sorted(rows):
        before, start = last.get(key, (None, None))
        start = start if before is not None and time - before < 1000 else time
        last[key] = (time, start)
        expected[key, time, start] += 1
    found = session_starts(spark.createDataFrame(rows, "key STRING, ts BIGINT"), "key", "ts", 1000, block_ms)
    assert Counter(map(tuple, found.collect())) == expected


def test_users_are_erased_however_their_key_is_spelled(spark):
    # Made-up keys of one user in several spellings, and keys that only look alike.
    erased = ["user-417", "USER-417", " user-417\t", "user-４１７", "　User-417 ", "Ｕser-417"]
    kept = ["user-4170", "user-41", "user 417", "üser-417", "user-４１８", "", None]
    base = new_run_folder(spark, "erase-test")
    readings = [(None if k is None else k.encode(), b"user-417", "A_input", 0, i, None, 0) for i, k in enumerate(erased + kept)]
    readings += [readings[-1], (b"user-417\xff", b"", "A_input", 0, 99, None, 0)]
    scores = [(b"user-417", b"{}", "A_output", 0, 0, None, 0), (b"user-1", b"{}", "A_output", 0, 1, None, 0)]
    spark.createDataFrame(readings, MESSAGE_SCHEMA).write.parquet(f"{base}/reading_messages.parquet")
    spark.createDataFrame(scores, MESSAGE_SCHEMA).write.parquet(f"{base}/score_messages.parquet")
    found = Counter((r.log, r.offset) for r in erase_users(spark, base, output=f"{base}/clean").collect())
    assert found == Counter([("score_messages", 1)] + [("reading_messages", r[4]) for r in readings[len(erased):]])
    counts = spark.read.parquet(f"{base}/clean/erased_messages").collect()
    assert sorted(map(tuple, counts)) == [("reading_messages", "A_input", len(erased)), ("score_messages", "A_output", 1)]
    nobody = erase_users(spark, base, users=[])
    assert nobody.count() == len(readings) + len(scores)


def test_pair_topic_without_pairs_is_an_empty_table(spark):
    base = new_run_folder(spark, "no-pairs")
    for table in ("reading_messages", "score_messages"):
        spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(f"{base}/{table}.parquet")
    assert sink_topic(spark, base).collect() == []
