"""Watermark clocks and held messages equal a step-by-step replay of a small log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickscore.operators.lateness import arrival_clocks, held_spans, largest_overlap

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
DELAYS, BAND = [0, 20, 90], 30


def replay(rows):
    """(clock before, clock after) per row, and the most rows held per delay, by going through the arrivals in order."""
    newest, clocks, kept, peaks = {True: None, False: None}, {}, {d: [] for d in DELAYS}, dict.fromkeys(DELAYS, 0)

    def clock():
        return None if None in newest.values() else min(newest.values())

    for at in sorted({r[2] for r in rows}):
        before, together = clock(), [r for r in rows if r[2] == at]
        for _, side, _, ms in together:
            newest[side] = ms if newest[side] is None else max(newest[side], ms)
        for r in together:
            clocks[r[0]] = (before, clock())
        for delay in DELAYS:
            kept[delay] += [r[3] for r in together if before is None or r[3] > before - delay]
            held = [ms for ms in kept[delay] if clock() is None or ms > clock() - delay - BAND]
            peaks[delay] = max(peaks[delay], len(held))
    return clocks, peaks


@pytest.mark.parametrize("seed", range(3))
def test_clocks_and_held_rows_equal_a_replay(spark, seed):
    rng = random.Random(seed)
    # Arrivals share instants and event times jump back and ahead; the first rows are all of one side.
    rows = [(i, i < 6 or rng.random() < 0.4, rng.randrange(8) if i < 6 else rng.randrange(5, 200), 0) for i in range(150)]
    rows = [(i, side, at, at * 3 + rng.choice([0, 5, -40, -150, 60])) for i, side, at, _ in rows]
    table = spark.createDataFrame(
        [(i, side, START + timedelta(milliseconds=at), ms) for i, side, at, ms in rows], "id INT, side BOOLEAN, at TIMESTAMP, ms BIGINT")
    clocked = arrival_clocks(table, F.col("side"), "at", "ms", block_ms=17)
    clocks, peaks = replay(rows)
    assert {r.id: (r.clock_before, r.clock_after) for r in clocked.collect()} == clocks

    spans = held_spans(clocked.withColumn("behind", F.col("clock_before") - F.col("ms")), "ms", DELAYS, BAND)
    found = largest_overlap(spans, "delay_ms", "enters", "leaves", block=23)
    assert {r.delay_ms: r.overlap for r in found.collect()} == peaks


def test_spans_that_only_touch_do_not_overlap(spark):
    spans = spark.createDataFrame([("a", 0, 5), ("a", 5, 9), ("a", 7, 7), ("b", 3, 1)], "name STRING, begin BIGINT, end BIGINT")
    assert [tuple(r) for r in largest_overlap(spans, "name", "begin", "end", block=4).collect()] == [("a", 1)]
