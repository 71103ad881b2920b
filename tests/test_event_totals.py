"""Jobs on the events table reproduce the known totals at every scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tickscore.plans import correlation, events

# (scale, scored rows, sum of result, C-D pairs on ticks)
TOTALS = [("sf0.001", 799, 58429, 751), ("sf0.01", 7986, 580695, 7495)]


@pytest.mark.parametrize("scale,rows,total,pairs", TOTALS)
def test_event_totals(spark, scale, rows, total, pairs):
    base = os.path.join(data_root(), scale)
    scored = events.score_event_readings(spark, base).agg(F.count(F.lit(1)), F.sum("result")).collect()[0]
    assert tuple(scored) == (rows, total)
    assert correlation.correlate_event_ticks(spark, base).count() == pairs


def test_chained_ticks_totals(spark, tiny_dir):
    out = correlation.score_then_correlate_event_ticks(spark, tiny_dir)
    scores = out.where(F.col("topic") != "D_input_ready")
    total = scores.select(F.sum(F.get_json_object("value", "$.result").cast("long"))).collect()[0][0]
    assert scores.count() == 4000 and total == 235720
    assert out.where(F.col("topic") == "D_input_ready").count() == 751
