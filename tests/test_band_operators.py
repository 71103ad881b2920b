"""The bucketed band join, anti join, as-of join and blocked windows agree with brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickscore.operators.bandjoin import band_anti_join, band_join, band_totals, latest_preceding
from tickscore.operators.offsets import offset_gaps
from tickscore.operators.windows import prior_maximum, trailing_totals

T0 = 1704067200000
MIN = 60_000

# Band-edge cases: (case key, C times, D times, expected pair times), times in ms after T0.
EDGE_CASES = [
    ("same", [0], [0], [0]),
    ("upper", [0], [300000], [300000]),
    ("lower", [0], [-300000], [0]),
    ("above", [0], [300001], []),
    ("below", [0], [-300001], []),
    ("many", [0, 60000], [30000, 90000], [30000, 60000, 90000, 90000]),
    ("dupes", [0, 0], [0], [0, 0]),
    ("alone", [0], [], []),
]


def _sides(spark, cases):
    c_rows, d_rows = [], []
    for key, cs, ds, _ in cases:
        c_rows += [(key, T0 + t) for t in cs]
        d_rows += [(key, T0 + t) for t in ds]
    c = spark.createDataFrame(c_rows, "key STRING, c_ms BIGINT")
    d = spark.createDataFrame(d_rows or [("none", 0)], "key STRING, d_ms BIGINT")
    return c, d


def test_band_edges(spark):
    c, d = _sides(spark, EDGE_CASES)
    c = c.unionByName(spark.createDataFrame([(None, T0), ("nullt", None)], "key STRING, c_ms BIGINT"))
    d = d.unionByName(spark.createDataFrame([(None, T0), ("nullt", T0)], "key STRING, d_ms BIGINT"))
    pairs = band_join(c, d, "key", "c_ms", "d_ms").select("key", F.greatest("c_ms", "d_ms").alias("t")).collect()
    got = sorted((r.key, r.t - T0) for r in pairs)
    want = sorted((k, t) for k, _, _, ts in EDGE_CASES for t in ts)
    assert got == want


def _random_sides(seed: int, n: int = 300):
    rng = random.Random(seed)
    keys = ["hot"] * 5 + [f"k{i}" for i in range(8)] + [None]
    def row():
        t = T0 + rng.randint(-40 * MIN, 40 * MIN) if rng.random() > 0.05 else None
        return rng.choice(keys), t, rng.randint(0, 10**6)
    return [row() for _ in range(n)], [row() for _ in range(n)]


def _brute_pairs(left, right, band):
    return sorted(
        (lk, lt, li, rt, ri) for lk, lt, li in left for rk, rt, ri in right
        if lk is not None and lk == rk and lt is not None and rt is not None and lt - band <= rt <= lt + band
    )


def test_band_join_equals_brute_force(spark):
    for seed in range(3):
        left, right = _random_sides(seed)
        lhs = spark.createDataFrame(left, "key STRING, lt BIGINT, li INT")
        rhs = spark.createDataFrame(right, "key STRING, rt BIGINT, ri INT")
        for band, width in [(5 * MIN, None), (5 * MIN, 2 * MIN), (1, None)]:
            got = sorted(tuple(r) for r in band_join(lhs, rhs, "key", "lt", "rt", band, width)
                         .select("key", "lt", "li", "rt", "ri").collect())
            assert got == _brute_pairs(left, right, band)


def test_band_anti_join_equals_brute_force(spark):
    left, right = _random_sides(7)
    lhs = spark.createDataFrame(left, "key STRING, lt BIGINT, li INT")
    rhs = spark.createDataFrame(right, "key STRING, rt BIGINT, ri INT")
    got = sorted(tuple(r) for r in band_anti_join(lhs, rhs, "key", "lt", "rt", 5 * MIN)
                 .select("key", "lt", "li").collect())
    matched = {(k, t, i) for k, t, i, _, _ in _brute_pairs(left, right, 5 * MIN)}
    want = sorted(r for r in left if r[0] is not None and r[1] is not None and r not in matched)
    assert got == want


def test_latest_preceding_equals_brute_force(spark):
    left, right = _random_sides(11)
    probes = spark.createDataFrame(left, "key STRING, pt BIGINT, pid INT")
    cands = spark.createDataFrame(right, "key STRING, ct BIGINT, cid INT").withColumn("cval", F.col("cid") % 97)
    got = {
        (r.key, r.pt, r.pid): (r.ct, r.cid, r.cval)
        for r in latest_preceding(probes, cands, "key", "pt", "ct", ["cid"], ["cval"], 5 * MIN).collect()
    }
    for k, t, i in left:
        if k is None or t is None:
            assert (k, t, i) not in got
            continue
        best = max(((ct, cid) for ck, ct, cid in right
                    if ck == k and ct is not None and t - 5 * MIN <= ct <= t), default=None)
        want = (best[0], best[1], best[1] % 97) if best else (None, None, None)
        assert got[(k, t, i)] == want


def test_offset_gaps_across_blocks(spark):
    rng = random.Random(3)
    present = sorted(rng.sample(range(0, 400), 150)) + [1000, 1000, 1003]
    df = spark.createDataFrame([("t", 0, o) for o in present] + [("t", 1, 5)], "topic STRING, partition INT, offset BIGINT")
    got = sorted(tuple(r) for r in offset_gaps(df, block=16).select("partition", "gap_start", "gap_end", "missing").collect())
    uniq = sorted(set(present))
    want = [(0, a + 1, b - 1, b - a - 1) for a, b in zip(uniq, uniq[1:]) if b > a + 1]
    assert got == want


def test_trailing_totals_with_small_blocks(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "k1", "k2"]), T0 + rng.randint(0, 30) * 20_000,
             rng.choice([None, rng.randint(-5, 50)]), i) for i in range(250)]
    df = spark.createDataFrame(rows, "key STRING, ms BIGINT, v INT, id INT")
    for window, block in [(60_000, 60_000), (60_000, 150_000), (100_000, 10**9)]:
        got = {r.id: (r.window_rows, r.window_sum)
               for r in trailing_totals(df, ["key"], "ms", "v", window, block).collect()}
        for k, t, _, i in rows:
            inside = [v for k2, t2, v, _ in rows if k2 == k and t - window <= t2 <= t]
            values = [v for v in inside if v is not None]
            assert got[i] == (len(inside), sum(values) if values else None)


def test_trailing_totals_count_copies_of_messages_once(spark):
    messages = [("k", T0, 5), ("k", T0, 5), ("k", T0 + 50_000, None), ("k", T0 + 60_000, 7), (None, T0, 1), ("k", None, 2)]
    rows = [("t", 0, offset, *message) for offset, message in enumerate(messages)]
    df = spark.createDataFrame(rows * 2 + rows[:1], "topic STRING, partition INT, offset BIGINT, key STRING, ms BIGINT, v INT")
    got = {r.offset: (r.window_rows, r.window_sum)
           for r in trailing_totals(df.repartition(3), ["key"], "ms", "v", 60_000, 60_000, may_repeat=True).collect()}
    assert got == {0: (2, 10), 1: (2, 10), 2: (3, 10), 3: (4, 17), 4: (1, 1), 5: (1, 2)}
    assert trailing_totals(df, ["key"], "ms", "v", 60_000, 60_000, may_repeat=True).count() == len(rows)


def test_prior_maximum_with_small_blocks(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b"]), T0 + rng.randint(0, 40) * 7_000, rng.randint(0, 3), i,
             T0 + rng.randint(-10**6, 10**6)) for i in range(200)]
    df = (spark.createDataFrame(rows, "g STRING, arrive BIGINT, p INT, o INT, ev BIGINT")
          .withColumn("arrive_t", F.timestamp_millis("arrive")).withColumn("ev_t", F.timestamp_millis("ev")))
    got = {r.o: r.prior_max for r in prior_maximum(df, "g", ["arrive_t", "p", "o"], "arrive_t", "ev_t", 30_000)
           .select("o", F.unix_millis("prior_max").alias("prior_max")).collect()}
    for g, t, p, o, _ in rows:
        earlier = [ev for g2, t2, p2, o2, ev in rows if g2 == g and (t2, p2, o2) < (t, p, o)]
        assert got[o] == (max(earlier) if earlier else None)


def test_band_totals_equal_brute_force(spark):
    rng = random.Random(12)
    left = [(rng.choice("ab"), i, rng.randrange(-40, 400)) for i in range(200)]
    right = [(rng.choice("abc"), rng.randrange(-40, 400), rng.randrange(-9, 9)) for _ in range(200)]
    found = band_totals(spark.createDataFrame(left, "key STRING, id INT, l LONG"),
                        spark.createDataFrame([(*r, 1) for r in right], "key STRING, r LONG, v INT, n INT"),
                        "key", "l", "r", (-10, 0, 11), ["n", "v"], bucket_ms=20)
    expected = set()
    for key, number, at in left:
        near = [[v for k, r, v in right if k == key and low <= r - at < high] for low, high in ((-10, 0), (0, 11))]
        expected.add((key, number, at, len(near[0]), sum(near[0]), len(near[1]), sum(near[1])))
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected and len(rows) == len(left)
