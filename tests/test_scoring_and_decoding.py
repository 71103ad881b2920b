"""Golden values for the tiered score, payload decoding and routing."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickscore.functions.names import normalize_strategies, subscribe_pattern
from tickscore.functions.payloads import pair_json
from tickscore.functions.scoring import tier_name, tiered_score
from tickscore.operators.decode import decode_readings, decode_scores
from tickscore.operators.routing import keep_strategies, route_scores, select_input_topics, with_score
from tickscore.sources.logs import MESSAGE_SCHEMA

GOLDEN = [
    (-5, -10, "low"), (0, 0, "low"), (1, 2, "low"), (29, 58, "low"), (30, 55, "mid"), (33, 59, "mid"),
    (60, 100, "mid"), (61, 37, "high"), (64, 40, "high"), (100, 100, "high"),
    (463409, 2147479012, "high"), (463410, 2147483647, "high"), (-1073741825, -2147483648, "low"),
    (None, None, None),
]


def _score_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v INT")
    return df.select("v", tiered_score(F.col("v")).alias("r"), tier_name(F.col("v")).alias("t")).collect()


def test_golden_scores(spark):
    got = {(r.v, r.r, r.t) for r in _score_rows(spark, [g[0] for g in GOLDEN])}
    assert got == set(GOLDEN)


def _model(v: int) -> int:
    """Integer model of the formula: exact arithmetic, truncation toward zero, 32-bit clamp."""
    if v < 30:
        raw = 2 * v
    elif v <= 60:
        raw = (3 * v + 20) // 2
    else:
        raw = v * v // 100
    return max(-(2**31), min(2**31 - 1, raw))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(2**31), max_value=2**31 - 1), min_size=1, max_size=40))
def test_score_matches_integer_model(spark, values):
    for row in _score_rows(spark, values):
        assert row.r == _model(row.v)


def _messages(spark, rows):
    """Messages on A_input at consecutive offsets; the payloads are made up for the test."""
    data = [
        (None if k is None else k.encode(), None if v is None else v.encode(), topic, 0, i, None, 0)
        for i, (topic, k, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


ROUTING_CASES = [
    ('{"strategy":"A","value":10,"ts":5}', "A_output", '{"result":20,"ts":5}'),
    ('{"strategy":"B","value":10,"ts":5}', "B_output", '{"result":20,"ts":5}'),
    ('{"strategy":"A","value":10,"ts":5,"x":1}', "A_output", '{"result":20,"ts":5}'),
    ('{"strategy":"A","ts":5}', "A_output", '{"ts":5}'),
    ('{"strategy":"A","value":"10","ts":5}', "A_output", '{"ts":5}'),
    ('{"strategy":"A","value":10.5,"ts":5}', "A_output", '{"ts":5}'),
    ('{"strategy":"A","value":3000000000,"ts":5}', "A_output", '{"ts":5}'),
    ('{"strategy":"A","value":10}', "A_output", '{"result":20}'),
    ('{"strategy":"A"}', "A_output", "{}"),
    ('{"strategy":"a","value":10,"ts":5}', None, None),
    ('{"strategy":"C","value":10,"ts":5}', None, None),
    ('{"Strategy":"A","value":10,"ts":5}', None, None),
    ('{"strategy":"A","value":10', None, None),
    ("not json", None, None),
    (None, None, None),
    ('{"strategy":5,"value":10,"ts":5}', None, None),
    ('{"strategy":"A","value":10,"ts":5} trailing', None, None),
    ('[{"strategy":"A","value":10,"ts":5}]', None, None),
    *[(text, None, None) for text in (
        '{"strategy":"A","ts":1}], [{"strategy":"A","ts":2}', '{"strategy":"A","ts":1}] x }', '{"strategy":"A","ts":1}]}',
        '{"strategy":"A","ts":1},{"strategy":"A","ts":2}', '{"strategy":"A","ts":1},{"_end":1}', '{"strategy":"A","ts":1}{}')],
    ('{"strategy":"A","_end":1,"ts":5}', "A_output", '{"ts":5}'),
    ('  {"ts": 7, "value": 61, "strategy": "B"}  ', "B_output", '{"result":37,"ts":7}'),
]


def test_decode_and_route_cases(spark):
    msgs = _messages(spark, [("A_input", "user-1", v) for v, _, _ in ROUTING_CASES])
    routed = route_scores(with_score(keep_strategies(decode_readings(msgs), ["a", "b"])))
    got = {r.src_offset: (r.topic, r.value) for r in routed.collect()}
    for i, (_, topic, value) in enumerate(ROUTING_CASES):
        assert got.get(i, (None, None)) == (topic, value), ROUTING_CASES[i]


def test_only_one_complete_object_is_a_score_or_a_valid_reading(spark):
    from tickscore.operators.quality import with_reasons

    reading = '{"strategy":"A","value":1,"result":2,"ts":3}'
    tails = ["", " \n", "}", "]", "]}", "] x }", "], [{}", ",{}", "{}", "]]}"]
    msgs = _messages(spark, [("A_input", "k", reading + tail) for tail in tails])
    assert [r.result for r in decode_scores(msgs).orderBy("offset").collect()] == [2, 2] + [None] * 8
    assert [r.reason for r in with_reasons(msgs).orderBy("offset").collect()] == ["ok", "ok"] + ["bad_json"] * 8


def test_null_key_passes_through_scoring(spark):
    msgs = _messages(spark, [("A_input", None, '{"strategy":"A","value":1,"ts":2}')])
    row = route_scores(with_score(keep_strategies(decode_readings(msgs), ["A"]))).collect()[0]
    assert row.key is None and row.value == '{"result":2,"ts":2}'


def test_invalid_utf8_field_name_keeps_other_fields(spark):
    # A made-up payload whose field name holds an invalid byte.
    data = [(b"user-1", b'{"str\xffategy": "A", "value": 36, "ts": 17}', "A_input", 0, 0, None, 0)]
    row = decode_readings(spark.createDataFrame(data, MESSAGE_SCHEMA)).collect()[0]
    assert (row.strategy, row.value, row.ts) == (None, 36, 17)


def test_topic_selection_is_whole_name(spark):
    names = ["D_input", "D_input_ready", "AD_input", "a_input", "E_input", "A_input"]
    msgs = _messages(spark, [(t, "k", "{}") for t in names])
    got = {r.topic for r in select_input_topics(msgs, ["d", "a", "D"]).collect()}
    assert got == {"D_input", "A_input"}
    assert normalize_strategies(["d", "a", "D"]) == ["D", "A"]
    assert subscribe_pattern(["a", "d"]) == "^(?:A|D)_input$"


def test_pair_json_zone_and_omitted_nulls(spark):
    df = spark.createDataFrame([(59, 7, 1709510400123), (None, 7, 1709510400000)], "c INT, d INT, ms BIGINT")
    out = [r[0] for r in df.select(pair_json(F.col("c"), F.col("d"), F.timestamp_millis("ms"))).collect()]
    assert out == [
        '{"c_val":59,"d_val":7,"ts":"2024-03-04T08:00:00.123+08:00"}',
        '{"d_val":7,"ts":"2024-03-04T08:00:00.000+08:00"}',
    ]


def test_results_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([(59, 7, 1709510400123)], "c INT, d INT, ms BIGINT")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        text = df.select(pair_json(F.col("c"), F.col("d"), F.timestamp_millis("ms"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text.endswith('"2024-03-04T08:00:00.123+08:00"}')


def test_payload_field_types(spark):
    from tickscore.operators.quality import payload_fields

    payloads = [
        '{"s":"x","i":-0,"f":1.0,"e":1e2,"big":123456789012345678901234,"b":true,"n":null,"o":{"a":[1]},"a":[]}',
        '{"i":5}',
        "not json",
        '{"i":5} tail',
        None,
        '{"i":5}] x }',
        '{"i":5}], [{"i":6}',
    ]
    msgs = _messages(spark, [("A_input", "k", p) for p in payloads])
    got = sorted((r.offset, r.field, r.json_type) for r in payload_fields(msgs).collect())
    assert got == sorted([
        (0, "s", "string"), (0, "i", "integer"), (0, "f", "fraction"), (0, "e", "fraction"),
        (0, "big", "integer"), (0, "b", "boolean"), (0, "n", "null"), (0, "o", "object"), (0, "a", "array"),
        (1, "i", "integer"), (2, None, "invalid"), (3, None, "invalid"), (4, None, "invalid"),
        (5, None, "invalid"), (6, None, "invalid"),
    ])


def test_payload_fields_keep_any_name_and_count_copies_once(spark):
    from tickscore.operators.quality import payload_fields

    # Payloads made up for the test.
    payloads = ['{"a:b":1,"":"x",":":null,"invalid":true,"名\\n":1.5}', "{}", "", "[1]", None]
    msgs = _messages(spark, [("A_input", None, p) for p in payloads])
    got = sorted(((r.offset, r.field, r.json_type) for r in payload_fields(msgs.unionByName(msgs)).collect()), key=str)
    assert got == sorted([
        (0, "a:b", "integer"), (0, "", "string"), (0, ":", "null"), (0, "invalid", "boolean"), (0, "名\n", "fraction"),
        (2, None, "invalid"), (3, None, "invalid"), (4, None, "invalid"),
    ], key=str)
