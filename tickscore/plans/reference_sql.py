"""DuckDB SQL stating the exact result of queries, used as an independent check of the Spark jobs.

Each statement runs over the tables registered as views under their own
names (``reading_messages``, ``score_messages``, ``offset_commits``,
``topic_catalog``, ``events``).  The shared pieces below are CTE bodies;
``reference_queries()`` assembles one self-contained statement per query.

The SQL follows the query definitions directly - JSON types checked with
``json_type``, the tier formula in floating point then truncated - rather
than the Spark code paths, so agreement is evidence, not repetition.  Text
with invalid UTF-8 is rebuilt from DuckDB's ``\\xNN`` rendering of the bytes.
"""

from __future__ import annotations

# Bytes as UTF-8 text, invalid bytes replaced by U+FFFD.
# DuckDB renders a BLOB as text with \xNN escapes for bytes >= 0x80 and a few
# ASCII characters; the ASCII ones are restored and the others become U+FFFD.
_TEXT = (
    r"coalesce(try(decode({c})), "
    r"replace(replace(replace(replace(replace(replace("
    r"regexp_replace(({c})::VARCHAR, '\\x[89A-F][0-9A-F]', '�', 'g'), "
    r"""'\x22', '"'), '\x27', ''''), '\x09', chr(9)), '\x0A', chr(10)), '\x0D', chr(13)), '\x5C', '\'))"""
)

# Epoch milliseconds to TIMESTAMP when inside 0001-01-01 .. 9999-12-31.
_EVENT_TIME = "CASE WHEN {c} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({c}) END"

READING_CTES = f"""
rm AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM reading_messages),
rt AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time, key AS raw_key, value AS raw_value,
         {_TEXT.format(c='key')} AS key, {_TEXT.format(c='value')} AS txt
  FROM rm
),
rj AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j FROM rt),
readings AS (
  SELECT topic, "partition", "offset", broker_time, key, raw_key, raw_value, txt, j,
    CASE WHEN json_type(j, '$.strategy') = 'VARCHAR' THEN json_extract_string(j, '$.strategy') END AS strategy,
    CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.value') AS INTEGER) END AS value,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
  FROM rj
),
rdg AS (SELECT *, {_EVENT_TIME.format(c='ts')} AS event_time FROM readings),
scored_all AS (
  SELECT *,
    CASE WHEN value < 30 THEN 'low' WHEN value <= 60 THEN 'mid' WHEN value > 60 THEN 'high' END AS tier,
    CAST(CASE
      WHEN value IS NULL THEN NULL
      WHEN value < 30 THEN greatest(least(2 * value::HUGEINT, 2147483647), -2147483648)
      WHEN value <= 60 THEN trunc(1.5 * value + 10)
      ELSE least(trunc(value::DOUBLE * value::DOUBLE / 100), 2147483647) END AS INTEGER) AS result
  FROM rdg
),
scored AS (
  SELECT * FROM scored_all
  WHERE topic IN ('A_input', 'B_input', 'C_input', 'D_input') AND strategy IN ('A', 'B', 'C', 'D')
)"""

SCORE_CTES = f"""
sm AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM score_messages),
st AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time,
         {_TEXT.format(c='key')} AS key, {_TEXT.format(c='value')} AS txt
  FROM sm
),
sj AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j FROM st),
scores AS (
  SELECT topic, "partition", "offset", broker_time, key,
    CASE WHEN json_type(j, '$.result') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.result') AS INTEGER) END AS result,
    CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts
  FROM sj
),
scr AS (SELECT *, {_EVENT_TIME.format(c='ts')} AS event_time FROM scores)"""

# Score JSON with NULL fields omitted.
_SCORE_JSON = """CASE
  WHEN result IS NULL AND ts IS NULL THEN '{}'
  WHEN result IS NULL THEN '{"ts":' || ts || '}'
  WHEN ts IS NULL THEN '{"result":' || result || '}'
  ELSE '{"result":' || result || ',"ts":' || ts || '}' END"""

# Pair JSON: c_val, d_val, then ts written in UTC+08:00 (the pair zone has no DST in these years).
_PAIR_JSON = """'{' || concat_ws(',',
    CASE WHEN c_val IS NOT NULL THEN '"c_val":' || c_val END,
    CASE WHEN d_val IS NOT NULL THEN '"d_val":' || d_val END,
    '"ts":"' || strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S.%g') || '+08:00"') || '}'"""

PAIR_CTES = f"""
cside AS (SELECT * FROM scr WHERE topic = 'C_output' AND key IS NOT NULL AND event_time IS NOT NULL),
dside AS (SELECT * FROM rdg WHERE topic = 'D_input' AND key IS NOT NULL AND event_time IS NOT NULL),
pairs0 AS (
  SELECT c."partition" AS c_partition, c."offset" AS c_offset, d."partition" AS d_partition,
         d."offset" AS d_offset, c.key AS key, c.result AS c_val, d.value AS d_val,
         c.ts AS c_ms, d.ts AS d_ms, epoch_ms(greatest(c.ts, d.ts)) AS ts
  FROM cside c JOIN dside d ON c.key = d.key AND d.ts BETWEEN c.ts - 300000 AND c.ts + 300000
),
pairs AS (SELECT *, {_PAIR_JSON} AS value FROM pairs0)"""

EVENT_CTES = """
ev AS (
  SELECT event_id,
    'user-' || user_id AS key,
    CASE event_type WHEN 'view' THEN 'A' WHEN 'signup' THEN 'B' WHEN 'click' THEN 'C'
                    WHEN 'purchase' THEN 'D' ELSE 'E' END AS strategy,
    CASE WHEN isfinite(value) AND trunc(value) BETWEEN -2147483648 AND 2147483647
         THEN CAST(trunc(value) AS INTEGER) END AS value,
    CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts
  FROM events
),
ticks AS (
  SELECT event_id, 'user-' || user_id AS key, s.strategy,
    CAST(((event_id * 37 + s.slot * 11) % 100 + 100) % 100 + 1 AS INTEGER) AS value,
    CAST(floor(epoch_us(ts) / 1000) AS BIGINT)
      + CASE s.strategy WHEN 'D' THEN (((event_id % 15) + 15) % 15 - 7) * 60000 ELSE 0 END AS ts
  FROM events, (VALUES ('A', 0), ('B', 1), ('C', 2), ('D', 3)) AS s(strategy, slot)
)"""

_SCORE_OF = """CAST(CASE
      WHEN {v} IS NULL THEN NULL
      WHEN {v} < 30 THEN greatest(least(2 * {v}::HUGEINT, 2147483647), -2147483648)
      WHEN {v} <= 60 THEN trunc(1.5 * {v} + 10)
      ELSE least(trunc({v}::DOUBLE * {v}::DOUBLE / 100), 2147483647) END AS INTEGER)"""

ALL_MESSAGES_CTE = """
allm AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM (SELECT * FROM reading_messages UNION ALL SELECT * FROM score_messages)
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


PARSE_READINGS = _with(READING_CTES) + """
SELECT topic, "partition", "offset", broker_time, key, strategy, value, ts, event_time FROM rdg"""

PARSE_SCORES = _with(SCORE_CTES) + """
SELECT topic, "partition", "offset", broker_time, key, result, ts, event_time FROM scr"""

SCORE_READINGS = _with(READING_CTES) + """
SELECT topic, "partition", "offset", value, tier, result FROM scored_all"""

FILTER_STRATEGIES = _with(READING_CTES) + """
SELECT topic, "partition", "offset", key, strategy, value, ts FROM rdg WHERE strategy IN ('A', 'B')"""

SELECT_STRATEGY_TOPICS = _with(READING_CTES) + """
SELECT topic, count(*) AS messages, count(DISTINCT "partition") AS partitions, count(DISTINCT key) AS keys
FROM rt WHERE topic IN ('A_input', 'B_input', 'C_input', 'D_input') GROUP BY topic"""

SCORE_AND_ROUTE = _with(READING_CTES) + f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
       strategy || '_output' AS topic, key, {_SCORE_JSON} AS value
FROM scored"""

EXTRACT_TOPIC_TEXT = _with(ALL_MESSAGES_CTE) + f"""
SELECT "partition", "offset", "timestamp" AS broker_time,
       {_TEXT.format(c='key')} AS key_text, {_TEXT.format(c='value')} AS value_text
FROM allm WHERE topic = 'D_input'"""

CORRELATE_C_D = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """
SELECT c_partition, c_offset, d_partition, d_offset, key, c_val, d_val, ts, value FROM pairs"""

PAIR_COUNTS_PER_KEY = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """
SELECT key, count(*) AS pairs, count(DISTINCT (c_partition, c_offset)) AS c_messages,
       count(DISTINCT (d_partition, d_offset)) AS d_messages
FROM pairs GROUP BY key"""

PAIR_HOURLY_SUMMARY = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """
SELECT date_trunc('hour', ts) AS hour, count(*) AS pairs, count(DISTINCT key) AS keys,
       avg(c_val) AS avg_c_val, avg(d_val) AS avg_d_val
FROM pairs GROUP BY 1"""

PAIR_OFFSET_HISTOGRAM = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """
SELECT CAST(floor((d_ms - c_ms) / 60000) AS INTEGER) AS minute, count(*) AS pairs FROM pairs GROUP BY 1"""

PAIR_VALUE_CORRELATION = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """
SELECT CAST(ts AS DATE) AS day, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(c_val) > 0 AND var_pop(d_val) > 0 THEN corr(c_val, d_val) END AS pearson
FROM pairs WHERE c_val IS NOT NULL AND d_val IS NOT NULL GROUP BY 1"""

UNMATCHED_C_SCORES = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """
SELECT c."partition", c."offset", c.key, c.event_time, c.result FROM cside c
WHERE NOT EXISTS (SELECT 1 FROM dside d WHERE d.key = c.key AND d.ts BETWEEN c.ts - 300000 AND c.ts + 300000)"""

UNMATCHED_D_READINGS = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """
SELECT d."partition", d."offset", d.key, d.event_time, d.value FROM dside d
WHERE NOT EXISTS (SELECT 1 FROM cside c WHERE d.key = c.key AND d.ts BETWEEN c.ts - 300000 AND c.ts + 300000)"""

NEAREST_C_FOR_D = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """,
cand AS (
  SELECT d."partition" AS d_partition, d."offset" AS d_offset, d.key, d.value AS d_val,
         c."partition" AS c_partition, c."offset" AS c_offset, c.result AS c_val, d.ts - c.ts AS gap_ms,
         row_number() OVER (PARTITION BY d."partition", d."offset"
                            ORDER BY c.ts DESC, c."partition" DESC, c."offset" DESC) AS rn
  FROM dside d LEFT JOIN cside c ON c.key = d.key AND c.ts BETWEEN d.ts - 300000 AND d.ts
)
SELECT d_partition, d_offset, key, d_val, c_partition, c_offset, c_val, gap_ms FROM cand WHERE rn = 1"""

CORRELATE_SCORED_WITH_RAW = _with(READING_CTES) + """,
l AS (SELECT * FROM scored WHERE strategy = 'C' AND key IS NOT NULL AND event_time IS NOT NULL),
r AS (SELECT * FROM rdg WHERE topic = 'D_input' AND key IS NOT NULL AND event_time IS NOT NULL)
SELECT l.topic AS l_topic, l."partition" AS l_partition, l."offset" AS l_offset, r."partition" AS r_partition,
       r."offset" AS r_offset, l.key, l.result AS l_val, r.value AS r_val, epoch_ms(greatest(l.ts, r.ts)) AS ts
FROM l JOIN r ON l.key = r.key AND r.ts BETWEEN l.ts - 300000 AND l.ts + 300000"""

SCORE_THEN_CORRELATE = _with(READING_CTES) + f""",
l AS (SELECT * FROM scored WHERE strategy = 'C' AND key IS NOT NULL AND event_time IS NOT NULL),
r AS (SELECT * FROM rdg WHERE topic = 'D_input' AND key IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT l.key, l.result AS c_val, r.value AS d_val, epoch_ms(greatest(l.ts, r.ts)) AS ts
      FROM l JOIN r ON l.key = r.key AND r.ts BETWEEN l.ts - 300000 AND l.ts + 300000)
SELECT strategy || '_output' AS topic, key, {_SCORE_JSON} AS value FROM scored
UNION ALL
SELECT 'D_input_ready' AS topic, key, {_PAIR_JSON} AS value FROM p"""

RECONCILE_PUBLISHED_SCORES = _with(READING_CTES, SCORE_CTES) + """,
pub AS (SELECT DISTINCT key, ts, result FROM scr WHERE topic = 'C_output' AND key IS NOT NULL AND ts IS NOT NULL),
cmp AS (SELECT DISTINCT key, ts, result FROM scored WHERE strategy = 'C' AND key IS NOT NULL AND ts IS NOT NULL),
tri AS (
  SELECT coalesce(p.key, c.key) AS key, coalesce(p.ts, c.ts) AS ts,
         p.key IS NOT NULL AS in_p, c.key IS NOT NULL AS in_c
  FROM pub p FULL OUTER JOIN cmp c ON p.key = c.key AND p.ts = c.ts AND p.result IS NOT DISTINCT FROM c.result
)
SELECT key, ts, count(*) FILTER (WHERE in_p) AS published_results, count(*) FILTER (WHERE in_c) AS computed_results,
  CASE WHEN count(*) FILTER (WHERE in_p) = 0 THEN 'missing'
       WHEN count(*) FILTER (WHERE in_c) = 0 THEN 'extra'
       WHEN bool_and(in_p AND in_c) THEN 'match' ELSE 'differ' END AS status
FROM tri GROUP BY key, ts"""

SCORE_SUMMARY_BY_STRATEGY = _with(READING_CTES) + """
SELECT strategy, count(*) AS readings, count(DISTINCT key) AS keys, count(*) FILTER (WHERE result IS NULL) AS null_results,
       CAST(sum(result) AS BIGINT) AS sum_result, avg(result) AS avg_result, min(result) AS min_result,
       max(result) AS max_result
FROM scored GROUP BY strategy"""

TIER_COUNTS = _with(READING_CTES) + """
SELECT strategy, tier, count(*) AS readings, CAST(sum(result) AS BIGINT) AS sum_result FROM scored GROUP BY ALL"""

KEY_SCORE_TOTALS = _with(READING_CTES) + """
SELECT key, strategy, count(*) AS readings, CAST(sum(result) AS BIGINT) AS sum_result,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM scored GROUP BY ALL"""

TOP_KEYS_BY_SCORE = _with(READING_CTES) + """,
t AS (SELECT strategy, key, CAST(coalesce(sum(result), 0) AS BIGINT) AS total, count(*) AS readings
      FROM scored WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY strategy ORDER BY total DESC, key ASC) AS rank FROM t)
SELECT strategy, CAST(rank AS INTEGER) AS rank, key, total, readings FROM r WHERE rank <= 10"""

LATEST_SCORE_PER_KEY = _with(READING_CTES) + """,
r AS (SELECT *, row_number() OVER (PARTITION BY key, strategy
        ORDER BY ts DESC, broker_time DESC, "partition" DESC, "offset" DESC) AS rn
      FROM scored WHERE key IS NOT NULL AND ts IS NOT NULL)
SELECT key, strategy, ts, result, topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset
FROM r WHERE rn = 1"""

ROLLING_KEY_SCORE_5MIN = _with(READING_CTES) + """,
s AS (SELECT * FROM scored WHERE key IS NOT NULL AND ts IS NOT NULL)
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset, key, strategy, ts,
  count(*) OVER w AS window_readings, CAST(sum(result) OVER w AS BIGINT) AS window_sum
FROM s WINDOW w AS (PARTITION BY key, strategy ORDER BY ts RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW)"""

DAILY_ACTIVE_KEYS = _with(READING_CTES) + """
SELECT strategy, CAST(event_time AS DATE) AS day, count(DISTINCT key) AS active_keys, count(*) AS readings
FROM scored WHERE key IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

SCORES_PER_MINUTE = _with(READING_CTES) + """
SELECT strategy, epoch_ms(ts - ((ts % 60000) + 60000) % 60000) AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE result IS NULL) AS null_results, CAST(sum(result) AS BIGINT) AS sum_result,
       max(result) AS max_result
FROM scored WHERE ts IS NOT NULL GROUP BY ALL"""

BACKFILL_SCORES_TIME_RANGE = _with(READING_CTES) + f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset,
       strategy || '_output' AS topic, key, {_SCORE_JSON} AS value
FROM scored WHERE ts >= 1709683200000 AND ts < 1709769600000"""

STRATEGY_TOPIC_MISMATCH = _with(READING_CTES) + """
SELECT topic, "partition", "offset", left(topic, length(topic) - 6) AS expected, strategy
FROM rdg WHERE topic LIKE '%\\_input' ESCAPE '\\'
  AND (strategy IS NULL OR strategy <> left(topic, length(topic) - 6))"""

VALIDATE_READINGS = _with(READING_CTES) + """
SELECT topic, "partition", "offset",
  CASE WHEN raw_value IS NULL OR octet_length(raw_value) = 0 THEN 'no_value'
       WHEN try(decode(raw_value)) IS NULL THEN 'bad_utf8'
       WHEN j IS NULL THEN 'bad_json'
       WHEN raw_key IS NULL THEN 'no_key'
       WHEN strategy IS NULL OR strategy NOT IN ('A', 'B', 'C', 'D') THEN 'bad_strategy'
       WHEN value IS NULL THEN 'bad_value'
       WHEN ts IS NULL THEN 'bad_ts'
       ELSE 'ok' END AS reason
FROM readings"""

QUARANTINE_SUMMARY = VALIDATE_READINGS.replace("\nFROM readings", ", key\nFROM readings", 1)
QUARANTINE_SUMMARY = (
    "WITH v AS (" + QUARANTINE_SUMMARY + ")\n"
    "SELECT topic, reason, count(*) AS messages, count(DISTINCT key) AS keys,\n"
    "       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share\n"
    "FROM v GROUP BY topic, reason"
)

DEDUPE_REPLAYED_ROWS = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM reading_messages"""

ARCHIVE_LOGS = _with(ALL_MESSAGES_CTE) + """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM allm"""

DEDUPE_PRODUCER_RETRIES = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM reading_messages),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") AS rn,
             count(*) OVER (PARTITION BY topic, key, value) AS copies FROM m)
SELECT topic, "partition", "offset", copies FROM r WHERE rn = 1"""

KEY_HYGIENE_REPORT = _with(ALL_MESSAGES_CTE) + f""",
k AS (SELECT topic, {_TEXT.format(c='key')} AS key FROM allm),
c AS (SELECT topic, key, CASE
  WHEN key IS NULL THEN 'null'
  WHEN regexp_full_match(key, 'user-[0-9]+') THEN 'canonical'
  WHEN regexp_full_match(regexp_replace(key, '^\\s+|\\s+$', '', 'g'), 'user-[0-9]+') THEN 'padded'
  WHEN regexp_full_match(lower(key), 'user-[0-9]+') THEN 'upper_case'
  WHEN regexp_matches(key, '[^\\x00-\\x7F]') THEN 'non_ascii'
  ELSE 'other' END AS key_class FROM k)
SELECT topic, key_class, count(*) AS messages, count(DISTINCT key) AS keys FROM c GROUP BY ALL"""

KEY_SKEW_REPORT = _with(ALL_MESSAGES_CTE) + f""",
k AS (SELECT topic, {_TEXT.format(c='key')} AS key FROM allm),
c AS (SELECT topic, key, count(*) AS messages FROM k GROUP BY ALL),
t AS (SELECT topic, sum(messages) AS total FROM c GROUP BY topic),
r AS (SELECT c.*, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rank
      FROM c WHERE key IS NOT NULL)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, key, messages, messages / total AS share
FROM r JOIN t USING (topic) WHERE rank <= 5"""

UNKNOWN_TOPICS = _with(ALL_MESSAGES_CTE) + """
SELECT topic, count(*) AS messages, count(DISTINCT key) AS keys, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM allm WHERE topic NOT IN (SELECT topic FROM topic_catalog) GROUP BY topic"""

TOPIC_INVENTORY = _with(ALL_MESSAGES_CTE) + """
SELECT m.topic, m."partition", any_value(c.role) AS role, count(*) AS messages, min(m."offset") AS min_offset,
       max(m."offset") AS max_offset, min(m."timestamp") AS first_seen, max(m."timestamp") AS last_seen,
       count(DISTINCT m.key) AS keys, CAST(sum(coalesce(octet_length(m.value), 0)) AS BIGINT) AS value_bytes
FROM allm m LEFT JOIN topic_catalog c ON c.topic = m.topic GROUP BY m.topic, m."partition" """

THROUGHPUT_PER_MINUTE = _with(ALL_MESSAGES_CTE) + """
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes, count(DISTINCT key) AS keys
FROM allm GROUP BY ALL"""

RETENTION_EXPIRY = _with(ALL_MESSAGES_CTE) + """,
n AS (SELECT max("timestamp") AS now FROM allm),
m AS (SELECT a.topic, a."timestamp", CAST(coalesce(c.retention_hours, 168) AS INTEGER) AS retention_hours
      FROM allm a LEFT JOIN topic_catalog c ON c.topic = a.topic)
SELECT topic, retention_hours,
       count(*) FILTER (WHERE "timestamp" < now - to_hours(retention_hours)) AS expired,
       count(*) FILTER (WHERE NOT ("timestamp" < now - to_hours(retention_hours))) AS kept,
       min("timestamp") FILTER (WHERE NOT ("timestamp" < now - to_hours(retention_hours))) AS oldest_kept
FROM m, n GROUP BY topic, retention_hours"""

OFFSET_GAPS = _with(ALL_MESSAGES_CTE) + """,
o AS (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM allm)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM o WHERE nxt > "offset" + 1"""

OFFSET_REGRESSIONS = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
l AS (SELECT *, lag(end_offset) OVER (PARTITION BY query, topic, "partition" ORDER BY committed_at, end_offset) AS prev
      FROM c)
SELECT query, topic, "partition", committed_at, end_offset, prev AS previous_end_offset, prev - end_offset AS reprocessed
FROM l WHERE end_offset < prev"""

CONSUMER_LAG = _with(ALL_MESSAGES_CTE) + """,
qt AS (SELECT * FROM (VALUES ('score_ABCD', 'A_input'), ('score_ABCD', 'B_input'), ('score_ABCD', 'C_input'),
                             ('score_ABCD', 'D_input'), ('score_AB', 'A_input'), ('score_AB', 'B_input'),
                             ('correlate_c_d', 'C_output'), ('correlate_c_d', 'D_input')) AS q(query, topic)),
ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM allm GROUP BY ALL),
lc AS (SELECT query, topic, "partition", arg_max(end_offset, (committed_at, end_offset)) AS resume_offset,
              max(committed_at) AS committed_at FROM offset_commits GROUP BY ALL),
pos AS (SELECT qt.query, e.topic, e."partition", coalesce(lc.resume_offset, 0) AS resume_offset, lc.committed_at,
               e.log_end
        FROM qt JOIN ends e ON e.topic = qt.topic
        LEFT JOIN lc ON lc.query = qt.query AND lc.topic = e.topic AND lc."partition" = e."partition")
SELECT p.query, p.topic, p."partition", p.resume_offset, p.committed_at, p.log_end,
       (SELECT count(*) FROM allm a WHERE a.topic = p.topic AND a."partition" = p."partition"
                                  AND a."offset" >= p.resume_offset) AS pending
FROM pos p"""

RESUME_SCORING_AFTER_STOP = _with(READING_CTES) + f""",
lc AS (SELECT topic, "partition", arg_max(end_offset, (committed_at, end_offset)) AS resume_offset
       FROM offset_commits WHERE query = 'score_ABCD' GROUP BY ALL)
SELECT s.topic AS src_topic, s."partition" AS src_partition, s."offset" AS src_offset,
       s.strategy || '_output' AS topic, s.key, {_SCORE_JSON} AS value
FROM scored s LEFT JOIN lc ON lc.topic = s.topic AND lc."partition" = s."partition"
WHERE s."offset" >= coalesce(lc.resume_offset, 0)"""

EVENT_TIME_SKEW = _with(READING_CTES, SCORE_CTES) + """,
b AS (SELECT topic, broker_time, ts, event_time FROM rdg UNION ALL SELECT topic, broker_time, ts, event_time FROM scr),
d AS (SELECT topic, event_time, CAST(floor(epoch_us(broker_time) / 1000) AS BIGINT) - ts AS delay FROM b)
SELECT topic, CASE WHEN event_time IS NULL THEN 'no_ts' WHEN delay < 0 THEN 'ahead' WHEN delay < 1000 THEN '<1s'
                   WHEN delay < 60000 THEN '<1m' WHEN delay < 1800000 THEN '<30m' WHEN delay < 10800000 THEN '<3h'
                   ELSE '>=3h' END AS bucket, count(*) AS messages
FROM d GROUP BY ALL"""

LATE_READINGS_BY_ARRIVAL = _with(READING_CTES) + """,
r AS (SELECT * FROM rdg WHERE topic IN ('A_input', 'B_input', 'C_input', 'D_input') AND event_time IS NOT NULL),
s AS (SELECT *, max(event_time) OVER (PARTITION BY topic ORDER BY broker_time, "partition", "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM r)
SELECT topic, "partition", "offset", event_time, seen_max,
       CAST((epoch_us(seen_max) - epoch_us(event_time)) / 1000 AS BIGINT) AS behind_ms
FROM s WHERE seen_max IS NOT NULL AND event_time <= seen_max - INTERVAL 30 MINUTE"""

PAYLOAD_FIELD_CENSUS = _with(ALL_MESSAGES_CTE) + f""",
t AS (SELECT topic, "partition", "offset", {_TEXT.format(c='value')} AS txt FROM allm),
j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j FROM t),
f AS (
  SELECT topic, "partition", "offset", k AS field,
    CASE json_type(j, '$."' || replace(k, '"', '\\"') || '"')
      WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'fraction' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS json_type
  FROM j, unnest(json_keys(j)) AS u(k) WHERE j IS NOT NULL
  UNION ALL
  SELECT topic, "partition", "offset", NULL, 'invalid' FROM j WHERE j IS NULL
)
SELECT topic, field, json_type, count(DISTINCT ("partition", "offset")) AS messages FROM f GROUP BY ALL"""

PUBLISH_EVENT_READINGS = _with(EVENT_CTES) + """
SELECT event_id, strategy || '_input' AS topic, key,
       '{"strategy": "' || strategy || '", "value": ' || coalesce(CAST(value AS VARCHAR), 'null')
       || ', "ts": ' || coalesce(CAST(ts AS VARCHAR), 'null') || '}' AS value
FROM ev"""

FAN_OUT_EVENT_TICKS = _with(EVENT_CTES) + """
SELECT event_id, key, strategy, value, ts FROM ticks"""

SCORE_EVENT_READINGS = _with(EVENT_CTES) + f"""
SELECT event_id, strategy || '_output' AS topic, key, {_SCORE_OF.format(v='value')} AS result, ts
FROM ev WHERE strategy <> 'E'"""

CORRELATE_EVENT_TICKS = _with(EVENT_CTES) + f""",
c AS (SELECT key, {_SCORE_OF.format(v='value')} AS c_val, ts FROM ticks WHERE strategy = 'C'),
d AS (SELECT key, value AS d_val, ts FROM ticks WHERE strategy = 'D')
SELECT c.key, c_val, d_val, epoch_ms(greatest(c.ts, d.ts)) AS ts
FROM c JOIN d ON c.key = d.key AND d.ts BETWEEN c.ts - 300000 AND c.ts + 300000"""

SCORE_THEN_CORRELATE_EVENT_TICKS = _with(EVENT_CTES) + f""",
sc AS (SELECT key, strategy, {_SCORE_OF.format(v='value')} AS result, ts FROM ticks),
c AS (SELECT key, result AS c_val, ts FROM sc WHERE strategy = 'C'),
d AS (SELECT key, value AS d_val, ts FROM ticks WHERE strategy = 'D'),
p AS (SELECT c.key, c_val, d_val, epoch_ms(greatest(c.ts, d.ts)) AS ts
      FROM c JOIN d ON c.key = d.key AND d.ts BETWEEN c.ts - 300000 AND c.ts + 300000)
SELECT strategy || '_output' AS topic, key, {_SCORE_JSON} AS value FROM sc
UNION ALL
SELECT 'D_input_ready' AS topic, key, {_PAIR_JSON} AS value FROM p"""


SOURCE_TOPIC = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM (SELECT * FROM reading_messages UNION ALL SELECT * FROM score_messages) WHERE topic = 'D_input'"""

SOURCE_TOPIC_PATTERN = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM reading_messages WHERE topic IN ('A_input', 'B_input', 'C_input', 'D_input')"""

DECODE_ENVELOPE = _with(ALL_MESSAGES_CTE) + f"""
SELECT topic, "partition", "offset", {_TEXT.format(c='key')} AS key, {_TEXT.format(c='value')} AS text FROM allm"""

TIER_PREDICATES = _with(READING_CTES) + """
SELECT topic, "partition", "offset", value, value < 30 AS is_low, value BETWEEN 30 AND 60 AS is_mid,
       value > 60 AS is_high
FROM rdg"""

PROJECT_MESSAGE = _with(READING_CTES) + f"""
SELECT key, {_SCORE_JSON} AS value FROM scored"""

SINK_TOPIC = _with(READING_CTES, SCORE_CTES, PAIR_CTES) + """
SELECT 'D_input_ready' AS topic, key, value FROM pairs"""

DEDUPE_SCORE_RETRIES = DEDUPE_PRODUCER_RETRIES.replace("FROM reading_messages", "FROM score_messages")


ASSEMBLE_TICKS = f"""WITH {READING_CTES},
own AS (SELECT * FROM scored WHERE key IS NOT NULL AND ts IS NOT NULL),
starts AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < 1000 THEN 0 ELSE 1 END AS is_start FROM own
  WINDOW w AS (PARTITION BY key ORDER BY ts, broker_time, topic, "partition", "offset")
),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY key ORDER BY ts, broker_time, topic, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS tick
  FROM starts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY key, tick, strategy ORDER BY ts, broker_time, topic, "partition", "offset") AS place
  FROM numbered
)
SELECT key, min(ts) AS tick_ts, count(*) AS readings,
  max(CASE WHEN place = 1 AND strategy = 'A' THEN result END) AS a_result,
  max(CASE WHEN place = 1 AND strategy = 'B' THEN result END) AS b_result,
  max(CASE WHEN place = 1 AND strategy = 'C' THEN result END) AS c_result,
  max(CASE WHEN place = 1 AND strategy = 'D' THEN result END) AS d_result
FROM ranked GROUP BY key, tick"""

SCORE_STRATEGIES_SEPARATELY = f"""WITH {READING_CTES}
SELECT s.strategy, topic AS src_topic, "partition" AS src_partition, max("offset") + 1 AS next_offset,
       count(*) AS messages_read, count(*) FILTER (WHERE r.strategy = s.strategy) AS scores_published
FROM rdg r, (VALUES ('A'), ('B'), ('C'), ('D')) AS s(strategy)
WHERE topic IN ('A_input', 'B_input', 'C_input', 'D_input') GROUP BY ALL"""

# A run's watermark is the highest any run so far has reached: its slower side's newest time less 30 minutes.
RUN_CTES = f"""{READING_CTES}, {SCORE_CTES}, {PAIR_CTES},
timed AS (
  SELECT 'c' AS side, "partition", "offset", ts, CAST(broker_time AS DATE) AS run_date FROM cside
  UNION ALL SELECT 'd', "partition", "offset", ts, CAST(broker_time AS DATE) FROM dside
),
days AS (
  SELECT DISTINCT CAST("timestamp" AS DATE) AS run_date FROM (
    SELECT "timestamp" FROM score_messages WHERE topic = 'C_output'
    UNION ALL SELECT "timestamp" FROM reading_messages WHERE topic = 'D_input')
),
newest AS (
  SELECT run_date, max(ts) FILTER (WHERE side = 'c') AS c_ts, max(ts) FILTER (WHERE side = 'd') AS d_ts
  FROM days LEFT JOIN timed USING (run_date) GROUP BY run_date
),
after_run AS (
  SELECT run_date, greatest(0, coalesce(max(CASE WHEN c_ts IS NOT NULL AND d_ts IS NOT NULL THEN least(c_ts, d_ts) - 1800000 END)
    OVER (ORDER BY run_date), 0)) AS watermark FROM newest
),
runs AS (SELECT *, lag(watermark, 1, 0) OVER (ORDER BY run_date) AS before FROM after_run),
arrived AS (SELECT t.*, t.ts <= r.before AS late FROM timed t JOIN runs r USING (run_date)),
run_pairs AS (
  SELECT greatest(c.run_date, d.run_date) AS run_date, p.* FROM pairs p
  JOIN arrived c ON c.side = 'c' AND c."partition" = c_partition AND c."offset" = c_offset AND NOT c.late
  JOIN arrived d ON d.side = 'd' AND d."partition" = d_partition AND d."offset" = d_offset AND NOT d.late
)"""

CORRELATE_IN_DAILY_RUNS = f"""WITH {RUN_CTES}
SELECT run_date, c_partition, c_offset, d_partition, d_offset, key, c_val, d_val, ts, value FROM run_pairs"""

PAIRING_RUN_REPORT = f"""WITH {RUN_CTES}
SELECT r.run_date,
  (SELECT count(*) FROM arrived a WHERE a.run_date = r.run_date AND a.late) AS late_messages,
  (SELECT count(*) FROM run_pairs p WHERE p.run_date = r.run_date) AS pairs_written,
  epoch_ms(r.watermark) AS watermark,
  (SELECT count(*) FROM arrived a WHERE a.run_date <= r.run_date AND NOT a.late AND a.ts > r.watermark - 300000) AS held_messages
FROM runs r"""

# Held at an instant: all timely messages so far, less those whose event time the watermark has passed by more than the band.
WATERMARK_DELAY_TRADEOFF = f"""WITH {READING_CTES}, {SCORE_CTES}, {PAIR_CTES},
delays AS (SELECT unnest([1, 5, 10, 30, 60, 120, 180])::INTEGER AS delay_minutes),
messages AS (
  SELECT 'c' AS side, "partition", "offset", ts, broker_time FROM cside
  UNION ALL SELECT 'd', "partition", "offset", ts, broker_time FROM dside
),
instants AS (
  SELECT broker_time, max(max(ts) FILTER (WHERE side = 'c')) OVER w AS c_ts, max(max(ts) FILTER (WHERE side = 'd')) OVER w AS d_ts
  FROM messages GROUP BY broker_time WINDOW w AS (ORDER BY broker_time)
),
clocks AS (SELECT broker_time, CASE WHEN c_ts IS NOT NULL AND d_ts IS NOT NULL THEN least(c_ts, d_ts) END AS clock FROM instants),
steps AS (SELECT *, lag(clock) OVER (ORDER BY broker_time) AS before FROM clocks),
judged AS (
  SELECT m.*, delay_minutes, coalesce(ts <= before - delay_minutes * 60000, false) AS late
  FROM messages m JOIN steps USING (broker_time), delays
),
arrived AS (
  SELECT delay_minutes, broker_time, clock - (delay_minutes + 5) * 60000 AS passed,
    sum(count(*) FILTER (WHERE NOT late)) OVER (PARTITION BY delay_minutes ORDER BY broker_time) AS timely
  FROM judged JOIN clocks USING (broker_time) GROUP BY delay_minutes, broker_time, clock
),
older AS (
  SELECT delay_minutes, ts, sum(count(*)) OVER (PARTITION BY delay_minutes ORDER BY ts) AS gone
  FROM judged WHERE NOT late GROUP BY delay_minutes, ts
),
held AS (
  SELECT a.delay_minutes, max(timely - coalesce(gone, 0)) AS peak_held
  FROM arrived a ASOF LEFT JOIN older o ON a.delay_minutes = o.delay_minutes AND a.passed >= o.ts GROUP BY a.delay_minutes
),
judged_pairs AS (
  SELECT c.delay_minutes, c.late OR d.late AS lost FROM pairs0
  JOIN judged c ON c.side = 'c' AND c."partition" = c_partition AND c."offset" = c_offset
  JOIN judged d ON d.side = 'd' AND d."partition" = d_partition AND d."offset" = d_offset AND d.delay_minutes = c.delay_minutes
)
SELECT delay_minutes,
  (SELECT count(*) FROM judged j WHERE j.delay_minutes = delays.delay_minutes AND side = 'c' AND late) AS late_c,
  (SELECT count(*) FROM judged j WHERE j.delay_minutes = delays.delay_minutes AND side = 'd' AND late) AS late_d,
  (SELECT count(*) FROM judged_pairs p WHERE p.delay_minutes = delays.delay_minutes AND NOT lost) AS pairs_kept,
  (SELECT count(*) FROM judged_pairs p WHERE p.delay_minutes = delays.delay_minutes AND lost) AS pairs_lost,
  coalesce(peak_held, 0) AS peak_held
FROM delays LEFT JOIN held USING (delay_minutes)"""


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL with the query's columns, for queries whose result SQL states exactly."""
    return {
        "parse_readings": PARSE_READINGS,
        "parse_scores": PARSE_SCORES,
        "score_readings": SCORE_READINGS,
        "filter_strategies": FILTER_STRATEGIES,
        "select_strategy_topics": SELECT_STRATEGY_TOPICS,
        "score_and_route": SCORE_AND_ROUTE,
        "score_and_route_stream": SCORE_AND_ROUTE,
        "extract_topic_text": EXTRACT_TOPIC_TEXT,
        "correlate_c_d": CORRELATE_C_D,
        "pair_counts_per_key": PAIR_COUNTS_PER_KEY,
        "pair_hourly_summary": PAIR_HOURLY_SUMMARY,
        "pair_offset_histogram": PAIR_OFFSET_HISTOGRAM,
        "pair_value_correlation": PAIR_VALUE_CORRELATION,
        "unmatched_c_scores": UNMATCHED_C_SCORES,
        "unmatched_d_readings": UNMATCHED_D_READINGS,
        "nearest_c_for_d": NEAREST_C_FOR_D,
        "correlate_scored_with_raw": CORRELATE_SCORED_WITH_RAW,
        "score_then_correlate": SCORE_THEN_CORRELATE,
        # A replay of whole tables arrives in one micro-batch, so no row is late and
        # the streaming jobs must equal their batch forms.
        "score_then_correlate_stream": SCORE_THEN_CORRELATE,
        "correlate_c_d_stream": CORRELATE_C_D,
        "reconcile_published_scores": RECONCILE_PUBLISHED_SCORES,
        "score_summary_by_strategy": SCORE_SUMMARY_BY_STRATEGY,
        "tier_counts": TIER_COUNTS,
        "key_score_totals": KEY_SCORE_TOTALS,
        "top_keys_by_score": TOP_KEYS_BY_SCORE,
        "latest_score_per_key": LATEST_SCORE_PER_KEY,
        "rolling_key_score_5min": ROLLING_KEY_SCORE_5MIN,
        "daily_active_keys": DAILY_ACTIVE_KEYS,
        "scores_per_minute": SCORES_PER_MINUTE,
        "backfill_scores_time_range": BACKFILL_SCORES_TIME_RANGE,
        "strategy_topic_mismatch": STRATEGY_TOPIC_MISMATCH,
        "validate_readings": VALIDATE_READINGS,
        "quarantine_summary": QUARANTINE_SUMMARY,
        "dedupe_replayed_rows": DEDUPE_REPLAYED_ROWS,
        "dedupe_replayed_rows_stream": DEDUPE_REPLAYED_ROWS,
        "archive_logs_with_restart": ARCHIVE_LOGS,
        "dedupe_producer_retries": DEDUPE_PRODUCER_RETRIES,
        "key_hygiene_report": KEY_HYGIENE_REPORT,
        "payload_field_census": PAYLOAD_FIELD_CENSUS,
        "key_skew_report": KEY_SKEW_REPORT,
        "unknown_topics": UNKNOWN_TOPICS,
        "topic_inventory": TOPIC_INVENTORY,
        "throughput_per_minute": THROUGHPUT_PER_MINUTE,
        "retention_expiry": RETENTION_EXPIRY,
        "offset_gaps": OFFSET_GAPS,
        "offset_regressions": OFFSET_REGRESSIONS,
        "consumer_lag": CONSUMER_LAG,
        "resume_scoring_after_stop": RESUME_SCORING_AFTER_STOP,
        "event_time_skew": EVENT_TIME_SKEW,
        "late_readings_by_arrival": LATE_READINGS_BY_ARRIVAL,
        "publish_event_readings": PUBLISH_EVENT_READINGS,
        "fan_out_event_ticks": FAN_OUT_EVENT_TICKS,
        "score_event_readings": SCORE_EVENT_READINGS,
        "correlate_event_ticks": CORRELATE_EVENT_TICKS,
        "score_then_correlate_event_ticks": SCORE_THEN_CORRELATE_EVENT_TICKS,
        "source_topic": SOURCE_TOPIC,
        "source_topic_pattern": SOURCE_TOPIC_PATTERN,
        "decode_envelope": DECODE_ENVELOPE,
        "tier_predicates": TIER_PREDICATES,
        "project_message": PROJECT_MESSAGE,
        "sink_topic": SINK_TOPIC,
        "dedupe_score_retries": DEDUPE_SCORE_RETRIES,
        "assemble_ticks": ASSEMBLE_TICKS,
        "score_strategies_separately": SCORE_STRATEGIES_SEPARATELY,
        "correlate_in_daily_runs": CORRELATE_IN_DAILY_RUNS,
        "pairing_run_report": PAIRING_RUN_REPORT,
        "watermark_delay_tradeoff": WATERMARK_DELAY_TRADEOFF,
    }
