"""Column expressions that decode and encode message payloads.

Messages travel as ``key BINARY, value BINARY`` (the Kafka source schema).
Keys and values are UTF-8 text; values hold one JSON object.  Everything here
is a built-in Spark expression, so decoding stays inside the JVM and the
optimizer can prune the fields it does not need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading is {"strategy": STRING, "value": INT, "ts": BIGINT}.  The strategy
# is read as a VARIANT so that a JSON number or object in that field can be
# told apart from a JSON string (a plain STRING field would turn 5 into "5").
READING_PAYLOAD_SCHEMA = "struct<strategy:variant,value:int,ts:bigint>"

# A score is {"result": INT, "ts": BIGINT}.
SCORE_PAYLOAD_SCHEMA = "struct<result:int,ts:bigint>"

# Characters JSON allows around a document.
_JSON_WHITESPACE = " \t\n\r"


def utf8_text(binary: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte replaced by U+FFFD; NULL stays NULL."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(col.cast("string"))


def looks_like_object(text: Column) -> Column:
    """Cheap necessary test that text is one JSON object: it must end in '}'."""
    return F.rtrim(text, F.lit(_JSON_WHITESPACE)).endswith("}")


# Spark's parser is lenient by default; these forms are not JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, schema: str) -> Column:
    """Text parsed as one complete JSON object of the given struct or map type, NULL if it is anything else.

    The parser stops after the first complete value, whatever follows.  So the text is read as the first
    of two array elements; the second holds a hash of the text.  It is found in its
    place only if the text is exactly one value: no text can close the array early and hold its own hash.
    A struct gets the further field ``_end``.
    """
    seal = F.xxhash64(text)
    sealed = F.concat(F.lit("["), text, F.lit(',{"_end":'), seal.cast("string"), F.lit("}]"))
    is_struct = schema.startswith("struct<")
    element = schema.replace("struct<", "struct<_end:bigint,", 1) if is_struct else schema
    parsed = F.from_json(sealed, f"array<{element}>", _STRICT)

    def complete(values: Column) -> Column:
        end = F.get(values, F.lit(1))["_end"]
        return (F.size(values) == 2) & ((end if is_struct else F.try_variant_get(end, "$", "bigint")) == seal)

    whole = F.filter(F.array(parsed), complete)
    return F.when(looks_like_object(text), F.get(F.get(whole, F.lit(0)), F.lit(0)))


def parse_reading_json(text: Column) -> Column:
    """The reading payload as one struct column (NULL when the text is not one JSON object).

    Project this once and take the fields from it with ``reading_fields``:
    the parser then runs once per message.
    """
    return parse_json_object(text, READING_PAYLOAD_SCHEMA)


def reading_fields(parsed: Column) -> dict[str, Column]:
    """Typed reading fields from a parsed reading struct.

    Field names are case-sensitive; a field that is missing, JSON null or of
    another JSON type (quoted number, fraction, out-of-range integer) is NULL.
    """
    raw_strategy = parsed.getField("strategy")
    strategy = F.when(
        F.schema_of_variant(raw_strategy) == "STRING",
        F.variant_get(raw_strategy, "$", "string"),
    )
    return {"strategy": strategy, "value": parsed.getField("value"), "ts": parsed.getField("ts")}


def decode_reading(text: Column) -> dict[str, Column]:
    """Typed reading fields straight from JSON text (for single-use expressions)."""
    return reading_fields(parse_reading_json(text))


def parse_score_json(text: Column) -> Column:
    """The score payload as one struct column (NULL when the text is not one JSON object)."""
    return parse_json_object(text, SCORE_PAYLOAD_SCHEMA)


def decode_score(text: Column) -> dict[str, Column]:
    """Typed score fields (``result``, ``ts``) from JSON text, NULL when absent or mistyped."""
    parsed = parse_score_json(text)
    return {"result": parsed.getField("result"), "ts": parsed.getField("ts")}


def score_json(result: Column, ts: Column) -> Column:
    """Compact score JSON ``{"result":r,"ts":t}``; NULL fields are omitted."""
    return F.to_json(F.struct(result.alias("result"), ts.alias("ts")))


# Pair times are written with millisecond precision and an explicit offset in
# this zone, e.g. 2024-03-04T08:00:00.123+08:00.
PAIR_TIME_ZONE = "Asia/Taipei"
PAIR_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def pair_json(c_val: Column, d_val: Column, ts: Column, zone: str = PAIR_TIME_ZONE) -> Column:
    """Compact pair JSON ``{"c_val":..,"d_val":..,"ts":"..."}`` with NULL fields omitted.

    The zone is passed to ``to_json`` so the text does not depend on the
    session time zone.
    """
    return F.to_json(
        F.struct(c_val.alias("c_val"), d_val.alias("d_val"), ts.alias("ts")),
        {"timestampFormat": PAIR_TIME_FORMAT, "timeZone": zone},
    )


def _json_literal(col: Column) -> Column:
    return F.coalesce(col.cast("string"), F.lit("null"))


def reading_json(strategy: Column, value: Column, ts: Column) -> Column:
    """Reading JSON in the producer's layout, a space after each colon and comma.

    NULL fields are written as ``null``:
    ``{"strategy": "C", "value": 33, "ts": 1704067200123}``.
    """
    strategy_text = F.when(strategy.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('"'), F.regexp_replace(F.regexp_replace(strategy, r"\\", r"\\\\"), '"', r'\\"'), F.lit('"'))
    )
    return F.concat(
        F.lit('{"strategy": '), strategy_text,
        F.lit(', "value": '), _json_literal(value),
        F.lit(', "ts": '), _json_literal(ts),
        F.lit("}"),
    )
