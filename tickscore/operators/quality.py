"""Checks on message payloads and keys: validation reasons, JSON field census, key forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscore.functions.names import DEFAULT_STRATEGIES
from tickscore.functions.payloads import (
    parse_json_object,
    parse_reading_json,
    reading_fields,
    utf8_text,
)
from tickscore.functions.times import millis_to_time
from tickscore.sources.logs import MESSAGE_COLUMNS, one_per_message

# Validation reasons, in the order the checks run; the first failing check wins.
REASONS = ("no_value", "bad_utf8", "bad_json", "no_key", "bad_strategy", "bad_value", "bad_ts", "ok")


def _reason(key: Column, value: Column, is_object: Column, fields: dict[str, Column], valid_labels) -> Column:
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("no_value"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("bad_utf8"))
        .when(~is_object, F.lit("bad_json"))
        .when(key.isNull(), F.lit("no_key"))
        .when(~F.coalesce(fields["strategy"].isin(list(valid_labels)), F.lit(False)), F.lit("bad_strategy"))
        .when(fields["value"].isNull(), F.lit("bad_value"))
        .when(fields["ts"].isNull(), F.lit("bad_ts"))
        .otherwise(F.lit("ok"))
    )


def with_reasons(messages: DataFrame, valid_labels=DEFAULT_STRATEGIES) -> DataFrame:
    """Reading messages with typed fields ``_strategy, _value, _ts`` and ``reason``: the first failing check or 'ok'.

    The payload is parsed once; fields and reason both come from that parse.
    """
    parsed = messages.withColumn("_payload", parse_reading_json(utf8_text("value")))
    fields = reading_fields(F.col("_payload"))
    reason = _reason(F.col("key"), F.col("value"), F.col("_payload").isNotNull(), fields, valid_labels)
    typed = F.struct(*[c.alias(f"_{n}") for n, c in fields.items()], reason.alias("reason"))
    # The one-row generator keeps later filters from being moved down and parsing again.
    return parsed.select(*messages.columns, F.inline(F.array(typed)))


def classify_messages(messages: DataFrame, valid_labels=DEFAULT_STRATEGIES) -> DataFrame:
    """Every reading message with its validation ``reason`` and ``kind`` ('valid' or 'quarantine').

    The payload is parsed once; the reason and the typed fields both come from
    that parse.  A valid message keeps its typed reading (``key`` text,
    ``strategy``, ``value``, ``ts``, ``event_time``) and drops its raw bytes; a
    quarantined one keeps its raw ``raw_key``/``raw_value`` bytes for repair.
    So a later shuffle or write carries payload bytes only for bad messages.
    """
    reasoned = with_reasons(messages.select(*MESSAGE_COLUMNS), valid_labels)
    ok = F.col("reason") == "ok"
    return reasoned.select(
        "topic", "partition", "offset", F.col("timestamp").alias("broker_time"), "timestampType", "reason",
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(ok, utf8_text("key")).alias("key"),
        F.when(ok, F.col("_strategy")).alias("strategy"),
        F.when(ok, F.col("_value")).alias("value"),
        F.when(ok, F.col("_ts")).alias("ts"),
        F.when(ok, millis_to_time(F.col("_ts"))).alias("event_time"),
        F.when(~ok, F.col("key")).alias("raw_key"),
        F.when(~ok, F.col("value")).alias("raw_value"),
    )


_CANONICAL_KEY = r"\Auser-[0-9]+\z"


def key_class(key_text: Column) -> Column:
    """Form of a key: 'null', 'canonical' (user-<ASCII digits>), 'padded', 'upper_case', 'non_ascii' or 'other'."""
    stripped = F.regexp_replace(key_text, r"^\s+|\s+$", "")
    return (
        F.when(key_text.isNull(), F.lit("null"))
        .when(key_text.rlike(_CANONICAL_KEY), F.lit("canonical"))
        .when(stripped.rlike(_CANONICAL_KEY), F.lit("padded"))
        .when(F.lower(key_text).rlike(_CANONICAL_KEY), F.lit("upper_case"))
        .when(key_text.rlike(r"[^\x00-\x7F]"), F.lit("non_ascii"))
        .otherwise(F.lit("other"))
    )


_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _is_non_integer_kind(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _json_type(kind: Column, number_text: Column) -> Column:
    """Type name of a JSON value from its variant kind; numbers a variant may widen are checked by their text."""
    return (
        F.when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.isin(*_INTEGER_KINDS), F.lit("integer"))
        .when(number_text.rlike(r"^-?[0-9]+$"), F.lit("integer"))
        .otherwise(F.lit("fraction"))
    )


def payload_fields(messages: DataFrame) -> DataFrame:
    """One row per message and top-level payload field: ``topic, partition, offset, field, json_type``.

    A value that is not one JSON object gives one row with field NULL and type
    'invalid'.  Copies of a message count once; they are removed while it is still one row, in the order of
    a sort, so that no task gathers its messages before the shuffle.  The object is parsed as a map of variants, which gives each
    value's kind.  A variant stores 1.0 like 1 and very large integers like
    decimals, so only payloads holding such a number are parsed a second
    time, as a map of strings, to read the number's text.
    """
    text = utf8_text("value")
    kinds = F.transform(
        F.map_entries(parse_json_object(text, "map<string,variant>")),
        lambda e: F.struct(e["key"].alias("field"), F.schema_of_variant(e["value"]).alias("kind")),
    )
    coordinates = ("topic", "partition", "offset")
    # One-row generators keep the parsed columns from being written out, and parsed again, at every use below.
    with_kinds = messages.select(*coordinates, F.inline(F.array(F.struct(text.alias("_text"), kinds.alias("_kinds")))))
    needs_text = F.exists(F.col("_kinds"), lambda k: _is_non_integer_kind(k["kind"]))
    numbers = F.when(needs_text, F.map_entries(F.from_json(F.col("_text"), "map<string,string>")))
    with_numbers = with_kinds.select(*coordinates, F.inline(F.array(F.struct("_kinds", numbers.alias("_numbers")))))
    # Until copies are gone, a field is one text, 'type:name', which takes less memory than a struct of two.
    fields = F.when(
        F.col("_kinds").isNotNull(),
        F.transform(
            F.col("_kinds"),
            lambda k, i: F.concat(_json_type(k["kind"], F.get(F.col("_numbers"), i)["value"]), F.lit(":"), k["field"]),
        ),
    )
    once = one_per_message(with_numbers.select(*coordinates, fields.alias("_fields")), coordinates)
    each = once.select(*coordinates, F.explode(F.coalesce("_fields", F.array(F.lit("invalid")))).alias("_field"))
    json_type = F.substring_index("_field", ":", 1)
    name = F.when(F.col("_field") != "invalid", F.substr("_field", F.length(json_type) + 2))
    return each.select(*coordinates, name.alias("field"), json_type.alias("json_type"))
