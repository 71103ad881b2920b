"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ("reading_messages", "score_messages", "offset_commits", "topic_catalog", "events")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, date):
        return ("date", v.toordinal())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == int(v) and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.9g}")
    return v


def spark_rows(df: DataFrame, columns: list[str]) -> Counter:
    cols = []
    for c in columns:
        if isinstance(df.schema[c].dataType, TimestampType):
            cols.append(F.timestamp_micros(F.unix_micros(F.col(c))).cast("string").alias(c))
        else:
            cols.append(F.col(c))
    rows = df.select(*[F.unix_micros(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, TimestampType)
                       else F.col(c) for c in columns]).collect()
    out = Counter()
    ts_cols = {c for c in columns if isinstance(df.schema[c].dataType, TimestampType)}
    for r in rows:
        out[tuple(("ts", r[c]) if c in ts_cols and r[c] is not None else _norm(r[c]) for c in columns)] += 1
    return out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    out = Counter()
    for r in rel.fetchall():
        out[tuple(_norm(r[i]) for i in idx)] += 1
    return out


def diff(spark_side: Counter, duck_side: Counter, limit: int = 5) -> str:
    missing = list((duck_side - spark_side).items())[:limit]
    extra = list((spark_side - duck_side).items())[:limit]
    return (f"spark rows {sum(spark_side.values())}, reference rows {sum(duck_side.values())}\n"
            f"only in reference: {missing}\nonly in spark: {extra}")
