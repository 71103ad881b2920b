"""Time conversions that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z, the
# range of Spark's TIMESTAMP type.  Payload times outside it have no event time.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999


def millis_to_time(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant; NULL when NULL or out of range."""
    return F.when(ms.between(MIN_EVENT_MS, MAX_EVENT_MS), F.timestamp_millis(ms))


def time_to_millis(ts: Column) -> Column:
    """A TIMESTAMP instant to epoch milliseconds, rounded down."""
    us = F.unix_micros(ts)
    return floor_div(us, 1000)


def floor_div(num: Column, step: int) -> Column:
    """Integer division of a BIGINT rounding toward negative infinity, exactly."""
    step_lit = F.lit(step).cast("long")
    truncated = F.call_function("div", num, step_lit)
    return truncated - F.when((num < 0) & (F.pmod(num, step_lit) != 0), F.lit(1).cast("long")).otherwise(
        F.lit(0).cast("long"))


def wall_clock_millis(ntz: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP_NTZ read as UTC wall-clock time, rounded down."""
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
    return floor_div(us, 1000)


def floor_time(ts: Column, step_ms: int) -> Column:
    """A TIMESTAMP rounded down to a whole UTC minute, hour or day (``step_ms``)."""
    us = F.unix_micros(ts)
    step_us = step_ms * 1000
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us).cast("long")))


def utc_date_of_millis(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP instant."""
    return utc_date_of_millis(time_to_millis(ts))
