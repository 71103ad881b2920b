"""The tiered score: an ordered list of value ranges, each with its own formula.

The default tiers are

* ``low``  for v < 30:          2v
* ``mid``  for 30 <= v <= 60:   1.5v + 10
* ``high`` for v > 60:          v * v / 100

Each result is computed exactly in 64-bit integers, truncated toward zero and
then clamped to the 32-bit range.  A NULL value matches no tier and scores
NULL.  The strategy label never changes the formula.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2_147_483_648
INT_MAX = 2_147_483_647


def _div(num: Column, den: int) -> Column:
    """BIGINT division truncating toward zero."""
    return F.call_function("div", num, F.lit(den).cast("long"))


@dataclass(frozen=True)
class Tier:
    """One value range and its formula.

    ``upper`` is the inclusive top of the range (None means unbounded); a value
    belongs to the first tier whose upper bound it does not exceed.
    ``formula`` maps the value as BIGINT to an exact BIGINT result, already
    truncated toward zero.
    """

    name: str
    upper: int | None
    upper_inclusive: bool
    formula: Callable[[Column], Column]

    def contains(self, v: Column) -> Column:
        if self.upper is None:
            return v.isNotNull()
        return v <= self.upper if self.upper_inclusive else v < self.upper


DEFAULT_TIERS: tuple[Tier, ...] = (
    Tier("low", 30, False, lambda v: v * 2),
    # 1.5v + 10 == (3v + 20) / 2; the range is positive so integer division truncates correctly.
    Tier("mid", 60, True, lambda v: _div(v * 3 + 20, 2)),
    Tier("high", None, False, lambda v: _div(v * v, 100)),
)


def tier_name(value: Column, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> Column:
    """Name of the tier a value falls in; NULL for a NULL value."""
    v = value.cast("long")
    expr = None
    for tier in tiers:
        cond = tier.contains(v)
        expr = F.when(cond, F.lit(tier.name)) if expr is None else expr.when(cond, F.lit(tier.name))
    return expr


def clamp_to_int(exact: Column) -> Column:
    """Saturate a BIGINT at the 32-bit limits and cast it to INT, keeping NULL."""
    return (
        F.when(exact > INT_MAX, F.lit(INT_MAX))
        .when(exact < INT_MIN, F.lit(INT_MIN))
        .otherwise(exact)
        .cast("int")
    )


def tiered_score(value: Column, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> Column:
    """The tiered score of an INT value as INT; NULL when the value is NULL.

    Values are widened to BIGINT first, so no intermediate step overflows for
    any 32-bit input (v * v < 2^62).
    """
    v = value.cast("long")
    expr = None
    for tier in tiers:
        cond = tier.contains(v)
        res = tier.formula(v)
        expr = F.when(cond, res) if expr is None else expr.when(cond, res)
    return clamp_to_int(expr)
