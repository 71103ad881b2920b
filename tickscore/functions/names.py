"""Strategy labels, topic names and message keys."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_STRATEGIES = ("A", "B", "C", "D")
INPUT_SUFFIX = "_input"
OUTPUT_SUFFIX = "_output"
PAIR_TOPIC = "D_input_ready"


def normalize_strategies(strategies: Iterable[str] | str | None) -> list[str]:
    """Requested labels upper-cased, repeats dropped, first occurrence order kept."""
    if strategies is None:
        strategies = DEFAULT_STRATEGIES
    if isinstance(strategies, str):
        strategies = [s for s in re.split(r"[\s,]+", strategies) if s]
    seen: dict[str, None] = {}
    for label in strategies:
        seen.setdefault(label.upper(), None)
    return list(seen)


def input_topic(label: str) -> str:
    return f"{label}{INPUT_SUFFIX}"


def output_topic(label: str) -> str:
    return f"{label}{OUTPUT_SUFFIX}"


def input_topics(strategies: Iterable[str] | str | None) -> list[str]:
    """Whole topic names a strategy list subscribes to."""
    return [input_topic(s) for s in normalize_strategies(strategies)]


def subscribe_pattern(strategies: Iterable[str] | str | None) -> str:
    """Anchored, escaped regex matching exactly the input topics of the labels.

    Suitable for the Kafka source's ``subscribePattern``: it never matches a
    longer name such as ``AD_input`` or ``D_input_ready``.
    """
    labels = "|".join(re.escape(s) for s in normalize_strategies(strategies))
    return f"^(?:{labels}){re.escape(INPUT_SUFFIX)}$"


def output_topic_col(strategy: Column) -> Column:
    return F.concat(strategy, F.lit(OUTPUT_SUFFIX))


def input_topic_col(strategy: Column) -> Column:
    return F.concat(strategy, F.lit(INPUT_SUFFIX))


def user_key(user_id: Column) -> Column:
    """``user-<id>`` in decimal; NULL when the id is NULL."""
    return F.concat(F.lit("user-"), user_id.cast("string"))
