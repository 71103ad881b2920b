"""Rule-based quality verdicts for documents, in one Spark projection.

``RULES`` is the threshold table: each rule bounds a ratio or count by a lowest
and a highest allowed value.  ``measure`` turns a text column into the counts,
``verdict`` compiles the table into one boolean.  Both are built-in Spark
expressions, so texts never leave the JVM and no rows are shuffled.

A NULL text counts as an empty one: all counts are 0 and the length rules reject it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscore.llm.words import WORD

SYMBOLS = r"[#*$%&|<>]"
REPEAT_SPAN = 3  # words in a window that counts as repeated

# Frequent function words of the supported languages (English, German, French, Spanish).
STOP_WORDS = (
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on", "are", "this",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "de", "et", "un", "une", "du", "que", "qui", "dans", "pour", "par", "sur", "avec", "au", "est",
    "el", "los", "las", "y", "en", "una", "del", "se", "por", "con", "para", "no", "su", "al", "lo",
)


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= measure <= high``; a missing bound does not bind."""

    name: str
    measure: Column
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (self.measure >= self.low)
        if self.high is not None:
            ok = ok & (self.measure <= self.high)
        return ok


def per_word(count: str) -> Column:
    return F.col(count) / F.greatest(F.col("n_words"), F.lit(1))


def default_rules() -> list[Rule]:
    """The threshold table: length, symbol, stop-word and line ratios."""
    return [
        Rule("length", F.col("n_words"), low=50),
        Rule("repeated words", per_word("n_repeat_words"), high=0.5),
        Rule("word length", per_word("word_chars"), low=2, high=15),
        Rule("symbols", per_word("n_symbols"), high=0.2),
        Rule("stop words", per_word("n_stop_words"), low=0.02),
        Rule("repeated lines", F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), high=0.5),
    ]


def _repeated(sorted_runs: Column) -> Column:
    """Positions of the word runs that equal a neighbour in sorted order."""
    def same(a: Column, b: Column) -> Column:
        return (a["a"] == b["a"]) & (a["b"] == b["b"]) & (a["c"] == b["c"])

    def position(run: Column, i: Column) -> Column:
        twin = F.coalesce(same(run, F.get(sorted_runs, i - 1)), F.lit(False)) | F.coalesce(
            same(run, F.get(sorted_runs, i + 1)), F.lit(False))
        return F.when(twin, run["at"])

    return F.sort_array(F.array_compact(F.transform(sorted_runs, position)))


def _covered(positions: Column) -> Column:
    """Number of words that runs starting at the given sorted positions cover."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(seen: Column, at: Column) -> Column:
        end = at + REPEAT_SPAN
        return F.struct((seen["n"] + end - F.greatest(at, seen["end"])).alias("n"), end.alias("end"))

    return F.aggregate(positions, start, add, lambda seen: seen["n"])


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts the rules use; a column of the same name is replaced.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines`` and ``n_dup_lines``, the lines with a word and those equal to
    an earlier one; ``n_repeat_words``, the words inside three-word runs found
    more than once in the text; ``n_stop_words``.  Repeated runs are found by
    sorting a text's runs, so the cost grows as n log n with its length.
    """
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    counts = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")
    words = docs.select(F.struct("*").alias("doc")).select(
        "doc",
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(body, F.lit(SYMBOLS)).alias("n_symbols"),
        lines.alias("lines"),
    )
    size = F.size("words")
    runs = F.transform(
        F.slice("words", F.lit(1), F.greatest(size - (REPEAT_SPAN - 1), F.lit(0))),
        lambda w, i: F.struct(w.alias("a"), F.get("words", i + 1).alias("b"), F.get("words", i + 2).alias("c"), i.alias("at")),
    )
    counted = words.select(
        "doc",
        size.alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        F.sort_array(runs).alias("runs"),
    ).withColumn("n_repeat_words", _covered(_repeated(F.col("runs"))))
    # Leaving through a one-row generator keeps a later filter on the counts above them. Spark would otherwise
    # move it down to the texts, writing every expression out in full and evaluating it many times.
    measured = F.inline(F.array(F.struct(*[F.col(c).cast("long").alias(c) for c in counts])))
    return counted.select("doc", measured).select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in counts], *counts)


def verdict(rules: Iterable[Rule] | None = None) -> Column:
    """True for a measured document that passes every rule of the table."""
    passed = F.lit(True)
    for rule in default_rules() if rules is None else rules:
        passed = passed & rule.passes()
    return passed


def failed_rules(rules: Iterable[Rule] | None = None) -> Column:
    """Names of the rules a measured document breaks, in table order."""
    broken = [F.when(~r.passes(), F.lit(r.name)) for r in (default_rules() if rules is None else rules)]
    return F.array_compact(F.array(*broken))
