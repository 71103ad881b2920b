"""Find and mask personal data with built-in Spark expressions.

Each ``Detector`` has a pattern that proposes spans and a score.  Checksums
(Luhn for cards, mod 97 for IBANs) and value ranges confirm a span; for spans
without one, telling words shortly before them raise the score.  Spans that
reach ``ACCEPTED`` count.

Spark's functions return matches without their positions.  Splitting the text
by the same pattern gives what lies between the matches, and adding up both
gives the positions.  Matches are few, so this costs little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = 0.5
CONTEXT_CHARS = 40
# Adding a span copies those before it, so spans are gathered for this many matches at a time and then joined.
SLICE = 200
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _sure(valid: Column) -> Column:
    return F.when(valid, F.lit(1.0)).otherwise(F.lit(0.0))


def luhn(number: Column) -> Column:
    """True if the digits of ``number`` pass the Luhn check."""
    digits = _digits(number)

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def mod97(iban: Column) -> Column:
    """True if an IBAN's check digits are right: moved to the end, letters as 10 to 35, the number is 1 modulo 97."""
    plain = F.regexp_replace(iban, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    values = F.transform(
        F.sequence(F.lit(1), F.length(moved)),
        lambda i: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(moved, i, F.lit(1))) - 1,
    )
    rest = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return rest == 1


def _ip_parts(match: Column) -> Column:
    parts = F.split(match, r"\.")
    return F.forall(parts, lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=.)", "").try_cast("long") <= 255, F.lit(False)))


def _after_words(words: str, alone: float, with_words: float) -> Callable[[Column, Column], Column]:
    return lambda match, before: F.when(before.rlike(f"(?i)(?:{words})"), F.lit(with_words)).otherwise(F.lit(alone))


@dataclass(frozen=True)
class Detector:
    """``pattern`` proposes spans, ``score(match, text before it)`` weighs them.

    ``hint`` is a cheaper pattern found in every text that has a match; texts
    without it are skipped.
    """

    kind: str
    pattern: str
    hint: str
    score: Callable[[Column, Column], Column]


# Repetitions are possessive (``++``) where nothing after them could need their characters back, and
# matches start only where a run of their characters starts, so time grows linearly with a text.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda m, before: F.lit(1.0),
    ),
    Detector(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        lambda m, before: _sure(_ip_parts(m)),
    ),
    Detector(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
        r"[0-9](?:[\x20-]?[0-9]){15}",
        lambda m, before: _sure(luhn(m)),
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda m, before: _sure(F.length(_digits(m)).between(8, 15)),
    ),
    Detector(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "[A-Z]{2}[0-9]{2}",
        lambda m, before: _sure(mod97(m)),
    ),
    Detector(
        "secret",
        r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|[0-9a-f]{16,}+)(?![A-Za-z0-9])",
        "AKIA|[0-9a-f]{16}",
        lambda m, before: F.greatest(
            _sure(m.startswith("AKIA")), _after_words(r"pass(?:word|wd)|secret|token|api.?key", 0.2, 0.9)(m, before)),
    ),
)


def _pieces(text: Column, detector: Detector) -> Column:
    """The text as ``before, match`` pairs; the last pair has no match."""
    matches = F.regexp_extract_all(text, F.lit(detector.pattern), F.lit(0))
    return F.zip_with(F.split(text, detector.pattern, -1), matches,
                      lambda before, match: F.struct(before.alias("before"), match.alias("match")))


def _score(piece: Column, detector: Detector) -> Column:
    return F.when(piece["match"].isNotNull(),
                  detector.score(piece["match"], F.substring(piece["before"], -CONTEXT_CHARS, CONTEXT_CHARS)))


def find_spans(text: Column, detectors: Iterable[Detector] = DETECTORS) -> Column:
    """Accepted spans as ``kind, start, end, score``, by detector, then start.

    Positions count code points from 0, the end exclusive.  Spans of one kind
    do not overlap; those of different kinds may.  NULL and empty texts have none.
    """
    none = F.array().cast(SPANS)

    def of(detector: Detector) -> Column:
        def add(seen: Column, piece: Column) -> Column:
            begin = seen["at"] + F.length(piece["before"])
            end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
            score = _score(piece, detector)
            span = F.struct(F.lit(detector.kind).alias("kind"), begin.alias("start"), end.alias("end"), score.alias("score"))
            spans = F.when(score >= ACCEPTED, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
            return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

        def add_slice(seen: Column, part: Column) -> Column:
            moved = F.transform(part["spans"], lambda s: F.struct(
                s["kind"].alias("kind"), (s["start"] + seen["at"]).alias("start"), (s["end"] + seen["at"]).alias("end"), s["score"].alias("score")))
            parts = F.concat(seen["parts"], F.array(moved)).cast(f"array<{SPANS}>")
            return F.struct((seen["at"] + part["at"]).alias("at"), parts.alias("parts"))

        def found(pieces: Column) -> Column:
            empty = F.struct(F.lit(0).alias("at"), none.alias("spans"))
            parts = F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(SLICE)),
                                lambda first: F.aggregate(F.slice(pieces, first, F.lit(SLICE)), empty, add))
            start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
            return F.aggregate(parts, start, add_slice, lambda seen: F.flatten(seen["parts"]))

        # Passed through a lambda, the pieces are made once and not again for every slice.
        once = F.transform(F.array(_pieces(text, detector)), found)[0]
        return F.when(text.rlike(detector.hint), once).otherwise(none)

    return F.concat(*[of(d) for d in detectors])


def _shown(detector: Detector) -> Callable[[Column], Column]:
    def shown(piece: Column) -> Column:
        label = F.when(_score(piece, detector) >= ACCEPTED, F.lit(f"<{detector.kind.upper()}>"))
        return F.concat(piece["before"], F.coalesce(label, piece["match"], F.lit("")))

    return shown


def mask(docs: DataFrame, text: str = "text", detectors: Iterable[Detector] = DETECTORS) -> DataFrame:
    """``docs`` with each accepted span replaced by its kind, as in ``<EMAIL>``; other text is unchanged.

    Kinds are masked one after the other, so of overlapping spans the kind
    listed first is named.  NULL texts stay NULL.
    """
    for detector in detectors:
        body = F.col(text)

        masked = F.array_join(F.transform(_pieces(body, detector), _shown(detector)), "")
        docs = docs.withColumn(text, F.when(body.rlike(detector.hint), masked).otherwise(body))
    return docs
