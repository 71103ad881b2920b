"""Document fingerprints from the telling terms of a collection (I-Match), in built-in Spark expressions.

1. Terms that few or very many documents use tell little about a text.  ``lexicon`` keeps the
   others: those whose document frequency, and so their inverse document frequency, lies in a band.
2. The lexicon is dealt into random subsets.  A fingerprint holds one hash for each: that of
   the sorted distinct terms a text has in the subset.  An edit changes only the hashes of
   subsets that hold one of the changed terms, so ``likeness`` of two fingerprints falls slowly with edits.
3. A subset that suits a short text would change with every edit of a long one.  So each subset
   is a series of ever smaller ones, each a random quarter of the one before, and a text uses the smallest that has any of its terms.

The lexicon has a bounded size: with ``t`` terms in an average text, at most ``t / LEAST_SHARE``
terms can be that frequent, however many documents there are.

A NULL text counts as an empty one.  A text without any term of the lexicon is its own only term.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscore.llm.words import WORD

LEAST_SHARE = 0.001  # of the documents that use a term of the lexicon
MOST_SHARE = 0.1
SUBSETS = 32

SLOTS = 1 << 11  # a term is looked up among the few terms of its slot


def terms(text: Column) -> Column:
    """64-bit hashes of the distinct words of a text, in lower case."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 24) % SLOTS


def _mark(term: Column) -> Column:
    """The last three bytes of a term."""
    return F.unhex(F.right(F.hex(term), F.lit(6)))


@dataclass(frozen=True)
class Lexicon:
    """The last bytes of all terms, in ``SLOTS`` slots of ``width`` bytes each.

    This small table travels with the plan.  Slot and bytes tell terms apart but for some ten in a million.
    """

    places: bytes
    width: int

    def holds(self, term: Column) -> Column:
        start = (_slot(term) * self.width + 1).cast("int")
        return F.contains(F.substring(F.lit(self.places), start, F.lit(self.width)), _mark(term))


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Lexicon:
    """The terms that between ``least`` and ``most`` of all documents use, and at least two do."""
    used = docs.select(F.explode(terms(F.col(text))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs"))
    total = docs.count()
    kept = used.where(F.col("docs").between(max(2, total * least), total * most))
    slots = kept.groupBy(_slot(F.col("term")).alias("slot")).agg(F.sort_array(F.collect_list(_mark(F.col("term")))))
    found = {slot: b"".join(marks) for slot, marks in slots.collect()}  # bounded, see above
    width = max(map(len, found.values()), default=1)
    return Lexicon(b"".join(found.get(slot, b"").ljust(width, b"\0") for slot in range(SLOTS)), width)


def fingerprint(text: Column, known: Lexicon, subsets: int = SUBSETS) -> Column:
    """One value for each subset with a term of the text, in order of the subsets.

    A value is ``subset * 2^32`` plus a 32-bit hash of the terms.
    """
    telling = F.filter(terms(text), known.holds)
    own = F.array(F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(0xFFFFFFFF)))

    def place(term: Column) -> Column:
        """The subset of a term, and in how many parts of its series the term is, counted down from 0."""
        drawn = F.shiftrightunsigned(F.xxhash64(term), 1)
        rest = F.shiftright(drawn, 16)
        parts = F.shiftright(F.bit_count(F.bitwise_not(rest).bitwiseAND(rest - 1)), 1)
        return F.struct((drawn.bitwiseAND(F.lit(0xFFFF)) % subsets).alias("subset"), (-parts).alias("above"), term.alias("term"))

    state = "struct<subset:bigint,above:int,hash:bigint,done:array<bigint>>"
    start = F.struct(F.lit(-1), F.lit(0), F.lit(0), F.array()).cast(state)

    def value(seen: Column) -> Column:
        return seen["subset"] * (1 << 32) + seen["hash"].bitwiseAND(F.lit(0xFFFFFFFF))

    def add(seen: Column, term: Column) -> Column:
        same = seen["subset"] == term["subset"]
        more = F.struct(seen["subset"], seen["above"], F.xxhash64(seen["hash"], term["term"]), seen["done"]).cast(state)
        done = F.when(seen["subset"] < 0, seen["done"]).otherwise(F.array_append(seen["done"], value(seen)))
        new = F.struct(term["subset"], term["above"], F.xxhash64(term["term"]), done).cast(state)
        return F.when(~same, new).when(seen["above"] == term["above"], more).otherwise(seen)

    def finish(seen: Column) -> Column:
        return F.when(seen["subset"] < 0, own).otherwise(F.array_append(seen["done"], value(seen)))

    return F.aggregate(F.sort_array(F.transform(telling, place)), start, add, finish)


def likeness(a: Column, b: Column) -> Column:
    """Of the subsets in which either text has terms, the share for which two fingerprints agree: from 0 to 1."""
    def subsets(prints: Column) -> Column:
        return F.transform(prints, lambda value: F.shiftright(value, 32))

    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(subsets(a), subsets(b)))


def written(prints: Column) -> Column:
    """A fingerprint as text: the values in hexadecimal digits."""
    return F.array_join(F.transform(prints, F.hex), " ")


def _search(bounds: Column, value: Column, size: int) -> Column:
    """How many of the sorted ``bounds`` are not above ``value``, by halving steps."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(size.bit_length()))])

    def step(at: Column, width: Column) -> Column:
        return F.when(F.get(bounds, at + width - 1) <= value, at + width).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def with_next(docs: DataFrame, key: str, columns: tuple[str, ...], blocks: int) -> DataFrame:
    """``docs`` with a struct ``next``: the given columns of the row with the next larger key.

    The row after the last is the first.  Rows of equal key follow one another in the order
    of ``columns``; rows without a key come first and follow no other key.

    Keys are cut into ``blocks`` ranges of about equal row count.  The first rows of a range are
    also copied to the end of the range before, so each range finds its rows' successors on its own.
    """
    share = [i / blocks for i in range(blocks)]
    bounds = docs.agg(F.percentile_approx(key, share, max(10_000, 10 * blocks)).alias("bounds"))
    bounds = sorted({bound for row in bounds.collect() for bound in row.bounds or ()})
    limits = F.array(*map(F.lit, bounds)).cast(f"array<{docs.schema[key].dataType.simpleString()}>")
    placed = docs.withColumn("_range", F.greatest(_search(limits, F.col(key), blocks), F.lit(1)))
    before = F.when(F.col("_range") > 1, F.col("_range") - 1).otherwise(F.size(limits))
    here, guest = F.struct(F.col("_range").alias("part"), F.lit(False).alias("guest")), F.struct(before.alias("part"), F.lit(True).alias("guest"))
    first = F.get(limits, F.col("_range") - 1) == F.col(key)
    rows = placed.select(*docs.columns, F.explode(F.when(first, F.array(here, guest)).otherwise(F.array(here))).alias("_at"))
    in_order = Window.partitionBy("_at.part").orderBy("_at.guest", key, *columns)
    return rows.withColumn("next", F.lead(F.struct(*columns)).over(in_order)).where("NOT _at.guest").drop("_at")
