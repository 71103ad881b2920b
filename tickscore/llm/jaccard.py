"""Group documents whose word shingles overlap: a self-join on Jaccard similarity.

The join is exact and looks at few pairs:

1. Similar documents are partitioned into groups.  Documents that share a telling
   shingle meet in one task; each joins the first group whose leader it resembles, and is
   compared with that group's documents.
2. A group's token union goes into a token-group matrix, a table of ``token, group``
   rows.  Shingles have one fixed order with common ones last, and two similar
   documents must share shingles among their first ones, so only those are stored.
3. Joining the matrix with itself counts the tokens two groups share.  That bounds the
   overlap of their documents, and only groups that reach the bound are opened: the
   documents of the smaller group are compared with those of the larger one.

Equal documents count as one, and a document is linked once with each set of documents
that are connected already, so large groups of copies never give all their pairs.

Shingles are compared by 58-bit hashes, and equal documents are recognised by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscore.llm.words import WORD, mix, ngram_hashes, text_slices, word_hashes
from tickscore.plans.common import materialize, sized_broadcast
from tickscore.session import new_run_folder

SHINGLE = 5  # words
SIMILAR = 80  # percent of the union that two documents must share

# Shingles seen this often among repeats inside single batches count as common.  The table of common
# shingles only orders shingles: a smaller table makes the join slower, not different.
COMMON = 24
MOST_COMMON = 500_000

ALIKE = 30  # percent of the union that a document shares with the leader of its group
GROUP_DOCS = 1000  # different documents in a group
GROUP_SHINGLES = 2_000_000  # shingles of all documents in a group
OPEN_GROUPS = 16  # groups a document is compared with before it starts one


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def shingle_sets(texts: pa.Array, common: tuple[np.ndarray, np.ndarray] | None = None) -> Iterator[np.ndarray]:
    """The sorted different shingles of each text, common ones last.

    A text of fewer than ``SHINGLE`` words has one shingle, all its words; a text without words has none.
    """
    words, bounds = word_hashes(texts, fold_case=True)
    shingles = ngram_hashes(words, SHINGLE)

    def ordered(hashes: np.ndarray) -> np.ndarray:
        if common is None or not len(common[0]):
            return (hashes >> np.uint64(6)).view(np.int64)
        at = np.minimum(np.searchsorted(common[0], hashes), len(common[0]) - 1)
        level = np.where(common[0][at] == hashes, common[1][at], 0).astype(np.uint64)
        return ((level << np.uint64(58)) | (hashes >> np.uint64(6))).view(np.int64)

    shingles = ordered(shingles)
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        if stop - start >= SHINGLE:
            yield np.unique(shingles[start:stop - SHINGLE + 1])
        elif stop > start:
            whole = np.array([stop - start], np.uint64)
            for word in words[start:stop]:
                whole = mix(whole * np.uint64(7) + word)
            yield ordered(whole)
        else:
            yield np.zeros(0, np.int64)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of a batch share, with their number."""
    for whole in batches:
        for batch in text_slices(whole, 0):
            words, bounds = word_hashes(batch.column(0), fold_case=True)
            shingles = ngram_hashes(words, SHINGLE)
            sets = [np.unique(shingles[a:b - SHINGLE + 1]) for a, b in zip(bounds[:-1], bounds[1:], strict=True) if b - a >= SHINGLE]
            found, count = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            more = count > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[more].view(np.int64)), pa.array(count[more].astype(np.int64))], ["shingle", "docs"])


def common_shingles(docs: DataFrame, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles and a level that grows with their frequency; at most ``MOST_COMMON`` of them."""
    counts = docs.select(text).mapInArrow(_repeats, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    table = counts.where(F.col("docs") >= COMMON).orderBy(F.desc("docs"), "shingle").limit(MOST_COMMON).toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    level = np.minimum(31, np.log2(np.maximum(table["docs"].to_numpy(), 2))).astype(np.uint8)
    return shingles[order], level[order]


def _prefix(size: int) -> int:
    """How many of its first shingles a document must store: a similar document has one of them among its own."""
    return size - -(-SIMILAR * size // 100) + 1


def _fingerprint(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


class Group:
    """Different documents, and which of them are connected by links found so far."""

    def __init__(self, leader: np.ndarray) -> None:
        self.leader, self.tokens = leader, np.zeros(0, np.int64)
        self.docs: dict[int, int] = {}
        self.sets: list[np.ndarray] = []
        self.roots: list[int] = []
        self.indexed = self.shingles = 0

    def _root(self, i: int) -> int:
        while self.roots[i] != i:
            self.roots[i] = i = self.roots[self.roots[i]]
        return i

    def _shared(self, shingles: np.ndarray) -> np.ndarray:
        """How many shingles a set shares with each document: through an index of most of them, then one by one."""
        if len(self.sets) - self.indexed > 32:
            self.indexed = len(self.sets)
            every = np.concatenate(self.sets)
            order = np.argsort(every, kind="stable")
            self.entries = every[order]
            self.owner = np.repeat(np.arange(self.indexed), [len(s) for s in self.sets])[order]
        late = [overlap(s, shingles) for s in self.sets[self.indexed:]]
        if not self.indexed:
            return np.array(late, np.int64)
        start, stop = (np.searchsorted(self.entries, shingles, side) for side in ("left", "right"))
        count = stop - start
        found = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.append(np.bincount(self.owner[found], minlength=self.indexed), late).astype(np.int64)

    def linked(self, shingles: np.ndarray) -> list[int]:
        """One document of every connected set that has one similar to ``shingles``, by index."""
        shared = self._shared(shingles)
        union = np.array([len(s) for s in self.sets], np.int64) + len(shingles) - shared
        return sorted({self._root(int(i)) for i in np.flatnonzero(100 * shared >= SIMILAR * union)})

    def add(self, doc: int, shingles: np.ndarray) -> list[int]:
        """Add a document; returns the documents it is linked with, one of every connected set."""
        near, names = self.linked(shingles), list(self.docs)
        self.docs[doc] = len(self.sets)
        self.roots.append(len(self.sets))
        for other in near:
            self.roots[other] = near[0]
        if near:
            self.roots[-1] = near[0]
        self.sets.append(shingles)
        self.shingles += len(shingles)
        return [names[i] for i in near]


def _form_groups(common: Broadcast):
    """Assign documents, sorted by the shingle they meet by and then by fingerprint, to groups.

    ``doc`` is a document's fingerprint and ``group`` that of the group's leader.  Equal documents follow
    one another, so a document is in one group only and leads one at most.  Only those at the border of two
    tasks can be in both: the first document of a task therefore has a group to itself, which is
    the same in every task.
    """
    names = ["doc_id", "text_hash", "size", "doc", "group", "member", "tokens", "links"]
    longs = pa.list_(pa.int64())
    kinds = [*[pa.int64()] * 5, pa.bool_(), longs, longs]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, groups, last, name = None, [], None, None
        for whole in batches:
            for batch in text_slices(whole, 4):
                rows = []
                for at, doc, doc_id, text_hash, shingles in zip(*(batch.column(i).to_pylist() for i in range(4)),
                                                                shingle_sets(batch.column(4), common.value), strict=True):
                    size = len(shingles)
                    if doc == last:
                        rows.append((doc_id, text_hash, size, doc, name, False, None, None))
                        continue
                    if at != meeting:
                        meeting, groups = at, []
                    for group in groups:
                        shared = overlap(group.leader, shingles)
                        if 100 * shared >= ALIKE * (size + len(group.leader) - shared):
                            break
                    else:
                        group = Group(shingles)
                        if last is not None:
                            groups = [*groups[1 - OPEN_GROUPS:], group]
                    links, stored = group.add(doc, shingles), shingles[:_prefix(size)]
                    last, name = doc, next(iter(group.docs))
                    rows.append((doc_id, text_hash, size, doc, name, True, np.setdiff1d(stored, group.tokens, True), links))
                    group.tokens = np.union1d(group.tokens, stored)
                    if len(group.sets) >= GROUP_DOCS or group.shingles >= GROUP_SHINGLES:
                        groups = [g for g in groups if g is not group]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return assign


def _meeting_shingle(common: Broadcast):
    """``meeting, doc``: the shingle by which a document meets similar ones, and its fingerprint.

    Documents meet by their first shingle, or their first common one if most are common: copies of a much
    copied text differ in rare shingles, which are no use for bringing them together.
    """
    def pick(shingles: np.ndarray) -> int:
        rare = int(np.searchsorted(shingles, 1 << 58))
        spread = shingles[rare:] & ((1 << 58) - 1)
        return int(spread.min() if 2 * rare < len(shingles) else shingles[0])

    def meeting(text: pa.Array) -> pa.Array:
        pieces = text_slices(pa.RecordBatch.from_arrays([text], ["text"]), 0)
        found = [(pick(s), _fingerprint(s)) if len(s) else (None, None)
                 for piece in pieces for s in shingle_sets(piece.column(0), common.value)]
        columns = zip(*found, strict=True) if found else [[], []]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["meeting", "doc"])

    meeting.__annotations__ = {"text": pa.Array, "return": pa.Array}
    return F.arrow_udf(meeting, "meeting long, doc long")


def _read_sets(common: Broadcast):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, 0):
                sets = list(shingle_sets(batch.column(0), common.value))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_fingerprint(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"])

    return read


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` between the documents of an opened group and those sent to it, which follow them (``asks``)."""
    target, group, names = None, None, []
    for batch in batches:
        links = []
        for at, asks, doc, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                        batch.column(2).to_pylist(), batch.column(3), strict=True):
            shingles = found.values.to_numpy()
            if at != target:
                target, group, names = at, Group(shingles), []
            if asks:
                links += [(doc, names[i]) for i in group.linked(shingles)]
            else:
                group.add(doc, shingles)
                names.append(doc)
        columns = zip(*links, strict=True) if links else [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def qualifying_groups(groups: DataFrame, folder: str) -> DataFrame:
    """Pairs ``small, large`` of groups that share enough tokens to hold similar documents.

    Documents of m and n shingles, m <= n, that are similar share at least
    ``4/9 m - 16/45 n`` of the stored tokens (for 80 percent); sizes within a group vary, so its extremes count.
    """
    matrix = groups.where(F.size("tokens") > 0).select("group", F.explode("tokens").alias("token"))
    in_groups = F.count(F.lit(1)).over(Window.partitionBy("token"))
    # Most tokens belong to one group; only the others are written and joined.
    matrix = materialize(matrix.withColumn("in_groups", in_groups).where("in_groups > 1").drop("in_groups").distinct(), folder)
    sizes = groups.groupBy("group").agg(F.min("size").alias("least"), F.max("size").alias("most"), F.count_if("member").alias("docs"))
    shared = (
        matrix.alias("a").join(matrix.alias("b"), "token")
        .where(F.col("a.group") < F.col("b.group"))
        .groupBy(F.col("a.group").alias("a"), F.col("b.group").alias("b")).agg(F.count(F.lit(1)).alias("shared"))
    )
    part = SIMILAR / (100 + SIMILAR)
    sized = shared.join(sizes.toDF("a", "a_least", "a_most", "a_docs"), "a").join(sizes.toDF("b", "b_least", "b_most", "b_docs"), "b")
    bound = F.least(*[part * F.col(f"{x}_least") - (SIMILAR / 100 - part) * F.col(f"{y}_most") for x, y in ("ab", "ba")])
    fits = [F.col(f"{x}_most") * 100 >= SIMILAR * F.col(f"{y}_least") for x, y in ("ab", "ba")]
    return sized.where((F.col("shared") > bound) & fits[0] & fits[1]).select(
        F.when(F.col("a_docs") <= F.col("b_docs"), F.col("a")).otherwise(F.col("b")).alias("small"),
        F.when(F.col("a_docs") <= F.col("b_docs"), F.col("b")).otherwise(F.col("a")).alias("large"))


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for links ``a, b``: the smallest node each one reaches.

    In each round a node takes the smallest component among its neighbours, then that
    component's own; rounds grow with the logarithm of a chain's length.  Each
    round is written to ``folder``, so a lost executor costs one round at most.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both, f"{folder}/links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")), f"{folder}/round-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels.toDF("b", "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        further = labels.toDF("to", "next")
        after = materialize(lower.join(further, "to", "left").select(
            "node", F.least("to", "next").alias("component"), "was"), f"{folder}/round-{turn}")
        labels = after.select("node", "component")
        if after.where("component <> was").isEmpty():
            return labels


def grouped_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``similar_documents`` for keys that repeat with different texts.

    Adds ``text_hash``, the ``xxhash64`` of each text, and ``component_text``, that of the document that gives
    ``component_id``: of its component's documents with this key, the one with the smallest hash.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "similar_documents")
    text_hash = F.xxhash64(text).alias("text_hash")
    worded = F.coalesce(F.col(text).rlike(WORD), F.lit(False))
    rows = docs.select(F.col(key).alias("doc_id"), text_hash, F.col(text).alias("text")).where(worded)
    common = spark.sparkContext.broadcast(common_shingles(rows, "text"))

    order = ("meeting", "doc", "doc_id")  # the last one spreads a text with very many copies
    near = rows.withColumn("at", _meeting_shingle(common)("text")).select("at.*", "doc_id", "text_hash", "text")
    groups = materialize(near.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _form_groups(common), "doc_id long, text_hash long, size long, doc long, group long, member boolean, tokens array<long>, links array<long>"),
        f"{folder}/groups")

    pairs = materialize(qualifying_groups(groups, f"{folder}/matrix"), f"{folder}/pairs")
    opened = pairs.select(F.explode(F.array("small", "large")).alias("group")).distinct()
    members = groups.where("member").join(opened, "group", "left_semi").groupBy("group", "doc").agg(F.min("doc_id").alias("doc_id"))
    members = materialize(members, f"{folder}/members")
    wanted = sized_broadcast(members.select(F.col("doc_id").alias("wanted")).distinct())
    sets = rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text").mapInArrow(
        _read_sets(common), "doc long, shingles array<long>").dropDuplicates(["doc"])
    members = materialize(members.select("group", "doc").join(sets, "doc"), f"{folder}/sets")

    held = members.join(pairs.select(F.col("large").alias("group")).distinct(), "group", "left_semi").select(
        F.col("group").alias("large"), F.lit(False).alias("asks"), "doc", "shingles")
    sent = members.join(pairs.withColumnRenamed("small", "group"), "group").select("large", F.lit(True).alias("asks"), "doc", "shingles")
    across = held.unionByName(sent).repartition("large").sortWithinPartitions("large", "asks").mapInArrow(_compare, "a long, b long")
    within = groups.select(F.col("doc").alias("a"), F.explode("links").alias("b"))
    joined = connected(within.unionByName(across), folder)

    first = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    least = groups.groupBy("doc").agg(F.min(first).alias("least")).join(joined.withColumnRenamed("node", "doc"), "doc", "left")
    least = least.withColumn("component", F.coalesce("component", "doc"))
    smallest = least.groupBy("component").agg(F.min("least").alias("first"))
    named = least.select("doc", "component").join(smallest, "component").select("doc", "first")
    linked = groups.select("doc_id", "text_hash", "size", "doc").join(named, "doc").select(
        F.col("doc_id").alias(key), "text_hash", F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("component_text"))
    alone = docs.where(~worded).select(key, text_hash, F.lit(0).cast("long").alias("n_shingles"),
                                       F.col(key).alias("component_id"), text_hash.alias("component_text"))
    return linked.unionByName(alone)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest key that can be reached by links between
    similar documents, the document itself included.  Documents without words
    (NULL, empty or blank) have no shingles and no links.  Keys must be LONG;
    rows that repeat a key count as one more document each.
    """
    return grouped_documents(docs, key, text).select(key, "n_shingles", "component_id")
