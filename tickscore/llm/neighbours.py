"""Nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift.  Near vectors are often close
to each other on some curve, so each query first looks at its neighbours in key order on
every curve, and the windows are merged and ranked by true distance.

How much of the true result the windows hold depends on the data: many-dimensional vectors without
structure defeat any curve.  A second step therefore completes the result.  Vectors are read
in blocks along the first curve, and a block is compared with a query only if a vector in
it can be nearer than what the query has found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURVES = 4
DIMENSIONS = 8
BITS = 7  # per dimension; a key has DIMENSIONS * BITS bits
WINDOW = 64  # rows looked at on either side of a query
BLOCK = 1024
QUERY_PART = 20_000  # queries one task holds in memory


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of cell coordinates (``bits`` bits each)."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of the nested cubes
        here, below = 1 << bit, (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] & here) != 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def _curve_keys(scale: float) -> Column:
    """A function giving each vector's key on every curve; ``scale`` is the typical size of a component."""
    def keys(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors)
        found = np.zeros((len(x), CURVES), np.int64)
        for curve in range(CURVES if len(x) else 0):
            rng = np.random.default_rng(curve)
            projected = x @ rng.standard_normal((x.shape[1], DIMENSIONS)) / (scale * np.sqrt(x.shape[1]))
            place = (np.tanh(projected / 2) + 1) / 4 + rng.uniform(0, 0.5, DIMENSIONS)
            found[:, curve] = hilbert_keys(np.minimum(place * (1 << BITS), (1 << BITS) - 1), BITS)
        offsets = pa.array(np.arange(len(x) + 1) * CURVES, pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))

    keys.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(keys, "array<long>")


def _nearest_of(query: np.ndarray, own: int, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[float, int]]:
    """Distance and id of the ``k`` nearest rows other than the query's own, ties by id."""
    other = ids != own
    distance = np.sqrt(np.square(vectors[other] - query).sum(axis=1))
    order = np.lexsort((ids[other], distance))[:k]
    return list(zip(distance[order].tolist(), ids[other][order].tolist(), strict=True))


_FOUND = ["query_id", "vec_id", "score"]


def _found(rows: list[tuple[int, int, float]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[], [], []]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _FOUND)


def _look_around(k: int):
    """Compare each query with the rows near it in curve order (within a batch)."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            curve, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            vectors, rows = _matrix(batch.column(2)), []
            for i in np.flatnonzero(batch.column(3).to_numpy(zero_copy_only=False)):
                near = np.arange(max(0, i - WINDOW), min(len(ids), i + WINDOW + 1))
                near = near[curve[near] == curve[i]]
                rows += [(int(ids[i]), v, d) for d, v in _nearest_of(vectors[i], ids[i], vectors[near], ids[near], k)]
            yield _found(rows)

    return look


def _complete(k: int):
    """Compare the queries at the head of each tile with the tile's vectors, skipping blocks that are too far away.

    Columns are ``tile, part, id, vector, reach``; ``reach``, the distance of the
    k-th nearest found so far, is set for queries only.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, queries, own, reach, best = None, np.zeros((0, 0)), [], np.zeros(0), []

        def results() -> pa.RecordBatch:
            return _found([(q, v, d) for q, found in zip(own, best, strict=True) for d, v in found])

        for batch in batches:
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            asks = np.asarray(batch.column(4).is_valid())
            change = np.append(True, (keys[1:] != keys[:-1]).any(axis=1) | (asks[1:] != asks[:-1])) if len(keys) else []
            starts = np.flatnonzero(change)
            for start, stop in zip(starts, np.append(starts[1:], len(keys)), strict=True):
                part, ids = batch.slice(start, stop - start), batch.column(2).to_numpy()[start:stop]
                if tile is None or (keys[start] != tile).any():
                    yield results()
                    tile, queries, own, reach, best = keys[start], np.zeros((0, 0)), [], np.zeros(0), []
                vectors = _matrix(part.column(3))
                if asks[start]:
                    queries = np.concatenate([queries, vectors]) if len(own) else vectors
                    own, reach = [*own, *ids.tolist()], np.append(reach, part.column(4).to_numpy())
                    best += [[] for _ in ids]
                    continue
                for at in range(0, len(ids) if own else 0, BLOCK):
                    block, names = vectors[at:at + BLOCK], ids[at:at + BLOCK]
                    centre = block.mean(axis=0)
                    radius = np.sqrt(np.square(block - centre).sum(axis=1).max())
                    slack = 1e-6 * (1 + np.abs(block).max())
                    near = np.flatnonzero(np.sqrt(np.square(queries - centre).sum(axis=1)) - radius <= reach + slack)
                    asked = queries[near]
                    square = np.square(asked).sum(axis=1)[:, None] + np.square(block).sum(axis=1) - 2 * asked @ block.T
                    hits = np.sqrt(np.maximum(square, 0)) <= reach[near][:, None] + slack
                    for row in np.flatnonzero(hits.any(axis=1)):
                        q = near[row]
                        found = _nearest_of(queries[q], own[q], block[hits[row]], names[hits[row]], k)
                        best[q] = sorted({*best[q], *found})[:k]
                        if len(best[q]) == k:
                            reach[q] = min(reach[q], best[q][-1][0])
        yield results()

    return compare


def usable(vector: str) -> Column:
    """True for a vector that is not NULL, empty or zero and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``queries`` picks the rows to search for.  Ties go to the smaller id; a query
    gets fewer rows only if there are fewer others.  Vectors that are not ``usable`` take no
    part.  Rows with a query's own id are its own, and of rows that are equal in id and vector one counts.
    """
    spark = vectors.sparkSession
    clean = vectors.where(usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")).distinct()
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x) / F.size("vector")
    n_queries, scale = clean.agg(F.count_if("asks"), F.sqrt(F.avg(square))).first()
    keyed = clean.withColumn("keys", _curve_keys(float(scale or 1))("vector"))

    order = ("curve", "place", "id")
    placed = keyed.select("id", "vector", "asks", F.posexplode("keys").alias("curve", "place"))
    near = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("curve", "id", "vector", "asks").mapInArrow(
        _look_around(k), "query_id long, vec_id long, score double")
    reach = near.distinct().groupBy("query_id").agg(F.sort_array(F.collect_list("score")).alias("scores")).select(
        F.col("query_id").alias("id"), F.get("scores", F.lit(k - 1)).alias("reach"))

    parts = n_queries // QUERY_PART + 1
    tiles = max(1, 2 * spark.sparkContext.defaultParallelism // parts)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    asked = keyed.where("asks").join(reach, "id", "left").select(
        everywhere.alias("tile"), F.pmod(F.hash("id"), F.lit(parts)).alias("part"), "id", "vector",
        F.coalesce("reach", F.lit(float("inf"))).alias("reach"), F.lit(0).cast("long").alias("place"))
    compared = keyed.select(
        F.pmod(F.hash(F.col("id") + 1), F.lit(tiles)).alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        "id", "vector", F.lit(None).cast("double").alias("reach"), F.get("keys", F.lit(0)).alias("place"))
    tiled = asked.unionByName(compared).repartition("tile", "part").sortWithinPartitions(
        "tile", "part", F.col("reach").isNull(), "place")
    found = tiled.select("tile", "part", "id", "vector", "reach").mapInArrow(_complete(k), "query_id long, vec_id long, score double")
    ranked = found.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
