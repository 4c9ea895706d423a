"""Approximate nearest neighbours from several shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, once for each of
several projections. A query only looks at the stretches of each order around its own place, and
ranks what it finds there by the true inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import stored

#: Projected dimensions, and bits of each.
DIMENSIONS, BITS = 6, 8
#: Stretches of each order, and vectors that one task holds.
STRETCHES, TASK_VECTORS = 16, 50_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of integer coordinates (``bits`` each).

    Going from the coarsest bit to the finest, each coordinate either mirrors the first one's
    finer bits or swaps them with its own, which turns every sub-cube so that its path continues
    the last one's. The Gray code of the turned coordinates is the place.
    """
    turned, dimensions = cells.astype(np.int64).T.copy(), cells.shape[1]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in range(dimensions):
            mirror = turned[axis] >> bit & 1 == 1
            swap = np.where(mirror, 0, (turned[0] ^ turned[axis]) & finer)
            turned[0] ^= np.where(mirror, finer, swap)
            turned[axis] ^= swap
    for axis in range(1, dimensions):
        turned[axis] ^= turned[axis - 1]
    flip = np.zeros(cells.shape[0], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(turned[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    turned ^= flip
    keys = np.zeros(cells.shape[0], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(dimensions):
            keys = keys << 1 | turned[axis] >> bit & 1
    return keys


class Curves:
    """Curves fitted to a sample of the vectors: projections, shifts, and stretches of each."""

    def __init__(self, sample: np.ndarray, longest: float, curves: int):
        draw = np.random.default_rng(5)
        self.longest = longest
        self.directions = draw.standard_normal((curves, sample.shape[1] + 1, DIMENSIONS))
        self.shifts = draw.random((curves, DIMENSIONS)) / 4
        projected = [self.lifted(sample) @ d for d in self.directions]
        self.grids = [np.quantile(p, np.linspace(0, 1, 129), axis=0) for p in projected]
        self.orders = [np.sort(self.keys(sample, c)) for c in range(curves)]

    def lifted(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Unit vectors with one more dimension, whose angle to a query ranks by inner product."""
        size = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            return np.hstack((vectors / size, np.zeros_like(size)))
        return np.hstack((vectors, np.sqrt(np.maximum(self.longest**2 - size**2, 0)))) / self.longest

    def keys(self, vectors: np.ndarray, curve: int, query: bool = False) -> np.ndarray:
        projected, grid = self.lifted(vectors, query) @ self.directions[curve], self.grids[curve]
        even = np.stack([np.interp(projected[:, d], grid[:, d], np.linspace(0, 1, len(grid))) for d in range(DIMENSIONS)], axis=1)
        cells = (even * 0.75 + self.shifts[curve]) * (1 << BITS)
        return hilbert_keys(np.minimum(cells, (1 << BITS) - 1), BITS)

    def places(self, vectors: np.ndarray, curve: int, query: bool = False) -> np.ndarray:
        """Share of the sample that lies before each vector on a curve."""
        return np.searchsorted(self.orders[curve], self.keys(vectors, curve, query)) / len(self.orders[curve])

    def reach(self, sample: np.ndarray, nearest: int, recall: float) -> float:
        """How far to look on each curve, as a share of it, to find ``recall`` of the neighbours."""
        queries = sample[:: max(1, len(sample) // 500)]
        scores = queries @ sample.T
        scores[np.arange(len(queries)), np.arange(len(queries)) * max(1, len(sample) // 500)] = -np.inf
        best = np.argsort(-scores, axis=1)[:, :nearest]
        away = [np.abs(self.places(queries, c, True)[:, None] - self.places(sample, c)[best]) for c in range(len(self.orders))]
        return float(np.quantile(np.min(away, axis=0), recall))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20, curves: int = 3, recall: float = 0.97, sample_size: int = 6000) -> DataFrame:
    """For each query the ``count`` rows of ``vectors(vec_id, embedding)`` with the largest inner product.

    ``is_query`` picks the queries among the rows; a query is not its own neighbour. The curves
    are fitted to a sample of about ``sample_size`` vectors, which also shows how far to look so
    that ``recall`` of its neighbours are found; every row is indexed. If the vectors have no
    structure that a curve could follow, that is most of each curve. Returns ``query_id, rank,
    vec_id, score``, nearest first, ties to the smaller id. Vectors that are null or zero, hold
    null or non-finite components, or are not of the most common length take no part.
    """
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query")).where(usable(F.col("embedding")))
    lengths = valid.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"))
    shape = lengths.orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("embedding") == shape["size"])
    picked = valid.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, sample_size / shape["n"])).select("vec_id", "embedding").limit(2 * sample_size)
    drawn = picked.collect() or valid.select("vec_id", "embedding").limit(1).collect()
    sample = np.array([r["embedding"] for r in drawn])
    # Rows that repeat an id take up room among the nearest rows.
    rows_an_id = len(drawn) / len({r["vec_id"] for r in drawn})
    fitted = Curves(sample, shape["longest"], curves)
    # The sample is thinner than the table, so fewer of its rows are as near as a true neighbour.
    reach = fitted.reach(sample, max(1, round(count * rows_an_id * len(sample) / shape["n"])), recall) if len(sample) > 100 else 1.0

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids, rows = batch.column(0), np.array(batch.column(1).to_pylist())
            asks = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
            for curve in range(curves):
                for query in (False, True):
                    at = np.flatnonzero(asks) if query else np.arange(len(rows))
                    places = fitted.places(rows[at], curve, query)
                    low, high = (np.clip(np.floor((places + side) * STRETCHES), 0, STRETCHES - 1).astype(int) for side in ((-reach, reach) if query else (0, 0)))
                    take = np.repeat(at, high - low + 1)
                    stretch = np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high, strict=True)] or [np.zeros(0, int)])
                    packed = pa.array([row.tobytes() for row in rows[take]], pa.binary())
                    columns = [ids.take(pa.array(take)), pa.array(np.full(len(take), curve), pa.int32()), pa.array(stretch, pa.int32()), pa.array(np.full(len(take), query)), packed]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "curve", "stretch", "query", "vector"])

    rows = stored(valid.mapInArrow(placed, "vec_id long, curve int, stretch int, query boolean, vector binary"), "curve-places")
    # Equal vectors share a stretch, however many there are, so full stretches are split.
    parts = rows.where("not query").groupBy("curve", "stretch").agg(F.ceil(F.count("*") / TASK_VECTORS).alias("parts"))
    rows = rows.join(F.broadcast(parts), ["curve", "stretch"])
    part = F.when(F.col("query"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(F.pmod(F.xxhash64("vec_id"), "parts")))
    tasks = rows.select("curve", "stretch", F.explode(part).alias("part"), "query", "vec_id", "vector")

    def rank(table: pa.Table) -> pa.Table:
        asks = table["query"].to_numpy()
        ids = table["vec_id"].to_numpy()
        matrix = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(ids), -1)
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        others, other_ids, found = matrix[order], ids[order], []
        # An id may have several rows; its best one counts.
        firsts = np.flatnonzero(np.diff(other_ids, prepend=other_ids[:1] - 1))
        wanted = min(count, len(firsts))
        for start in range(0, int(asks.sum()), 200):
            queries, query_ids = matrix[asks][start : start + 200], ids[asks][start : start + 200]
            scores = queries @ others.T
            scores[query_ids[:, None] == other_ids] = -np.inf
            by_id = scores if len(firsts) == len(others) else np.maximum.reduceat(scores, firsts, axis=1)
            least = -np.partition(-by_id, wanted - 1, axis=1)[:, wanted - 1] if len(others) else []
            for query, query_id, row, bar in zip(queries, query_ids, scores, least, strict=True):
                near = np.flatnonzero((row >= bar - 1e-9 * max(1.0, abs(bar) if np.isfinite(bar) else 1.0)) & np.isfinite(row))
                # Summed row by row, equal vectors get equal scores wherever they stand.
                exact = (others[near] * query).sum(axis=1)
                best = np.lexsort((other_ids[near], -exact))
                best = best[np.sort(np.unique(other_ids[near][best], return_index=True)[1])][:count]
                found.append((np.full(len(best), query_id), other_ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = tasks.groupBy("curve", "stretch", "part").applyInArrow(rank, result).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)
