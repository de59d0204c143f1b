"""Nearest neighbours by cosine with one vantage-point tree per shard.

Unit vectors lie nearest by cosine exactly when they lie nearest by straight distance, and
that is a metric.  Each task builds a tree over its shard: a node halves its vectors by
their distance to a vantage point and keeps the distances at which the halves end.  The
triangle inequality then tells how near a leaf's vectors can be to a query at best.
Leaves whose bound times ``factor`` is beyond the k-th neighbour found so far are skipped.
With a factor of 1 the search is exact; a larger one reads fewer leaves and may miss neighbours.

Queries are stored once below the shared checkpoint folder and each shard reads them in
blocks, so neither side has to fit in memory, and a lost task is simply repeated.  Equal
vectors of a shard are one point of its tree, however many rows hold them.

Defined results: vectors that are null, zero or hold a null or non-finite component take no
part, nor do rows without an id; vectors of different lengths are never neighbours; rows
that share an id count as one, with the smallest vector; a query's own id is no neighbour
of it; equal cosines are ordered by id; without candidates a query has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelake.session import new_run_dir, ship_package

#: Vectors of one tree at most, vectors of one leaf at most, and queries searched at once.
SHARD_ROWS, LEAF_ROWS, BLOCK_ROWS = 1 << 16, 128, 1 << 12

#: Rounding errors of a distance between unit vectors.
SLACK = 1e-7

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows vec_id and embedding (doubles) that take part, one per id."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return (vectors.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("v").alias("embedding")))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


class Tree:
    """A balanced vantage-point tree over unit vectors, level by level in arrays."""

    def __init__(self, points: np.ndarray):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(points) / LEAF_ROWS)))))
        self.order = np.arange(len(points))
        self.vantage, self.inner, self.outer = [], [], []
        bounds = [0, len(points)]
        for _ in range(self.depth):
            chosen, inner, outer, cut = [], [], [], [0]
            for lo, hi in zip(bounds, bounds[1:]):
                held, middle = self.order[lo:hi], (hi - lo) // 2
                chosen.append(held[0])
                away = distance(points[held] @ points[held[0]])
                by = np.argpartition(away, middle)
                self.order[lo:hi] = held[by]
                inner.append(away[by[:middle]].max())
                outer.append(away[by[middle]])
                cut += [lo + middle, hi]
            bounds = cut
            self.vantage.append(points[chosen])
            self.inner.append(np.array(inner))
            self.outer.append(np.array(outer))
        self.bounds, self.leaves = bounds, points[self.order]

    def leaf_bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and leaf, a distance that no vector of the leaf is below."""
        least = np.zeros((len(queries), 1))
        for vantage, inner, outer in zip(self.vantage, self.inner, self.outer):
            away = distance(queries @ vantage.T)
            least = np.stack((np.maximum(least, away - inner), np.maximum(least, outer - away)), axis=2).reshape(len(queries), -1)
        return least

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest points of each query, in any order: their positions (-1 for none) and cosines."""
        least = self.leaf_bounds(queries) * factor - SLACK
        at, cosine = np.full((len(queries), k), -1), np.full((len(queries), k), -np.inf)
        reach = np.full(len(queries), np.inf)

        def visit(leaf: int, some: np.ndarray) -> None:
            lo, hi = self.bounds[leaf], self.bounds[leaf + 1]
            cosines = np.hstack((cosine[some], queries[some] @ self.leaves[lo:hi].T))
            places = np.hstack((at[some], np.broadcast_to(self.order[lo:hi], (len(some), hi - lo))))
            best = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            at[some], cosine[some] = np.take_along_axis(places, best, 1), np.take_along_axis(cosines, best, 1)
            reach[some] = distance(cosine[some].min(axis=1))

        first = least.argmin(axis=1)
        for leaf in np.unique(first):
            visit(leaf, np.flatnonzero(first == leaf))
        for leaf in np.argsort(least.mean(axis=0), kind="stable"):
            near = np.flatnonzero((least[:, leaf] <= reach) & (first != leaf))
            if len(near):
                visit(leaf, near)
        return at, cosine


def distance(cosine: np.ndarray) -> np.ndarray:
    """The straight distance of unit vectors; infinite for a cosine of minus infinity."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _by_length(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors for each length of vector; vectors are scaled by powers of two, which rounds nothing."""
    ids, column = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    offsets, values = np.asarray(column.offsets), np.asarray(column.values)
    length, out = np.diff(offsets), {}
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        v = values[offsets[rows][:, None] + np.arange(size)]
        out[int(size)] = ids[rows], np.ldexp(v, -np.frexp(np.abs(v).max(axis=1))[1][:, None])
    return out


class Shard:
    """Rows of vectors of one length, with a tree over the distinct ones."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        self.starts = np.flatnonzero(np.concatenate(([True], (vectors[1:] != vectors[:-1]).any(axis=1))))
        self.held = np.diff(np.append(self.starts, len(ids)))
        self.ids, self.points = ids, vectors[self.starts]
        self.tree = Tree(unit(self.points))

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> pa.RecordBatch:
        """The k nearest rows of the shard to each query, without the query's own id."""
        at, _ = self.tree.search(unit(queries), k + 1, factor)
        row, place = np.repeat(np.arange(len(ids)), k + 1), at.ravel()
        row, place = row[place >= 0], place[place >= 0]
        copies = np.minimum(self.held[place], k + 1)  # ids ascend, so further copies come after these
        step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        row, place = np.repeat(row, copies), np.repeat(place, copies)
        found = self.ids[self.starts[place] + step]
        row, place, found = (x[found != ids[row]] for x in (row, place, found))
        a, b = queries[row], self.points[place]
        score = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1)) / np.sqrt((b * b).sum(axis=1))
        order = np.lexsort((found, -score, row))
        row = row[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        order = order[kept]
        return pa.RecordBatch.from_arrays([pa.array(ids[row[kept]]), pa.array(found[order]), pa.array(score[order])], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: query_id, rank from 1, vec_id and the cosine as score.

    Both have columns vec_id and embedding.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "vectors")
    usable(queries).write.parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _shards(batches):
            shards = {size: Shard(*rows) for size, rows in _by_length(part).items()}
            store, path = fs.FileSystem.from_uri(folder)
            for block in ds.dataset(path, filesystem=store, format="parquet").to_batches(batch_size=BLOCK_ROWS, columns=["vec_id", "embedding"]):
                for size, (ids, points) in _by_length(block).items():
                    if size in shards:
                        yield shards[size].nearest(ids, points, k, factor)

    found = usable(vectors).mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the batches of a task to shards of about ``SHARD_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(len(b) for b in held) + len(batch) > SHARD_ROWS:
            yield pa.concat_batches(held)
            held = []
        held.append(batch)
    if sum(len(b) for b in held):
        yield pa.concat_batches(held)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings to each one whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
