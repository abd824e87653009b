"""Exact k-means over whole-number vectors, with zone maps along a space-filling curve.

Vectors are dealt into blocks along a Hilbert curve, so that those of a block
lie near each other. A block keeps its box (the least and greatest value of
every component), the sum of its vectors and the vectors themselves. A centroid
that is farther from the whole box than another one is at most can't be the
nearest to any vector of the block; only the remaining candidates are compared
with the vectors. A block with one candidate is counted by its sum alone.
Bounds and distances are exact whole numbers, so the result doesn't depend on
the blocks, the order of rows or the number of tasks.

Repeated vectors and ids are vectors of their own. The curve's order is
continued by a hash, so that a vector that a third of all rows share is spread
over blocks and tasks. Components beyond ``REACH`` count as ``REACH``, so that
distances fit 64 bits. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

REACH = 1 << 27
BLOCK_ROWS = 128
#: The curve runs through the components that vary most, each cut into 2**CURVE_BITS cells.
CURVE_COMPONENTS, CURVE_BITS = 8, 7

BLOCK_SCHEMA = "ids array<bigint>, vectors array<int>, low array<int>, high array<int>, total array<bigint>"


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (whole numbers under 2**bits) along the Hilbert curve.

    From the highest bit down, each component tells how the curve is mirrored
    or turned inside the half it names; a Gray code of the turned bits then
    counts the cells along the curve.
    """
    x = [c.astype(np.int64) for c in cells.T]
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for i in range(len(x)):
            upper_half = (x[i] >> bit) & 1 == 1
            swapped = np.where(upper_half, 0, (x[0] ^ x[i]) & lower)
            x[0] = np.where(upper_half, x[0] ^ lower, x[0] ^ swapped)
            x[i] = x[i] ^ swapped
    place, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for component in x:
            parity ^= (component >> bit) & 1
            place = (place << 1) | parity
    return place


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def curve_position(vectors: DataFrame, width: int) -> Callable[..., Column]:
    """A function of the vector column that gives its place on a curve through the components that vary most."""
    at = [F.col("vector")[i] for i in range(width)]
    stats = vectors.agg(*[F.avg(c) for c in at], *[F.stddev_pop(c) for c in at]).first()
    mean, spread = (np.array([v or 0.0 for v in half]) for half in (stats[:width], stats[width:]))
    used = np.argsort(-spread, kind="stable")[:CURVE_COMPONENTS]

    def positions(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            scaled = (matrix(column, width)[:, used] - mean[used]) / np.maximum(spread[used], 1e-9)
            cells = np.clip((scaled + 3) / 6 * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1).astype(np.int64)
            yield pa.array(hilbert_positions(cells, CURVE_BITS))
    return F.arrow_udf(positions, "bigint")


def blocks(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` (id bigint, vector array<int> of ``width`` components) as stored blocks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x = matrix(part.column("vector"), width)
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_arrays(
                    [ids, lists(x.reshape(1, -1), pa.int32()), lists(x.min(0)[None], pa.int32()), lists(x.max(0)[None], pa.int32()),
                     lists(x.sum(0, dtype=np.int64)[None], pa.int64())], ["ids", "vectors", "low", "high", "total"])

    order = ["place", "tie"]
    dealt = (vectors.withColumn("place", curve_position(vectors, width)("vector")).withColumn("tie", F.xxhash64("id", "vector"))
             .repartitionByRange(*order).sortWithinPartitions(*order))
    return stored(dealt.select("id", "vector").mapInArrow(cut, BLOCK_SCHEMA))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box whether each centroid may be the nearest one to a vector inside."""
    low, high = (x[:, None].astype(np.int64) for x in (low, high))
    least = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    most = np.maximum(np.abs(low - centroids), np.abs(high - centroids))
    return (least ** 2).sum(2) <= (most ** 2).sum(2).min(1)[:, None]


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances; doubles are exact, and faster, while all sums stay below 2**53."""
    small = max(int(np.abs(a).max(initial=0)) for a in (x, centroids)) ** 2 * x.shape[1] < 1 << 50
    x, c = (a.astype(np.float64 if small else np.int64) for a in (x, centroids))
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def assigned_blocks(batch: pa.RecordBatch, centroids: np.ndarray, sums_do: bool) -> Iterator[tuple]:
    """Each block's vectors with cluster and distance, or without them if its only candidate and its sum are enough."""
    width = centroids.shape[1]
    possible = candidates(matrix(batch.column("low"), width), matrix(batch.column("high"), width), centroids)
    for i, row in enumerate(possible):
        names = np.flatnonzero(row)
        if sums_do and len(names) == 1:
            yield i, None, names[0], None
            continue
        x = batch.column("vectors")[i].values.to_numpy().reshape(-1, width)
        distances = squared_distances(x, centroids[names])
        nearest = distances.argmin(1)
        yield i, x, names[nearest], distances[np.arange(len(x)), nearest]


def moved(cut: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean, rounded down, of the vectors nearest to each; those without any stay."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for i, x, cluster, _ in assigned_blocks(batch, centroids, True):
                if x is None:
                    sums[cluster] += batch.column("total")[i].values.to_numpy()
                    sizes[cluster] += len(batch.column("ids")[i])
                else:
                    np.add.at(sums, cluster, x)
                    sizes += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(sizes), lists(sums, pa.int64())], ["cluster", "size", "total"])

    totals = (cut.select("ids", "vectors", "low", "high", "total").mapInArrow(add, "cluster bigint, size bigint, total array<bigint>")
              .where("size > 0").groupBy("cluster").agg(F.sum("size"), *[F.sum(F.col("total")[i]) for i in range(width)]))
    centroids = centroids.copy()
    for cluster, size, *total in totals.collect():
        centroids[cluster] = [t // size for t in total]
    return centroids


def nearest_centroids(cut: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Every vector's id, the number of its nearest centroid (the smaller one of equals) and the squared distance."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, cluster, distance in assigned_blocks(batch, centroids, False):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])
    return cut.select("ids", "vectors", "low", "high").mapInArrow(assign, "id bigint, cluster int, distance bigint")


def whole_numbers(vector: Column, width: int, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null unless there are ``width``, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    cells = F.transform(vector, lambda x: F.least(F.greatest(F.floor(x.cast("double") * scale), F.lit(-REACH)), F.lit(REACH)).cast("int"))
    return F.when((F.size(vector) == width) & finite, cells)


def cluster(vectors: DataFrame, starts: list[list[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assigns ``vectors`` (id, vector) after ``rounds`` rounds from ``starts``; also gives the final centroids.

    The number of centroids is the caller's; they are sent to every task.
    """
    centroids = np.array(starts, np.int64)
    cut = blocks(vectors, centroids.shape[1])
    for _ in range(rounds):
        centroids = moved(cut, centroids)
    return nearest_centroids(cut, centroids), centroids
