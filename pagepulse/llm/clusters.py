"""Clusters of vectors around moving centroids, in exact whole numbers.

The vectors are put in the order of a Hilbert curve, which keeps near ones
together, and stored in blocks.  Each block has a box: the least and greatest
value of every component.  The distances of a box to the centroids show which of
them can be nearest to a vector inside, often only one.  The block's vectors are
then compared with these few alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.shared import stored
from pagepulse.llm.vectors import EXACT, LARGEST, as_longs, is_finite, matrix, whole_numbers

BLOCK = 1024
# The curve runs through the components that vary most.
CURVE_AXES, CURVE_BITS = 12, 5
BLOCKS = "ids array<long>, vectors array<long>, low array<long>, high array<long>"


def hilbert_place(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each point (point x axis), whose
    coordinates have ``bits`` bits.  Neighbours on the curve touch in space."""
    x = axes.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            turned = x[axis] >> bit & 1 > 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def component_ranges(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The components that vary most, with their least and greatest values."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(0)).astype(np.float64)
            if len(values):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(values.shape[1])), pa.array(values.min(0)), pa.array(values.max(0)),
                     pa.array(values.sum(0)), pa.array((values ** 2).sum(0)), pa.array(np.full(values.shape[1], len(values)))],
                    ["axis", "low", "high", "total", "squares", "n"])

    mean = F.sum("total") / F.sum("n")
    rows = (vectors.select("vector").mapInArrow(measure, "axis long, low double, high double, total double, squares double, n long")
            .groupBy("axis").agg(F.min("low").alias("low"), F.max("high").alias("high"),
                                 (F.sum("squares") / F.sum("n") - mean * mean).alias("spread"))
            .orderBy(F.desc("spread"), "axis").limit(CURVE_AXES).collect())
    return tuple(np.array([row[k] for row in rows]) for k in ("axis", "low", "high"))


def blocks_of(vectors: DataFrame) -> DataFrame:
    """``vectors`` (id, vector) in Hilbert order, as blocks with their boxes."""
    axes, low, high = component_ranges(vectors)
    width = np.maximum(high - low, 1) / (1 << CURVE_BITS)

    @F.pandas_udf("long")
    def place(column):
        values = np.stack(column.to_numpy())[:, axes].astype(np.float64)
        cells = np.clip((values - low) // width, 0, (1 << CURVE_BITS) - 1)
        return type(column)(hilbert_place(cells, CURVE_BITS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                values = matrix(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(flat)], flat) for flat in (
                        part.column(0), *map(pa.array, (values.ravel(), values.min(0), values.max(0))))],
                    ["ids", "vectors", "low", "high"])

    return stored(vectors.withColumn("place", place("vector")).repartitionByRange("place", "id")
                  .sortWithinPartitions("place", "id").select("id", "vector").mapInArrow(pack, BLOCKS))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box."""
    below, above = centroids - low.astype(np.float64), high.astype(np.float64) - centroids
    nearest = (np.maximum(0, np.maximum(-below, -above)) ** 2).sum(1)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    # A little more than the bound, as these sums may be rounded.
    return np.flatnonzero(nearest <= farthest.min() * (1 + 1e-9))


def assign(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector in a block, and its squared
    distance.  Of equally near ones the first is taken."""
    numbers = candidates(low, high, centroids.astype(np.float64))
    near = centroids[numbers]
    most = max(abs(int(low.min())), abs(int(high.max())), abs(int(high.min())), abs(int(low.max())), *map(abs, near.flat))
    if 4 * most * most * vectors.shape[1] < EXACT:
        values, near = vectors.astype(np.float64), near.astype(np.float64)
        distances = (values ** 2).sum(1)[:, None] - 2 * values @ near.T + (near ** 2).sum(1)
    else:
        values = vectors.astype(object)
        distances = np.stack([((values - centroid) ** 2).sum(1) for centroid in near], 1)
    best = distances.argmin(1)
    return numbers[best], as_longs(distances[np.arange(len(best)), best])


def _each_block(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    for batch in batches:
        for ids, flat, low, high in zip(*batch.columns):
            vectors = flat.values.to_numpy().reshape(len(ids.values), -1)
            yield ids.values, vectors, *assign(vectors, low.values.to_numpy(), high.values.to_numpy(), centroids)


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floored mean of its vectors; one without any stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.  Python's integers don't overflow.
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
        for _, vectors, numbers, _ in _each_block(batches, centroids):
            small = np.abs(vectors, dtype=np.float64).max() * len(vectors) < LARGEST / 2
            for number in np.unique(numbers):
                mine = vectors[numbers == number]
                totals[number, :-1] += (mine if small else mine.astype(object)).sum(0).astype(object)
                totals[number, -1] += len(mine)
        cluster, axis = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(axis), pa.array(
            [Decimal(int(v)) for v in totals[cluster, axis]], pa.decimal128(38))], ["cluster", "axis", "total"])

    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for row in (blocks.mapInArrow(add_up, "cluster long, axis long, total decimal(38,0)")
                .groupBy("cluster", "axis").agg(F.sum("total").alias("total")).collect()):
        sums[row.cluster, row.axis] = int(row.total)
    return np.array([[total // sums[k, -1] for total in sums[k, :-1]] if sums[k, -1] else list(centroids[k])
                     for k in range(len(centroids))], object)


def centroid_clusters(vectors: DataFrame, count: int = 16, rounds: int = 3, seed: int = 1, key: str = "vec_id",
                      column: str = "embedding", components: int = 64, scale: int = 64) -> DataFrame:
    """The cluster of each vector: ``key``, cluster, distance (squared),
    cluster_inertia and inertia (distances summed), centroid_sha256.

    Components count as floor(``scale`` x).  The ``count`` vectors whose key,
    with ``seed``, has the lowest hashes are the first centroids.  In each round
    the vectors go to their nearest centroid, and centroids move to the mean.

    Vectors that are null, of another length than ``components``, or hold a null
    or non-finite component are left out.  Repeated rows count each time.  If
    there are fewer vectors than ``count``, each starts a centroid.  Without any
    the result is empty.  Sums beyond 64 bits are returned as the greatest long.
    """
    spark = vectors.sparkSession
    kept = stored(vectors.where(is_finite(column) & (F.size(column) == components))
                  .select(F.col(key).cast("long").alias("id"), whole_numbers(column, scale).alias("vector")))
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([row.vector for row in kept.orderBy(start.asc_nulls_last(), "vector").limit(count).collect()], object)
    schema = f"{key} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], schema)
    blocks = blocks_of(kept)
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, distances in _each_block(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(distances)], ["id", "cluster", "distance"])

    found = stored(blocks.mapInArrow(label, "id long, cluster int, distance long"))
    sums = {row.cluster: int(row.total) for row in
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    summary = spark.createDataFrame(
        [(k, min(total, LARGEST), min(sum(sums.values()), LARGEST), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
         for k, total in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each centroid.
    return (found.join(F.broadcast(summary), "cluster")
            .select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
