"""Exact search for the highest inner products, longest vectors first.

An inner product is at most the product of both lengths.  The vectors are dealt
into tiles by descending length, and every query is first compared with the
longest ones.  Its results so far give a score to beat, and tiles whose vectors
are too short for it are never opened.

Inside a tile, vectors are rotated onto the axes that carry most of their
length.  The leading axes give a partial sum, and by Cauchy-Schwarz the rest adds
at most the product of the remaining lengths.  Only where this bound reaches the
score to beat is the inner product computed, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.shared import stored
from pagepulse.llm.vectors import EXACT, LARGEST, as_longs, is_finite, matrix, whole_numbers

# Vectors of a tile, vectors compared at once, and queries that meet a tile together.
TILE, STEP, QUERIES = 16_384, 2048, 1024
# Share of possible pairs from which all products are computed at once.
DENSE = 0.03
SCORES = "query_id long, id long, score long"


def rotation_of(vectors: np.ndarray) -> np.ndarray:
    """Axes by how much of the vectors' length they carry (component x axis)."""
    return np.linalg.svd(vectors.T @ vectors)[0]


def top_of_each(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores in each row, ties to smaller ids."""
    order = np.lexsort((ids, -scores, rows))
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[rank < count]


class Search:
    """The best vectors found so far for a group of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, lowest: np.ndarray, rotation: np.ndarray, count: int):
        self.ids, self.queries, self.rotation, self.count = ids, queries, rotation, count
        self.lowest = lowest.copy()
        self.lengths = np.linalg.norm(queries.astype(np.float64), axis=1)
        self.leading = max(1, queries.shape[1] // 4)
        self.turned, self.rest = self._turn(queries)
        self.rows, self.scores, self.found = (np.empty(0, np.int64) for _ in range(3))

    def _turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = vectors.astype(np.float64) @ self.rotation
        return turned[:, :self.leading], np.linalg.norm(turned[:, self.leading:], axis=1)

    def look_at(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> bool:
        """Compare the queries with vectors sorted by descending length.
        False if none of these, nor shorter ones, can be among the best."""
        # These bounds are rounded, so they get some room.
        if (self.lengths * lengths[0] * (1 + 1e-9) + 1 < self.lowest).all():
            return False
        turned, rest = self._turn(vectors)
        room = self.lengths[:, None] * lengths * 1e-9 + 1
        possible = self.turned @ turned.T + np.outer(self.rest, rest) + room >= self.lowest[:, None]
        possible &= self.ids[:, None] != ids
        if self.lengths.max() * lengths[0] >= EXACT / 2:
            rows, places = np.nonzero(possible)
            scores = as_longs((self.queries[rows].astype(object) * vectors[places].astype(object)).sum(1))
        elif possible.mean() < DENSE:
            rows, places = np.nonzero(possible)
            scores = np.einsum("pc,pc->p", self.queries[rows], vectors[places])
        else:
            scores = (self.queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
            scores[~possible] = -LARGEST - 1
            lowest = self.lowest
            if len(ids) > self.count:
                lowest = np.maximum(lowest, np.partition(scores, -self.count, axis=1)[:, -self.count])
            rows, places = np.nonzero(possible & (scores >= lowest[:, None]))
            scores = scores[rows, places]
        rows, scores, found = (np.concatenate(p) for p in (
            (self.rows, rows), (self.scores, scores), (self.found, ids[places])))
        best = top_of_each(rows, scores, found, self.count)
        self.rows, self.scores, self.found = rows[best], scores[best], found[best]
        full = np.flatnonzero(np.bincount(self.rows, minlength=len(self.ids)) == self.count)
        last = np.searchsorted(self.rows, full, side="right") - 1
        self.lowest[full] = np.maximum(self.lowest[full], self.scores[last])
        return True


def search_tile(count: int, rotation: np.ndarray):
    """A function for cogrouped ``applyInArrow``: the best vectors of a tile
    for each query."""
    def search(asked: pa.Table, filed: pa.Table) -> pa.Table:
        rows = [np.empty(0, np.int64)] * 3
        if len(asked) and len(filed):
            ids, vectors = filed["id"].to_numpy(), matrix(filed["vector"])
            lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
            order = np.argsort(-lengths, kind="stable")
            state = Search(asked["id"].to_numpy(), matrix(asked["vector"]), asked["lowest"].to_numpy(), rotation, count)
            # Products of very long vectors need Python's integers, a few at a time.
            long = int((state.lengths.max() * lengths >= EXACT / 2).sum())
            steps = [*range(0, long, 16), *range(long, len(ids), STEP), len(ids)]
            for first, end in zip(steps, steps[1:]):
                part = order[first:min(end, long) if first < long else end]
                if not state.look_at(ids[part], vectors[part], lengths[part]):
                    break
            rows = [state.ids[state.rows], state.found, state.scores]
        return pa.table(dict(zip(("query_id", "id", "score"), rows)))
    return search


def highest_products(vectors: DataFrame, is_query: str, count: int = 20, key: str = "vec_id", column: str = "embedding",
                     scale: int = 64, sample: int = 20_000) -> DataFrame:
    """The ``count`` other vectors of highest inner product with each query:
    query_id, rank, ``key``, score; ties go to the smaller key.

    ``is_query`` is a condition on the columns; every row is a candidate, and
    components count as floor(``scale`` x).  Vectors that are null or hold a null
    or non-finite component take no part; shorter ones count as if filled with
    zeros.  Repeated rows count once.  A query with fewer candidates gets them
    all.  Scores beyond 64 bits are returned as the nearest long.  ``sample``
    bounds the vectors that choose the rotation, which affects speed alone.
    """
    spark = vectors.sparkSession
    usable = (vectors.where(F.col(key).isNotNull() & is_finite(column))
              .select(F.col(key).cast("long").alias("id"), whole_numbers(column, scale).alias("vector"),
                      F.coalesce(F.expr(is_query), F.lit(False)).alias("asks")))
    size = usable.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score long")
    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), max(size, 1) - F.size("vector"))))
    # Of equal vectors only the smallest keys can be among the best; one more
    # is kept because a query isn't its own candidate.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = stored(
        usable.select("id", "vector", F.dense_rank().over(same).alias("place")).where(F.col("place") <= count + 1)
        .withColumn("before", F.lag("id").over(same)).where("before is null or before <> id").select("id", "vector"))
    asked = stored(usable.where("asks").select("id", "vector").distinct())
    rotation = rotation_of(matrix(candidates.select("vector").orderBy(F.xxhash64("id")).limit(sample).toArrow()["vector"]).astype(np.float64))

    def length(name: str):
        return F.sqrt(F.aggregate(name, F.lit(0.0), lambda total, x: total + x.cast("double") * x))

    tiles = -(-candidates.count() // TILE)
    filed = stored(candidates.withColumn("length", length("vector"))
                   .repartitionByRange(max(1, tiles), F.desc("length"), F.xxhash64("id"))
                   .withColumn("tile", F.spark_partition_id()))
    # One row for each tile; the longest vectors come first.
    longest = filed.groupBy("tile").agg(F.max("length").alias("length")).orderBy("tile").collect()
    groups = -(-asked.count() // QUERIES)

    def search(queries: DataFrame, tiles: DataFrame) -> DataFrame:
        met = tiles.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(0, groups - 1)))))
        return (queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(max(1, groups))).cast("int")).groupBy("group", "tile")
                .cogroup(met.groupBy("group", "tile")).applyInArrow(search_tile(count, rotation), SCORES))

    first = longest[0].tile
    head = stored(search(asked.withColumn("lowest", F.lit(-LARGEST - 1)).withColumn("tile", F.lit(first)),
                         filed.where(F.col("tile") == first)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = head
    if len(longest) > 1:
        reached = (head.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("lowest"))
                   .where(F.col("n") == count).select(F.col("query_id").alias("id"), "lowest"))
        others = F.array(*[F.struct(F.lit(t.tile).alias("tile"), F.lit(t.length).alias("length")) for t in longest[1:]])
        ahead = (asked.join(reached, "id", "left").withColumn("lowest", F.coalesce("lowest", F.lit(-LARGEST - 1)))
                 .withColumn("reach", length("vector") * (1 + 1e-9))
                 .withColumn("open", F.filter(others, lambda t: t.length * F.col("reach") + 1 >= F.col("lowest")))
                 .select("id", "vector", "lowest", F.explode("open.tile").alias("tile")))
        found = head.unionByName(search(ahead, filed.where(F.col("tile") != first)))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
