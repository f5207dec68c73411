"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are built on a bounded sample: each node splits its vectors at the
median of a random projection.  Every vector is then filed in one leaf of each
tree.  A query walks all trees through one shared priority queue that always
opens the branch nearest to the query next (by the squared distances to the
splits it crosses), and collects leaves until they hold
the wanted share of the sample.  Vectors filed in those leaves are ranked by
their exact cosine.
"""

from __future__ import annotations

import dataclasses
import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagepulse.llm.shared import stored

# Vectors of one leaf that a task compares at once, on average.
PART = 20_000
# Queries that meet a leaf's vectors together.
QUERIES = 20_000


@dataclasses.dataclass
class Forest:
    """Complete binary trees of one depth; node k has the children 2k + 1 and
    2k + 2, and the leaves of tree t are numbered from t * leaves on."""

    directions: np.ndarray  # tree x node x component
    splits: np.ndarray  # tree x node

    @property
    def leaves(self) -> int:
        return self.splits.shape[1] + 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (vector x tree)."""
        out = np.empty((len(vectors), len(self.splits)), np.int32)
        for tree, (directions, splits) in enumerate(zip(self.directions, self.splits)):
            node = np.zeros(len(vectors), np.int64)
            while len(node) and node[0] < len(splits):
                side = np.einsum("vc,vc->v", vectors, directions[node]) > splits[node]
                node = 2 * node + 1 + side
            out[:, tree] = node - len(splits) + tree * self.leaves
        return out

    def search(self, vector: np.ndarray, wanted: int) -> list[int]:
        """The ``wanted`` leaves of all trees that lie nearest to a vector."""
        margins = self.directions @ vector - self.splits
        queue = [(0.0, tree, 0) for tree in range(len(self.splits))]
        found: list[int] = []
        inner = self.splits.shape[1]
        while queue and len(found) < wanted:
            distance, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, 4 * node + 3 - near))
                node = near
            found.append(node - inner + tree * self.leaves)
        return found


def grow_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 17) -> Forest:
    """Split unit vectors at the median of random projections, ``depth`` times."""
    random = np.random.default_rng(seed)
    nodes = (1 << depth) - 1
    directions = random.standard_normal((trees, nodes, sample.shape[1])).astype(np.float32)
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits = np.zeros((trees, nodes), np.float32)
    for tree in range(trees):
        members = {0: np.arange(len(sample))}
        for node in range(nodes):
            rows = members.pop(node)
            values = sample[rows] @ directions[tree, node]
            splits[tree, node] = np.median(values) if len(rows) else 0
            members[2 * node + 1] = rows[values <= splits[tree, node]]
            members[2 * node + 2] = rows[values > splits[tree, node]]
    return Forest(directions, splits)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosines(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact cosines; equal vectors get equal values wherever they stand."""
    return (others * vector).sum(1) / (np.sqrt((others * others).sum(1)) * np.sqrt((vector * vector).sum()))


def nearest_in_leaf(count: int):
    """A function for cogrouped ``applyInPandas``: the nearest vectors of one
    leaf for every query that opened it."""
    def rank(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(filed):
            ids, vectors = filed["id"].to_numpy(), _matrix(filed["vector"])
            units = _units(vectors).T
            for first in range(0, len(asked), 256):
                part = asked.iloc[first:first + 256]
                queries = _matrix(part["vector"])
                rough = _units(queries) @ units
                rough[part["id"].to_numpy()[:, None] == ids] = -2
                # Rounding may part ties, so all that come near the last place are scored exactly.
                last = np.partition(rough, -min(count, len(ids)), axis=1)[:, -min(count, len(ids))]
                for query, vector, row, least in zip(part["id"], queries, rough, last):
                    places = np.flatnonzero((row >= least - 1e-9) & (row > -2))
                    scores = cosines(vector, vectors[places])
                    best = np.lexsort((ids[places], -scores))[:count]
                    out.append((np.full(len(best), query), ids[places[best]], scores[best]))
        columns = map(np.concatenate, zip(*out)) if out else ([], [], [])
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), columns)))
    return rank


def nearest(vectors: DataFrame, is_query: str, count: int = 5, key: str = "vec_id", column: str = "embedding",
            trees: int = 5, share: float = 0.28, depth: int = 5, sample: int = 20_000) -> DataFrame:
    """The ``count`` nearest other vectors of each query: query_id, rank,
    ``key``, score (cosine), nearest first, ties to the smaller key.

    ``is_query`` is a condition on the columns; every row is a candidate.
    Vectors that are null, zero, of another length than most, or that hold a
    null or non-finite component take no part; repeated rows count once.
    ``sample`` bounds the vectors on which the trees are built, ``share`` is the
    part of all leaves a query opens: more finds more true neighbours and takes
    longer.  A query with fewer candidates than ``count`` gets them all.
    """
    spark = vectors.sparkSession
    usable = (vectors.where(F.col(key).isNotNull() & F.col(column).isNotNull())
              .select(F.col(key).cast("long").alias("id"), F.col(column).cast("array<double>").alias("vector"),
                      F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"))
              .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                     & F.exists("vector", lambda x: x != 0)))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    usable = usable.where(F.size("vector") == lengths.n)
    # Of equal vectors only the smallest keys can be among the nearest; one more
    # is kept because a query isn't its own neighbour.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = stored(usable.select("id", "vector", F.dense_rank().over(same).alias("place"))
                        .where(F.col("place") <= count + 1).select("id", "vector"))
    picked = candidates.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    forest = grow_forest(_units(_matrix(picked["vector"])), trees, depth)
    shared = spark.sparkContext.broadcast(forest)
    opened = max(1, round(share * forest.leaves * trees))
    parts = -(-lengths["count"] // (forest.leaves * PART))

    @F.pandas_udf("array<int>")
    def leaves_of(column: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.file(_units(_matrix(column)))))

    filed = candidates.select("id", "vector", F.explode(leaves_of("vector")).alias("leaf"),
                              F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
    asking = usable.where("asks").select("id", "vector")
    groups = -(-asking.count() // QUERIES)

    def search(queries: DataFrame, opened: int) -> DataFrame:
        """The best vectors in the ``opened`` leaves nearest to each query.  The
        queries of a leaf are dealt into groups, and its vectors into parts."""
        @F.pandas_udf("array<int>")
        def leaves_near(column: pd.Series) -> pd.Series:
            return pd.Series([shared.value.search(unit, opened) for unit in _units(_matrix(column))])

        def all_of(number: int, name: str):
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, number) - 1).cast("long"))).alias(name)

        asked = (queries.select("id", "vector", F.explode(leaves_near("vector")).alias("leaf"),
                                F.pmod(F.xxhash64("id"), F.lit(max(1, groups))).alias("group"))
                 .select("*", all_of(parts, "part")))
        met = filed.select("*", all_of(groups, "group"))
        keys = ["leaf", "part", "group"]
        return (asked.groupBy(*keys).cogroup(met.groupBy(*keys))
                .applyInPandas(nearest_in_leaf(count), "query_id long, id long, score double").distinct())

    found = stored(search(asking, opened))
    # Where the leaves held too few vectors, all of them are opened.
    others = min(count, lengths["count"] - 1)
    full = found.groupBy("query_id").count().where(F.col("count") >= others).select(F.col("query_id").alias("id"))
    short = stored(asking.join(full, "id", "left_anti"))
    if not short.isEmpty():
        found = found.unionByName(search(short, forest.leaves * trees)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
