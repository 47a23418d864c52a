"""Nearest vectors by cosine, found in a forest of random-projection trees.

Each inner node of a tree splits space halfway between two sample vectors.
A query walks all trees together: one priority queue holds the branches not
taken, and the most promising branch of any tree is opened next until enough
leaves are found.  Candidates in those leaves are ranked by exact cosine.

The trees are fitted on a bounded sample; every vector is indexed.  Equal
vectors are indexed once, with as many of their IDs as an answer can need.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.groups import gathered, groups
from spokes.session import ship_package
from spokes.sinks.tables import store

#: Vectors that the trees are fitted on at most.
SAMPLE = 20_000
TREES = 6
#: A tree has about so many leaves, which grow with the table ...
LEAVES = 40
#: ... but hold on average at least and at most so many distinct vectors, while the sample allows.
LEAF = (250, 5_000)
#: Share of all leaves searched per query.  Neighbours may be spread over many
#: leaves, so a fixed number would find fewer of them the larger the table is.
SEARCHED = 0.3
#: Leaves searched per query at least, over all trees.
SEARCHED_LEAST = 100
NEAREST = 5


class Forest:
    """Trees as arrays: each node's plane and children; a negative child is a leaf."""

    def __init__(self, sample: np.ndarray, leaf: int, trees: int = TREES, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.planes, self.children, self.roots, self.leaves = [], [], [], 0
        for _ in range(trees):
            self.roots.append(self._grow(sample, np.arange(len(sample)), leaf, rng))
        self.planes = np.array(self.planes).reshape(len(self.children), sample.shape[1])
        self.children = np.array(self.children, np.int64).reshape(-1, 2)

    def _grow(self, sample: np.ndarray, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        for _ in range(5 if len(rows) > leaf else 0):
            a, b = sample[rng.choice(rows, 2, replace=False)]
            side = sample[rows] @ (a - b) > 0
            if 0.05 < side.mean() < 0.95:
                node = len(self.children)
                self.planes.append((a - b) / np.linalg.norm(a - b))
                self.children.append(None)
                self.children[node] = [self._grow(sample, rows[side == s], leaf, rng) for s in (False, True)]
                return node
        self.leaves += 1
        return -self.leaves

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.repeat(np.array(self.roots)[None, :], len(vectors), axis=0)
        while (inner := found >= 0).any():
            row, tree = np.nonzero(inner)
            node = found[row, tree]
            side = np.einsum("ij,ij->i", vectors[row], self.planes[node]) > 0
            found[row, tree] = self.children[node, side.astype(np.int64)]
        return found

    def search(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The ``leaves`` most promising leaves over all trees."""
        margins = self.planes @ vector
        queue = [(-np.inf, root) for root in self.roots]
        heapq.heapify(queue)
        found = []
        while queue and len(found) < leaves:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                heapq.heappush(queue, (max(distance, abs(margin)), int(self.children[node, int(margin <= 0)])))
                node = int(self.children[node, int(margin > 0)])
            found.append(node)
        return found


def _unit(column) -> np.ndarray:
    vectors = np.array(column.to_pylist(), np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` in double precision of the rows that can be compared."""
    v = F.col("embedding")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), v.cast("array<double>").alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & F.forall(v, number) & F.exists(v, lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``nearest`` vectors of each query but itself.

    Both inputs hold ``vec_id, embedding``.  Vectors that are NULL, zero or
    hold a NULL or non-finite component take no part.  ``score`` is the exact
    cosine; ties go to the smaller ID.  Rows that repeat an ID and vector
    count once.  With fewer candidates than asked for, all are returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = _usable(vectors).distinct().select("*", nth.alias("nth")).where(F.col("nth") <= nearest + 1)
    indexed = first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    indexed = store(indexed, "distinct_vectors")
    count = indexed.count()
    sample = indexed.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").toArrow().column(0)
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    leaf = min(max(count // LEAVES, LEAF[0]), LEAF[1])
    forest = spark.sparkContext.broadcast(Forest(_unit(sample), max(4, leaf * len(sample) // count)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.value.leaves_of(_unit(batch.column("embedding")))
            yield batch.append_column("leaves", pa.array(found.tolist(), pa.list_(pa.int64())))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = max(SEARCHED_LEAST, math.ceil(SEARCHED * forest.value.leaves))
        for batch in batches:
            found = [forest.value.search(v, leaves) for v in _unit(batch.column("embedding"))]
            yield batch.append_column("leaves", pa.array(found, pa.list_(pa.int64())))

    schema = "embedding array<double>, ids array<long>, leaves array<long>"
    asked = _usable(queries).distinct().select("embedding", F.array("vec_id").alias("ids"))
    rows = [
        part.mapInArrow(how, schema).select(F.explode("leaves").alias("leaf"), F.lit(q).alias("query"), "ids", "embedding")
        for part, how, q in ((indexed, place, False), (asked, walk, True))
    ]
    pairs = gathered(rows[0].unionAll(rows[1]), "leaf").mapInArrow(
        _ranked(nearest), "query_id long, vec_id long, score double"
    )
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = best.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= nearest)


def _ranked(nearest: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, ["leaf"], least=2):
            query = table.column("query").to_numpy()
            if query.all() or not query.any():
                continue
            vectors, ids = table.column("embedding"), table.column("ids").to_pylist()
            asked, held = np.flatnonzero(query), np.flatnonzero(~query)
            unit = _unit(vectors.take(pa.array(held)))
            found = []
            for part in np.array_split(asked, -(-len(asked) // 256)):
                scores = np.minimum(_unit(vectors.take(pa.array(part))) @ unit.T, 1.0)
                for q, row in zip(part, scores):
                    own = ids[q][0]
                    at = np.flatnonzero(row >= np.partition(row, -nearest - 1)[-nearest - 1]) if len(row) > nearest + 1 else range(len(row))
                    near = [(-row[i], i_id) for i in at for i_id in ids[held[i]] if i_id != own]
                    found += [(own, i_id, -s) for s, i_id in heapq.nsmallest(nearest, near)]
            columns = list(zip(*found)) or [[], [], []]
            types = (pa.int64(), pa.int64(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    return rank
