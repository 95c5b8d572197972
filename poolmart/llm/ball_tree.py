"""Exact search for the vectors of largest inner product, with a ball tree per shard.

A tree node is a ball around its vectors. By the Cauchy-Schwarz inequality none of them can
score more than the query's product with the centre plus its length times the radius. A
query descends into the more promising child first and leaves out balls that cannot reach
its k-th best score so far.

Every query first searches a single shard. The k-th score found there is shared with the
searches of all shards, which then start with a bar instead of from nothing.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolmart.llm.tables import stored

SHARD_VECTORS, QUERY_BLOCK, LEAF_VECTORS = 8192, 2048, 128
#: Below this, sums of products are exact in double precision.
_EXACT = float(1 << 52)
FOUND = "query_id long, vec_id long, score long"


class Node(NamedTuple):
    """A ball around vectors ``begin`` to ``end``, and its halves unless it is a leaf."""

    centre: np.ndarray
    radius: float
    begin: int
    end: int
    children: tuple[Node, Node] | None


def build_tree(vectors: np.ndarray, order: np.ndarray, begin: int = 0) -> Node:
    """Build a tree over ``vectors[order]``, sorting ``order`` so that every node is one stretch of it."""
    own = vectors[order]
    centre = own.mean(axis=0)
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    children = None
    if len(order) > LEAF_VECTORS and distance.max() > 0:
        one = own[distance.argmax()]
        other = own[((own - one) ** 2).sum(axis=1).argmax()]
        order[:] = order[np.argsort(own @ (other - one), kind="stable")]
        half = len(order) // 2
        children = build_tree(vectors, order[:half], begin), build_tree(vectors, order[half:], begin + half)
    return Node(centre, float(distance.max()), begin, begin + len(order), children)


class TreeSearch:
    """Searches one tree for several queries at once, each with its own bar."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, bars: np.ndarray, k: int):
        self.order, self.queries = np.arange(len(ids)), queries.astype(np.float64)
        self.tree = build_tree(vectors.astype(np.float64), self.order)
        self.ids, self.query_ids, self.bars, self.k = ids[self.order], query_ids, bars.copy(), k
        largest = float(np.abs(vectors).max()) * float(np.abs(queries).max()) * vectors.shape[1]
        kind = np.float64 if largest < _EXACT else np.int64
        self.vectors, self.typed = vectors[self.order].astype(kind), queries.astype(kind)
        self.lengths = np.sqrt((self.queries**2).sum(axis=1))
        self.slack = largest * 1e-9 + 1e-6
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in query_ids]

    def bound(self, node: Node, which: np.ndarray) -> np.ndarray:
        return self.queries[which] @ node.centre + self.lengths[which] * node.radius + self.slack

    def search(self, node: Node, which: np.ndarray) -> None:
        which = which[self.bound(node, which) >= self.bars[which]]
        if not len(which):
            return
        if node.children:
            left, right = node.children
            first = self.bound(left, which) >= self.bound(right, which)
            for child, some in ((left, first), (right, ~first), (right, first), (left, ~first)):
                self.search(child, which[some])
            return
        scores = (self.typed[which] @ self.vectors[node.begin : node.end].T).astype(np.int64)
        ids = self.ids[node.begin : node.end]
        for query, row in zip(which.tolist(), scores):
            good = np.flatnonzero((row >= self.bars[query]) & (ids != self.query_ids[query]))
            if len(good):
                score, found = (np.concatenate(x) for x in zip(self.best[query], (row[good], ids[good])))
                top = np.lexsort((found, -score))[: self.k]
                self.best[query] = score[top], found[top]
                if len(top) == self.k:
                    self.bars[query] = max(self.bars[query], score[top[-1]])


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    columns = [np.zeros(0, np.int64)] * 3
    if queries.num_rows and shard.num_rows:
        arrays = [np.stack(c.to_numpy()) for c in (shard["vector"], queries["query"])]
        bars = queries["bar"].fill_null(-(1 << 63)).to_numpy()
        search = TreeSearch(arrays[0], shard["vec_id"].to_numpy(), arrays[1], queries["query_id"].to_numpy(), bars, k)
        search.search(search.tree, np.arange(queries.num_rows))
        score, found = (np.concatenate(x) for x in zip(*search.best))
        columns = [np.repeat(search.query_ids, [len(b[0]) for b in search.best]), found, score]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query vector, itself left out.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` is the condition
    that picks the queries among its rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``. Ties go to the smaller ``vec_id``; with fewer than ``k`` other vectors all are
    returned. Null vectors and those with null elements take no part, and vectors are compared
    only with those of their length. A repeated row can be found as often as it stands there, but a
    repeated query is searched once, by its smallest vector. Queries and vectors meet in blocks of bounded size.
    """
    usable = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
                                   F.expr(is_query).alias("is_query"))
                    .where("vec_id is not null and size(vector) > 0 and not exists(vector, x -> x is null)"), "vectors")
    total, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = total // SHARD_VECTORS + 1, asked // QUERY_BLOCK + 1
    usable = usable.withColumn("length", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).alias("block")
    queries = usable.where("is_query").groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min("vector").alias("query"), F.min_by("length", "vector").alias("length"), F.first("shard").alias("shard")).select("*", block)
    every = usable.select("vec_id", "vector", "length", "shard", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, blocks - 1)))).alias("block"))

    keys = ["length", "shard", "block"]

    def search(asked_: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(asked_, shard, k)

    def run(some: DataFrame) -> DataFrame:
        return some.groupBy(*keys).cogroup(every.groupBy(*keys)).applyInArrow(search, FOUND)

    own = run(queries.withColumn("bar", F.lit(None).cast("long")))
    bars = stored(own.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("bar")).where(F.col("n") >= k).drop("n"), "bars")
    spread = F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, shards - 1)))).alias("shard")
    asked_everywhere = queries.drop("shard").join(bars, "query_id", "left").select("query_id", "query", "length", "block", "bar", spread)
    return _best(run(asked_everywhere), k).select("query_id", "rank", "vec_id", "score")
