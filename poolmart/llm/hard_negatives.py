"""Mine hard negatives: vectors of another label that score close below an anchor's positives.

Vectors are searched in vertical fragments, one array per dimension. For an anchor the
dimensions are read in the order of its own magnitudes, the largest first, so that its scores
take shape early. What the dimensions not yet read can add lies between a least and a most
that hold for the whole fragment. A vector is dropped from the bitmap of candidates as soon as
its score can no longer fall into a wanted window, or as enough others are sure to be better.

Anchors and vectors meet in blocks of bounded size: each task searches one fragment for one
block of anchors. The first search finds the positives. Their scores set the windows of the
second, which finds the negatives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolmart.llm.tables import stored

FRAGMENT_VECTORS, ANCHOR_BLOCK = 8192, 4096
#: Dimensions read before the candidates are looked through again.
DIMENSIONS_AT_ONCE = 8
#: Below this, sums of products are exact in double precision.
_EXACT = float(1 << 52)
_LEAST, _MOST = -(1 << 62), 1 << 62
FOUND = "anchor_id long, low long, high long, vec_id long, score long"


class Fragment(NamedTuple):
    """Some vectors, stored by dimension, with the least and the largest value of each."""

    ids: np.ndarray
    labels: np.ndarray
    columns: np.ndarray
    least: np.ndarray
    most: np.ndarray


def fragment(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Fragment:
    columns = np.ascontiguousarray(vectors.T)
    return Fragment(ids, labels, columns, columns.min(axis=1), columns.max(axis=1))


def _may_count(low: np.ndarray, high: np.ndarray, window: tuple[int, int], k: int) -> np.ndarray:
    """Which scores, known to lie from ``low`` to ``high``, can be among the ``k`` best of a window."""
    possible = (high >= window[0]) & (low <= window[1])
    sure = low[(low >= window[0]) & (high <= window[1])]
    if len(sure) >= k:
        possible &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
    return possible


def scan(some: Fragment, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window the ids and scores of the ``k`` best wanted vectors whose scores lie in it.

    Scores are inner products with ``anchor``; higher ones come first, ties by smaller id.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * some.least, anchor * some.most])[:, order]
    # what the dimensions from each place of the order on can add, at least and at most
    rest = [np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0))]
    alive, scores = np.flatnonzero(wanted), np.zeros(int(wanted.sum()), some.columns.dtype)
    for begin in range(0, len(order), DIMENSIONS_AT_ONCE):
        if not len(alive):
            break
        read = order[begin : begin + DIMENSIONS_AT_ONCE]
        rows = some.columns[read]
        scores = scores + anchor[read] @ (rows if len(alive) == rows.shape[1] else rows[:, alive])
        done = begin + len(read)
        low, high = scores + rest[0][done], scores + rest[1][done]
        keep = np.zeros(len(alive), bool)
        for window in windows:
            keep |= _may_count(low, high, window, k)
        if not keep.all():
            alive, scores = alive[keep], scores[keep]
    out = []
    for low, high in windows:
        inside = (scores >= low) & (scores <= high)
        ids, found = some.ids[alive[inside]], scores[inside].astype(np.int64)
        best = np.lexsort((ids, -found))[:k]
        out.append((ids[best], found[best]))
    return out


def _search(anchors: pa.Table, vectors: pa.Table, k: int, same_label: bool) -> pa.Table:
    parts = []
    if anchors.num_rows and vectors.num_rows:
        own, every = (np.stack(t[c].to_numpy()) for t, c in ((anchors, "anchor"), (vectors, "vector")))
        largest = float(np.abs(own).max()) * float(np.abs(every).max()) * own.shape[1]
        kind = np.float64 if largest < _EXACT else np.int64
        some = fragment(vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), every.astype(kind))
        matches = {x: some.labels == x for x in np.unique(anchors["anchor_label"].to_numpy())}
        for anchor, row_id, label, windows in zip(
                own.astype(kind), anchors["anchor_id"].to_pylist(), anchors["anchor_label"].to_pylist(), anchors["windows"].to_pylist()):
            wanted = matches[label] & (some.ids != row_id) if same_label else ~matches[label]
            windows = [(w["low"], w["high"]) for w in windows]
            for (low, high), (ids, scores) in zip(windows, scan(some, anchor, wanted, windows, k)):
                parts.append((np.full(len(ids), row_id), np.full(len(ids), low), np.full(len(ids), high), ids, scores))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
    return pa.table(dict(zip(("anchor_id", "low", "high", "vec_id", "score"), columns)))


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Vectors of other labels that an anchor could confuse with its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers; ``is_anchor`` is the
    condition that picks the anchors among its rows. Scores are inner products. The positives of an
    anchor are the ``positives`` other vectors of its label that score highest. For each of them the
    ``negatives`` highest-scoring vectors of other labels are returned whose score is at least
    ``least_percent`` and at most ``most_percent`` of the positive's. A negative positive score leaves
    no such range, and so no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller ``vec_id``. Rows with a null id, label or vector, or with
    null elements, take no part. Of rows that share a ``vec_id`` only the one of smallest label and
    vector does. Vectors are compared only with those of their length. Other columns are not read.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("vector").cast("array<long>").alias("vector"), F.expr(is_anchor).alias("is_anchor"))
    usable = rows.where("vec_id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    once = stored(usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"), "vectors")
    total, asked = once.agg(F.count("*"), F.count_if("is_anchor")).first()
    fragments, blocks = total // FRAGMENT_VECTORS + 1, asked // ANCHOR_BLOCK + 1
    once = once.withColumn("length", F.size("vector"))

    def dealt(salt: int, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(parts))

    def everywhere(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    every = once.select("vec_id", "label", "vector", "length", dealt(0, fragments).alias("fragment"), everywhere(blocks).alias("block"))
    # both sides come from one table, so one of them gets columns of its own
    anchors = once.where("is_anchor").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"),
        F.col("length").alias("length"), dealt(1, blocks).alias("block"))

    def search(windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        keys = ["length", "fragment", "block"]
        return windows.withColumn("fragment", everywhere(fragments)).groupBy(*keys).cogroup(every.groupBy(*keys)).applyInArrow(
            lambda some, others: _search(some, others, k, same_label), FOUND)

    any_score = F.expr(f"array(named_struct('low', {_LEAST}L, 'high', {_MOST}L))")
    near = _best(search(anchors.withColumn("windows", any_score), positives, True), positives, "anchor_id")
    near = stored(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                              F.expr(f"({least_percent} * cast(score as decimal(20, 0)) + 99) div 100").alias("low"),
                              F.expr(f"{most_percent} * cast(score as decimal(20, 0)) div 100").alias("high")).where("positive_score >= 0 and low <= high"), "positives")
    windows = near.groupBy("anchor_id").agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    far = _best(search(anchors.join(windows, "anchor_id"), negatives, False), negatives, "anchor_id", "low", "high")
    return near.join(far.select("anchor_id", "low", "high", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")),
                     ["anchor_id", "low", "high"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
