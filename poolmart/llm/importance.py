"""Select documents that resemble a target set, by importance resampling over hashed n-grams.

Two generative models count the words and word pairs of the target documents and of all raw
documents in hashed buckets. A document's log weight is the log ratio of its probabilities
under the two. Adding Gumbel noise and taking the largest sums draws documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart.llm.tables import map_texts, stored
from poolmart.llm.words import SPACES, find_words, shingles, text_slices

BUCKET_BITS = 16
#: Target documents that the target model is fitted on, at most; those of smallest hash are taken.
MOST_TARGETS = 50_000
#: Share of the target documents that a selection should hold on to. It is measured on all of them
#: that the target model is not fitted on, every fourth at least.
TARGET_RECALL, MEASURED = 0.998, 4
#: Occurrences of each bucket that count as equally likely under both models.
PRIOR = 5


def _ngrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Buckets of each slice's words and word pairs, and the row that each belongs to."""
    shift = np.uint64(64 - BUCKET_BITS)
    for part in text_slices(column):
        words = find_words(part, SPACES)
        pairs, first = shingles(words, 2)
        rows = [np.repeat(np.arange(len(part.offsets) - 1), np.diff(f)) for f in (words.first, first)]
        yield part.first_row, np.concatenate([words.hashes, pairs]) >> shift, np.concatenate(rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket in all texts of a task, and in those marked as targets."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        target = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for first_row, buckets, rows in _ngrams(batch.column(0)):
            counts[0] += np.bincount(buckets, minlength=counts.shape[1])
            counts[1] += np.bincount(buckets[target[first_row + rows]], minlength=counts.shape[1])
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "raw", "target"])


def _weigh(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = np.zeros(batch.num_rows)
        for first_row, buckets, rows in _ngrams(batch.column(1)):
            own = np.bincount(rows, ratios[buckets])
            weights[first_row : first_row + len(own)] = own
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], ["doc_id", "log_weight"])


def fitted_targets(targets: DataFrame) -> DataFrame:
    """The ``doc_id`` of the target documents that the target model is fitted on."""
    some = targets.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().where(
        F.pmod(F.xxhash64("doc_id", F.lit("measured")), F.lit(MEASURED)) != 0)
    return stored(some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TARGETS), "fitted-targets")


def weigh_documents(docs: DataFrame, fitted: DataFrame, seed: int = 0) -> DataFrame:
    """Log weight of every document, and its weight with Gumbel noise.

    ``fitted`` has the ``doc_id`` of at most ``MOST_TARGETS`` documents of the wanted kind. Returns
    ``doc_id``, ``log_weight`` and ``noisy_weight`` for each row of ``docs``. The noise depends on
    ``doc_id`` and ``seed`` alone, so a repeated task draws the same. Texts without words, and all
    texts if there are no targets, weigh 0.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # at most MOST_TARGETS short rows
    marks = F.broadcast(fitted.withColumn("fitted", F.lit(True)))
    marked = texts.join(marks, "doc_id", "left").select("text", F.coalesce("fitted", F.lit(False)))
    sums = map_texts(marked, _count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for bucket, raw, target in sums:
        counts[:, bucket] = raw, target
    ratios = np.zeros(1 << BUCKET_BITS)
    if counts[1].any():
        expected = counts[0] * counts[1].sum() / counts[0].sum()
        ratios = np.log((counts[1] + PRIOR) / (expected + PRIOR))
    weighed = map_texts(texts, partial(_weigh, ratios=ratios), "doc_id long, log_weight double")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    return weighed.withColumn("noisy_weight", F.col("log_weight") - F.log(-F.log(uniform)))


def _kth_largest(weighed: DataFrame, k: int) -> float:
    """The k-th largest noisy weight, by narrowing a range until the count above it is ``k``."""
    low, high = weighed.agg(F.min("noisy_weight"), F.max("noisy_weight")).first()
    above = 0
    while low < high:
        step = (high - low) / 1000
        bin_ = F.least(F.floor((F.col("noisy_weight") - low) / step), F.lit(999))
        inside = weighed.where(F.col("noisy_weight").between(low, high)).groupBy(bin_.alias("bin"))
        for row in inside.agg(F.count("*").alias("n"), F.min("noisy_weight"), F.max("noisy_weight")).orderBy(F.desc("bin")).collect():
            if above + row["n"] >= k:
                low, high = row[2], row[3]
                break
            above += row["n"]
    return low


def resample(docs: DataFrame, targets: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """Draw ``k`` documents of ``docs`` by importance; ties at the last place are all kept.

    Without ``k``, as many are drawn as it takes to hold on to ``TARGET_RECALL`` of the target
    documents themselves, so that documents of their kind stay. Returns ``doc_id``, ``log_weight``,
    ``noisy_weight`` and whether it is ``drawn`` for every row. An empty table gives no rows; without
    targets every weight is equal, and without ``k`` all rows are drawn.
    """
    fitted = fitted_targets(targets)
    weighed = stored(weigh_documents(docs, fitted, seed), "weights")
    if k is None:
        unseen = targets.select(F.col("doc_id").cast("long").alias("doc_id")).join(F.broadcast(fitted), "doc_id", "left_anti")
        known = stored(weighed.join(unseen, "doc_id", "left_semi").select("noisy_weight"), "unseen-targets")
        number = known.count()
        bar = _kth_largest(known, max(1, round(TARGET_RECALL * number))) if number else float("-inf")
    else:
        bar = _kth_largest(weighed, k) if 0 < k < weighed.count() else float("inf") if k < 1 else float("-inf")
    return weighed.select("doc_id", "log_weight", "noisy_weight", (F.col("noisy_weight") >= bar).alias("drawn"))
