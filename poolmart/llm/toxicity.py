"""Score documents for toxicity and point out the sentences that cause it.

Labels exist for documents only. Each document is a bag of sentences, and a sentence has a
probability of being toxic by a logistic model over its words; the document is toxic unless
every sentence is harmless (noisy-or). Fitting that to the document labels teaches the model
which sentences are to blame.

A word counts as itself and by its first letters, so inflected forms share what is learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart.llm.tables import map_texts
from poolmart.llm.words import PUNCTUATION, TextSlice, find_words, text_slices

BUCKET_BITS = 18
#: Lengths in bytes of the beginnings that count beside the whole word.
STEMS = (4, 5, 6)
#: Labelled documents to fit the model on, at most; those of smallest hash are taken.
MOST_LABELLED = 30_000
#: Buckets that may have a weight, at most: those whose documents differ most in their labels,
#: by more than chance allows (squared standard errors).
MOST_FEATURES, LEAST_EVIDENCE = 1000, 25
#: Strength of the pull of weights to 0, in documents.
RIDGE = 0.03
#: A sentence is offending from this probability on.
OFFENDING = 0.5
_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))


class Model(NamedTuple):
    """Weight of each bucket, and the log odds of a sentence without any."""

    weights: np.ndarray
    bias: float


def _features(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, the sentence of each, the document of each sentence, and sentence starts."""
    words = find_words(part, PUNCTUATION)
    begins = np.zeros(len(part.data) + 1, bool)
    begins[1:] = _SENTENCE_END[part.data]
    begins[part.offsets[:-1]] = True
    begins = np.flatnonzero(begins[:-1]) if len(part.data) else np.zeros(0, np.int64)
    sentence = np.searchsorted(begins, words.starts, "right") - 1
    hashes, owners = [words.hashes], [sentence]
    for size in STEMS:
        long = words.ends - words.starts > size
        hashes.append(words.runs.hashes(words.starts[long], words.starts[long] + size) ^ np.uint64(size))
        owners.append(sentence[long])
    docs = np.searchsorted(part.offsets, begins, "right") - 1
    return np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS), np.concatenate(owners), docs, begins


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per bucket, harmless and toxic."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        labels = batch.column(2).to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column(1)):
            buckets, sentence, docs, _ = _features(part)
            pairs = np.unique(docs[sentence] << BUCKET_BITS | buckets.astype(np.int64))
            toxic = labels[part.first_row + (pairs >> BUCKET_BITS)]
            for k in (0, 1):
                counts[k] += np.bincount(pairs[toxic == k] & ((1 << BUCKET_BITS) - 1), minlength=counts.shape[1])
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "harmless", "toxic"])


def _bags(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per labelled document its number of sentences, and the chosen buckets with their sentences."""
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    for batch in batches:
        out = []
        for part in text_slices(batch.column(1)):
            buckets, sentence, docs, _ = _features(part)
            keep = np.flatnonzero(place[buckets] >= 0)
            keep = keep[np.argsort(docs[sentence[keep]], kind="stable")]
            owner = docs[sentence[keep]]
            for k in range(len(part.offsets) - 1):
                own = keep[np.searchsorted(owner, k) : np.searchsorted(owner, k + 1)]
                out.append((int((docs == k).sum()) if len(docs) < 64 else int(np.searchsorted(docs, k + 1) - np.searchsorted(docs, k)),
                            place[buckets[own]].tolist(), sentence[own].tolist()))
        sentences, features, owners = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(2), pa.array(sentences, pa.int32()), pa.array(features, pa.list_(pa.int32())), pa.array(owners, pa.list_(pa.int32()))],
            ["toxic", "sentences", "features", "owners"])


def fit_bags(toxic: np.ndarray, sentences: np.ndarray, docs: np.ndarray, owners: np.ndarray, features: np.ndarray,
             n_features: int, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    ``docs``, ``owners`` and ``features`` list the document, sentence and feature of every word.
    """
    _, example, sentence = np.unique(docs.astype(np.int64) << 32 | owners, return_index=True, return_inverse=True)
    doc = docs[example]
    plain = sentences - np.bincount(doc, minlength=len(toxic))
    theta = np.zeros(n_features + 1)
    theta[-1] = -6.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        odds = np.bincount(sentence, theta[features], len(doc)) + theta[-1]
        p, p_plain = 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1 / (1 + np.exp(-theta[-1]))
        harmless = np.exp(-np.bincount(doc, np.logaddexp(0, odds), len(toxic)) - plain * np.logaddexp(0, theta[-1]))
        blame = np.where(toxic == 1, harmless / np.maximum(1 - harmless, 1e-9), -1.0)
        slope = blame[doc] * p
        gradient = np.append(np.bincount(features, slope[sentence], n_features), slope.sum() + (blame * plain).sum() * p_plain)
        gradient = (gradient - RIDGE * np.append(theta[:-1], 0)) / max(len(toxic), 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` 0 or 1) of some documents.

    Rows without a label, or whose label is null, take no part. Without any toxic or any
    harmless example the model gives every sentence the same small probability.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id is not null and toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # at most MOST_LABELLED short rows
    examples = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    counted = map_texts(examples, _label_counts, "bucket long, harmless long, toxic long")
    total = examples.groupBy("toxic").count().collect()
    total = {r["toxic"]: r["count"] for r in total}
    if len(total) < 2:
        return Model(np.zeros(1 << BUCKET_BITS), -8.0)
    share = F.col("toxic") / total[1] - F.col("harmless") / total[0]
    chance = (F.col("toxic") + F.col("harmless")) / (total[0] + total[1]) * (1 / total[0] + 1 / total[1])
    evidence = share * share / chance
    best = (counted.groupBy("bucket").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))
            .where(evidence > LEAST_EVIDENCE).orderBy(F.desc(evidence), "bucket").limit(MOST_FEATURES).select("bucket").collect())
    features = np.array([r[0] for r in best], np.int64)
    bags = map_texts(examples, partial(_bags, chosen=features), "toxic int, sentences int, features array<int>, owners array<int>").toArrow()
    lists = bags["features"].combine_chunks(), bags["owners"].combine_chunks()
    doc = np.repeat(np.arange(bags.num_rows), np.diff(lists[0].offsets.to_numpy()))
    found, bias = fit_bags(bags["toxic"].to_numpy(), bags["sentences"].to_numpy(), doc,
                           lists[1].flatten().to_numpy(), lists[0].flatten().to_numpy(), len(features))
    weights = np.zeros(1 << BUCKET_BITS)
    weights[features] = found
    return Model(weights, bias)


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, places = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
        for part in text_slices(batch.column(1)):
            buckets, sentence, docs, begins = _features(part)
            odds = np.bincount(sentence, model.weights[buckets], len(docs)) + model.bias
            harmless = np.bincount(docs, np.logaddexp(0, odds), len(part.offsets) - 1)
            scores[part.first_row : part.first_row + len(harmless)] = -np.expm1(-harmless)
            for k in np.flatnonzero(odds >= np.log(OFFENDING / (1 - OFFENDING))).tolist():
                start = part.offsets[docs[k]]
                end = begins[k + 1] if k + 1 < len(begins) else len(part.data)
                before, own = (part.data[a:b].tobytes().decode() for a, b in ((start, begins[k]), (begins[k], end)))
                places[part.first_row + docs[k]].append({"start": len(before), "length": len(own)})
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(places, kind)], ["doc_id", "score", "sentences"])


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Toxicity of every document from 0 to 1, with its offending sentences.

    Returns ``doc_id``, ``score`` and ``sentences``, the start and length in characters of each
    offending sentence. Null and empty texts score 0; repeated rows are scored each. Only
    ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    return map_texts(texts, partial(_score, model=model), "doc_id long, score double, sentences array<struct<start: int, length: int>>")
