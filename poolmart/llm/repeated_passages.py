"""Remove passages that stand more than once in a corpus, by level-wise doubling.

A run of words can only be repeated if the runs of half its length within it are. The search
therefore begins with short runs, and only where these are repeated does it look at runs of
twice the length, until the wanted length is reached or no candidate is left.

The first level need not look at every short run. Of all short runs within a window the one
of smallest hash stands for the window. Equal windows are represented by equal runs, so a
window whose representative is found nowhere else is unique. About one run in ten is one.

Only hashes and places are shuffled. Counts are summed before the shuffle, so a passage that
stands in a third of all documents costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart.llm.tables import BROADCAST_BYTES, map_texts, small_side, stored
from poolmart.llm.words import SPACES, Runs, TextSlice, Words, find_words, text_slices, word_runs

#: Shorter runs are too often repeated by chance to be worth a level of their own.
SHORTEST_HALVED = 32
PLACES = "id long, digest long, start int, hash long"


def levels(words: int) -> list[int]:
    """Lengths of the runs that are searched, each at most twice the one before."""
    out = [(words + 1) // 2, words]
    while out[0] >= SHORTEST_HALVED:
        out.insert(0, (out[0] + 1) // 2)
    return out


def leftmost_smallest(values: np.ndarray, span: int) -> np.ndarray:
    """For every stretch of ``span`` values the place of its smallest, the first of equal ones."""
    at, width = np.arange(len(values)), 1
    while width < span and len(at):
        step = min(width, span - width)
        one, other = at[: max(len(at) - step, 0)], at[step:]
        at = np.where(values[other] < values[one], other, one)
        width += step
    return at


def _whole(words: Words, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` words that lie within one text."""
    counts = np.diff(words.first)
    return np.flatnonzero(np.arange(len(words.hashes)) + length <= np.repeat(words.first[1:], counts))


def _marks(starts: pa.ListArray, part: TextSlice, words: Words) -> np.ndarray:
    """Marks the words of a slice at which the given runs begin."""
    rows = starts.slice(part.first_row, len(part.offsets) - 1)
    counts = pc.list_value_length(rows).fill_null(0).to_numpy(zero_copy_only=False)
    marks = np.zeros(len(words.hashes) + 1, bool)
    marks[rows.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], counts)] = True
    return marks


def _search(words: Words, runs: Runs, kept: np.ndarray, lengths: list[int], level: int) -> np.ndarray:
    """Starts of the runs of this level that may be repeated, given those repeated at the level before."""
    if level >= 2:
        windows = _whole(words, lengths[level])
        return windows[kept[windows] & kept[windows + lengths[level] - lengths[level - 1]]]
    windows, short = _whole(words, lengths[1]), np.arange(max(len(words.hashes) - lengths[0] + 1, 0))
    hashes = runs.hashes(short, short + lengths[0])
    stands_for = leftmost_smallest(hashes, lengths[1] - lengths[0] + 1)[windows]
    return windows[kept[stands_for]] if level else np.unique(stands_for)


def _candidates(batches: Iterator[pa.RecordBatch], lengths: list[int], level: int) -> Iterator[pa.RecordBatch]:
    """Places and hashes of the runs of this level that may be repeated."""
    for batch in batches:
        for part in text_slices(batch.column(2)):
            words = find_words(part, SPACES, fold_case=False)
            runs = word_runs(words)
            at = _search(words, runs, _marks(batch.column(3), part, words), lengths, level)
            row = np.searchsorted(words.first, at, "right") - 1
            owner = pa.array(row + part.first_row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array((at - words.first[row]).astype(np.int32)),
                 pa.array(runs.hashes(at, at + lengths[level]).view(np.int64))], ["id", "digest", "start", "hash"])


def _repeated(places: DataFrame) -> DataFrame:
    """Places of the runs whose hash occurs more than once."""
    again = stored(places.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    return places.join(small_side(again, 16), "hash", "left_semi")


def _single(places: DataFrame) -> DataFrame:
    """Places of the runs whose hash occurs once; the sums carry them along, so no join is needed."""
    once = places.groupBy("hash").agg(F.count("*").alias("n"), *[F.any_value(c).alias(c) for c in ("id", "digest", "start")])
    return once.where("n = 1")


def _by_text(places: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The starts of each text in one row, and the bytes that they take."""
    table = stored(places.groupBy("id", "digest").agg(F.collect_list("start").alias(column)), column)
    rows, starts = table.agg(F.count("*"), F.sum(F.size(column))).first()
    return table, 64 * rows + 4 * (starts or 0)


def _with(texts: DataFrame, table: DataFrame, size: int, how: str = "left") -> DataFrame:
    return texts.join(F.broadcast(table) if size <= BROADCAST_BYTES else table, ["id", "digest"], how)


def _cut(batches: Iterator[pa.RecordBatch], lengths: list[int]) -> Iterator[pa.RecordBatch]:
    """The words that no repeated run covers, joined by single spaces."""
    for batch in batches:
        for part in text_slices(batch.column(1)):
            words = find_words(part, SPACES, fold_case=False)
            at = _search(words, word_runs(words), _marks(batch.column(2), part, words), lengths, len(lengths) - 1)
            begins = np.zeros(len(words.hashes), np.int64)
            begins[at[~_marks(batch.column(3), part, words)[at]]] = 1
            covered, length = np.cumsum(begins), lengths[-1]
            covered[length:] -= covered[:-length].copy()
            keep = covered == 0
            removed = np.concatenate([[0], np.cumsum(~keep)])[words.first]
            # a kept word takes the separator behind it along, unless it is its text's last
            row = np.searchsorted(words.first, np.flatnonzero(keep), "right") - 1
            last = np.append(row[1:] != row[:-1], True)[: len(row)]
            starts, ends = words.starts[keep], words.ends[keep]
            data = part.data.copy()
            data[ends[~last]] = 0x20
            edges = np.zeros(len(data) + 2, np.int8)
            edges[starts] += 1
            edges[ends + ~last] -= 1
            inside = np.cumsum(edges[: len(data)], dtype=np.int8).astype(bool)
            offsets = np.concatenate([[0], np.cumsum(inside)])[part.offsets]
            text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside]))
            rows = batch.column(0).slice(part.first_row, len(text))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(np.diff(words.first)), pa.array(np.diff(removed)), text.cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, least_words: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the words that belong to a repeated run of ``least_words`` words.

    Words are runs without white space, compared as they are. A run is repeated if its words also
    stand, in this order, from any other place on, of the same or another document; all its
    occurrences go. Runs are judged on the texts given, not on what is left of them.

    Returns per row ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by
    single spaces. Null and empty texts have no words and an empty result. Repeated rows are
    copies of each other, so long ones lose all their words. Rows without an id are treated like
    others. Other columns of ``docs`` are not read. A text is held in memory whole, with about
    forty times its size while it is searched.
    """
    lengths = levels(least_words)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text")).withColumns({
        # two rows that share both keys have one text, and so the same repeated runs
        "id": F.coalesce(F.col("doc_id").try_cast("long"), F.lit(0)), "digest": F.xxhash64("text")})

    def search(some: DataFrame, level: int) -> DataFrame:
        places = map_texts(some.select("id", "digest", "text", "repeated"), partial(_candidates, lengths=lengths, level=level), PLACES)
        return places if level == last else stored(places, f"runs-of-{lengths[level]}")

    last, found = len(lengths) - 1, texts.withColumn("repeated", F.lit(None).cast("array<int>"))
    for level in range(last):
        repeated, size = _by_text(_repeated(search(found, level)), "repeated")
        if not size:
            break
        found = _with(texts, repeated, size, "inner")
    single, single_size = _by_text(_single(search(_with(texts, repeated, size, "inner"), last)), "single")
    marked = _with(_with(texts, repeated, size), single, single_size)
    return map_texts(marked.select("doc_id", "text", "repeated", "single"), partial(_cut, lengths=lengths),
                     f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, n_removed long, kept_text string")
