"""Find passages of benchmark items in documents, word-level near copies included.

Every document is read through windows as long as an item. A window's SimHash is looked up in an
index of Hamming blocks: fingerprints within the radius differ in few bits of at least one block,
and the index lists each item under every block value that close to its own, so a lookup per block
finds all of them. An item found this way is then compared exactly with the document's windows, by
the share of word shingles that they have in common, each weighted by its number of occurrences.

Windows that hold too few shingles of any item to reach the wanted similarity are skipped
beforehand, which drops none that could match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart.llm.tables import map_texts
from poolmart.llm.words import PUNCTUATION, find_words, shingles, spans, text_slices
from poolmart.session import new_work_dir
from poolmart.sinks.paths import file_system, list_names

#: Items searched for in one pass over the documents, by number and bytes of text.
PASS_ITEMS, PASS_BYTES = 1000, 8 << 20
#: Largest number of differing bits between the fingerprints of a window and an item. Of passages
#: just above a similarity of 0.8, fewer than one in a thousand have no window that close.
RADIUS = 19
#: First bit of each Hamming block, and the end of the last.
_BLOCKS = (0, 13, 26, 39, 52, 64)
_FILTER_BITS = 22
#: Windows whose fingerprints are computed at once.
_WINDOWS = 4096
_BITS = np.arange(64, dtype=np.uint64)
MATCHES = "doc_id long, item_id long, similarity double, distance int, first_word long, n_words long"


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start."""
    votes = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1, axis=0, out=votes[1:])
    return np.packbits(votes[starts + size] > votes[starts], axis=1, bitorder="little").view(np.uint64)[:, 0]


class HammingBlocks:
    """Fingerprints listed under every value close to their own, block by block."""

    def __init__(self, marks: np.ndarray, radius: int = RADIUS):
        self.marks, self.radius, self.lists = marks, radius, []
        for low, high in zip(_BLOCKS, _BLOCKS[1:]):
            flips = [sum(1 << b for b in bits) for n in range(radius // (len(_BLOCKS) - 1) + 1) for bits in combinations(range(high - low), n)]
            keys = (self._block(marks, low, high)[:, None] ^ np.array(flips)).ravel()
            order = np.argsort(keys, kind="stable")
            self.lists.append((np.searchsorted(keys[order], np.arange((1 << high - low) + 1)), order // len(flips)))

    @staticmethod
    def _block(marks: np.ndarray, low: int, high: int) -> np.ndarray:
        return (marks >> np.uint64(low)).astype(np.int64) & (1 << high - low) - 1

    def near(self, marks: np.ndarray) -> np.ndarray:
        """All listed fingerprints within the radius of any of ``marks``, by number."""
        found = []
        for (low, high), (begins, holders) in zip(zip(_BLOCKS, _BLOCKS[1:]), self.lists):
            keys = self._block(marks, low, high)
            counts = begins[keys + 1] - begins[keys]
            listed, window = holders[spans(begins[keys], counts)], np.repeat(np.arange(len(marks)), counts)
            found.append(listed[np.bitwise_count(self.marks[listed] ^ marks[window]) <= self.radius])
        return np.unique(np.concatenate(found))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles of two lists, repeated ones as often as they occur."""
    common = (Counter(a.tolist()) & Counter(b.tolist())).total()
    return common / (len(a) + len(b) - common)


class ItemIndex:
    """Shingles, fingerprints and Hamming blocks of some benchmark items, by size."""

    def __init__(self, items: pa.Table, shingle_words: int):
        column = items["text"].combine_chunks()
        self.shingle_words, self.ids, self.sets = shingle_words, [], []
        for part in text_slices(column):
            hashes, first = shingles(find_words(part, PUNCTUATION), shingle_words)
            for k in np.flatnonzero(np.diff(first)):
                self.ids.append(items["item_id"][part.first_row + k].as_py())
                self.sets.append(hashes[first[k] : first[k + 1]])
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        self.marks = np.array([fingerprints(s, np.zeros(1, int), len(s))[0] for s in self.sets], np.uint64)
        self.known = np.unique(np.concatenate(self.sets)) if self.sets else np.zeros(0, np.uint64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - _FILTER_BITS)] = True
        by_size = {size: np.flatnonzero(self.sizes == size) for size in np.unique(self.sizes).tolist()}
        self.blocks = {size: (items, HammingBlocks(self.marks[items])) for size, items in by_size.items()}

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Places of shingles that some item has."""
        if not len(self.known):
            return np.zeros(0, np.int64)
        places = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.known, hashes[places]), len(self.known) - 1)
        return places[self.known[at] == hashes[places]]

    def matches(self, hashes: np.ndarray, hits: np.ndarray, similarity: float) -> dict[int, tuple]:
        """Best window of one document for each item in it: similarity, distance, place, shingles."""
        best: dict[int, tuple] = {}
        for size, (items, blocks) in self.blocks.items():
            width = min(size, len(hashes))
            need = ceil(similarity / (1 + similarity) * (width + size) - 1e-9)
            if len(hits) < need or width < need:
                continue
            windows = _windows_with(hits, need, width, len(hashes))
            found, rest = [], windows
            while len(rest):
                group = rest[: np.searchsorted(rest, rest[0] + _WINDOWS)]
                rest = rest[len(group) :]
                found.append(blocks.near(fingerprints(hashes[group[0] : group[-1] + width], group - group[0], width)))
            for item in items[np.unique(np.concatenate(found))].tolist() if found else []:
                match = self._compare(item, hashes, hits, need, width, similarity)
                if match:
                    best[item] = match
        return best

    def _compare(self, item: int, hashes: np.ndarray, hits: np.ndarray, need: int, width: int, similarity: float) -> tuple | None:
        """The window most similar to an item, if it is similar enough."""
        best, own = None, hits[np.isin(hashes[hits], self.sets[item])]
        for start in _windows_with(own, need, width, len(hashes)).tolist():
            found = weighted_similarity(hashes[start : start + width], self.sets[item])
            if found >= similarity and (best is None or found > best[0]):
                mark = fingerprints(hashes[start : start + width], np.zeros(1, int), width)[0]
                best = found, int(np.bitwise_count(mark ^ self.marks[item])), start, width
                if found == 1:
                    break
        return best


def _windows_with(hits: np.ndarray, need: int, width: int, length: int) -> np.ndarray:
    """Starts of the windows that hold at least ``need`` of the places ``hits``."""
    if len(hits) < need:
        return np.zeros(0, np.int64)
    # such a window starts shortly before or at one of them
    near = np.unique((hits[:, None] - np.arange(width)).ravel() if len(hits) * width < 1 << 20 else np.arange(length))
    near = near[(near >= 0) & (near <= length - width)]
    return near[np.searchsorted(hits, near + width) - np.searchsorted(hits, near) >= need]


@lru_cache(maxsize=1)
def load_index(folder: str, shingle_words: int) -> ItemIndex:
    """The index of the items stored in a folder, built once per worker process."""
    import pyarrow.dataset as ds

    fs, at = file_system(folder)
    found = ds.dataset(at, filesystem=fs, format="parquet", schema=pa.schema([("item_id", pa.int64()), ("text", pa.large_string())]))
    return ItemIndex(found.to_table(), shingle_words)


def _search(batches: Iterator[pa.RecordBatch], folder: str, shingle_words: int, similarity: float) -> Iterator[pa.RecordBatch]:
    index = load_index(folder, shingle_words)
    names = [column.split()[0] for column in MATCHES.split(", ")]
    for batch in batches:
        rows = []
        for part in text_slices(batch.column(1)):
            words = find_words(part, PUNCTUATION)
            hashes, first = shingles(words, index.shingle_words)
            hits = index.hits(hashes)
            for doc in np.unique(np.searchsorted(first, hits, "right") - 1).tolist():
                a, b = first[doc], first[doc + 1]
                own = hits[np.searchsorted(hits, a) : np.searchsorted(hits, b)] - a
                n_words = int(words.first[doc + 1] - words.first[doc])
                for item, (found, distance, start, width) in index.matches(hashes[a:b], own, similarity).items():
                    length = min(width + index.shingle_words - 1, n_words)
                    rows.append((batch.column(0)[part.first_row + doc].as_py(), index.ids[item], found, distance, start, length))
        columns = list(zip(*rows)) or [[] for _ in names]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def find_leaks(docs: DataFrame, items: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its place.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Words are runs of
    letters and digits, with A-Z as a-z. Returns one row per document and item found: the
    similarity and fingerprint distance of the best window, its first word and its length in
    words. Null and empty texts match nothing; an item of fewer than ``shingle_words`` words
    matches only a document of the same words; repeated rows and items are reported each.
    Large benchmarks are searched for in several passes; each task loads the items of its pass from
    the shared folder.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    usable = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    n, size = usable.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    passes = max(n // PASS_ITEMS, (size or 0) // PASS_BYTES) + 1
    folder = new_work_dir(spark, "benchmark")
    usable.withColumn("pass", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))).write.partitionBy("pass").parquet(folder)
    found = [map_texts(texts, partial(_search, folder=f"{folder}/{name}", shingle_words=shingle_words, similarity=similarity), MATCHES)
             for name in list_names(spark, folder) if name.startswith("pass=")]
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], MATCHES)
