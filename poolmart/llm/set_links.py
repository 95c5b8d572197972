"""Exact Jaccard join of documents as sets of word n-grams, up to connected groups.

Two sets can only be similar enough if few elements are in just one of them. The space of
hashes is cut into more parts than that number allows to differ, so similar sets agree on
several whole parts; a key per part brings them together. A set that has too few parts in
common with all others taken together links to none. The rest form families of sets that
meet, and each family is joined exactly:

* index lists hold the sets of an element in order of size, and a set reads only the block
  of each list whose sizes can match, skipping what lies before and behind it;
* the overlaps of a set follow from those of a similar set already answered, by adding the
  lists of elements that are new and taking away those of elements that are gone.

Equal sets are joined once. Large families are cut into blocks, and every pair of blocks is
a task of its own, so no task holds more than two blocks.
"""

from __future__ import annotations

from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart.llm.tables import components, held_rows, map_texts, small_side, stored
from poolmart.llm.words import SPACES, find_words, mix, shingles, spans, text_slices

#: A block of a family holds about this many sets and elements.
BLOCK_SETS, BLOCK_ELEMENTS = 2048, 2_000_000


class SizeClass(NamedTuple):
    """Sets of ``least`` elements up to the next class; pairs that it brings together differ in at most ``differ``."""

    least: int
    differ: int

    @property
    def spare(self) -> int:
        """Parts beyond ``differ + 1``; linked sets agree on one more than these."""
        return 3 + self.differ // 4


@lru_cache(maxsize=8)
def size_classes(percent: int) -> tuple[SizeClass, ...]:
    """Classes such that a linked pair lies in one class or in two neighbouring ones."""
    least, out = 1, []
    while least < 1 << 40:
        largest = max(least, 100 * max(least - 1, 1) // percent)
        other = 100 * largest // percent
        out.append(SizeClass(least, (largest + other) * (100 - percent) // (100 + percent)))
        least = largest + 1
    return tuple(out)


@lru_cache(maxsize=4096)
def _limits(parts: int) -> np.ndarray:
    return np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)


def part_keys(elements: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Keys of the parts of one sorted set, for pairs with larger and with smaller sets.

    Each list comes with the number of keys that the set shares with any set it links to.
    Empty parts have no keys, unless there are so many that sets could link by them alone.
    """
    classes = size_classes(percent)
    own = int(np.searchsorted([c.least for c in classes[:200]], len(elements), "right")) - 1
    sums, out = np.zeros(len(elements) + 1, np.uint64), []
    np.cumsum(mix(elements), out=sums[1:])
    for k in (own, own - 1):
        if k < 0 or not classes[k].differ:
            continue
        parts = classes[k].differ + 1 + classes[k].spare
        cuts = np.concatenate([[0], np.searchsorted(elements, _limits(parts)), [len(elements)]])
        keys = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(np.arange(parts, dtype=np.uint64) + np.uint64(k << 32)))
        filled = cuts[1:] > cuts[:-1]
        shared = classes[k].spare + 1 - (parts - int(filled.sum()))
        out.append((shared, keys[filled]) if shared > 0 else (1, keys))
    return out


def _sets(column: pa.Array, size: int):
    """The sorted set of every text in turn."""
    for part in text_slices(column):
        hashes, first = shingles(find_words(part, SPACES), size)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            yield np.unique(hashes[a:b])


def _describe(batches, size: int, percent: int):
    """Size, digest and part keys of each document's set."""
    for batch in batches:
        counts, digests, needs, keys, lists = [], [], [], [], [0]
        for elements in _sets(batch.column(1), size):
            counts.append(len(elements))
            digests.append((mix(elements).sum(dtype=np.uint64), mix(~elements).sum(dtype=np.uint64)))
            for side, (shared, own) in enumerate(part_keys(elements, percent) if len(elements) else []):
                needs.append(2 * shared + side)
                keys.append(own)
            lists.append(len(keys))
        digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
        offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        values = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
        both = pa.StructArray.from_arrays([pa.array(needs, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["need", "keys"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy()),
             pa.ListArray.from_arrays(pa.array(lists, pa.int32()), both)],
            ["doc_id", "n_shingles", "digest_1", "digest_2", "parts"])


def _elements(batches, size: int):
    """The sets themselves, as bytes; every other column stays."""
    for batch in batches:
        sets = pa.array([s.tobytes() for s in _sets(batch.column(0), size)], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], sets], [*batch.schema.names[1:], "elements"])


def link_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position of a set that it reaches by links."""
    n = len(sets)
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    _, ids = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    entries = np.sort(ids.astype(np.int64) * n + np.repeat(np.arange(n), sizes))

    def holders(elements: np.ndarray, begin: int, end: int) -> np.ndarray:
        """How many of the elements each set from ``begin`` to ``end`` holds."""
        low = np.searchsorted(entries, elements * n + begin)
        high = np.searchsorted(entries, elements * n + end)
        return np.bincount(entries[spans(low, high - low)] % n - begin, minlength=end - begin) if end > begin else np.zeros(0, int)

    label = np.arange(n)
    known, known_end, overlap = np.zeros(0, np.int64), 0, np.zeros(n, np.int64)
    for x in range(n):
        own = np.sort(ids[bounds[x] : bounds[x + 1]])
        end = int(np.searchsorted(sizes, 100 * sizes[x] // percent, "right"))
        new, gone = np.setdiff1d(own, known, True), np.setdiff1d(known, own, True)
        if len(new) + len(gone) < len(own) and known_end > x:
            overlap[x:known_end] += holders(new, x, known_end) - holders(gone, x, known_end)
            overlap[known_end:end] = holders(own, known_end, end)
        else:
            overlap[x:end] = holders(own, x, end)
        known, known_end = own, end
        found = overlap[x:end]
        linked = x + np.flatnonzero(100 * found >= percent * (sizes[x] + sizes[x:end] - found))
        groups = np.unique(label[linked])
        if len(groups) > 1:
            label[np.isin(label, groups)] = groups[0]
    out = np.empty(n, np.int64)
    out[order] = label
    first = np.full(n, n)
    np.minimum.at(first, out, np.arange(n))
    return first[out]


def _link_family(table: pa.Table, percent: int) -> pa.Table:
    """Links from each set of a block pair to the first of its group."""
    table = table.sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    label = link_labels([np.frombuffer(x, np.uint64) for x in table["elements"].to_pylist()], percent)
    apart = ids != ids[label]
    return pa.table({"a": ids[apart], "b": ids[label][apart]})


def linked_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of linked documents that each document belongs to.

    Words are runs without white space, with A-Z as a-z; a document is the set of its distinct
    runs of ``shingle_words`` words, or of its whole sequence if that is shorter. Two documents
    link when ``100 * intersection >= percent * union``. Returns per row ``doc_id``, ``n_shingles``
    (size of the set) and ``component_id``, the smallest doc_id reachable by links. A null or
    empty text has no shingles and stays alone. Repeated rows keep their number; rows with one id
    count as one document. Other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sets = stored(map_texts(docs, partial(_describe, size=shingle_words, percent=percent),
        "doc_id long, n_shingles long, digest_1 long, digest_2 long, parts array<struct<need: int, keys: array<long>>>"), "sets")
    same = ["n_shingles", "digest_1", "digest_2"]
    first = sets.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    # only what is held more than once is joined, from a table of its own, so that hot keys can be split
    first = stored(first.where("n > 1").drop("n"), "repeated-sets")
    named = stored(sets.select("doc_id", *same).join(small_side(first, 64), same, "left")
                   .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "named")

    copies = named.where("doc_id <> first_id").select("doc_id")
    parts = (sets.join(small_side(copies, 16), "doc_id", "left_anti").select("doc_id", F.inline("parts"))
             .select("doc_id", "need", F.explode("keys").alias("part")))
    held = stored(parts.groupBy("part").count().where("count > 1").select("part"), "held-parts")
    shared = stored(held_rows(parts, "part", held), "shared-parts")
    # the last bit of need tells the two lists of a set apart
    similar = shared.groupBy("doc_id", "need").count().where("count >= need div 2").select("doc_id", "need")
    meeting = stored(shared.join(similar, ["doc_id", "need"]).select("part", F.col("doc_id").alias("a")), "meeting-sets")
    least = stored(meeting.groupBy("part").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n"), "least-sets")
    met = meeting.join(small_side(least, 32), "part").select("a", "b")
    families = components(met.where("a <> b"))
    heads = families.select(F.col("component").alias("node"), "component").distinct()
    members = families.union(heads).join(named.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / F.lit(BLOCK_SETS), F.sum("n_shingles") / F.lit(BLOCK_ELEMENTS))).alias("blocks"))
    members = stored(members.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "blocks"), "families")

    similar_texts = docs.join(small_side(members, 32), "doc_id").select("text", "doc_id", "component", "blocks")
    elements = map_texts(similar_texts, partial(_elements, size=shingle_words), "doc_id long, component long, blocks long, elements binary")
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != own) | (F.col("blocks") == 1))
    tasks = elements.select("*", F.explode(others).alias("other")).select(
        "component", F.least(own, "other").alias("block"), F.greatest(own, "other").alias("other"), "doc_id", "elements")

    def link(table: pa.Table) -> pa.Table:
        return _link_family(table, percent)

    links = tasks.groupBy("component", "block", "other").applyInArrow(link, "a long, b long")
    groups = components(links).withColumnRenamed("node", "first_id")
    return named.join(groups, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
