"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best-fit decreasing: documents go from longest to shortest, each into the open sequence with
the least room that still holds it. A segment tree over the remaining capacities finds that
sequence in logarithmic time. Documents of one length are interchangeable, so the tree works
on counts: the driver sees one number per length and plans runs of placements, which Spark
then hands out to the documents. The plan equals that of placing them one by one.

Each task numbers its pieces of one length as it writes them. With the counts of the tasks
before it that gives every piece its number, and no token ids are moved for it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolmart.llm.tables import map_texts, small_side, stored
from poolmart.llm.tokens import ENCODE_BYTES, encoder
from poolmart.llm.words import text_slices


class CapacityTree:
    """Which remaining capacities have open sequences, as a segment tree."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.width)

    def add(self, room: int, change: int) -> None:
        at = room + self.width
        while at:
            self.filled[at] += change
            at //= 2

    def tightest(self, length: int) -> int | None:
        """Least room of at least ``length`` that an open sequence has."""
        at = length + self.width
        if self.filled[at]:
            return length
        while at > 1 and (at % 2 or not self.filled[at + 1]):
            at //= 2
        if at <= 1:
            return None
        at += 1
        while at < self.width:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        return at - self.width


class Placement(NamedTuple):
    """Pieces ``first`` to ``first + count`` of one length go into sequences from ``sequence``, ``each`` per sequence."""

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Placements of all pieces, given how many there are of each length."""
    tree, open_, plan, sequences = CapacityTree(capacity), {}, [], 0
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, group = capacity, (sequences, -(-left // (capacity // length)))
                sequences += group[1]
            else:
                group = open_[room].pop()
                tree.add(room, -1)
            start, number = group
            each = room // length
            for used, per in ((min(number, left // each), each), (1, left % each)):
                if used and per and number and left:
                    plan.append(Placement(length, first, used * per, per, start, capacity - room))
                    if rest := room - per * length:
                        open_.setdefault(rest, []).append((start, used))
                        tree.add(rest, 1)
                    first, left, start, number = first + used * per, left - used * per, start + used, number - used
            if number:
                open_.setdefault(room, []).append((start, number))
                tree.add(room, 1)
    return plan


def _pieces(batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, end_id: int, with_ids: bool, width: int) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and cut those that are longer than a sequence."""
    encode, part_id, seen = encoder(vocabulary).encode, TaskContext.get().partitionId(), Counter()
    for batch in batches:
        for part in text_slices(batch.column(1), ENCODE_BYTES):
            ids, first = encode(part)
            rows, pieces, starts, lengths, sums, within, kept = [], [], [], [], [], [], []
            for k, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
                own = np.append(ids[a:b], end_id).astype("<u4")
                if int(own.max()) >> 8 * width:
                    raise ValueError(f"token id {own.max()} does not fit {width} bytes")
                head = len(own) % capacity or capacity
                for piece, end in enumerate(range(head, len(own) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    data = own[start:end].tobytes()
                    rows.append(part.first_row + k)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(data))
                    within.append(seen[end - start])
                    seen[end - start] += 1
                    if with_ids:
                        kept.append(own[start:end].astype(f"<u{width}").tobytes())
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (pieces, starts, lengths, sums, [part_id] * len(rows), within))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "within"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.binary())] * with_ids, names + ["ids"] * with_ids)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False,
                   width: int = 4) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a file of byte-level BPE ranks. Each document is its token ids
    and then ``end_id``. A longer one is cut into full pieces, with what is left over as its
    first piece. Returns per piece ``doc_id``, ``piece``, ``start`` within the document, ``length``,
    ``ids_crc32`` over the ids as little-endian 32-bit numbers, ``sequence_id`` and ``offset`` in
    the sequence; ``with_ids`` adds the ids themselves as such numbers of ``width`` bytes. Null and empty texts are a
    single ``end_id``; repeated rows are packed each. Which of several pieces of one length goes to
    which sequence depends on how the table is divided into partitions. Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
    schema = "doc_id long, piece long, start long, length long, ids_crc32 long, part long, within long" + ", ids binary" * with_ids
    pieces = stored(map_texts(texts, partial(_pieces, vocabulary=vocabulary, capacity=capacity, end_id=end_id, with_ids=with_ids, width=width), schema), "pieces", "zstd")
    parts = stored(pieces.groupBy("length", "part").count(), "counts")
    counts = {r["length"]: r["count"] for r in parts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_best_fit(counts, capacity), "length long, first long, count long, each long, sequence long, place long")

    before = parts.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    numbered = pieces.join(small_side(before, 24), ["length", "part"]).withColumn("number", F.expr("before + within"))
    # one row per run of placements, of which there are at most a few per length
    placed = numbered.join(F.broadcast(plan), (numbered["length"] == plan["length"]) & F.expr("number >= first and number < first + count"))
    return placed.select(
        "doc_id", "piece", "start", numbered["length"], "ids_crc32", F.expr("sequence + (number - first) div each").alias("sequence_id"),
        (F.col("place") + F.expr("(number - first) % each") * numbered["length"]).alias("offset"), *["ids"] * with_ids)


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves, from packed pieces with their ids.

    Returns per sequence ``sequence_id``, ``ids``, its token ids in the width they were packed with, and
    ``pieces``, an array of ``offset``, ``doc_id``, ``piece``, ``start`` and ``length`` in the order in
    which they stand there.
    """
    place = ["offset", "doc_id", "piece", "start", "length"]
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct(*place, "ids"))).alias("parts"))
    return parts.select(
        "sequence_id", F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids"),
        F.transform("parts", lambda p: F.struct(*[p[c].alias(c) for c in place])).alias("pieces"))


def digest_sequences(sequences: DataFrame, width: int = 4) -> DataFrame:
    """One row per piece in the sequences, with the checksum of the ids that stand at its place, as 32-bit numbers."""
    own = f"substring(ids, int({width} * p.offset + 1), int({width} * p.length))"
    if width < 4:
        own = f"unhex(regexp_replace(hex({own}), '(.{{{2 * width}}})', '$1{'00' * (4 - width)}'))"
    pieces = F.expr(f"""transform(pieces, p -> struct(p.doc_id, p.piece, p.start, p.length,
        crc32({own}) as ids_crc32, sequence_id, p.offset))""")
    return sequences.select(F.inline(pieces))
