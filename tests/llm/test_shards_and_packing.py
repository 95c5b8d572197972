"""Shards and training sequences: laws that any result must keep, and plain versions of the methods."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from poolmart.llm.packing import CapacityTree, digest_sequences, join_sequences, pack_documents, plan_best_fit
from poolmart.llm.queries import read, shard_by_metadata
from poolmart.llm.shards import shard_documents, write_shards


def test_written_shards_are_even_gapless_and_whole(spark, texts, tmp_dir):
    pick = random.Random(2)
    rows = ["same text " * 5] * 300 + ["x" * pick.randrange(400) for _ in range(900)] + [None, ""]
    docs = texts(rows).withColumn("slot", F.lit("gives way"))
    # ids that are null or repeated
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") != 7, F.greatest("doc_id", F.lit(3))))
    written = write_shards(shard_documents(docs, shards=8), f"{tmp_dir}/shards")
    found = written.collect()
    kept = docs.drop("slot").columns
    assert Counter(map(tuple, written.select(*kept).collect())) == Counter(map(tuple, docs.select(*kept).collect()))
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += len(r.text or "") + 1
        slots[r.shard].append(r.slot)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 2 * 401
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_odd_tables(texts, tmp_dir):
    assert write_shards(shard_documents(texts(["a"]).limit(0)), f"{tmp_dir}/none").collect() == []
    assert [r.shard for r in shard_documents(texts([None]), target_bytes=10).collect()] == [0]


def _tree(rows, levels, node=0):
    """Shard of each (size, position) row, by sorting every node along its widest axis."""
    if not levels:
        return {position: node for _, position in rows}
    axis = max(range(2), key=lambda k: max(p[k] for _, p in rows) - min(p[k] for _, p in rows))
    rows = sorted(rows, key=lambda r: r[1][axis])
    sums = [0, *accumulate(size for size, _ in rows)]
    cut = min(range(len(sums)), key=lambda k: abs(sums[k] - sums[-1] / 2))
    return _tree(rows[:cut], levels - 1, 2 * node) | _tree(rows[cut:], levels - 1, 2 * node + 1)


def test_shards_equal_a_tree_built_by_sorting(spark):
    pick = random.Random(8)
    across, along = pick.sample(range(1, 1 << 20), 400), pick.sample(range(1, 1 << 20), 400)
    # both axes have the same range
    across[:2] = along[:2] = 0, 1 << 20
    rows = [(2 * pick.randrange(300) + 1, place) for place in zip(across, along)]
    docs = spark.createDataFrame([(k, "x" * (size - 1), *place) for k, (size, place) in enumerate(rows)], "doc_id long, text string, a long, b long")
    found = {(r.a, r.b): r.shard for r in shard_documents(docs, ("a", "b"), shards=8).collect()}
    assert found == _tree(rows, 3)


def test_query_tells_what_the_shards_hold(spark, data_dir):
    root = f"{data_dir}/odd"
    found = shard_by_metadata(spark, root).collect()
    docs = read(spark, root, "documents").collect()
    digests = [(r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(digests)
    assert len({(r.shard, r.slot) for r in found}) == len(docs)


def _one_by_one(lengths, capacity):
    """Best-fit decreasing, trying every open sequence."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(capacity - length)
    return Counter(rooms)


def test_plan_equals_placing_documents_one_by_one():
    pick = random.Random(3)
    for capacity in (10, 37, 64):
        for _ in range(30):
            lengths = [pick.randint(1, capacity) for _ in range(pick.randrange(1, 120))]
            rooms = Counter()
            placed = Counter()
            for p in plan_best_fit(Counter(lengths), capacity):
                placed[p.length] += p.count
                for k in range(p.count):
                    rooms[p.sequence + k // p.each] += p.length
            assert placed == Counter(lengths)
            assert Counter(capacity - used for used in rooms.values()) == _one_by_one(lengths, capacity)


def test_capacity_tree_finds_the_tightest_room():
    tree = CapacityTree(20)
    for room in (3, 7, 20):
        tree.add(room, 1)
    assert [tree.tightest(n) for n in (1, 3, 4, 7, 8, 20)] == [3, 3, 7, 7, 20, 20]
    tree.add(20, -1)
    assert tree.tightest(8) is None


def test_packed_ids_give_back_the_documents(texts, vocabulary):
    from poolmart.llm.tokens import encoder

    rows = ["word " * n for n in (1, 5, 60, 63, 64, 65, 200)] + [None, "", "a b", "a b"]
    found = pack_documents(texts(rows), vocabulary, capacity=64, with_ids=True).collect()
    encode = encoder(vocabulary).encoding.encode_ordinary
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(found, key=lambda r: r.piece):
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        assert r.start == len(b"".join(pieces[r.doc_id])) // 4 and (r.piece == 0 or r.length == 64)
        pieces[r.doc_id].append(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(rows):
        ids = b"".join(pieces[k])
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == [*encode(text or ""), 0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(texts(rows).limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("width", [2, 4])
def test_sequences_hold_the_ids_of_their_pieces(texts, vocabulary, width):
    rows = texts(["word " * n for n in (1, 5, 40, 64, 200)] + [None, "a b", "a b"])
    packed = pack_documents(rows, vocabulary, capacity=64, with_ids=True, width=width)
    own, sequences = packed.collect(), join_sequences(packed)
    ids = {r.sequence_id: r.ids for r in sequences.collect()}
    assert set(ids) == {r.sequence_id for r in own} and sum(map(len, ids.values())) == width * sum(r.length for r in own)
    assert all(ids[r.sequence_id][width * r.offset : width * (r.offset + r.length)] == r.ids for r in own)
    digests = digest_sequences(sequences, width)
    assert digests.columns == packed.drop("ids").columns
    assert sorted(map(tuple, digests.collect())) == sorted(tuple(r)[:-1] for r in own)
