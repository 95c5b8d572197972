"""Benchmark passages planted in made-up documents."""

import random
from collections import Counter

import numpy as np

from poolmart.llm import decontamination
from poolmart.llm.decontamination import HammingBlocks, find_leaks


def test_finds_exact_and_near_passages_only(spark, texts):
    pick = random.Random(5)
    word = lambda: f"w{pick.randrange(3000)}"
    items = [" ".join(word() for _ in range(n)) for n in (12, 25, 40, 60)]
    near = items[3].split()
    near[30] = "changed"
    filler = lambda n: " ".join(word() for _ in range(n))
    docs = [filler(200), f"{filler(30)} {items[0].upper()}. {filler(20)}", f"{filler(5)} {items[1]} {items[2]}", f"{filler(90)}, {' '.join(near)}",
            None, "", " ".join(items[2].split()[:20]) + filler(50), items[0], items[0]]
    table = spark.createDataFrame([(10 + k, t, 1) for k, t in enumerate(items)] + [(20, None, 1), (21, "", 1)], "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(texts(docs), table).collect()}
    assert set(found) == {(1, 10), (2, 11), (2, 12), (3, 13), (7, 10), (8, 10)}
    assert found[1, 10].first_word == 30 and found[1, 10].n_words == 12 and found[1, 10].similarity == 1
    assert 0.8 <= found[3, 13].similarity < 1
    assert find_leaks(texts(docs), table.limit(0)).count() == 0
    assert find_leaks(texts(docs).limit(0), table).count() == 0


def test_borderline_passages_are_found_by_their_fingerprints(spark, texts, monkeypatch):
    """One changed word in 51 leaves a similarity of 42 / 52, with fingerprints up to about 20 bits apart."""
    monkeypatch.setattr(decontamination, "PASS_ITEMS", 500)
    pick = random.Random(6)
    items = [[f"w{pick.randrange(30000)}" for _ in range(51)] for _ in range(1200)]
    docs = [" ".join(["before", *item[:25], "changed", *item[26:], "after"]) for item in items]
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = find_leaks(texts(docs), table).collect()
    assert all(r.doc_id == r.item_id and r.first_word == 1 and r.similarity == 42 / 52 for r in found)
    assert len(found) >= 0.998 * len(items) and max(r.distance for r in found) > 15


def test_same_as_comparing_every_window(spark, texts):
    pick = random.Random(9)
    items = [[f"w{pick.randrange(60)}" for _ in range(pick.randrange(3, 40))] for _ in range(25)]
    docs = []
    for _ in range(150):
        words = [f"w{pick.randrange(60)}" for _ in range(pick.randrange(30))]
        for item in pick.sample(items, 2):
            copy = list(item)
            for _ in range(pick.randrange(3)):
                copy[pick.randrange(len(copy))] = "changed"
            words += copy
        docs.append(words)

    def runs(words):
        return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]

    def similarity(a, b):
        common = (Counter(a) & Counter(b)).total()
        return common / (len(a) + len(b) - common)

    wanted = {}
    for d, words in enumerate(docs):
        whole = runs(words)
        for k, item in enumerate(map(runs, items)):
            width = min(len(item), len(whole))
            best = max(similarity(whole[i : i + width], item) for i in range(len(whole) - width + 1))
            if best >= 0.8:
                wanted[d, k] = best
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(texts([" ".join(w) for w in docs]), table).collect()}
    assert len(wanted) > 80 and found == wanted


def test_hamming_blocks_find_all_within_the_radius():
    draw = np.random.default_rng(2)
    marks = draw.integers(0, 1 << 64, 300, np.uint64)
    blocks = HammingBlocks(marks)
    for k in range(200):
        flips = draw.choice(64, draw.integers(0, 26), replace=False).astype(np.uint64)
        mark = marks[k] ^ (np.uint64(1) << flips).sum(dtype=np.uint64)
        near = blocks.near(np.array([mark]))
        assert near.tolist() == np.flatnonzero(np.bitwise_count(marks ^ mark) <= 19).tolist()
