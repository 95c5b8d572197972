"""The exact n-gram join, against comparing every pair."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolmart.llm import set_links, tables
from poolmart.llm.set_links import linked_documents


def _brute(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, bool(words)))})
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


def _families(seed):
    """Texts in families whose members differ from their origin by some words."""
    pick = random.Random(seed)
    texts = ["", None, "one", "one", "One two", "  "]
    for family in range(6):
        origin = [f"w{pick.randrange(10**6)}" for _ in range(pick.choice([6, 9, 40, 150]))]
        for _ in range(12):
            words = list(origin)
            for _ in range(pick.randrange(0, max(2, len(words) // 12))):
                words[pick.randrange(len(words))] = f"n{pick.randrange(10**6)}"
            texts.append(" ".join(words[pick.randrange(2) :]))
    return texts


@pytest.mark.parametrize("size,percent,block", [(4, 85, 2048), (5, 80, 4)])
def test_components_equal_those_of_all_pairs(texts, monkeypatch, size, percent, block):
    monkeypatch.setattr(set_links, "BLOCK_SETS", block)
    rows = _families(size)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(texts(rows), shingle_words=size, percent=percent).collect()}
    assert [found[k] for k in range(len(rows))] == _brute(rows, size, percent)


def test_linked_sets_share_the_stated_number_of_parts():
    draw = np.random.default_rng(1)
    for size in (6, 7, 20, 63, 500):
        for _ in range(40):
            a = draw.integers(0, 1 << 64, size, np.uint64)
            gone, new = draw.integers(0, size // 6 + 1, 2)
            b = np.concatenate([a[gone:], draw.integers(0, 1 << 64, new, np.uint64)])
            if 100 * (size - gone) >= 85 * (size + new) and gone + new:
                keys = [set_links.part_keys(np.unique(x), 85) for x in (a, b)]
                assert any(len(np.intersect1d(p, q)) >= max(m, n) for m, p in keys[0] for n, q in keys[1])


def test_empty_table(texts):
    assert linked_documents(texts(["a"]).limit(0)).collect() == []


def test_most_rows_are_ruled_out_before_many_keys_are_joined(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    keys = tables.stored(rows.where("id % 100 = 7").select("key"), "keys")
    found = tables.held_rows(rows, "key", keys)
    assert {r.id for r in found.collect()} == set(range(7, 20_000, 100))
    assert "_bits" in found._jdf.queryExecution().optimizedPlan().toString()
