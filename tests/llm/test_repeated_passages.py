"""Removal of repeated passages, against comparing every window."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from poolmart.llm.repeated_passages import leftmost_smallest, levels, remove_repeats


def _brute(texts, size):
    split = [[w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in t or "").split(" ") if w] for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for words in split:
        gone = {i + k for i in range(len(words) - size + 1) if seen[tuple(words[i : i + size])] > 1 for k in range(size)}
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def _rows(seed, size):
    """Texts of few different words, which hold shared passages around the wanted length."""
    pick = random.Random(seed)
    draw = lambda n, many: [f"{'Ww'[pick.randrange(2)]}ö{pick.randrange(many)}" for _ in range(n)]
    passages = [draw(n, 10**6) for n in (size - 1, size, size + 1, 2 * size + 3, 5 * size)]
    texts = ["", None, " ", "\n one\t", " ".join(["la"] * (size + 1)), " ".join(["lo"] * size), "a b " * 3]
    for k in range(60):
        words = draw(pick.randrange(size), 10**6)
        for _ in range(pick.randrange(3)):
            words += pick.choice(passages) + draw(pick.randrange(4), 3)
        texts.append(pick.choice([" ", "\n", " \t "]).join(words) + pick.choice(["", " "]))
    return texts + texts[20:23] + [" ".join(draw(40 * size, 2))]


@pytest.mark.parametrize("size", [2, 5, 35, 70])
def test_same_as_comparing_all_windows(texts, size):
    rows = _rows(size, size)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(texts(rows).repartition(3), size).collect()}
    assert [found[k] for k in range(len(rows))] == _brute(rows, size)


def test_shuffled_join_of_places(texts, monkeypatch):
    monkeypatch.setattr("poolmart.llm.repeated_passages.BROADCAST_BYTES", 0)
    rows = _rows(1, 6)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(texts(rows), 6).collect()}
    assert [found[k] for k in range(len(rows))] == _brute(rows, 6)


def test_repeated_rows_missing_ids_and_empty_tables(texts):
    docs = texts(["a b c d", "e f g h", "a b x"])
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    found = remove_repeats(unnamed.union(unnamed.where("doc_id = 1")), 3).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept_text) for r in found) == [(0, 0, "a b c d"), (1, 4, ""), (1, 4, ""), (2, 0, "a b x")]
    assert remove_repeats(docs.limit(0), 3).collect() == []


def test_a_very_long_text(texts):
    words = [str(k) for k in range(300_000)]
    (found,) = remove_repeats(texts([" ".join(words + words[1000:1040])]), 35).collect()
    assert (found.n_words, found.n_removed) == (300_040, 80)
    assert found.kept_text == " ".join(words[:1000] + words[1040:])


def test_levels_and_smallest_values():
    assert levels(35) == [18, 35] and levels(100) == [25, 50, 100]
    values = np.random.default_rng(1).integers(0, 5, 50)
    for span in (1, 2, 7, 50, 60):
        assert leftmost_smallest(values, span).tolist() == [i + int(values[i : i + span].argmin()) for i in range(50 - span + 1)]
