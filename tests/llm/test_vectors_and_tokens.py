"""Vector search against all products, and token files against their documents."""

import random

import numpy as np

from poolmart.llm import ball_tree
from poolmart.llm.ball_tree import nearest_vectors
from poolmart.llm.queries import most_similar_vectors, read
from poolmart.llm.token_files import count_tokens


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_VECTORS", 300)
    monkeypatch.setattr(ball_tree, "QUERY_BLOCK", 20)
    monkeypatch.setattr(ball_tree, "LEAF_VECTORS", 16)
    draw = np.random.default_rng(4)
    vectors = draw.integers(-9, 9, (1000, 4))
    vectors[500:700] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1010, [1, None, 2, 3]), (1020, [])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id % 10 = 0", k=7).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == set(range(0, 1000, 10))
    for query, best in got.items():
        scores = vectors @ vectors[query]
        assert best == sorted(((int(s), k) for k, s in enumerate(scores) if k != query), key=lambda x: (-x[0], x[1]))[:7]


def test_search_of_few_and_large_vectors(spark):
    few = spark.createDataFrame([(0, [1 << 28, 1]), (1, [1 << 28, 3]), (2, [5, 5]), (3, [1])], "vec_id long, vector array<long>")
    found = nearest_vectors(few, "vec_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, (1 << 56) + 3), (2, 5 * (1 << 28) + 5)]
    assert nearest_vectors(few.limit(0), "true").count() == 0


def test_repeated_queries_are_searched_once(spark):
    rows = [(0, [2, 1]), (0, [2, 1]), (1, [3, 0]), (1, [3, 0]), (2, [1, 1]), (3, [0, 1])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>"), "vec_id = 0", k=3).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 1, 6), (2, 1, 6), (3, 2, 3)]


def test_embeddings_are_compared_in_whole_steps(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = [(r.vec_id, np.floor(1024 * np.array(r.embedding, float)).astype(int)) for r in read(spark, root, "embeddings").collect()
            if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    queries = {k: v for k, v in rows if k % 100 == 0}
    wanted = {q: sorted(((int(v @ own), k) for k, v in rows if k != q and len(v) == len(own)), key=lambda x: (-x[0], x[1]))[:10] for q, own in queries.items()}
    got = {q: [] for q in queries}
    for r in most_similar_vectors(spark, root).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    assert queries and got == wanted


def test_token_files(spark, tmp_dir):
    pick, wanted = random.Random(6), []
    for number, lengths in enumerate([[3, 0, 170, 49, 1], [], [50, 50], [120]]):
        ids = [x for n in lengths for x in [*(pick.randrange(1, 9) for _ in range(n)), 0]]
        ids = ids[:-1] if number == 3 else ids
        np.array(ids, "<u2").tofile(f"{tmp_dir}/{number}.bin")
        starts = np.cumsum([0, *(n + 1 for n in lengths)]).tolist()
        wanted += [(number, k, start, n, number != 3) for k, (start, n) in enumerate(zip(starts, lengths))]
    found = sorted((int(r.file[-5]), r.document, r.start, r.n_tokens, r.ended) for r in count_tokens(spark, tmp_dir, end_id=0, block_tokens=50).collect())
    assert found == wanted


def test_token_file_of_very_many_short_documents(spark, tmp_dir):
    np.tile(np.array([7, 0], "<u2"), 400_000).tofile(f"{tmp_dir}/short.bin")
    found = count_tokens(spark, tmp_dir, end_id=0)
    assert found.where("n_tokens = 1 and start = 2 * document").agg({"document": "max"}).first()[0] == 399_999
    assert found.count() == 400_000
