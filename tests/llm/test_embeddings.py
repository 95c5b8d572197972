"""Whitening against an eigendecomposition, and hard negatives against sorting all products."""

import numpy as np
import pytest

from poolmart.llm import hard_negatives, queries, whitening
from poolmart.llm.hard_negatives import mine_negatives
from poolmart.llm.whitening import whiten

VECTORS = "vec_id long, vector array<long>, component string, label int"


def _check_whitened(rows, vectors, components):
    n = len(vectors)
    apart = vectors - vectors.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / n)
    values, directions = values[::-1], directions[:, ::-1]
    rank = min(components, int((values > 1e-12 * values.sum()).sum()))
    got = np.full((n, rank), np.nan)
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        exact = [n * int(x) - int(s) for x, s in zip(vectors[r.vec_id], vectors.sum(axis=0))]
        assert int(r.deviation) == sum(x * x for x in exact)
    assert len(rows) == n * rank and np.abs(got.T @ got / n - np.eye(rank)).max() < 1e-9
    return got, apart @ directions[:, :rank] / np.sqrt(values[:rank])


@pytest.mark.parametrize("width,block,components", [(12, 16, 5), (12, 1, 12), (40, 4, 7)])
def test_whitened_like_an_eigendecomposition(spark, monkeypatch, width, block, components):
    monkeypatch.setattr(whitening.principal_components, "__defaults__", (block,))
    draw = np.random.default_rng(width)
    vectors = (draw.normal(size=(400, width)) * np.linspace(3, 60, width)).astype(np.int64) + 10**6
    rows = [(k, v.tolist(), "x", 1) for k, v in enumerate(vectors)] + [(900, None, "x", 1), (901, [1, None], "x", 1), (902, [], "x", 1)]
    got, want = _check_whitened(whiten(spark.createDataFrame(rows, VECTORS), components).collect(), vectors, components)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-8


def test_equal_eigenvalues_and_directions_without_variance(spark):
    # every axis has the same variance, and the last two dimensions follow from others
    corners = np.array([[a, b, c, a, 7] for a in (-5, 5) for b in (-5, 5) for c in (-5, 5)] * 3)
    frame = spark.createDataFrame([(k, v.tolist(), "x", 1) for k, v in enumerate(corners)], VECTORS)
    _check_whitened(whiten(frame).collect(), corners, 32)
    assert whiten(frame.where("vec_id = 3")).collect() == []
    assert whiten(frame.limit(0)).collect() == []


def _brute(rows, positives, negatives, low, high):
    rows = sorted({r[0]: r for r in sorted(rows, key=lambda r: (r[2], r[1]), reverse=True)}.values())
    out = []
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), k, x) for k, v, x in rows if k != anchor)
        for p, positive in [(-s, k) for s, k, x in scored if x == label][:positives]:
            good = [(k, -s) for s, k, x in scored if x != label and low * p <= -100 * s <= high * p][:negatives]
            out += [(anchor, positive, i + 1, k, p, s) for i, (k, s) in enumerate(good)]
    return sorted(out)


@pytest.mark.parametrize("width,spread", [(3, 4), (24, 40), (20, 1 << 27)])
def test_negatives_like_sorting_all_products(spark, monkeypatch, width, spread):
    monkeypatch.setattr(hard_negatives, "FRAGMENT_VECTORS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    draw = np.random.default_rng(width)
    rows = [(k, v.tolist(), int(k % 3 == 0)) for k, v in enumerate(draw.integers(-spread, spread + 1, (500, width)))]
    rows += [(20, rows[20][1], 1), (21, rows[33][1], 0), rows[7], (500, rows[10][1], 5)]
    odd = [(1010, None, 1), (1020, [1] * width, None), (1030, [None] * width, 1), (None, [1] * width, 1)]
    frame = spark.createDataFrame([(k, v, "x", x) for k, v, x in rows + odd], VECTORS)
    found = mine_negatives(frame, "vec_id % 10 = 0", 4, 6, 30, 90).collect()
    assert sorted(map(tuple, found)) == _brute(rows, 4, 6, 30, 90)
    assert mine_negatives(frame.limit(0), "true").collect() == []


def test_ready_made_jobs_use_whole_steps(spark, tmp_dir):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 6)) / 3
    rows = [(k, v.tolist(), int(k % 10)) for k, v in enumerate(vectors)] + [(300, [float("nan")] * 6, 1), (400, [float("inf")] * 6, 1), (500, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_dir}/embeddings.parquet")
    steps = [(k, np.floor(256 * v).astype(int).tolist(), k % 10) for k, v in enumerate(vectors)]
    want = [r for r in _brute(steps, 5, 10, 30, 90) if r[0] % 100 == 0]
    assert sorted(map(tuple, queries.hard_negatives(queries.read(spark, tmp_dir, "embeddings")).collect())) == want
    _check_whitened(queries.whitened_vectors(spark, tmp_dir).collect(), np.floor(64 * vectors).astype(int) + 10**6, 32)
