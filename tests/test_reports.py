"""Statistical reports against brute-force computations on the odd tables."""

import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from poolmart import tables
from poolmart.operators import quantiles, reports
from poolmart.operators.facts import backfill_new_pools
from poolmart.plans import entry_points as ep
from poolmart.sources.responses import chart_points
from tests.compare import rows_of


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def finite_values(series):
    return np.sort(series.dropna().astype(float).to_numpy()[~np.isnan(series.dropna().astype(float).to_numpy())])


def test_profile_columns_matches_pandas(spark, odd):
    got = {r["column_name"]: r for r in ep.profile_columns(spark, odd).collect()}
    pdf = tables.pool_points(spark, odd).toPandas()
    for col in ("tvl_usd", "apy", "apy_base", "apy_reward"):
        v = finite_values(pdf[col])
        r = got[col]
        assert r["nulls"] == tables.pool_points(spark, odd).where(F.col(col).isNull()).count()
        for name, value in (("min", v.min()), ("max", v.max()), ("mean", v.mean()), ("median", np.quantile(v, 0.5)),
                            ("q25", np.quantile(v, 0.25)), ("q75", np.quantile(v, 0.75)), ("stddev", v.std(ddof=1))):
            assert math.isclose(r[name], value, rel_tol=1e-9, abs_tol=1e-9), (col, name)
    assert got["pool_id"]["distinct"] == pdf["pool_id"].nunique()
    assert got["*"]["nulls"] == len(pdf) - len(pdf.drop_duplicates())


def test_value_histogram_matches_brute_force(spark, odd):
    got = ep.value_histogram(spark, odd).collect()
    v = finite_values(tables.pool_points(spark, odd).select("tvl_usd").toPandas()["tvl_usd"])
    lo, hi = v.min(), v.max()
    w = (hi - lo) / 10
    counts = [0] * 10
    for x in v:
        i = 9 if x == hi else int(next(k for k in range(10) if lo + k * w <= x < lo + (k + 1) * w))
        counts[i] += 1
    assert [r["bin"] for r in got] == list(range(1, 11))
    assert [r["count"] for r in got] == counts
    equal = spark.createDataFrame([(5.0,), (5.0,), (None,), (float("nan"),)], "tvl_usd double")
    rows = reports.value_histogram(equal).collect()
    assert [r["count"] for r in rows] == [2] + [0] * 9
    assert reports.value_histogram(spark.createDataFrame([(None,)], "tvl_usd double")).count() == 0


def test_approximations_within_bounds(spark, odd):
    facts = ep.historical_facts(spark, odd).toPandas()
    prof = {r["protocol_slug"]: r for r in ep.approx_profile(spark, odd).collect()}
    for slug, group in facts.groupby("protocol_slug", dropna=False):
        r = prof[slug]
        assert r["rows"] == len(group)
        for col, prefix in (("tvl_usd", "tvl"), ("apy", "apy")):
            v = finite_values(group[col])
            n = len(v)
            for p, name in ((0.25, "q25"), (0.5, "median"), (0.75, "q75")):
                q = r[f"{prefix}_{name}"]
                if n == 0:
                    assert q is None
                    continue
                ranks = np.nonzero(v == q)[0] + 1
                assert len(ranks) and min(abs(ranks - p * n)) <= 0.01 * n + 1
    approx = {(r["chain"], r["timestamp"]): r for r in ep.approx_distinct_pools(spark, odd).collect()}
    exact = facts.dropna(subset=["timestamp"]).groupby(["chain", "timestamp"], dropna=False).agg(
        rows=("source_pool_id", "size"), pools=("source_pool_id", "nunique"))
    assert len(approx) == len(exact)
    for (chain, day), e in exact.iterrows():
        r = approx[(None if pd.isna(chain) else chain, day)]
        assert r["rows"] == e["rows"]
        assert abs(r["pools"] - e["pools"]) <= max(1, 0.1 * e["pools"])


def test_backfill_adds_only_new_pools_once(spark, odd):
    points = tables.pool_points(spark, odd)
    fetched = chart_points(tables.api_responses(spark, odd))
    once = backfill_new_pools(points, fetched)
    known = {r[0] for r in points.select("pool_id").distinct().collect()}
    added = once.exceptAll(points)
    assert all(r["pool_id"] not in known for r in added.collect())
    twice = backfill_new_pools(once, fetched)
    assert rows_of(twice.collect()) == rows_of(once.collect())
    assert rows_of(backfill_new_pools(points, fetched.where(F.lit(False))).collect()) == rows_of(points.collect())


PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_exact_quantiles_of_several_columns(spark):
    rng = random.Random(7)
    nan, inf = float("nan"), float("inf")
    columns = {
        "equal": [rng.choice([rng.uniform(-5, 5), 1.0, 2.5, 2.5, 2.5]) for _ in range(5000)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(5000)],
        "close": [1e15 + rng.randrange(4000) / 8 for _ in range(5000)],
        "tiny": [rng.choice([0.0, 5e-324, 1e-323, 2e-310]) for _ in range(5000)],
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    odd = spark.createDataFrame([(None,) * 4, (nan,) * 4], df.schema)
    found = quantiles.exact_quantiles(df.union(odd), list(columns), PROBS)
    for name, values in columns.items():
        assert found[name] == pytest.approx(np.quantile(values, PROBS).tolist(), rel=1e-12, abs=0)
    ends = spark.createDataFrame([(v, inf, None) for v in (-inf, 3.0, 1.0, 2.0, inf, inf, nan)], "v double, w double, x double")
    assert quantiles.exact_quantiles(ends, ["v", "w", "x"], [0.0, 0.2, 0.5, 0.6, 0.7, 1.0]) == {
        "v": [-inf, 1.0, 2.5, 3.0, inf, inf], "w": [inf] * 6, "x": [None] * 6}


def test_profile_of_infinite_values(spark):
    rows = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, float("inf"), float("nan"), None)], "v double")
    (profile,) = reports.profile_columns(rows).where("column_name = 'v'").collect()
    assert (profile["nulls"], profile["min"], profile["median"], profile["max"], profile["mean"]) == (1, 1.0, 2.5, float("inf"), float("inf"))
