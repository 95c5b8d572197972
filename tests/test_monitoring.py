"""Monitoring jobs, the response refresh and history files against plain Python."""

import datetime as dt
import json
import math
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from poolmart import schemas, tables
from poolmart.functions.times import day_of
from poolmart.operators import monitoring
from poolmart.operators.dimension import current_state, latest_snapshot
from poolmart.operators.quality import late_points
from poolmart.plans import entry_points as ep
from poolmart.sources import responses
from poolmart.sources.history_files import HISTORY, import_json_history
from tests.compare import rows_of

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def real(v):
    return v is not None and not math.isnan(v)


def test_current_state_applies_steps_in_order(spark, odd):
    snapshots = tables.pool_snapshots(spark, odd)
    assert rows_of(current_state(snapshots, []).collect()) == rows_of(latest_snapshot(snapshots).collect())
    rows = ep.current_state(spark, odd).collect()
    assert rows and all(r["protocol_slug"] for r in rows)
    rank = [(-2, 0) if v is None else (-1, 0) if math.isnan(v) else (0, -v) for v in (r["tvl_usd"] for r in rows)]
    assert rank == sorted(rank)
    steps = [lambda df: df.limit(3), lambda df: df.select(F.count(F.lit(1)).alias("n"))]
    assert current_state(snapshots, steps).first()["n"] == 3


def test_daily_quality_matches_a_count_by_hand(spark, odd):
    snapshot = latest_snapshot(tables.pool_snapshots(spark, odd))
    points = tables.pool_points(spark, odd)
    known = {r["pool"] for r in snapshot.collect()}
    late = {r["target_date"]: r["late_points"] for r in late_points(points, tables.load_markers(spark, odd)).collect()}
    by_day = defaultdict(list)
    for r in points.withColumn("day", day_of("timestamp")).collect():
        by_day[r["day"]].append(r)
    days_of = defaultdict(set)
    for day, rows in by_day.items():
        for r in rows:
            if day and r["pool_id"] is not None:
                days_of[r["pool_id"]].add(day)
    dated = [d for d in by_day if d]
    calendar = [min(dated) + i * DAY for i in range((max(dated) - min(dated)).days + 1)]
    want = []
    for day in calendar + ([None] if None in by_day else []):
        rows = by_day.get(day, [])
        pools = {r["pool_id"] for r in rows} - {None}
        missing = sum(1 for ds in days_of.values() if min(ds) < day < max(ds) and day not in ds) if day else 0
        want.append((
            day, len(rows), len(pools), missing, len(rows) - len({(r["pool_id"], r["timestamp"]) for r in rows}),
            sum(r["tvl_usd"] is None for r in rows), sum(real(r["tvl_usd"]) and r["tvl_usd"] < 0 for r in rows),
            sum(r["apy"] is not None and not -100 <= r["apy"] <= 1000 for r in rows), len(pools - known), late.get(day, 0),
        ))
    got = ep.daily_quality(spark, odd)
    assert rows_of(got.collect()) == rows_of(want)


def test_pool_anomalies_match_plain_medians(spark, odd):
    values = {(r["pool_id"], r["day"], m): r[m] for r in ep.pool_apy_changes(spark, odd).collect() for m in ("tvl_usd", "apy") if real(r[m])}
    want = {}
    for (pool, day, measure), value in values.items():
        history = [values[k] for i in range(1, 31) if (k := (pool, day - i * DAY, measure)) in values]
        if len(history) >= 3:
            expected = statistics.median(history)
            spread = statistics.median(abs(x - expected) for x in history)
            if abs(value - expected) > 4 * spread:
                want[pool, day, measure] = (value, expected, spread)
    got = {(r["pool_id"], r["day"], r["measure"]): (r["value"], r["expected"], r["spread"]) for r in ep.pool_anomalies(spark, odd, least=3, factor=4).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def detail(name, **chains):
    """A made-up protocol response: chain -> list of (day, amount)."""
    def seconds(day):
        return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp())

    series = {c: {"tvl": [{"date": seconds(d), "totalLiquidityUSD": v} for d, v in ps]} for c, ps in chains.items()}
    return json.dumps({"name": name, "chainTvls": series})


def made_up_responses(spark, *rows):
    at = dt.datetime(2024, 12, 30)
    return spark.createDataFrame(
        [(i, "protocol", key, at + i * DAY, 200, body) for i, (key, body) in enumerate(rows)], schemas.API_RESPONSES
    )


def test_fill_protocol_tvl_carries_values_forward_only(spark):
    r = made_up_responses(
        spark,
        ("swap", detail("Swap V2", Base=[("2024-01-01", None), ("2024-01-02", 5.0), ("2024-01-02", 4.0), ("2024-01-05", "x"), ("2024-01-06", 0)])),
        ("swap", detail("Swap V2", Base=[("2024-01-06", 7), ("2024-01-08", None)], Odd=[("2024-01-01", None)])),
        ("cut", detail("Cut", Base=[("2024-01-01", 1.0)])[:-3]),
        ("none", None),
    )
    bad_date = json.dumps({"name": "Swap V2", "chainTvls": {"Base": {"tvl": [{"date": "soon", "totalLiquidityUSD": 9}]}}})
    r = r.unionByName(made_up_responses(spark, ("swap", bad_date)))
    got = monitoring.fill_protocol_tvl(responses.protocol_tvl_points(r)).orderBy("date").collect()
    assert {(x["protocol_slug"], x["protocol_version"], x["chain"]) for x in got} == {("swap", "v2", "Base")}
    assert [(x["date"].day, x["total_tvl_usd"], x["filled"]) for x in got] == [
        (2, 5.0, False), (3, 5.0, True), (4, 5.0, True), (5, 5.0, True), (6, 7.0, False), (7, 7.0, True), (8, 7.0, True),
    ]


def test_reconcile_protocol_tvl_keeps_both_sides(spark):
    r = made_up_responses(spark, ("swap", detail("Swap", Base=[("2024-01-01", 10.0), ("2024-01-02", 0)])), ("idle", "{}"), ("cut", "{"))
    pools = [("a", "swap", "Base"), ("a", "swap", "Base"), ("b", "swap", "Base"), ("c", "idle", None), ("d", "cut", "Base"), ("e", "other", "Base")]
    dimension = spark.createDataFrame(pools, "pool_id string, protocol_slug string, chain string")
    at = dt.datetime(2024, 1, 5)
    points = spark.createDataFrame(
        [(p, f"2024-01-0{d}T00:00:00Z", v, 1.0, None, None, at) for p, d, v in
         [("a", 1, 3.0), ("b", 1, 1.0), ("b", 2, 2.0), ("b", 3, math.nan), ("c", 1, 6.0), ("d", 1, 6.0), ("e", 1, 6.0)]],
        schemas.POOL_POINTS,
    )
    got = monitoring.reconcile_protocol_tvl(points, dimension, responses.protocol_details(r), responses.protocol_tvl_points(r))
    assert rows_of(got.collect()) == rows_of([
        ("swap", "Base", dt.date(2024, 1, 1), 4.0, 10.0, 0.4),
        ("swap", "Base", dt.date(2024, 1, 2), 2.0, 0.0, None),
        ("idle", None, dt.date(2024, 1, 1), 6.0, None, None),
    ])


def test_refresh_from_responses_can_start_empty_and_repeat(spark, odd, tmp_dir):
    first = ep.refresh_from_responses(spark, odd, target=f"{tmp_dir}/first")
    again = ep.refresh_from_responses(
        spark, odd, snapshots=f"{tmp_dir}/first/snapshots", points=f"{tmp_dir}/first/points", target=f"{tmp_dir}/again"
    )
    assert first.count() > 0 and rows_of(first.collect()) == rows_of(again.collect())
    fetched = responses.pool_snapshot_rows(tables.api_responses(spark, odd))
    dates = {r[0] for r in fetched.select("snapshot_date").distinct().collect()}
    landed = spark.read.schema(schemas.struct_type(schemas.POOL_SNAPSHOTS)).parquet(f"{tmp_dir}/first/snapshots")
    stored = tables.pool_snapshots(spark, odd).where(~F.coalesce(F.col("snapshot_date").isin(dates), F.lit(False)))
    assert rows_of(landed.select(*fetched.columns).collect()) == rows_of(stored.unionByName(fetched).collect())
    empty = ep.refresh_from_responses(spark, odd, snapshots=f"{tmp_dir}/no", points=f"{tmp_dir}/none", target=f"{tmp_dir}/empty")
    assert {r[0] for r in empty.select("source_pool_id").distinct().collect()} <= {r["pool"] for r in fetched.collect()}


def test_json_history_reads_both_kinds_and_refuses_broken_files(spark, tmp_dir):
    rows = [("a\n\"é", "", 0.1, math.nan, None, 1e300), ("b", None, -0.0, 1.005, 2.0, 3.0), (None, "[x", 5e-324, 1.0, 2.0, 3.0)]
    names = schemas.names(HISTORY)
    records = [{k: "NaN" if isinstance(v, float) and math.isnan(v) else v for k, v in zip(names, r)} | {"more": [1]} for r in rows]
    del records[0]["apy_base"]
    files = {"flat": records, "nested": [records[:2], 7, {"pool_id": "z"}, [], records[2:]], "empty": []}
    for name, document in files.items():
        with open(f"{tmp_dir}/{name}.json", "w") as f:
            json.dump(document, f, indent=1)
        got = import_json_history(spark, f"{tmp_dir}/{name}.json", f"{tmp_dir}/{name}")
        assert got.columns == names and rows_of(got.collect()) == rows_of(rows if document else [])
    with open(f"{tmp_dir}/flat.json") as f:
        text = f.read()
    # Files damaged on purpose.
    for i, broken in enumerate([text[:-1], text[:200], "", "{}"]):
        with open(f"{tmp_dir}/broken{i}.json", "w") as f:
            f.write(broken)
        with pytest.raises(Exception):
            import_json_history(spark, f"{tmp_dir}/broken{i}.json", f"{tmp_dir}/broken{i}")
    with pytest.raises(Exception):
        import_json_history(spark, f"{tmp_dir}/absent.json", f"{tmp_dir}/absent")
