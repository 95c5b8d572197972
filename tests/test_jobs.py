"""Publishing jobs: idempotent daily append, resumable catch-up, range replace, refusal of non-empty targets."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from poolmart import schemas, tables
from poolmart.operators.dimension import pool_dimension
from poolmart.operators.facts import dedupe_history, historical_facts
from poolmart.plans import entry_points as ep
from poolmart.plans import jobs
from poolmart.sinks.tables import TargetNotEmptyError, read_fact_table
from tests.compare import rows_of


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_daily_update_of_dirty_empty_and_missing_tables(spark, tables_dir, tmp_dir):
    target = jobs.fresh_fact_table(spark, f"{tmp_dir}/facts")
    assert ep.daily_update(spark, tables_dir, day="2024-12-20", target=target).first()["status"] == "rejected"
    assert read_fact_table(spark, target).count() == 0
    assert ep.daily_update(spark, tables_dir, day="1999-01-01", target=target).first()["status"] == "empty"
    with pytest.raises(Exception):
        ep.daily_update(spark, tables_dir, day="2024-12-21", target=f"{tmp_dir}/missing")


def test_catch_up_resumes_to_the_same_table(spark, tables_dir, tmp_dir):
    whole = jobs.fresh_fact_table(spark, f"{tmp_dir}/whole")
    first = ep.catch_up_days(spark, tables_dir, target=whole).collect()
    assert [r["target_date"] for r in first] == [dt.date(2024, 12, 1) + dt.timedelta(days=i) for i in range(24)]
    resumed = jobs.fresh_fact_table(spark, f"{tmp_dir}/resumed")
    ep.catch_up_days(spark, tables_dir, start="2024-12-01", end="2024-12-10", target=resumed)
    ep.catch_up_days(spark, tables_dir, target=resumed)
    assert rows_of(read_fact_table(spark, whole).collect()) == rows_of(read_fact_table(spark, resumed).collect())
    second = {r["target_date"]: r["status"] for r in ep.catch_up_days(spark, tables_dir, target=whole).collect()}
    for r in first:
        if r["status"] == "appended":
            assert second[r["target_date"]] == "already_loaded"
    daily = {r["target_date"]: r["status"] for r in first}
    for day in ("2024-12-05", "2024-12-20"):
        one = ep.daily_update(spark, tables_dir, day=day, target=jobs.fresh_fact_table(spark, f"{tmp_dir}/d{day}")).first()
        assert one["status"] == daily[dt.date.fromisoformat(day)]


def test_replace_date_range(spark, tables_dir, tmp_dir):
    target = f"{tmp_dir}/facts"
    all_facts = ep.initial_load(spark, tables_dir, target=f"{tmp_dir}/load")
    assert rows_of(all_facts.collect()) == rows_of(ep.historical_facts(spark, tables_dir).collect())
    with pytest.raises(TargetNotEmptyError):
        ep.initial_load(spark, tables_dir, target=f"{tmp_dir}/load")
    # A target holding stale rows for a day in range and a day outside it.
    stale = ep.historical_facts(spark, tables_dir, day="2024-11-30").unionByName(
        ep.historical_facts(spark, tables_dir, day="2024-12-02").withColumn("tvl_usd", F.lit(-1.0))
    ).unionByName(
        ep.historical_facts(spark, tables_dir, day="2024-12-02").withColumn("timestamp", F.lit(dt.date(2024, 12, 25)).cast("date"))
    )
    stale.write.partitionBy("timestamp").parquet(target)
    got = ep.replace_date_range(spark, tables_dir, start="2024-12-01", end="2024-12-10", target=target)
    expected = ep.historical_facts(spark, tables_dir).where(F.col("timestamp").between("2024-12-01", "2024-12-10")).unionByName(
        stale.where(~F.col("timestamp").between("2024-12-01", "2024-12-10"))
    )
    assert rows_of(got.collect()) == rows_of(expected.collect())
    again = ep.replace_date_range(spark, tables_dir, start="2024-12-01", end="2024-12-10", target=target)
    assert rows_of(again.collect()) == rows_of(expected.collect())
    nothing = ep.replace_date_range(spark, tables_dir, start="2030-01-01", end="2030-01-02", target=target)
    assert rows_of(nothing.collect()) == rows_of(expected.collect())


def test_stream_response_ingest_keeps_latest(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "odd")
    from poolmart.sources.responses import chart_points
    got = ep.stream_response_ingest(spark, root, work=f"{tmp_dir}/w")
    pts = chart_points(tables.api_responses(spark, root), keep_source=True).where(
        F.col("timestamp").isNotNull() & (F.col("timestamp") != "")
    ).toPandas()
    pts = pts.sort_values(["fetched_at", "response_id", "_pos"]).groupby(["pool_id", "timestamp"], dropna=False).tail(1)
    pts = pts[schemas.names(schemas.HISTORY_POINTS)].astype(object)
    expected = [tuple(None if v != v else v for v in r) for r in pts.itertuples(index=False)]
    assert rows_of(got.collect()) == rows_of(expected)


def test_round_trips_and_exports(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "odd")
    trip = {r["table_name"]: r for r in ep.json_round_trip(spark, root, target=f"{tmp_dir}/rt").collect()}
    assert trip["api_responses"]["ok"] and trip["pool_snapshots"]["ok"]
    lines = ep.export_ndjson(spark, root, target=f"{tmp_dir}/nd")
    assert lines.count() == ep.historical_facts(spark, root, day="2024-12-20").count()
    with open([os.path.join(f"{tmp_dir}/nd", n) for n in os.listdir(f"{tmp_dir}/nd") if n.endswith(".json")][0]) as fh:
        first = fh.readline()
    for col in schemas.names(schemas.FACTS):
        assert f'"{col}"' in first
    csv = ep.export_pools_csv(spark, root, target=f"{tmp_dir}/csv")
    latest = ep.read_latest_snapshot(spark, root)
    assert rows_of(csv.select("pool", "symbol", "tvl_usd", "pool_old").collect()) == rows_of(
        latest.select("pool", "symbol", "tvl_usd", "pool_old").collect()
    )
    assert len([n for n in os.listdir(f"{tmp_dir}/csv") if n.endswith(".csv")]) == 1


def test_export_history_csv_overflow_writes_nothing(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "odd")
    big = tables.pool_points(spark, root).agg(F.max("tvl_usd")).first()[0]
    target = f"{tmp_dir}/hist"
    if big is not None and big * 1e6 >= 2 ** 63:
        with pytest.raises(Exception):
            ep.export_history_csv(spark, root, start="2022-01-01", end="2024-12-31", target=target)
        assert not os.path.exists(target) or not [n for n in os.listdir(target) if n.endswith(".csv")]


def test_versioned_refresh_keeps_a_month_of_facts_together(spark, data_dir, tmp_dir):
    facts = ep.versioned_refresh(spark, os.path.join(data_dir, "sf0.001"), target=f"{tmp_dir}/refresh")
    placed = facts.select("timestamp", F.trunc("timestamp", "month").alias("month"), F.input_file_name().alias("file"))
    found = placed.groupBy("month").agg(F.count_distinct("timestamp").alias("days"), F.count_distinct("file").alias("files")).collect()
    assert max(r["days"] for r in found) > 1 and {r["files"] for r in found} == {1}
    assert all(name.endswith(".zstd.parquet") for name in facts.inputFiles())
