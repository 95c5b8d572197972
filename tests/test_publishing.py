"""Field reports, dry runs of a refresh, and published catalog tables."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from poolmart import schemas, tables
from poolmart.operators import lineage
from poolmart.operators.quality import daily_gate
from poolmart.plans import entry_points as ep, jobs
from poolmart.sinks.catalog import publish_table
from poolmart.sinks.files import spread_by
from poolmart.sources.fields import response_fields
from poolmart.sources.responses import chart_points, pool_catalog_rows, pool_snapshot_rows, protocol_rows, protocol_tvl_points
from tests.compare import rows_of

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _records(endpoint, body):
    if endpoint == "protocols":
        return json.loads(body)
    if endpoint == "protocol":
        return [p for series in (json.loads(body).get("chainTvls") or {}).values() for p in series.get("tvl") or []]
    whole = json.loads(body)
    return (whole.get("data") or []) if whole.get("status") == "success" else []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_fields_equal_those_of_all_records(spark, data_dir, folder):
    responses = tables.api_responses(spark, os.path.join(data_dir, folder))
    count, kinds, total = Counter(), {}, Counter()
    for r in responses.where("http_status = 200 and body is not null").collect():
        try:
            found = _records(r["endpoint"], r["body"])
        except json.JSONDecodeError:
            continue
        total[r["endpoint"]] += len(found)
        for field, value in ((f, v) for record in found for f, v in record.items()):
            count[r["endpoint"], field] += 1
            kinds.setdefault((r["endpoint"], field), set()).add(KINDS[type(value)])
    got = {(r["endpoint"], r["field"]): r for r in response_fields(responses).collect()}
    assert {k: r["records"] for k, r in got.items() if r["records"]} == dict(count)
    for key, r in got.items():
        assert r["types"] == sorted(kinds.get(key, [])) and r["share"] == pytest.approx(count[key] / total[key[0]])
    rows = {"chart": chart_points, "poolsOld": pool_snapshot_rows, "pools": pool_catalog_rows, "protocols": protocol_rows, "protocol": protocol_tvl_points}
    assert {e: parse(responses).count() for e, parse in rows.items()} == {e: total[e] for e in rows}


def test_renamed_and_missing_fields(spark):
    body = json.dumps({"status": "success", "data": [{"timestamp": "x", "tvl": 1, "": 2}, {"timestamp": None, "tvl": "1"}, {}]})
    frame = spark.createDataFrame([(1, "chart", "p", None, 200, body), (2, "chart", "p", None, 500, body)], schemas.struct_type(schemas.API_RESPONSES))
    found = {(r["endpoint"], r["field"]): tuple(r)[2:] for r in response_fields(frame).collect()}
    assert found["chart", "tvl"] == (2, pytest.approx(2 / 3), ["number", "string"], False)
    assert found["chart", ""] == (1, pytest.approx(1 / 3), ["number"], False)
    assert found["chart", "timestamp"] == (2, pytest.approx(2 / 3), ["null", "string"], True)
    assert found["chart", "tvlUsd"] == (0, 0.0, [], True) and found["pools", "pool"] == (0, None, [], True)


@pytest.fixture()
def run(spark):
    """Made-up stored tables and the responses of a run that changes, adds and repeats some of it."""
    old, day = dt.date(2024, 12, 16), dt.datetime(2024, 12, 23, 1)
    pools = [(f"p{k}", "slug", "Ethereum", "A", None, None, "t", 5.0, 1.0, 1.0, None, f"0x{k:040x}" if k else None, old) for k in range(4)]
    points = [(f"p{k}", f"2024-12-{d}T00:00:00Z", 1.0 + k, None, None, None, dt.datetime(2024, 12, 22)) for k in range(4) for d in (20, 21)]
    points += [points[0], ("p1", "no day", 3.0, None, None, None, dt.datetime(2024, 12, 22))]
    snapshot = [{"pool": f"p{k}", "project": "slug", "chain": "Ethereum", "symbol": "AB"[k == 1], "pool_old": f"0x{k:040x}"} for k in (0, 1, 2, 9)]
    chart = [{"timestamp": "2024-12-21T00:00:00Z", "tvlUsd": 7}, {"timestamp": "2024-12-22T00:00:00Z", "tvlUsd": 8}]
    responses = [(1, "poolsOld", None, day, 200, json.dumps({"status": "success", "data": snapshot})),
                 (2, "chart", "p2", day, 200, json.dumps({"status": "success", "data": chart})),
                 (3, "chart", "p9", day, 200, json.dumps({"status": "success", "data": chart[:1]})), (4, "chart", "p1", day, 500, None)]
    return tuple(spark.createDataFrame(rows, schemas.struct_type(ddl)) for rows, ddl in
                 ((responses, schemas.API_RESPONSES), (pools, schemas.POOL_SNAPSHOTS), (points, schemas.POOL_POINTS)))


def test_a_dry_run_tells_what_the_refresh_then_changes(spark, run, tmp_dir):
    responses, snapshots, points = run
    told = {r["timestamp"]: r for r in jobs.refresh_dry_run(*run).collect()}
    before = rows_of(jobs.initial_load(points, snapshots, f"{tmp_dir}/before").collect())
    facts = jobs.refresh_from_responses(responses, snapshots, points, f"{tmp_dir}/after")
    after = rows_of(facts.collect())
    assert before != after and None in told

    def by_day(rows):
        days = Counter()
        for row, n in rows.items():
            days[row[0]] += n
        return days

    wanted = [by_day(c) for c in (before, after, after - before, before - after)]
    assert {day and day.isoformat() for day in told} == set(wanted[0] | wanted[1])
    for day, r in told.items():
        assert tuple(r)[1:5] == tuple(c[day and day.isoformat()] for c in wanted)
        if day:
            gate = daily_gate(facts.where(F.col("timestamp") == F.lit(day)), day).first()
            assert (r["warning"], r["reasons"]) == (gate["warning"], gate["reasons"])
    assert told[None]["reasons"] == ["null_timestamp"]


def test_facts_name_the_responses_they_came_from(spark, run, data_dir):
    responses, snapshots, points = run
    again = responses.where("response_id = 2").withColumn("response_id", F.lit(5).cast("long"))
    charts = chart_points(responses.union(again), keep_source=True)
    found = lineage.trace_facts(points, charts, snapshots, pool_snapshot_rows(responses, keep_source=True).drop("_pos"))
    named = {(r["source_pool_id"], r["timestamp"] and r["timestamp"].day): (r["tvl_usd"], r["point_response_id"]) for r in found.collect()}
    assert named == {("p0", 20): (1.0, None), ("p0", 21): (1.0, None), ("p1", 20): (2.0, None), ("p1", 21): (2.0, None), ("p1", None): (3.0, None),
                     ("p2", 20): (3.0, None), ("p2", 21): (7.0, 2), ("p2", 22): (8.0, 2), ("p9", 21): (7.0, 3)}
    assert {(r["snapshot_date"], r["snapshot_response_id"]) for r in found.collect()} == {(dt.date(2024, 12, 23), 1)}
    # what the responses brought is stored after a refresh
    later = lineage.trace_facts(points.union(chart_points(responses)), charts, snapshots, pool_snapshot_rows(responses, keep_source=True).drop("_pos"))
    assert later.where("point_response_id is not null").count() == 0


def test_traced_facts_are_those_of_a_refresh(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "odd")
    traced, columns = ep.trace_facts(spark, root).persist(), ["timestamp", "source_pool_id", "tvl_usd"]
    facts = ep.refresh_from_responses(spark, root, target=f"{tmp_dir}/refresh")
    assert rows_of(traced.select(*columns).collect()) == rows_of(facts.select(*columns).collect())
    bodies = {r["response_id"]: r for r in tables.api_responses(spark, root).collect()}
    named = traced.where("point_response_id is not null").collect()
    for r in named:
        source = bodies[r["point_response_id"]]
        assert (source["request_key"], source["fetched_at"]) == (r["source_pool_id"], r["fetched_at"])
        assert r["point_timestamp"] in [p["timestamp"] for p in _records("chart", source["body"])]
    for r in traced.select("source_pool_id", "snapshot_response_id").distinct().collect():
        if r["snapshot_response_id"] is not None:
            assert r["source_pool_id"] in [p["pool"] for p in _records("poolsOld", bodies[r["snapshot_response_id"]]["body"])]
    assert named
    traced.unpersist()


def test_published_tables_are_found_by_name(spark, run, tmp_dir):
    _, snapshots, points = run
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shown LOCATION '{tmp_dir}/shown'")
    for _ in range(2):
        about = jobs.publish_catalog(points, snapshots, f"{tmp_dir}/tables", database="shown").collect()
        assert {(r["table_name"], r["rows"]) for r in about} == {
            ("pool_dimension", 4), ("historical_facts", 10), ("pool_dimension_versions", 4), ("asof_facts", 9)}
        assert all(r["nullable"] and r["table_description"].strip() and r["column_description"].strip() for r in about)
    for name, ddl in {"pool_dimension": schemas.POOL_DIMENSION, "historical_facts": schemas.FACTS, "asof_facts": schemas.ASOF_FACTS}.items():
        declared = [(f.name, f.dataType.simpleString()) for f in schemas.struct_type(ddl)]
        assert [(r["column_name"], r["data_type"]) for r in about if r["table_name"] == name] == declared
    facts = jobs.historical_facts(points, jobs.pool_dimension(snapshots))
    assert rows_of(spark.table("shown.historical_facts").collect()) == rows_of(facts.collect())

    broken = facts.withColumn("tvl_usd", F.raise_error("broken").cast("double"))
    with pytest.raises(Exception, match="broken"):
        publish_table(broken, "shown.historical_facts", f"{tmp_dir}/tables/historical_facts", "x", {c: "x" for c in facts.columns})
    assert spark.table("shown.historical_facts").count() == 10
    publish_table(facts.select("chain"), "shown.historical_facts", f"{tmp_dir}/tables/historical_facts", "Pool's chain", {"chain": "It's \\ here"})
    assert spark.table("shown.historical_facts").columns == ["chain"] and spark.catalog.listColumns("shown.historical_facts")[0].description == "It's \\ here"
    spark.sql("DROP DATABASE shown CASCADE")


def test_days_are_brought_together_by_month(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2024-03-01', DATE'2024-04-30')) AS day, 'a' AS pool")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = spread_by(days, "day")
        assert spread.columns == days.columns
        placed = spread.select(F.trunc("day", "month").alias("month"), F.spark_partition_id().alias("part")).collect()
        assert sorted(Counter((r["month"], r["part"]) for r in placed).values()) == [30, 31]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
