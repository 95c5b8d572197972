"""Hashes, as-of joins, rankings, lookups and samples against values worked out by hand."""

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.operators import reports
from poolmart.operators.sql import run_sql
from poolmart.plans import entry_points as ep
from poolmart.plans.jobs import protocol_tvl_tables
from poolmart.sinks.files import same_rows, write_json_lines


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def pool_row(**changes):
    row = dict.fromkeys(schemas.names(schemas.POOL_DIMENSION))
    return tuple((row | {"pool_id": "p", "protocol_slug": "swap", "tvl_usd": 0.0, "reward_tokens": ["a", None]} | changes).values())


def test_chains_rank_by_tvl_then_name(spark):
    rows = [("1", "Swap", "", "-", "", "[]", "swap", 9.0, '{"B": 5, "A": 5, "C": 7, "D": 0, "E": -1}'),
            ("2", "Lend", "", "-", "", "[]", "lend", 1.0, '{"A": 6}'), ("3", "Cut", "", "-", "", "[]", "cut", 1.0, '{"A": ')]
    breakdown = reports.chain_breakdown(spark.createDataFrame(rows, schemas.PROTOCOLS))
    ranked = {(r["protocol_slug"], r["chain"]): r["rank"] for r in reports.rank_chains(breakdown).collect()}
    assert ranked == {("swap", "C"): 1, ("swap", "A"): 2, ("swap", "B"): 3, ("lend", "A"): 1}
    assert [tuple(r) for r in reports.chain_totals(breakdown).collect()] == [("A", 11.0, 2), ("C", 7.0, 1), ("B", 5.0, 1)]


def test_protocol_report_sums_the_last_day_over_pools(spark):
    def fact(day, pool, tvl, apy, chain="Base"):
        return (day and dt.date(2024, 1, day), None, pool, "swap", chain, None, tvl, apy, None, None)

    facts = spark.createDataFrame(
        [fact(1, "a", 1.0, 2.0), fact(3, "a", 4.0, 4.0), fact(3, "b", 5.0, None), fact(3, "b", 6.0, 6.0), fact(2, "c", 50.0, float("nan")),
         fact(None, "a", 9.0, None, None)], schemas.struct_type(schemas.FACTS))
    got = {r["chain"]: tuple(r)[2:] for r in reports.protocol_chain_report(facts).collect()}
    assert got == {"Base": (3, 5, dt.date(2024, 1, 1), dt.date(2024, 1, 3), 15.0, 4.0), None: (1, 1, None, None, 0.0, None)}


def test_tvl_tables_sample_mondays_and_first_days(spark, tmp_dir):
    days = [dt.date(2019, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 2, 1), dt.date(2025, 1, 1)]
    history = spark.createDataFrame([("swap", "v2", "Base", d, 1.0) for d in days], schemas.PROTOCOL_CHAIN_HISTORY)
    got = sorted((r["grain"], r["date"]) for r in protocol_tvl_tables(history, tmp_dir).collect())
    assert got == [("daily", d) for d in days[1:4]] + [("monthly", days[1]), ("monthly", days[3]), ("weekly", days[1]), ("weekly", days[2])]


def test_lookups_fail_for_unknown_keys_and_previews_repeat(spark, odd):
    pool = ep.top_pools_by_tvl(spark, odd, 1).first()
    found = ep.lookup_pool(spark, odd, pool["pool"]).collect()
    assert len(found) == 1 and found[0]["pool"] == pool["pool"]
    for lookup in (ep.lookup_pool, ep.lookup_protocol):
        with pytest.raises(ep.NotFoundError):
            lookup(spark, odd, "no such key")
    first = ep.preview(spark, odd, 5).select("pool_id", "timestamp").collect()
    keys = [(r[0] or "", r[1] or "") for r in first]
    assert len(first) == 5 and keys == sorted(keys) and first == ep.preview(spark, odd, 5).select("pool_id", "timestamp").collect()


def test_dataset_sizes_equal_those_of_the_files(spark, odd, tmp_dir):
    for row in ep.dataset_info(spark, odd).collect():
        path = os.path.join(odd, f"{row['dataset']}.parquet")
        table = spark.read.parquet(path)
        write_json_lines(table, f"{tmp_dir}/{row['dataset']}")
        written = sum(f.stat().st_size for f in Path(tmp_dir, row["dataset"]).glob("*.json"))
        assert (row["files"], row["bytes"], row["rows"], row["columns"]) == (1, os.path.getsize(path), table.count(), len(table.columns))
        assert row["json_bytes"] == written and row["json_to_parquet_ratio"] == written / row["bytes"]


def test_recent_asof_facts_are_those_of_the_last_days(spark, odd, tmp_dir):
    recent = ep.asof_facts_recent(spark, odd, as_of="2024-12-10", days=3, target=f"{tmp_dir}/recent")
    days = [dt.date(2024, 12, d) for d in (8, 9, 10)]
    every = ep.asof_facts(spark, odd).where(F.col("timestamp").isin(days)).select(*recent.columns)
    assert recent.count() > 0 and same_rows(recent, every)


def test_integrity_counts_pools_without_a_dimension_row(spark, odd):
    points, snapshots = (spark.read.parquet(os.path.join(odd, f"{t}.parquet")) for t in ("pool_points", "pool_snapshots"))
    known = {r[0] for r in points.select("pool_id").distinct().collect()} - {None}
    newest = snapshots.agg(F.max("snapshot_date")).first()[0]
    # pools without a protocol are not in the dimension
    listed = {r["pool"] for r in snapshots.where(F.col("snapshot_date") == newest).collect() if r["protocol_slug"]} - {None}
    found = ep.referential_integrity(spark, odd).first()
    assert (found["history_pools"], found["orphan_pools"]) == (len(known), len(known - listed))
    assert found["valid"] == (known <= listed and found["failed_checks"] == 0)


def test_sql_sees_tables_and_arguments(spark):
    numbers = spark.range(5)
    assert run_sql(spark, "SELECT sum(id) AS s FROM numbers WHERE id > :least", {"least": 2}, numbers=numbers).first()["s"] == 7
