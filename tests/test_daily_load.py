"""Publishing jobs on small hand-made tables: appends, markers, late rows and exports."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.operators import quality, reports
from poolmart.operators.dimension import pool_dimension
from poolmart.operators.facts import pool_series
from poolmart.plans import entry_points as ep
from poolmart.plans import jobs
from poolmart.sinks import paths
from poolmart.sinks.tables import MARKERS, read_fact_table, replace_days, write_new_fact_table
from tests.compare import rows_of

DAYS = ["2024-12-20", "2024-12-21"]


@pytest.fixture()
def landed(spark):
    """Made-up pools with one clean point a day."""
    day = dt.date(2024, 12, 16)
    pools = [(f"p{k}", "slug", "Ethereum", "A-B", ["0x1"], None, "2024-12-16T00:00:00.000Z", 5.0, 1.0, 1.0, None, f"0x{k:040x}", day) for k in range(5)]
    points = [(f"p{k}", f"{d}T23:01:00.000Z", 10.0 + k, 1.0, 1.0, None, dt.datetime(2024, 12, 22)) for k in range(5) for d in DAYS]
    return spark.createDataFrame(points, schemas.struct_type(schemas.POOL_POINTS)), spark.createDataFrame(pools, schemas.struct_type(schemas.POOL_SNAPSHOTS))


def test_day_is_appended_once_with_a_marker(spark, landed, tmp_dir):
    target, markers = jobs.fresh_fact_table(spark, f"{tmp_dir}/facts"), f"{tmp_dir}/markers"
    statuses = [jobs.daily_update(*landed, target, DAYS[0], markers_path=m).first()["status"] for m in (None, markers, markers)]
    assert statuses == ["appended", "already_loaded", "already_loaded"]
    assert read_fact_table(spark, target).count() == 5
    marks = lambda: sorted((str(r.target_date), r.row_count) for r in spark.read.schema(MARKERS).parquet(markers).collect())
    assert marks() == [(DAYS[0], 5)]  # the run that appended left none, the next one added it
    caught_up = jobs.catch_up_days(*landed, target, DAYS[0], "2024-12-22", markers_path=markers).collect()
    assert [r["status"] for r in caught_up] == ["already_loaded", "appended", "empty"]
    assert marks() == [(d, 5) for d in DAYS]


def test_a_stop_while_publishing_leaves_whole_days(spark, landed, tmp_dir, monkeypatch):
    whole, stopped = (jobs.fresh_fact_table(spark, f"{tmp_dir}/{name}") for name in ("whole", "stopped"))
    jobs.catch_up_days(*landed, whole, *DAYS)
    move, moved = paths.move_dir, []

    def stop_at_the_second(spark, source, target):
        if moved:
            raise OSError("stopped")
        moved.append(target)
        move(spark, source, target)

    monkeypatch.setattr(paths, "move_dir", stop_at_the_second)
    with pytest.raises(OSError):
        jobs.catch_up_days(*landed, stopped, *DAYS, markers_path=f"{tmp_dir}/markers")
    monkeypatch.undo()
    assert rows_of(read_fact_table(spark, stopped).collect()) == rows_of(read_fact_table(spark, whole).where(F.col("timestamp") == DAYS[0]).collect())
    again = jobs.catch_up_days(*landed, stopped, *DAYS, markers_path=f"{tmp_dir}/markers").collect()
    assert [r["status"] for r in again] == ["already_loaded", "appended"]
    assert rows_of(read_fact_table(spark, stopped).collect()) == rows_of(read_fact_table(spark, whole).collect())
    assert spark.read.schema(MARKERS).parquet(f"{tmp_dir}/markers").count() == 2


def test_a_day_replaced_by_nothing_can_be_loaded_again(spark, landed, tmp_dir):
    target = jobs.fresh_fact_table(spark, f"{tmp_dir}/facts")
    jobs.daily_update(*landed, target, DAYS[0])
    replace_days(read_fact_table(spark, target).limit(0), target, *DAYS)
    assert read_fact_table(spark, target).count() == 0
    assert jobs.daily_update(*landed, target, DAYS[0]).first()["status"] == "appended"
    assert read_fact_table(spark, target).count() == 5


def test_a_full_load_counts_faults_while_it_writes(spark, landed, tmp_dir):
    points, snapshots = landed
    odd = points.withColumn("tvl_usd", F.when(F.col("pool_id") == "p1", -1.0).when(F.col("pool_id") != "p2", F.col("tvl_usd")))
    facts = jobs.initial_load(odd, snapshots.withColumn("chain", F.lit("")), f"{tmp_dir}/load")
    found = {(r.table_name, r.check): r.violations for r in spark.read.parquet(f"{tmp_dir}/load/checks").collect()}
    rules = {(r.table_name, r.rule): r.violations for r in quality.business_rules(facts, "facts", False).collect()}
    assert rules.items() <= found.items()
    assert found["facts", "negative_tvl"] == 2 and found["facts", "null_or_empty_chain"] == 10 and found["dimension", "null_or_empty_chain"] == 5
    nulls = {("facts", r.check): r.violations for r in quality.check_contract(facts, schemas.FACTS, "facts").collect() if r.check != "schema"}
    assert nulls and nulls.items() <= found.items()


def test_a_large_day_is_written_by_several_tasks(spark, landed, tmp_dir):
    one = jobs.historical_facts(landed[0], pool_dimension(landed[1])).limit(1)
    many = one.crossJoin(spark.range(60_000)).withColumn("source_pool_id", F.sha2(F.col("id").cast("string"), 256)).drop("id")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        write_new_fact_table(many, f"{tmp_dir}/facts")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(f"{tmp_dir}/facts/timestamp=*/*.parquet")) > 1


def test_exports_keep_edge_spaces_and_refuse_overflow(spark, landed, tmp_dir):
    landed[1].withColumn("symbol", F.lit(" a, \"b\" ")).withColumn("chain", F.lit("")).write.parquet(f"{tmp_dir}/pool_snapshots.parquet")
    row = ep.export_pools_csv(spark, tmp_dir).first()
    assert row["symbol"] == " a, \"b\" " and row["chain"] is None
    landed[0].withColumn("tvl_usd", F.lit(1e13)).write.parquet(f"{tmp_dir}/pool_points.parquet")
    with pytest.raises(Exception):
        ep.export_history_csv(spark, tmp_dir, target=f"{tmp_dir}/history")
    assert not glob.glob(f"{tmp_dir}/history/*.csv")


def test_load_log_keeps_extra_columns_and_reports_bad_cells(spark, tmp_dir):
    log = [("1", "pools", "2024-12-20", "2024-12-21T01:00:00.000Z", "7", "x"), ("2", "pools", "no day", None, "many", "y")]
    spark.createDataFrame(log, "marker_id string, data_type string, target_date string, loaded_at string, row_count string, host string").write.parquet(f"{tmp_dir}/load_markers.parquet")
    good, bad = ep.conform_schema(spark, tmp_dir).orderBy("marker_id").collect()
    assert good["failed"] == [] and good["row_count"] == 7 and good["host"] == "x"
    assert bad["failed"] == ["target_date", "row_count"] and bad["target_date"] is None and bad["host"] == "y"


def test_validated_records_are_kept_whole(spark, data_dir, tmp_dir):
    found = ep.validate_records(spark, f"{data_dir}/odd", target=f"{tmp_dir}/records")
    assert dict(found.dtypes)["valid"] == "boolean"
    assert found.where("valid <> (size(reasons) = 0)").count() == 0
    stored = spark.read.parquet(f"{tmp_dir}/records")
    assert stored.where("record is null").count() == 0 and {r[0] for r in stored.select("valid").distinct().collect()} == {"true", "false"}


def test_changes_against_the_previous_reported_day(spark, landed):
    nan = float("nan")
    points = [("p1", "2024-01-01T00:00:00Z", 10.0, 1.0), ("p1", "2024-01-01T12:00:00Z", 20.0, None), ("p1", "2024-01-05T00:00:00Z", 25.0, 2.0),
              ("p1", "2024-01-06T00:00:00Z", nan, 5.0), ("p1", None, 1.0, 1.0), ("unknown", "2024-01-01T00:00:00Z", 1.0, 1.0)]
    table = spark.createDataFrame(points, "pool_id string, timestamp string, tvl_usd double, apy double").withColumn("fetched_at", F.current_timestamp())
    found = reports.pool_changes(table, pool_dimension(landed[1])).orderBy("day").collect()
    assert [(str(r.day), r.tvl_change, r.tvl_change_pct, r.apy_change) for r in found] == [
        ("2024-01-01", None, None, None), ("2024-01-05", 5.0, 25.0, None), ("2024-01-06", None, None, 3.0)]


def test_shares_of_a_chain_add_up(spark):
    day = dt.date(2024, 1, 1)
    facts = [(day, "A", "x", 1.0, "p1"), (day, "A", "y", 3.0, "p2"), (day, None, "x", 2.0, "p3"), (day, "B", "x", 0.0, "p4"), (None, "A", "x", 9.0, "p5")]
    table = spark.createDataFrame(facts, "timestamp date, chain string, protocol_slug string, tvl_usd double, source_pool_id string")
    found = {(r.chain, r.protocol_slug): r.share for r in reports.protocol_share_by_chain(table).collect()}
    assert found == {("A", "x"): 0.25, ("A", "y"): 0.75, (None, "x"): 1.0, ("B", "x"): None}


def test_daily_tvl_shuffles_the_facts_once(spark):
    day = dt.date(2024, 1, 1)
    facts = [(day, "A", "x", 1.0, "p1"), (day, "A", "x", 1.0, "p1"), (day, "A", "x", None, "p2"), (day, None, None, None, "p3"), (None, "A", "x", 9.0, "p5")]
    table = spark.createDataFrame(facts, "timestamp date, chain string, protocol_slug string, tvl_usd double, source_pool_id string")
    assert {tuple(r) for r in reports.protocol_daily_tvl(table).collect()} == {(day, "x", "A", 2.0, 2), (day, None, None, 0.0, 1)}
    assert reports.protocol_daily_tvl(table)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_one_protocol_by_slug(spark, data_dir):
    top = ep.lookup_protocol(spark, f"{data_dir}/sf0.01").first()
    assert top["slug"] == ep.top_protocols(spark, f"{data_dir}/sf0.01").first()["slug"]
    with pytest.raises(Exception, match="not found"):
        ep.lookup_protocol(spark, f"{data_dir}/sf0.01", slug=top["slug"] + " ")


def test_yield_of_a_token_is_weighted_by_tvl(spark, landed):
    nan, inf = float("nan"), float("inf")
    tokens = {"p0": ["0xA", "0xa", None, ""], "p1": ["0xa", "0xB"], "p2": ["0xb"], "p3": None, "p4": ["0xb"]}
    held = spark.createDataFrame(list(tokens.items()), "pool string, tokens array<string>")
    pools = landed[1].join(held, "pool").withColumn("underlying_tokens", F.col("tokens")).select(landed[1].columns)
    points = [("p0", 10.0, 1.0), ("p1", 30.0, 5.0), ("p2", -4.0, 9.0), ("p3", 7.0, 7.0), ("p4", inf, 2.0)]
    table = spark.createDataFrame([(p, f"{d}T00:00:00Z", t, a) for p, t, a in points for d in DAYS[:1]] + [("p2", f"{DAYS[1]}T00:00:00Z", 5.0, nan)],
                                  "pool_id string, timestamp string, tvl_usd double, apy double").withColumn("fetched_at", F.current_timestamp())
    found = {(str(r.day), r.token): (r.pools, r.tvl_usd, r.apy) for r in reports.token_yields(table, pool_dimension(pools)).collect()}
    assert found == {(DAYS[0], "0xa"): (2, 40.0, 4.0), (DAYS[0], "0xb"): (3, 26.0, 5.0), (DAYS[1], "0xb"): (1, 5.0, None)}


def test_exported_lines_are_whole(spark, landed, tmp_dir):
    points, snapshots = landed
    points.where("pool_id = 'p3'").write.parquet(f"{tmp_dir}/pool_points.parquet")
    snapshots.withColumn("symbol", F.lit(None).cast("string")).write.parquet(f"{tmp_dir}/pool_snapshots.parquet")
    ep.export_ndjson(spark, tmp_dir, day=DAYS[0], target=f"{tmp_dir}/lines")
    (line,) = [line for name in glob.glob(f"{tmp_dir}/lines/*.json") for line in open(name)]
    assert line.strip() == (
        '{"timestamp":"2024-12-20","pool_id":"0x' + "0" * 39 + '3","source_pool_id":"p3","protocol_slug":"slug","chain":"Ethereum","symbol":null,'
        '"tvl_usd":13.0,"apy":1.0,"apy_base":1.0,"apy_reward":null}')


def test_series_and_counts_come_in_order(spark, landed):
    points, snapshots = landed
    mixed = points.unionByName(points.withColumn("timestamp", F.lit("2024-12-01T00:00:00Z"))).repartition(7)
    times = [r.timestamp for r in pool_series(mixed, snapshots, f"0x{3:040x}").collect()]
    assert times == sorted(times) and len(times) == 4
    facts = jobs.historical_facts(mixed.where("pool_id <> 'p1' or timestamp < '2024-12-02'"), pool_dimension(snapshots))
    rows = [(r.address, r.rows) for r in reports.rows_per_address(facts).collect()]
    assert rows == [(f"0x{k:040x}", 4) for k in (0, 2, 3, 4)] + [(f"0x{1:040x}", 2)]
