"""End-to-end jobs: initial load, daily update and catch-up, range rebuild, versioned refresh,
protocol TVL tables, history backfill, and the resumable SCD2 replay.

Jobs take DataFrames of landed data plus target paths; dates such as "today"
are always arguments.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.functions.times import as_date, day_text_range
from poolmart.operators import versions
from poolmart.operators.day_totals import POOL_NUMBERS, day_totals, number_new_pools
from poolmart.operators.dimension import pool_dimension
from poolmart.operators.facts import backfill_new_pools, dedupe_history, historical_facts
from poolmart.operators.quality import WRITE_CHECKS, check_while_writing, fact_changes
from poolmart.operators.reports import sample_monthly, sample_weekly
from poolmart.sinks import paths
from poolmart.sinks.catalog import COLUMNS, describe_tables, publish_table
from poolmart.sinks.files import write_snapshot
from poolmart.sinks.tables import (
    TargetNotEmptyError,
    append_day_once,
    append_days_once,
    committed_versions,
    create_fact_table,
    day_files,
    has_rows,
    read_fact_table,
    read_table_version,
    replace_days,
    replace_table,
    write_new_fact_table,
)
from poolmart.sources import responses as parsers


def initial_load(points: DataFrame, snapshots: DataFrame, target_root: str, protocols=None) -> DataFrame:
    """Build the full fact history and publish it with its dimension as new tables.

    Writes ``dimension`` (plain Parquet) and ``facts`` (partitioned by day)
    under ``target_root``; a target that already holds facts is refused and
    nothing is written. Nulls and broken rules are counted during both writes
    and kept in ``checks``. Returns the fact rows as written.
    """
    spark = points.sparkSession
    facts_path = f"{target_root}/facts"
    dim = pool_dimension(snapshots, protocols)
    facts = historical_facts(points, dim)
    if has_rows(spark, facts_path):
        raise TargetNotEmptyError(f"{facts_path} already holds rows")
    dim, dimension_checks = check_while_writing(dim, "dimension", timestamp_is_text=True)
    dim.write.mode("overwrite").parquet(f"{target_root}/dimension")
    facts, fact_checks = check_while_writing(facts, "facts", timestamp_is_text=False)
    write_new_fact_table(facts, facts_path)
    spark.createDataFrame(dimension_checks() + fact_checks(), WRITE_CHECKS).coalesce(1).write.mode("overwrite").parquet(f"{target_root}/checks")
    return read_fact_table(spark, facts_path)


def daily_update(points: DataFrame, snapshots: DataFrame, target_path: str, day, protocols=None, markers_path: str | None = None) -> DataFrame:
    """Build one day's facts and append them once behind the daily gate; one status row."""
    dim = pool_dimension(snapshots, protocols)
    candidates = historical_facts(points, dim, day=day)
    return append_day_once(candidates, target_path, day, markers_path)


def catch_up_days(points: DataFrame, snapshots: DataFrame, target_path: str, start, end, protocols=None, markers_path: str | None = None) -> DataFrame:
    """Run the daily update for every day of ``[start, end]``; one status row per day, in date order.

    The facts of the whole range are built in one join, gated per day in one
    aggregation, and the accepted days appended in one write, so a stop and a
    rerun leave the same table as one uninterrupted run.
    """
    dim = pool_dimension(snapshots, protocols)
    s, e = as_date(start), as_date(end)
    facts = historical_facts(points.where(day_text_range("timestamp", s, e)), dim)
    candidates = facts.where(F.col("timestamp").between(F.lit(s), F.lit(e)))
    return append_days_once(candidates, target_path, s, e, markers_path).orderBy("target_date")


def replace_date_range(points: DataFrame, snapshots: DataFrame, target_path: str, start, end, protocols=None) -> DataFrame:
    """Rebuild the target's days in ``[start, end]`` from current history; returns the whole target."""
    spark = points.sparkSession
    dim = pool_dimension(snapshots, protocols)
    s, e = as_date(start), as_date(end)
    day = F.col("timestamp")
    pts = points.where(day_text_range("timestamp", s, e))
    facts = historical_facts(pts, dim).where(day.between(F.lit(s), F.lit(e)))
    replace_days(facts, target_path, s, e)
    return read_fact_table(spark, target_path)


def versioned_refresh(points: DataFrame, snapshots: DataFrame, target_root: str, protocols=None, start=versions.BOOTSTRAP_DATE) -> DataFrame:
    """Rebuild the versioned dimension from every snapshot, rebuild the as-of facts, replace both tables.

    The dimension is computed in one pass (equal to replaying every snapshot
    in order) and written as a new committed version; the as-of facts are
    built against that written version and committed after it. Readers see
    the old or the new version of each table, never a partial one. As the facts
    are never replaced by day, their files hold months rather than days: a pool's
    names, addresses and hashes then take little room.
    """
    spark = points.sparkSession
    dim_root, facts_root = f"{target_root}/dimension", f"{target_root}/asof_facts"
    dim = versions.rebuild(snapshots, protocols, start)
    replace_table(dim, dim_root)
    written = read_table_version(spark, dim_root, schemas.VERSIONED_DIMENSION)
    facts = versions.asof_facts(points, written)
    replace_table(facts, facts_root, cluster_by="timestamp")
    return read_table_version(spark, facts_root, schemas.ASOF_FACTS)


def _commit_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Attempt folders under ``folder`` that finished writing (hold ``_SUCCESS``)."""
    return [f"{folder}/{n}" for n in paths.list_names(spark, folder) if paths.exists(spark, f"{folder}/{n}/_SUCCESS")]


def written_versions(spark: SparkSession, root: str) -> dict:
    """Snapshot date -> path of the committed dimension written after merging that snapshot."""
    out = {}
    for name in paths.list_names(spark, root):
        if not name.startswith("as_of="):
            continue
        done = _commit_dirs(spark, f"{root}/{name}")
        if done:
            out[as_date(name.split("=", 1)[1])] = done[-1]
    return out


def scd2_replay(snapshots: DataFrame, root: str, protocols=None, start=versions.BOOTSTRAP_DATE) -> DataFrame:
    """Bootstrap on the first snapshot, then merge each later one in date order, writing each result.

    Every merged dimension is written to ``root/as_of=<date>/<attempt>``; a
    rerun after a stop resumes from the newest finished one, so no merge is
    repeated or skipped. Each step reads the previous step's written table,
    which also keeps the plan short.
    """
    spark = snapshots.sparkSession
    ddl = schemas.VERSIONED_DIMENSION
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct().collect())
    done = written_versions(spark, root)
    dim = None
    for i, d in enumerate(dates):
        if d in done:
            dim = spark.read.schema(schemas.struct_type(ddl)).parquet(done[d])
            continue
        if done and d < max(done):
            raise ValueError(f"snapshot {d} arrived after {max(done)} was merged")
        step = versions.bootstrap(snapshots, d, protocols, start) if i == 0 else versions.merge(dim, snapshots, d, protocols, start)
        out = f"{root}/as_of={d.isoformat()}/{uuid.uuid4().hex}"
        step.write.mode("errorifexists").parquet(out)
        dim = spark.read.schema(schemas.struct_type(ddl)).parquet(out)
    if dim is None:
        return spark.createDataFrame([], schemas.struct_type(ddl))
    return dim.select(*schemas.names(ddl))


def protocol_tvl_tables(chain_history: DataFrame, target_root: str, cutoff="2020-01-01", today="2025-01-01") -> DataFrame:
    """Publish daily, weekly (Mondays) and monthly (first of month) protocol-by-chain TVL tables.

    Keeps ``cutoff <= date < today``; values are copied, not summed. Each table
    is replaced in full as a new committed version. Returns the three tables
    together, told apart by ``grain``.
    """
    spark = chain_history.sparkSession
    kept = chain_history.where(
        (F.col("date") >= F.lit(as_date(cutoff))) & (F.col("date") < F.lit(as_date(today)))
    )
    out = daily = None
    for grain, sample in {"daily": None, "weekly": sample_weekly, "monthly": sample_monthly}.items():
        root = f"{target_root}/{grain}"
        replace_table(sample(daily) if sample else kept, root)
        table = read_table_version(spark, root, schemas.PROTOCOL_CHAIN_HISTORY)
        daily = daily or table
        written = table.select(F.lit(grain).alias("grain"), "*")
        out = written if out is None else out.unionByName(written)
    return out


def backfill_history(points: DataFrame, fetched: DataFrame, target_root: str) -> DataFrame:
    """Write a new history snapshot: stored points plus fetched history of pools never stored.

    Never overwrites the history being read; returns the new snapshot.
    """
    spark = points.sparkSession
    out = f"{target_root}/{uuid.uuid4().hex}"
    backfill_new_pools(points, fetched).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.struct_type(schemas.POOL_POINTS)).parquet(out)


def merged_points(responses: DataFrame, points: DataFrame) -> DataFrame:
    """Stored history points together with those of chart responses, the latest version of each."""
    fetched = parsers.chart_points(responses).where(F.col("pool_id").isNotNull())
    return dedupe_history(points.unionByName(fetched)).drop("versions")


def refresh_dry_run(responses: DataFrame, snapshots: DataFrame, points: DataFrame, protocols=None) -> DataFrame:
    """What ``refresh_from_responses`` would change in the published facts, per day, without writing anything."""
    fetched = parsers.pool_snapshot_rows(responses)
    kept = snapshots.join(fetched.select("snapshot_date").distinct(), "snapshot_date", "left_anti").select(*fetched.columns)
    before = historical_facts(points, pool_dimension(snapshots, protocols))
    after = historical_facts(merged_points(responses, points), pool_dimension(kept.unionByName(fetched), protocols))
    return fact_changes(before, after)


def refresh_from_responses(responses: DataFrame, snapshots: DataFrame, points: DataFrame, target_root: str, protocols=None) -> DataFrame:
    """Merge a run's raw responses with the stored snapshots and points, and build all facts anew.

    Under the new folder ``target_root`` it writes ``snapshots`` (a fetched snapshot replaces the
    stored rows of its own date only), ``points`` (the latest version of each), ``dimension``,
    ``facts`` and ``skipped`` (responses that gave nothing, with the reason). The next run takes
    this run's snapshots and points as the stored ones; the same responses then change nothing.
    """
    spark = responses.sparkSession
    skipped = parsers.skipped_charts(responses).unionByName(parsers.skipped_snapshots(responses))
    skipped.write.mode("errorifexists").parquet(f"{target_root}/skipped")

    snapshots_path = f"{target_root}/snapshots"
    write_snapshot(snapshots, snapshots_path, "snapshot_date")
    write_snapshot(parsers.pool_snapshot_rows(responses), snapshots_path, "snapshot_date")
    merged_points(responses, points).write.mode("errorifexists").parquet(f"{target_root}/points")

    def written(name: str, ddl: str) -> DataFrame:
        return spark.read.schema(schemas.struct_type(ddl)).parquet(f"{target_root}/{name}")

    return initial_load(written("points", schemas.POOL_POINTS), written("snapshots", schemas.POOL_SNAPSHOTS), target_root, protocols)


def publish_catalog(points: DataFrame, snapshots: DataFrame, folder: str, protocols=None, database: str = "default") -> DataFrame:
    """Publish the dimension and fact tables, plain and versioned, as described catalog tables.

    Returns what the published tables tell about themselves, a row per table and column.
    """
    spark = points.sparkSession
    at_snapshot = {
        "timestamp": "Time of the pool's last update, as the API writes it",
        "tvl_usd": "Total value locked in the pool at the snapshot, in US dollars",
    }

    def publish(name: str, df: DataFrame, description: str, columns: dict[str, str], cluster_by: str | None = None) -> DataFrame:
        publish_table(df, f"{database}.{name}", f"{folder}/{name}", description, COLUMNS | columns, cluster_by)
        return spark.table(f"{database}.{name}")

    dim = publish("pool_dimension", pool_dimension(snapshots, protocols), "One row per pool record of the newest snapshot", at_snapshot)
    publish("historical_facts", historical_facts(points, dim), "One row per pool and history point, with the measures of its day",
            {"pool_id": "Contract address of the pool, as bytes"}, "timestamp")
    history = publish("pool_dimension_versions", versions.rebuild(snapshots, protocols),
                      "One row per pool and period in which its attributes stayed the same", at_snapshot)
    publish("asof_facts", versions.asof_facts(points, history),
            "One row per history point, with the attributes that its pool had on that day", {}, "timestamp")
    return describe_tables(spark, [f"{database}.{n}" for n in ("pool_dimension", "historical_facts", "pool_dimension_versions", "asof_facts")])


def refresh_day_totals(spark: SparkSession, facts_path: str, root: str) -> list:
    """Bring the stored totals of a fact table up to date, reading only the days whose files have changed.

    It can follow any load: appended, replaced and emptied days are noticed by the names of their files.
    ``root`` holds the table of pool numbers and that of totals, each replaced in one step, so a
    run that stops changes nothing or can be repeated. Returns the days read, in order, a null day last.
    """
    facts = read_fact_table(spark, facts_path)
    files = spark.createDataFrame(day_files(facts), "day date, files string")
    totals_root, pools_root = f"{root}/totals", f"{root}/pools"
    kept, changed, gone = None, files, False
    if committed_versions(spark, totals_root):
        stored = read_table_version(spark, totals_root)
        same = F.col("timestamp").eqNullSafe(F.col("day")) & (stored["files"] == files["files"])
        # there is one row of files for each day
        kept = stored.join(F.broadcast(files), same, "left_semi")
        changed = files.join(stored, same, "left_anti")
        gone = kept.count() < stored.count()
    days = [r["day"] for r in changed.orderBy(F.asc_nulls_last("day")).collect()]
    if kept is not None and not days and not gone:
        return days

    fresh = facts.where(F.col("timestamp").isin([d for d in days if d]) | (F.col("timestamp").isNull() & F.lit(None in days)))
    known = read_table_version(spark, pools_root) if committed_versions(spark, pools_root) else spark.createDataFrame([], POOL_NUMBERS)
    replace_table(known.unionByName(number_new_pools(fresh, known)), pools_root)
    totals = day_totals(fresh, read_table_version(spark, pools_root))
    # a day whose files hold no rows is kept without totals, so that it is not read again
    totals = changed.join(totals, F.col("timestamp").eqNullSafe(F.col("day")), "left").withColumn("timestamp", F.col("day")).drop("day")
    replace_table(kept.unionByName(totals) if kept is not None else totals, totals_root)
    return days


def fresh_fact_table(spark: SparkSession, path: str) -> str:
    """Create an empty fact table at ``path`` and return the path."""
    create_fact_table(spark, path)
    return path
