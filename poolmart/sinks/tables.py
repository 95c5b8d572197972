"""Published tables on plain Parquet.

Fact tables are folders partitioned by day (``timestamp=YYYY-MM-DD``), so
loading, checking and replacing a day touch only that day's partition.
Tables replaced in full are versioned: each replacement is written to a new
version folder and then committed by a small marker, and readers open the
newest committed version, so they never see a partial table. Appended days are
written aside and moved in whole. Nothing is deleted by hand; replacing days
uses Spark's partition overwrite.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.functions.times import as_date
from poolmart.operators.quality import daily_gate, gate_by_day
from poolmart.sinks import paths
from poolmart.sinks.files import spread_by

DAY_COLUMN = "timestamp"
#: Folder name that Spark gives to rows without a day.
NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
FACT_COLUMNS = schemas.names(schemas.FACTS)
MARKERS = "marker_id bigint, data_type string, target_date date, loaded_at string, row_count bigint"


class TargetNotEmptyError(RuntimeError):
    """An initial load was pointed at a table that already holds rows."""


# ---------------------------------------------------------------- day-partitioned fact tables

def read_fact_table(spark: SparkSession, path: str, ddl: str = schemas.FACTS) -> DataFrame:
    """Read a day-partitioned fact table under its declared schema; fails if the table is missing."""
    if not paths.exists(spark, path):
        raise FileNotFoundError(f"fact table {path} does not exist")
    df = spark.read.schema(schemas.struct_type(ddl)).parquet(path)
    return df.select(*schemas.names(ddl))


def day_files(table: DataFrame) -> list[tuple[dt.date | None, str]]:
    """Each day of a fact table, as it was opened, with a checksum over the names of its files.

    Spark never writes two files of one name, so a day whose checksum is the same holds the same rows.
    """
    names = defaultdict(list)
    for path in table.inputFiles():
        folder, name = path.rsplit("/", 2)[1:]
        names[folder.split("=", 1)[1]].append(name)
    return [(None if day == NULL_DAY else as_date(day), sha256("/".join(sorted(n)).encode()).hexdigest()) for day, n in names.items()]


def create_fact_table(spark: SparkSession, path: str, ddl: str = schemas.FACTS) -> None:
    """Create an empty day-partitioned fact table (no-op if it exists)."""
    if paths.exists(spark, path):
        return
    empty = spark.createDataFrame([], schemas.struct_type(ddl))
    empty.write.mode("errorifexists").partitionBy(DAY_COLUMN).parquet(path)


def has_rows(spark: SparkSession, path: str, ddl: str = schemas.FACTS) -> bool:
    return paths.exists(spark, path) and not read_fact_table(spark, path, ddl).isEmpty()


def write_new_fact_table(df: DataFrame, path: str, ddl: str = schemas.FACTS) -> None:
    """Write a full fact table into an empty target, partitioned by day; refuses a non-empty target."""
    spark = df.sparkSession
    if has_rows(spark, path, ddl):
        raise TargetNotEmptyError(f"{path} already holds rows")
    (
        spread_by(df.select(*schemas.names(ddl)), DAY_COLUMN)
        .write.mode("overwrite")
        .partitionBy(DAY_COLUMN)
        .parquet(path)
    )


def record_markers(spark: SparkSession, markers_path: str, rows: list[tuple[dt.date, int]], data_type: str = "facts_daily") -> None:
    """Append load markers (one per loaded day, with its row count) to the load log."""
    if not rows:
        return
    now = dt.datetime.now(dt.timezone.utc)
    loaded_at = now.strftime("%Y-%m-%dT%H:%M:%S.") + f"{now.microsecond // 1000:03d}Z"
    base = time.time_ns() // 1000
    data = [(base + i, data_type, d, loaded_at, int(n)) for i, (d, n) in enumerate(rows)]
    spark.createDataFrame(data, MARKERS).coalesce(1).write.mode("append").parquet(markers_path)


def record_missing_markers(spark: SparkSession, markers_path: str, rows: list[tuple[dt.date, int]]) -> None:
    """Record loaded days that have no marker yet, such as after a stop between append and marker."""
    known = set()
    if rows and paths.exists(spark, markers_path):
        log = spark.read.schema(MARKERS).parquet(markers_path).where(F.col("target_date").isin([d for d, _ in rows]))
        known = {r[0] for r in log.select("target_date").distinct().collect()}
    record_markers(spark, markers_path, [(d, n) for d, n in rows if d not in known])


def loaded_days(target: DataFrame, start, end) -> DataFrame:
    """Days of ``[start, end]`` the target already holds, with their row counts (partition-pruned)."""
    return (
        target.where(F.col(DAY_COLUMN).between(F.lit(as_date(start)), F.lit(as_date(end))))
        .groupBy(F.col(DAY_COLUMN).alias("target_date"))
        .agg(F.count(F.lit(1)).alias("loaded_rows"))
    )


def publish_days(rows: DataFrame, target_path: str, days: list[dt.date]) -> None:
    """Add whole days to a fact table that holds no rows of them, each in one step.

    All days are written aside, in a folder that readers of the table pass over. Then the folder of
    each day is moved into place by a single rename, in date order. After a stop a day is therefore in
    the table whole or not at all. This needs a file system that renames folders in one step, such
    as HDFS or a local disk; on a plain object store use ``replace_table``.
    """
    spark, aside = rows.sparkSession, f"{target_path}/_new/{uuid.uuid4().hex}"
    spread_by(rows.where(F.col(DAY_COLUMN).isin(days)), DAY_COLUMN).write.partitionBy(DAY_COLUMN).parquet(aside)
    for day in sorted(days):
        folder = f"{DAY_COLUMN}={day.isoformat()}"
        if paths.exists(spark, f"{target_path}/{folder}"):
            # replacing a day by nothing leaves its folder without rows
            paths.move_dir(spark, f"{target_path}/{folder}", f"{aside}/emptied-{folder}")
        paths.move_dir(spark, f"{aside}/{folder}", f"{target_path}/{folder}")


def append_day_once(candidates: DataFrame, target_path: str, day, markers_path: str | None = None) -> DataFrame:
    """Append one day's facts exactly once, behind the daily gate.

    Status, checked in this order: 'empty' (no candidates), 'already_loaded'
    (the target holds a row of that day), 'rejected' (the gate refuses), else
    'appended'. Only 'appended' writes. A target that cannot be read fails the
    job rather than being taken as not loaded. The candidates are persisted
    between the gate and the write so the day is computed once.
    """
    spark = candidates.sparkSession
    d = as_date(day)
    cands = candidates.select(*FACT_COLUMNS).persist()
    try:
        verdict = daily_gate(cands, d).first()
        n = verdict["rows"]
        if n == 0:
            status = "empty"
        else:
            target = read_fact_table(spark, target_path)
            held = target.where(F.col(DAY_COLUMN) == F.lit(d)).count()
            if held:
                status = "already_loaded"
                if markers_path:
                    record_missing_markers(spark, markers_path, [(d, held)])
            elif not verdict["accepted"]:
                status = "rejected"
            else:
                publish_days(cands, target_path, [d])
                if markers_path:
                    record_markers(spark, markers_path, [(d, n)])
                status = "appended"
    finally:
        cands.unpersist()
    return spark.createDataFrame([(d, status, int(n))], "target_date date, status string, rows bigint")


def append_days_once(candidates: DataFrame, target_path: str, start, end, markers_path: str | None = None) -> DataFrame:
    """The daily append for every day of ``[start, end]``, decided together and written in one job.

    Each day's outcome is what a day-by-day run in date order would report:
    days are independent, so the gate runs grouped by day, the target is
    checked once for the whole range, and all accepted days are written in
    one job. Each then enters the table whole, so after a stop a rerun
    appends exactly the days still missing.
    """
    spark = candidates.sparkSession
    s, e = as_date(start), as_date(end)
    cands = candidates.select(*FACT_COLUMNS).where(F.col(DAY_COLUMN).between(F.lit(s), F.lit(e))).persist()
    try:
        gates = gate_by_day(cands.withColumn("_target_date", F.col(DAY_COLUMN)), "_target_date")
        target = read_fact_table(spark, target_path)
        loaded = loaded_days(target, s, e)
        days = spark.range(1).select(F.explode(F.sequence(F.lit(s), F.lit(e))).alias("target_date"))
        table = days.join(gates, "target_date", "left").join(loaded, "target_date", "left")
        status = (
            F.when(F.coalesce(F.col("rows"), F.lit(0)) == 0, F.lit("empty"))
            .when(F.col("loaded_rows") > 0, F.lit("already_loaded"))
            .when(~F.col("accepted"), F.lit("rejected"))
            .otherwise(F.lit("appended"))
        )
        outcome = table.select(
            "target_date", status.alias("status"), F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "loaded_rows"
        ).orderBy("target_date")
        decided = outcome.collect()
        if markers_path:
            record_missing_markers(spark, markers_path, [(r["target_date"], r["loaded_rows"]) for r in decided if r["loaded_rows"]])
        to_append = [(r["target_date"], r["rows"]) for r in decided if r["status"] == "appended"]
        if to_append:
            publish_days(cands, target_path, [d for d, _ in to_append])
            if markers_path:
                record_markers(spark, markers_path, to_append)
    finally:
        cands.unpersist()
    return spark.createDataFrame(
        [(r["target_date"], r["status"], r["rows"]) for r in decided], "target_date date, status string, rows bigint"
    )


def replace_days(new_rows: DataFrame, target_path: str, start, end) -> None:
    """Make the target's days in ``[start, end]`` hold exactly ``new_rows``; other days untouched.

    Days with new rows are replaced by dynamic partition overwrite; days of
    the range that the target holds but ``new_rows`` lacks are overwritten
    with nothing. Running it twice leaves the same table.
    """
    spark = new_rows.sparkSession
    s, e = as_date(start), as_date(end)
    rows = new_rows.select(*FACT_COLUMNS).where(F.col(DAY_COLUMN).between(F.lit(s), F.lit(e))).persist()
    try:
        target = read_fact_table(spark, target_path)
        held = {r["target_date"] for r in loaded_days(target, s, e).select("target_date").collect()}
        fresh = {r[DAY_COLUMN] for r in rows.select(DAY_COLUMN).distinct().collect()}
        (
            spread_by(rows, DAY_COLUMN)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY_COLUMN)
            .parquet(target_path)
        )
        empty = spark.createDataFrame([], schemas.struct_type(schemas.FACTS)).drop(DAY_COLUMN)
        for d in sorted(held - fresh):
            empty.write.mode("overwrite").parquet(f"{target_path}/{DAY_COLUMN}={d.isoformat()}")
    finally:
        rows.unpersist()


# ---------------------------------------------------------------- versioned tables replaced in full

def _version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version names of a versioned table, oldest first."""
    commits = f"{root}/_commits"
    return [n for n in paths.list_names(spark, commits) if paths.exists(spark, f"{commits}/{n}/_SUCCESS")]


def replace_table(df: DataFrame, root: str, cluster_by: str | None = None) -> str:
    """Replace a versioned table in full: write a new version, then commit it.

    Readers keep seeing the previous version until the commit marker exists.
    Rows of one value of ``cluster_by``, or of one month if it is a date, share
    files, which lets queries on it skip the rest. Returns the version name.
    """
    spark = df.sparkSession
    version = _version_name()
    rows = spread_by(df, cluster_by) if cluster_by else df
    rows.write.mode("errorifexists").parquet(f"{root}/versions/{version}", compression="zstd")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(f"{root}/_commits/{version}")
    return version


def read_table_version(spark: SparkSession, root: str, ddl: str | None = None, version: str | None = None) -> DataFrame:
    """Read the newest committed version of a versioned table (or a given one)."""
    if version is None:
        versions = committed_versions(spark, root)
        if not versions:
            raise FileNotFoundError(f"versioned table {root} has no committed version")
        version = versions[-1]
    reader = spark.read.schema(schemas.struct_type(ddl)) if ddl else spark.read
    df = reader.parquet(f"{root}/versions/{version}")
    return df.select(*schemas.names(ddl)) if ddl else df
