"""One entry point per job, each a function of ``(spark, root)`` over a landing folder.

``root`` holds the landed tables as Parquet (``pool_points``,
``pool_snapshots``, ``api_responses``, ``protocols``, ``load_markers``).
Keyword arguments carry each job's parameters with their usual defaults.
Jobs that write get a fresh folder under the shared folder named in
``spark.checkpoint.dir`` unless a target is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolmart import schemas, tables
from poolmart.functions import addresses, hashing, jsoncols, measures, names, times, tokens
from poolmart.operators import facts as facts_ops
from poolmart.operators import day_totals, dimension, lineage, monitoring, quality, reports, versions
from poolmart.operators.dimension import latest_snapshot, pool_dimension as build_dimension
from poolmart.plans import jobs
from poolmart.session import new_work_dir, use_utc
from poolmart.sinks import files, tables as table_sinks
from poolmart.sources import fields, responses

DEFAULT_DAY = "2024-12-20"
RANGE_START = "2024-12-01"
RANGE_END = "2024-12-24"
BOOTSTRAP = versions.BOOTSTRAP_DATE


def _prep(spark: SparkSession) -> SparkSession:
    return use_utc(spark)


def _points(spark, root):
    return tables.pool_points(spark, root)


def _snapshots(spark, root):
    return tables.pool_snapshots(spark, root)


def _responses(spark, root):
    return tables.api_responses(spark, root)


def _dimension(spark, root, protocols=None):
    return build_dimension(_snapshots(spark, root), protocols)


def _facts(spark, root, protocols=None, day=None):
    return facts_ops.historical_facts(_points(spark, root), _dimension(spark, root, protocols), day=day)


# ---------------------------------------------------------------- column jobs

def decode_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct legacy address with its cleaned text, binary key and rejection reason."""
    _prep(spark)
    olds = _snapshots(spark, root).select("pool_old").distinct()
    return olds.select(
        "pool_old",
        addresses.clean_address("pool_old").alias("clean"),
        addresses.decode_address("pool_old").alias("address"),
        addresses.address_reason("pool_old").alias("reason"),
    )


def encode_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct decoded binary address rendered as 0x lower-case hex."""
    _prep(spark)
    keys = _snapshots(spark, root).select(addresses.decode_address("pool_old").alias("address"))
    distinct = keys.where(F.col("address").isNotNull()).distinct()
    return distinct.select("address", addresses.encode_address("address").alias("hex"))


def normalize_times(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct history timestamp text with its written day and canonical ISO seconds."""
    _prep(spark)
    ts = _points(spark, root).select("timestamp").distinct()
    return ts.select("timestamp", times.day_of("timestamp").alias("day"), times.iso_seconds("timestamp").alias("iso_seconds"))


def fixed_point(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot measures as 64-bit fixed-point integers with six decimals; overflow fails the job."""
    _prep(spark)
    s = _snapshots(spark, root)
    return s.select(
        "pool", "snapshot_date", *[measures.fixed_point(m).alias(f"{m}_int") for m in schemas.MEASURES]
    )


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token lists of every snapshot row without nulls, counted and rendered as JSON."""
    _prep(spark)
    s = _snapshots(spark, root)
    out = [F.col("pool"), F.col("snapshot_date")]
    for src, name in (("underlying_tokens", "underlying"), ("reward_tokens", "reward")):
        clean = tokens.clean_tokens(src)
        out += [clean.alias(src), F.size(clean).cast("int").alias(f"{name}_count"), F.to_json(clean).alias(f"{name}_json")]
    return s.select(*out)


def split_protocol_name(spark: SparkSession, root: str) -> DataFrame:
    """Each protocol's display name split into a protocol word and a version word."""
    _prep(spark)
    p = tables.protocols(spark, root)
    return p.select("id", "name", names.protocol_word("name").alias("protocol"), names.version_word("name").alias("version"))


def json_columns(spark: SparkSession, root: str) -> DataFrame:
    """The protocol table's JSON text columns parsed to a list and a map and rendered back."""
    _prep(spark)
    p = tables.protocols(spark, root)
    parsed = p.select(
        "id",
        jsoncols.parse_chain_list("chains").alias("chains_list"),
        jsoncols.parse_number_map("chain_tvls").alias("chain_tvl_map"),
    )
    return parsed.select(
        "id", "chains_list", "chain_tvl_map",
        jsoncols.render_json("chains_list").alias("chains_json"),
        jsoncols.render_json("chain_tvl_map").alias("chain_tvls_json"),
    )


def attribute_hash(spark: SparkSession, root: str) -> DataFrame:
    """Attribute hash of every pool in every snapshot (one row per pool and snapshot date)."""
    _prep(spark)
    pools = versions.snapshot_pools(_snapshots(spark, root), protocols=None)
    return versions.hashed(pools).select("pool_id", "snapshot_date", "attrib_hash", *hashing.TRACKED_COLUMNS)


# ---------------------------------------------------------------- exports

def export_ndjson(spark: SparkSession, root: str, day=DEFAULT_DAY, target: str | None = None) -> DataFrame:
    """One day's facts as JSON Lines (binary as 0x hex, dates as ISO, nulls written); returns the lines read back."""
    _prep(spark)
    target = target or new_work_dir(spark, "export_ndjson")
    f = _facts(spark, root, day=day)
    out = f.select(
        F.date_format("timestamp", "yyyy-MM-dd").alias("timestamp"),
        addresses.encode_address("pool_id").alias("pool_id"),
        "source_pool_id", "protocol_slug", "chain", "symbol",
        *[measures.finite(m).alias(m) for m in schemas.MEASURES],
    )
    files.write_json_lines(out, target)
    ddl = (
        "timestamp string, pool_id string, source_pool_id string, protocol_slug string, chain string, "
        "symbol string, tvl_usd double, apy double, apy_base double, apy_reward double"
    )
    return files.read_json_lines(spark, target, ddl)


POOLS_CSV = (
    "pool string, protocol_slug string, chain string, symbol string, underlying_tokens_json string, "
    "reward_tokens_json string, timestamp string, tvl_usd double, apy double, apy_base double, "
    "apy_reward double, pool_old string, pool_old_clean string"
)


def export_pools_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The newest snapshot as one CSV file of thirteen columns; returns the file read back."""
    _prep(spark)
    target = target or new_work_dir(spark, "export_pools_csv")
    s = latest_snapshot(_snapshots(spark, root))
    out = s.select(
        "pool", "protocol_slug", "chain", "symbol",
        tokens.tokens_json("underlying_tokens").alias("underlying_tokens_json"),
        tokens.tokens_json("reward_tokens").alias("reward_tokens_json"),
        times.iso_seconds("timestamp").alias("timestamp"),
        *schemas.MEASURES,
        "pool_old",
        addresses.clean_address("pool_old").alias("pool_old_clean"),
    )
    files.write_csv(out, target)
    return files.read_csv(spark, target, POOLS_CSV)


HISTORY_CSV = (
    "timestamp string, pool_id string, tvl_usd_int256 bigint, tvl_usd_float double, apy_int256 bigint, "
    "apy_float double, apy_base_int256 bigint, apy_base_float double, apy_reward_int256 bigint, "
    "apy_reward_float double"
)


def export_history_csv(spark: SparkSession, root: str, start="2024-11-25", end="2024-12-24", target: str | None = None) -> DataFrame:
    """A month of history points as CSV, each measure as fixed-point integer and double.

    An overflowing value fails the write job, which then commits no file.
    """
    _prep(spark)
    target = target or new_work_dir(spark, "export_history_csv")
    pts = facts_ops.history_in_range(_points(spark, root), start, end)
    cols = [times.iso_seconds("timestamp").alias("timestamp"), F.col("pool_id")]
    for m in schemas.MEASURES:
        cols += [measures.fixed_point(m).alias(f"{m}_int256"), measures.finite(m).alias(f"{m}_float")]
    files.write_csv(pts.select(*cols), target)
    return files.read_csv(spark, target, HISTORY_CSV)


# ---------------------------------------------------------------- ingest

def ingest_pool_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Snapshot rows of pool snapshot responses, landed partitioned by snapshot date."""
    _prep(spark)
    target = target or new_work_dir(spark, "ingest_pool_snapshot")
    rows = responses.pool_snapshot_rows(_responses(spark, root))
    files.write_snapshot(rows, target, "snapshot_date")
    return spark.read.schema(schemas.struct_type(schemas.POOL_SNAPSHOTS)).parquet(target).select(*schemas.names(schemas.POOL_SNAPSHOTS))


def response_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the API's records: how often it occurs, its types, and whether it is read."""
    _prep(spark)
    return fields.response_fields(_responses(spark, root))


def ingest_pool_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Pool catalog rows with risk, stablecoin and exposure attributes, landed partitioned by day."""
    _prep(spark)
    target = target or new_work_dir(spark, "ingest_pool_catalog")
    rows = responses.pool_catalog_rows(_responses(spark, root))
    files.write_snapshot(rows, target, "dt")
    return spark.read.schema(schemas.struct_type(schemas.POOL_CATALOG)).parquet(target).select(*schemas.names(schemas.POOL_CATALOG))


def ingest_pool_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """History points of chart responses, landed, with skipped responses recorded beside them."""
    _prep(spark)
    target = target or new_work_dir(spark, "ingest_pool_history")
    r = _responses(spark, root)
    responses.skipped_charts(r).write.mode("errorifexists").parquet(f"{target}/skipped")
    responses.chart_points(r).write.mode("errorifexists").parquet(f"{target}/points")
    return spark.read.schema(schemas.struct_type(schemas.HISTORY_POINTS)).parquet(f"{target}/points")


def ingest_protocols(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed protocol rows, landed with chains and chain TVLs stored as JSON text."""
    _prep(spark)
    target = target or new_work_dir(spark, "ingest_protocols")
    rows = responses.protocol_rows(_responses(spark, root))
    stored = rows.withColumn("chains", F.to_json("chains")).withColumn("chain_tvls", jsoncols.render_json("chain_tvls"))
    stored.write.mode("errorifexists").parquet(target)
    back = spark.read.parquet(target)
    return back.select(
        "id", "name", "address", "symbol", "category",
        jsoncols.parse_chain_list("chains").alias("chains"),
        "slug", "tvl",
        jsoncols.parse_number_map("chain_tvls").alias("chain_tvls"),
    )


def ingest_protocol_chain_history(spark: SparkSession, root: str) -> DataFrame:
    """One TVL point per protocol, version, chain and date of protocol detail responses."""
    _prep(spark)
    return responses.protocol_chain_history(_responses(spark, root))


def read_latest_snapshot(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Rows of the newest snapshot, or of ``day``."""
    _prep(spark)
    return latest_snapshot(_snapshots(spark, root), day)


def current_state(spark: SparkSession, root: str, steps=None) -> DataFrame:
    """The newest snapshot prepared by a chain of table-to-table steps that callers may replace."""
    _prep(spark)
    return dimension.current_state(_snapshots(spark, root), steps)


def json_round_trip(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Convert api_responses and pool_snapshots to JSON Lines and Parquet and back, and compare."""
    _prep(spark)
    target = target or new_work_dir(spark, "json_round_trip")
    out = []
    for name in ("api_responses", "pool_snapshots"):
        df = tables.read_table(spark, root, name)
        json_path, parquet_path = f"{target}/{name}.json", f"{target}/{name}.parquet"
        files.write_json_lines(df, json_path)
        back = files.json_to_parquet(spark, json_path, parquet_path, df.schema)
        written, read = df.count(), back.count()
        out.append((name, written, read, written == read and files.same_rows(df, back)))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint, ok boolean")


def validate_records(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every landed pool, point and protocol record checked against record rules.

    Whole records are written as JSON text, valid ones under ``valid=true`` and
    rejected ones with their reasons under ``valid=false``.
    """
    _prep(spark)
    target = target or new_work_dir(spark, "validate_records")
    r = _responses(spark, root)
    checked = quality.record_reasons(
        responses.pool_snapshot_rows(r), responses.chart_points(r), responses.protocol_rows(r), responses.skipped_charts(r)
    )
    checked.write.mode("errorifexists").partitionBy("valid").parquet(target)
    back = spark.read.schema("source string, key string, reasons array<string>, record string, valid boolean").parquet(target)
    return back.select("source", "key", "reasons", "valid")


def dataset_info(spark: SparkSession, root: str) -> DataFrame:
    """Size on disk, rows, columns and schema of each landed table, and how much larger it would be as JSON."""
    _prep(spark)
    return files.dataset_info(spark, {name: tables.table_path(root, name) for name in tables.LANDED})


# ---------------------------------------------------------------- jobs

def refresh_dry_run(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """What a refresh from the landed responses would change in the published facts, per day; nothing is written."""
    _prep(spark)
    return jobs.refresh_dry_run(_responses(spark, root), _snapshots(spark, root), _points(spark, root), protocols)


def publish_catalog(spark: SparkSession, root: str, protocols=None, target: str | None = None, database: str = "default") -> DataFrame:
    """The dimension and fact tables under fixed names in the catalog, each with descriptions."""
    _prep(spark)
    return jobs.publish_catalog(_points(spark, root), _snapshots(spark, root), target or new_work_dir(spark, "catalog"), protocols, database)


def initial_load(spark: SparkSession, root: str, protocols=None, target: str | None = None) -> DataFrame:
    """Full fact history and its dimension published as new tables; returns the fact rows written."""
    _prep(spark)
    target = target or new_work_dir(spark, "initial_load")
    return jobs.initial_load(_points(spark, root), _snapshots(spark, root), target, protocols)


def daily_update(spark: SparkSession, root: str, day=DEFAULT_DAY, protocols=None, target: str | None = None) -> DataFrame:
    """One day's facts appended once behind the daily gate, into a new fact table unless one is given.

    Load markers are kept beside the target, in ``<target>_markers``.
    """
    _prep(spark)
    work = new_work_dir(spark, "daily_update")
    target = target or jobs.fresh_fact_table(spark, f"{work}/facts")
    return jobs.daily_update(_points(spark, root), _snapshots(spark, root), target, day, protocols, f"{target}_markers")


def catch_up_days(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END, protocols=None, target: str | None = None) -> DataFrame:
    """The daily update for every day of a range, into a new fact table unless one is given."""
    _prep(spark)
    work = new_work_dir(spark, "catch_up_days")
    target = target or jobs.fresh_fact_table(spark, f"{work}/facts")
    return jobs.catch_up_days(_points(spark, root), _snapshots(spark, root), target, start, end, protocols, f"{target}_markers")


def replace_date_range(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END, protocols=None, target: str | None = None) -> DataFrame:
    """The target's days in a range rebuilt from current history; returns the whole target."""
    _prep(spark)
    target = target or jobs.fresh_fact_table(spark, f"{new_work_dir(spark, 'replace_date_range')}/facts")
    return jobs.replace_date_range(_points(spark, root), _snapshots(spark, root), target, start, end, protocols)


def versioned_refresh(spark: SparkSession, root: str, protocols=None, start=BOOTSTRAP, target: str | None = None) -> DataFrame:
    """Versioned dimension and as-of facts rebuilt and both tables replaced; returns the as-of facts."""
    _prep(spark)
    target = target or new_work_dir(spark, "versioned_refresh")
    return jobs.versioned_refresh(_points(spark, root), _snapshots(spark, root), target, protocols, start)


def protocol_tvl_tables(spark: SparkSession, root: str, cutoff="2020-01-01", today="2025-01-01", target: str | None = None) -> DataFrame:
    """Daily, weekly and monthly protocol-by-chain TVL tables, published and returned together."""
    _prep(spark)
    target = target or new_work_dir(spark, "protocol_tvl_tables")
    history = responses.protocol_chain_history(_responses(spark, root))
    return jobs.protocol_tvl_tables(history, target, cutoff, today)


def backfill_new_pools(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """A new history snapshot: stored points plus the chart history of pools never stored."""
    _prep(spark)
    target = target or new_work_dir(spark, "backfill_new_pools")
    fetched = responses.chart_points(_responses(spark, root))
    return jobs.backfill_history(_points(spark, root), fetched, target)


def refresh_from_responses(
    spark: SparkSession, root: str, snapshots: str | None = None, points: str | None = None, protocols=None, target: str | None = None
) -> DataFrame:
    """A run's raw responses merged with the stored snapshots and points into a new, complete fact table.

    ``snapshots`` and ``points`` are paths of the stored tables (default: the landed ones).
    """
    _prep(spark)
    target = target or new_work_dir(spark, "refresh_from_responses")
    stored_snapshots = tables.read_stored(spark, snapshots or tables.table_path(root, "pool_snapshots"), schemas.POOL_SNAPSHOTS)
    stored_points = tables.read_stored(spark, points or tables.table_path(root, "pool_points"), schemas.POOL_POINTS)
    return jobs.refresh_from_responses(_responses(spark, root), stored_snapshots, stored_points, target, protocols)


def trace_facts(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """The stored record or API response behind each fact that a refresh from responses publishes."""
    _prep(spark)
    r = _responses(spark, root)
    return lineage.trace_facts(
        _points(spark, root), responses.chart_points(r, keep_source=True),
        _snapshots(spark, root), responses.pool_snapshot_rows(r, keep_source=True).drop("_pos"), protocols)


# ---------------------------------------------------------------- monitoring

def daily_quality(spark: SparkSession, root: str) -> DataFrame:
    """Completeness, repeats, rule violations, orphans and late points for every day of the history."""
    _prep(spark)
    return monitoring.daily_quality(_points(spark, root), latest_snapshot(_snapshots(spark, root)), tables.load_markers(spark, root))


def pool_anomalies(spark: SparkSession, root: str, days: int = 30, least: int = 7, factor: float = 10.0, protocols=None) -> DataFrame:
    """Days on which a pool's TVL or APY breaks with its own recent history."""
    _prep(spark)
    return monitoring.pool_anomalies(_points(spark, root), _dimension(spark, root, protocols), days, least, factor)


def fill_protocol_tvl(spark: SparkSession, root: str, cutoff="2020-01-01", today="2025-01-01") -> DataFrame:
    """Protocol TVL per chain without gaps: the last reported value is carried forward."""
    _prep(spark)
    return monitoring.fill_protocol_tvl(responses.protocol_tvl_points(_responses(spark, root)), cutoff, today)


def reconcile_protocol_tvl(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """How much of each protocol's self-reported TVL its pools account for, per chain and day."""
    _prep(spark)
    r = _responses(spark, root)
    return monitoring.reconcile_protocol_tvl(
        _points(spark, root), _dimension(spark, root, protocols), responses.protocol_details(r), responses.protocol_tvl_points(r)
    )


# ---------------------------------------------------------------- streams

def stream_history_facts(spark: SparkSession, root: str, protocols=None, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The deduplicated daily fact table kept current from the stream of landed points."""
    from poolmart.streaming.history_facts import stream_history_facts as run

    _prep(spark)
    work = work or new_work_dir(spark, "stream_history_facts")
    dim = _dimension(spark, root, protocols)
    return run(spark, tables.table_path(root, "pool_points"), dim, work, max_files_per_trigger)


def stream_response_ingest(spark: SparkSession, root: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest version of every history point carried by the stream of chart responses."""
    from poolmart.streaming.responses import stream_response_points as run

    _prep(spark)
    work = work or new_work_dir(spark, "stream_response_ingest")
    return run(spark, tables.table_path(root, "api_responses"), work, max_files_per_trigger=max_files_per_trigger)


def stream_dimension_versions(spark: SparkSession, root: str, protocols=None, start=BOOTSTRAP, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The versioned dimension kept current from the stream of landed snapshots."""
    from poolmart.streaming.dimension_versions import stream_dimension_versions as run

    _prep(spark)
    work = work or new_work_dir(spark, "stream_dimension_versions")
    return run(spark, tables.table_path(root, "pool_snapshots"), work, protocols, start, max_files_per_trigger)


# ---------------------------------------------------------------- lookups and reports

def missing_protocols(spark: SparkSession, root: str, requested: list[str] | None = None) -> DataFrame:
    """Requested slugs (default: every non-empty snapshot slug) split into found and missing."""
    _prep(spark)
    if requested is None:
        req = _snapshots(spark, root).select("protocol_slug").where(F.col("protocol_slug") != F.lit(""))
    else:
        req = spark.createDataFrame([(s,) for s in requested], "protocol_slug string")
    return reports.missing_protocols(req, tables.protocols(spark, root))


def search_slugs(spark: SparkSession, root: str, pattern: str = r"-v[0-9]+$") -> DataFrame:
    """Distinct protocol slugs matching a regular expression."""
    _prep(spark)
    return reports.search_slugs(tables.protocols(spark, root), pattern)


class NotFoundError(LookupError):
    """No record for the requested key."""


def lookup_pool(spark: SparkSession, root: str, pool: str | None = None) -> DataFrame:
    """The newest snapshot record of one pool (default: the pool with most rows there); fails when absent."""
    _prep(spark)
    latest = latest_snapshot(_snapshots(spark, root))
    if pool is None:
        top = latest.groupBy("pool").count().orderBy(F.desc("count"), F.asc("pool")).limit(1).first()
        if top is None:
            raise NotFoundError("the newest snapshot is empty")
        pool = top["pool"]
    rows = latest.where(F.col("pool") == F.lit(pool))
    picked = rows.orderBy(F.desc_nulls_last("timestamp"), F.desc_nulls_last("tvl_usd")).limit(1)
    if picked.isEmpty():
        raise NotFoundError(f"pool {pool} not found")
    return picked


def lookup_protocol(spark: SparkSession, root: str, slug: str | None = None) -> DataFrame:
    """The record of one protocol by its exact slug (default: the one of largest TVL); fails when absent."""
    _prep(spark)
    records = tables.protocols(spark, root)
    if slug is None:
        top = reports.top_protocols(records, 1).first()
        if top is None:
            raise NotFoundError("no protocol has a TVL")
        slug = top["slug"]
    picked = records.where(F.col("slug") == F.lit(slug)).orderBy(F.desc_nulls_last("tvl"), "id").limit(1)
    if picked.isEmpty():
        raise NotFoundError(f"protocol {slug} not found")
    return picked


def top_pools_by_tvl(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k pools with the largest TVL in the newest snapshot."""
    _prep(spark)
    return reports.top_pools_by_tvl(latest_snapshot(_snapshots(spark, root)), k)


def protocol_chain_report(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """Fact history by protocol and chain: pools, points, active days, last day's TVL, mean APY."""
    _prep(spark)
    return reports.protocol_chain_report(_facts(spark, root, protocols))


def protocol_daily_tvl(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """Daily TVL per protocol and chain, summed over pools."""
    _prep(spark)
    return reports.protocol_daily_tvl(_facts(spark, root, protocols))


def protocol_share_by_chain(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """Each protocol's share of its chain's TVL per day, to see which protocols a chain depends on."""
    _prep(spark)
    return reports.protocol_share_by_chain(_facts(spark, root, protocols))


def pool_apy_changes(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """Change of TVL and APY per pool since its previous reported day, for spotting jumps."""
    _prep(spark)
    return reports.pool_changes(_points(spark, root), build_dimension(_snapshots(spark, root), protocols))


def token_yields(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """TVL and yield per day and token, over the pools that hold the token."""
    _prep(spark)
    return reports.token_yields(_points(spark, root), build_dimension(_snapshots(spark, root), protocols))


def history_in_range(spark: SparkSession, root: str, start=RANGE_START, end=RANGE_END) -> DataFrame:
    """History points whose written day lies in an inclusive range."""
    _prep(spark)
    return facts_ops.history_in_range(_points(spark, root), start, end)


def catalog_dimension(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """The newest dimension with the catalog's risk, stablecoin, exposure and meta attributes."""
    _prep(spark)
    cat = responses.pool_catalog_rows(_responses(spark, root), keep_source=True)
    order = F.struct(F.col("dt"), -F.col("response_id"), -F.col("_pos"))
    attrs = F.struct("il_risk", "is_stablecoin", "exposure", "pool_meta")
    one = cat.groupBy(F.col("pool").alias("_cat_pool")).agg(F.max_by(attrs, order).alias("_c"))
    dim = _dimension(spark, root, protocols)
    joined = dim.join(one, F.col("pool_id") == F.col("_cat_pool"), "left")
    return joined.select(
        "pool_id", "protocol_slug", "chain", "symbol", "tvl_usd",
        F.col("_c.il_risk").alias("il_risk"), F.col("_c.is_stablecoin").alias("is_stablecoin"),
        F.col("_c.exposure").alias("exposure"), F.col("_c.pool_meta").alias("pool_meta"),
    )


DEFAULT_SQL = """
SELECT p.protocol_slug,
       count(DISTINCT p.pool) AS pools,
       count(t.pool_id) AS points,
       max(t.tvl_usd) AS max_tvl_usd
FROM pools p
LEFT JOIN tvl_data t ON t.pool_id = p.pool
GROUP BY p.protocol_slug
"""


def sql_over_tables(spark: SparkSession, root: str, query: str = DEFAULT_SQL, args: dict | None = None) -> DataFrame:
    """User SQL over the newest snapshot exposed as ``pools`` and the history as ``tvl_data``."""
    from poolmart.operators.sql import run_sql

    _prep(spark)
    return run_sql(spark, query, args, pools=latest_snapshot(_snapshots(spark, root)), tvl_data=_points(spark, root))


def preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first n history points in key order, for inspection."""
    _prep(spark)
    return reports.preview(_points(spark, root), n, ["pool_id", "timestamp", "fetched_at", "tvl_usd"])


def check_contract(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Schema and required non-null checks of the dimension and fact tables."""
    _prep(spark)
    dim = _dimension(spark, root)
    f = _facts(spark, root)
    return quality.check_contract(dim, schemas.POOL_DIMENSION, "pool_dimension", strict=strict).unionByName(
        quality.check_contract(f, schemas.FACTS, "historical_facts", quality.REQUIRED_NOT_NULL + ("timestamp",), strict=strict)
    )


def quality_metrics(spark: SparkSession, root: str, dimension_key=("pool_id",), facts_key=("timestamp", "pool_id")) -> DataFrame:
    """Row counts, nulls per column and duplicate keys of the dimension and fact tables."""
    _prep(spark)
    return quality.quality_metrics(_dimension(spark, root), "pool_dimension", list(dimension_key)).unionByName(
        quality.quality_metrics(_facts(spark, root), "historical_facts", list(facts_key))
    )


def business_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the dimension and fact tables, graded error, warning or info."""
    _prep(spark)
    return quality.business_rules(_dimension(spark, root), "pool_dimension", True).unionByName(
        quality.business_rules(_facts(spark, root), "historical_facts", False)
    )


def referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """One-row verdict over dimension and facts; the table checks are in ``integrity_report``."""
    return integrity_report(spark, root).summary


def integrity_report(spark: SparkSession, root: str) -> quality.IntegrityReport:
    _prep(spark)
    return quality.referential_integrity(_points(spark, root), _dimension(spark, root), _facts(spark, root))


def daily_gate(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """The daily gate's verdict on one day's facts."""
    _prep(spark)
    return quality.daily_gate(_facts(spark, root, day=day), day)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys seen more than once in the snapshot and history tables."""
    _prep(spark)
    return quality.duplicate_keys(_snapshots(spark, root), _points(spark, root))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many history rows and pools find their pool in the newest snapshot."""
    _prep(spark)
    return quality.join_coverage(_points(spark, root), latest_snapshot(_snapshots(spark, root)))


def freshness(spark: SparkSession, root: str, as_of="2025-01-02T00:00:00Z", max_age_hours: float = 24.0) -> DataFrame:
    """Per dataset, whether its last load is less than a day old."""
    _prep(spark)
    return quality.freshness(tables.load_markers(spark, root), as_of, max_age_hours)


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pool keys in the history, in the newest snapshot, in both and in one only."""
    _prep(spark)
    return quality.key_overlap_counts(_points(spark, root), latest_snapshot(_snapshots(spark, root)))


def day_row_count(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Rows per loaded day of the facts plus the total, or the rows of one day."""
    _prep(spark)
    return reports.day_row_count(_facts(spark, root), day)


def dimension_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the pool dimension."""
    _prep(spark)
    return reports.dimension_summary(_dimension(spark, root))


def facts_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the fact history."""
    _prep(spark)
    return reports.facts_summary(_facts(spark, root))


def monthly_summary(spark: SparkSession, root: str, protocols=None, target: str | None = None) -> DataFrame:
    """The fact history summed up per month, from totals that are kept per day.

    The facts are published under ``target`` unless it holds them already; then only days that have changed are read.
    """
    _prep(spark)
    target = target or new_work_dir(spark, "monthly_summary")
    if not table_sinks.has_rows(spark, f"{target}/facts"):
        jobs.initial_load(_points(spark, root), _snapshots(spark, root), target, protocols)
    jobs.refresh_day_totals(spark, f"{target}/facts", f"{target}/day_totals")
    totals = table_sinks.read_table_version(spark, f"{target}/day_totals/totals")
    return day_totals.summarize_days(totals, month=F.trunc("timestamp", "month")).orderBy("month")


def typed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the snapshot and history tables summarised by its type."""
    _prep(spark)
    s = _snapshots(spark, root)
    p = _points(spark, root)
    snap = reports.typed_summary(s, "pool_snapshots", [("*", "columns", F.lit(float(len(s.columns))))])
    pts = reports.typed_summary(
        p,
        "pool_points",
        [
            ("*", "distinct_pools", F.count_distinct("pool_id").cast("double")),
            ("*", "min_fetched_at", (F.unix_micros(F.min("fetched_at")) / 1e6)),
            ("*", "max_fetched_at", (F.unix_micros(F.max("fetched_at")) / 1e6)),
        ],
    )
    return snap.unionByName(pts)


def chain_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Each protocol's chain-to-TVL map expanded to one row per chain with positive TVL."""
    _prep(spark)
    return reports.chain_breakdown(tables.protocols(spark, root))


def chain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total TVL and number of protocols per chain, largest first."""
    _prep(spark)
    return reports.chain_totals(reports.chain_breakdown(tables.protocols(spark, root)))


def rank_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each protocol's positive-TVL chains ranked from largest to smallest."""
    _prep(spark)
    return reports.rank_chains(reports.chain_breakdown(tables.protocols(spark, root)))


def top_protocols(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k protocols with the largest total TVL."""
    _prep(spark)
    return reports.top_protocols(tables.protocols(spark, root), k)


def series_range(spark: SparkSession, root: str) -> DataFrame:
    """Per history pool: newest descriptors and the range of days, TVL and APY of its points."""
    _prep(spark)
    return reports.series_range(_points(spark, root), latest_snapshot(_snapshots(spark, root)))


def value_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of history TVL with their counts."""
    _prep(spark)
    return reports.value_histogram(_points(spark, root), "tvl_usd", bins)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every history column, plus the number of repeated rows."""
    _prep(spark)
    return reports.profile_columns(_points(spark, root))


def rows_per_address(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Rows per contract address on one day of the facts, most first."""
    _prep(spark)
    return reports.rows_per_address(_facts(spark, root, day=day))


def dedupe_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """History reduced to the latest fetched version of each point, written as a new table."""
    _prep(spark)
    target = target or new_work_dir(spark, "dedupe_history")
    facts_ops.dedupe_history(_points(spark, root)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def late_points(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded day, the points landed after the day was loaded."""
    _prep(spark)
    return quality.late_points(_points(spark, root), tables.load_markers(spark, root))


def approx_profile(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """Approximate TVL and APY quartiles per protocol over the fact history."""
    _prep(spark)
    return reports.approx_profile(_facts(spark, root, protocols))


def approx_distinct_pools(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """Approximate distinct reporting pools per chain and day."""
    _prep(spark)
    return reports.approx_distinct_pools(_facts(spark, root, protocols))


def conform_schema(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The load log cast to its declared types, with the cells that failed to cast."""
    _prep(spark)
    return quality.conform_load_markers(spark.read.parquet(tables.table_path(root, "load_markers")), strict)


# ---------------------------------------------------------------- dimension, facts and versions

def pool_dimension(spark: SparkSession, root: str, protocols=None) -> DataFrame:
    """The plain pool dimension of the newest snapshot."""
    _prep(spark)
    return _dimension(spark, root, protocols)


def historical_facts(spark: SparkSession, root: str, protocols=None, day=None) -> DataFrame:
    """Daily facts keyed by binary contract address, for every day or one day."""
    _prep(spark)
    return _facts(spark, root, protocols, day)


def enrich_history(spark: SparkSession, root: str) -> DataFrame:
    """Every history point beside its pool's newest snapshot row; orphans kept."""
    _prep(spark)
    return facts_ops.enrich_history(_points(spark, root), latest_snapshot(_snapshots(spark, root)))


def scd2_bootstrap(spark: SparkSession, root: str, snapshot_date=None, protocols=None, start=BOOTSTRAP, target: str | None = None) -> DataFrame:
    """First versioned dimension from one snapshot, written as a new snapshot."""
    _prep(spark)
    target = target or new_work_dir(spark, "scd2_bootstrap")
    versions.bootstrap(_snapshots(spark, root), snapshot_date, protocols, start).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schemas.struct_type(schemas.VERSIONED_DIMENSION)).parquet(target)


def scd2_merge(spark: SparkSession, root: str, snapshot_date=None, protocols=None, start=BOOTSTRAP, target: str | None = None) -> DataFrame:
    """The bootstrap dimension merged with a newer snapshot (default: the second), written as a new snapshot."""
    _prep(spark)
    target = target or new_work_dir(spark, "scd2_merge")
    snaps = _snapshots(spark, root)
    dates = [r[0] for r in snaps.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct().orderBy("snapshot_date").limit(2).collect()]
    first = dates[0]
    if snapshot_date is None:
        snapshot_date = dates[1] if len(dates) > 1 else dates[0]
    versions.bootstrap(snaps, first, protocols, start).write.mode("errorifexists").parquet(f"{target}/bootstrap")
    base = spark.read.schema(schemas.struct_type(schemas.VERSIONED_DIMENSION)).parquet(f"{target}/bootstrap")
    versions.merge(base, snaps, snapshot_date, protocols, start).write.mode("errorifexists").parquet(f"{target}/merged")
    return spark.read.schema(schemas.struct_type(schemas.VERSIONED_DIMENSION)).parquet(f"{target}/merged")


def scd2_replay(spark: SparkSession, root: str, protocols=None, start=BOOTSTRAP, target: str | None = None) -> DataFrame:
    """The versioned dimension built by bootstrapping and merging every snapshot in order, resumable."""
    _prep(spark)
    target = target or new_work_dir(spark, "scd2_replay")
    return jobs.scd2_replay(_snapshots(spark, root), target, protocols, start)


def asof_facts(spark: SparkSession, root: str, protocols=None, start=None, end=None) -> DataFrame:
    """Each history point joined to its pool's version valid on the point's day."""
    _prep(spark)
    dim = versions.rebuild(_snapshots(spark, root), protocols, BOOTSTRAP)
    return versions.asof_facts(_points(spark, root), dim, start, end)


def asof_facts_recent(spark: SparkSession, root: str, as_of="2024-12-24", days: int = 7, protocols=None, target: str | None = None) -> DataFrame:
    """As-of facts of the last N days up to a day, written one partition per non-empty day."""
    _prep(spark)
    target = target or new_work_dir(spark, "asof_facts_recent")
    end = times.as_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    dim = versions.rebuild(_snapshots(spark, root), protocols, BOOTSTRAP)
    f = versions.asof_facts(_points(spark, root), dim, start, end)
    files.spread_by(f, "timestamp").write.mode("errorifexists").partitionBy("timestamp").parquet(target)
    return table_sinks.read_fact_table(spark, target, schemas.ASOF_FACTS)


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pools added, removed, changed and unchanged per snapshot since the previous one."""
    _prep(spark)
    return versions.snapshot_changes(_snapshots(spark, root))


def pool_series(spark: SparkSession, root: str, address: str | None = None) -> DataFrame:
    """One legacy address's enriched time series (default: the address shared by most pools)."""
    _prep(spark)
    latest = latest_snapshot(_snapshots(spark, root))
    if address is None:
        top = (
            latest.where(F.col("pool_old").isNotNull())
            .groupBy("pool_old")
            .agg(F.count_distinct("pool").alias("pools"))
            .orderBy(F.desc("pools"), F.asc("pool_old"))
            .limit(1)
            .first()
        )
        if top is None:
            raise NotFoundError("no legacy address in the newest snapshot")
        address = top["pool_old"]
    return facts_ops.pool_series(_points(spark, root), latest, address)
