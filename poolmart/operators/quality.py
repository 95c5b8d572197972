"""Data-quality checks. Each returns a DataFrame of findings; strict mode raises on top of it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolmart import schemas
from poolmart.functions.times import ISO_UTC, as_date, day_of, instant, parse_instant

REQUIRED_NOT_NULL = ("pool_id", "protocol_slug", "chain", "symbol")


class QualityError(ValueError):
    """Raised by strict checks that find violations."""


def _same_schema(actual: T.StructType, declared: T.StructType) -> bool:
    a = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    d = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    return a == d


def check_contract(df: DataFrame, declared_ddl: str, table_name: str, required: Sequence[str] = REQUIRED_NOT_NULL, strict: bool = False) -> DataFrame:
    """Schema check (names, order, types; nullability ignored) and null counts of required columns."""
    declared = schemas.struct_type(declared_ddl)
    schema_ok = _same_schema(df.schema, declared)
    present = [c for c in required if c in df.columns]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]) if present else None
    entries = [F.struct(F.lit("schema").alias("check"), F.lit(0 if schema_ok else 1).cast("bigint").alias("violations"))]
    entries += [
        F.struct(F.lit(f"null_{c}").alias("check"), F.col(c).cast("bigint").alias("violations")) for c in present
    ]
    base = counts if counts is not None else df.sparkSession.range(1)
    out = base.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        F.col("e.check").alias("check"),
        F.col("e.violations").alias("violations"),
        (F.col("e.violations") == 0).alias("passed"),
    )
    if strict:
        failed = out.where(~F.col("passed")).collect()
        if failed:
            raise QualityError(f"{table_name}: " + ", ".join(r["check"] for r in failed))
    return out


def quality_metrics(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Rows, nulls per column and duplicate keys (rows minus distinct keys, null parts as values), in one aggregation."""
    metrics = [("rows", F.count(F.lit(1)))]
    metrics += [(f"nulls:{c}", F.count_if(F.col(c).isNull())) for c in df.columns]
    metrics += [("duplicates", F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(k) for k in key])))]
    one = df.agg(*[m.cast("bigint").alias(f"m{i}") for i, (_, m) in enumerate(metrics)])
    entries = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(f"m{i}").alias("value")) for i, (n, _) in enumerate(metrics)])
    return one.select(F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.metric", "e.value"
    )


def _null_or_empty(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def rule_list(timestamp_is_text: bool) -> list[tuple[str, str, Column]]:
    """Name, severity and condition of every rule that rows should not break."""
    apy = F.col("apy")
    return [
        ("null_or_empty_protocol_slug", "error", _null_or_empty("protocol_slug")),
        ("null_or_empty_chain", "error", _null_or_empty("chain")),
        ("negative_tvl", "warning", F.col("tvl_usd") < 0),
        ("apy_out_of_range", "warning", F.isnan(apy) | (apy < -100) | (apy > 1000)),
        (
            "null_or_empty_timestamp",
            "info",
            _null_or_empty("timestamp") if timestamp_is_text else F.col("timestamp").isNull(),
        ),
    ]


WRITE_CHECKS = "table_name string, check string, severity string, violations bigint"


def check_while_writing(df: DataFrame, table_name: str, timestamp_is_text: bool) -> tuple[DataFrame, Callable[[], list[tuple]]]:
    """``df`` with counters for nulls in required columns and broken rules, and a function that reads them.

    The counts come from the first action on the returned DataFrame, such as its write, so the
    checks need no scan of their own. The function waits for that action.
    """
    checks = [(f"null_{c}", "error", F.col(c).isNull()) for c in REQUIRED_NOT_NULL if c in df.columns] + rule_list(timestamp_is_text)
    seen = Observation()
    counts = [F.count_if(F.coalesce(broken, F.lit(False))).alias(f"c{i}") for i, (_, _, broken) in enumerate(checks)]

    def read() -> list[tuple]:
        found = seen.get
        return [(table_name, name, severity, found[f"c{i}"]) for i, (name, severity, _) in enumerate(checks)]

    return df.observe(seen, *counts), read


def business_rules(df: DataFrame, table_name: str, timestamp_is_text: bool) -> DataFrame:
    """Rule violations graded 'error', 'warning' or 'info'; every rule reported, even with 0."""
    rules = rule_list(timestamp_is_text)
    one = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(f"r{i}") for i, (_, _, p) in enumerate(rules)])
    entries = F.array(
        *[
            F.struct(F.lit(n).alias("rule"), F.lit(s).alias("severity"), F.col(f"r{i}").cast("bigint").alias("violations"))
            for i, (n, s, _) in enumerate(rules)
        ]
    )
    return one.select(F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.rule", "e.severity", "e.violations"
    )


@dataclass
class IntegrityReport:
    """The one-row verdict and the table checks behind it."""

    summary: DataFrame
    contract: DataFrame
    metrics: DataFrame
    rules: DataFrame


def referential_integrity(points: DataFrame, dimension: DataFrame, facts: DataFrame) -> IntegrityReport:
    """Table checks on dimension and facts, plus history pools missing from the dimension (by pool id text)."""
    contract = check_contract(dimension, schemas.POOL_DIMENSION, "pool_dimension").unionByName(
        check_contract(facts, schemas.FACTS, "historical_facts", REQUIRED_NOT_NULL + ("timestamp",))
    )
    metrics = quality_metrics(dimension, "pool_dimension", ["pool_id"]).unionByName(
        quality_metrics(facts, "historical_facts", ["timestamp", "pool_id"])
    )
    rules = business_rules(dimension, "pool_dimension", True).unionByName(
        business_rules(facts, "historical_facts", False)
    )
    h = points.select(F.col("pool_id").alias("h")).where(F.col("h").isNotNull()).distinct()
    d = dimension.select(F.col("pool_id").alias("d")).where(F.col("d").isNotNull()).distinct()
    keys = h.join(d, F.col("h") == F.col("d"), "full_outer").agg(
        F.count("h").alias("history_pools"),
        F.count("d").alias("dimension_pools"),
        F.count_if(F.col("h").isNotNull() & F.col("d").isNull()).alias("orphan_pools"),
    )
    failed_contract = contract.agg(F.count_if(~F.col("passed"))).scalar()
    failed_rules = rules.agg(F.count_if((F.col("severity") == "error") & (F.col("violations") > 0))).scalar()
    failed = (failed_contract + failed_rules).cast("bigint")
    summary = keys.select(
        "history_pools",
        "dimension_pools",
        "orphan_pools",
        failed.alias("failed_checks"),
        ((F.col("orphan_pools") == 0) & (failed == 0)).alias("valid"),
    )
    return IntegrityReport(summary, contract, metrics, rules)


LOW_COUNT = 100
HIGH_COUNT = 10_000
GATE_REASONS = ("null_pool_id", "null_source_pool_id", "null_timestamp", "null_tvl_usd", "wrong_day", "duplicate_rows")


def gate_by_day(candidates: DataFrame, day_column: str = "_target_date", low: int = LOW_COUNT, high: int = HIGH_COUNT) -> DataFrame:
    """The daily gate for many days at once: one verdict row per value of ``day_column``.

    Candidates carry the day they are meant for in ``day_column``. Rows are
    first grouped by every column, which finds exact repeats and shrinks the
    data, then per day.
    """
    cols = [c for c in candidates.columns if c != day_column]
    exact = candidates.groupBy(day_column, *cols).agg(F.count(F.lit(1)).alias("_n"))
    per_day = exact.groupBy(day_column).agg(
        F.sum("_n").alias("rows"),
        F.max(F.when(F.col("pool_id").isNull(), 1).otherwise(0)).alias("null_pool_id"),
        F.max(F.when(F.col("source_pool_id").isNull(), 1).otherwise(0)).alias("null_source_pool_id"),
        F.max(F.when(F.col("timestamp").isNull(), 1).otherwise(0)).alias("null_timestamp"),
        F.max(F.when(F.col("tvl_usd").isNull(), 1).otherwise(0)).alias("null_tvl_usd"),
        F.max(F.when(F.col("timestamp").isNotNull() & (F.col("timestamp") != F.col(day_column)), 1).otherwise(0)).alias("wrong_day"),
        F.max(F.when(F.col("_n") > 1, 1).otherwise(0)).alias("duplicate_rows"),
    )
    return verdict(per_day.withColumnRenamed(day_column, "target_date"), low, high)


def count_warning(rows: Column, low: int = LOW_COUNT, high: int = HIGH_COUNT) -> Column:
    return F.when(rows < low, F.lit("low_count")).when(rows > high, F.lit("high_count"))


def gate_reasons() -> Column:
    """The reasons whose columns, named after them, hold 1."""
    return F.array_compact(F.array(*[F.when(F.coalesce(F.col(r), F.lit(0)) == 1, F.lit(r)) for r in GATE_REASONS]))


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day, how the rows of a fact table would change, and what the daily gate says of the new rows.

    ``removed`` rows must go and ``added`` ones come to turn the day's rows before into those after.
    Rows are the same if all columns are, null equal to null and NaN to NaN; repeats count each
    time. A null day is a day of its own, and days without new rows are judged as empty.
    """
    columns = before.columns
    sides = [df.select(*columns, F.lit(b).alias("_before"), F.lit(a).alias("_after")) for df, b, a in ((before, 1, 0), (after, 0, 1))]
    exact = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    stays = F.col("_after") > 0

    def some(condition: Column, reason: str) -> Column:
        return F.max(F.when(stays & condition, 1).otherwise(0)).alias(reason)

    per_day = exact.groupBy("timestamp").agg(
        F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"),
        F.sum(F.greatest(F.col("_after") - F.col("_before"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("_before") - F.col("_after"), F.lit(0))).alias("removed"),
        *[some(F.col(c).isNull(), f"null_{c}") for c in ("pool_id", "source_pool_id", "tvl_usd")],
        some(F.col("_after") > 1, "duplicate_rows"),
    ).withColumns({"null_timestamp": (F.col("timestamp").isNull() & (F.col("rows_after") > 0)).cast("int"), "wrong_day": F.lit(0)})
    return per_day.select("timestamp", "rows_before", "rows_after", "added", "removed",
                          count_warning(F.col("rows_after")).alias("warning"), gate_reasons().alias("reasons"))


def verdict(per_day: DataFrame, low: int = LOW_COUNT, high: int = HIGH_COUNT) -> DataFrame:
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    reasons = gate_reasons()
    return per_day.select(
        F.col("target_date"),
        rows.alias("rows"),
        count_warning(rows, low, high).alias("warning"),
        reasons.alias("reasons"),
        (F.size(reasons) == 0).alias("accepted"),
    )


def daily_gate(candidates: DataFrame, day, low: int = LOW_COUNT, high: int = HIGH_COUNT) -> DataFrame:
    """One verdict row for one day's candidates: count warning, rejection reasons, accepted.

    Empty input gives rows 0, 'low_count' and accepted.
    """
    d = as_date(day)
    tagged = candidates.withColumn("_target_date", F.lit(d))
    per_day = gate_by_day(tagged, "_target_date", low, high)
    spark = candidates.sparkSession
    days = spark.createDataFrame([(d,)], "target_date date")
    joined = days.join(per_day, "target_date", "left")
    return verdict(
        joined.select(
            "target_date",
            "rows",
            *[F.when(F.array_contains(F.col("reasons"), r), 1).alias(r) for r in GATE_REASONS],
        ),
        low,
        high,
    )


def duplicate_keys(snapshots: DataFrame, points: DataFrame) -> DataFrame:
    """Keys seen more than once: (pool, snapshot_date) in snapshots, (pool_id, timestamp text) in points."""
    s = snapshots.groupBy(F.col("pool"), F.date_format("snapshot_date", "yyyy-MM-dd").alias("at")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    p = points.groupBy(F.col("pool_id").alias("pool"), F.col("timestamp").alias("at")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return (
        s.where(F.col("occurrences") > 1).select(F.lit("pool_snapshots").alias("table_name"), "pool", "at", "occurrences")
        .unionByName(p.where(F.col("occurrences") > 1).select(F.lit("pool_points").alias("table_name"), "pool", "at", "occurrences"))
    )


def join_coverage(points: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows and pools of the history that find their pool in a snapshot.

    Points are counted per pool before the join, so a hot pool is one row on
    the shuffle; pools repeated in the snapshot do not inflate the counts.
    """
    per_pool = points.groupBy("pool_id").agg(F.count(F.lit(1)).alias("n"))
    snap = latest.select(F.col("pool").alias("s")).where(F.col("s").isNotNull()).distinct()
    j = per_pool.join(snap, F.col("pool_id") == F.col("s"), "full_outer")
    agg = j.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("s").isNotNull(), F.col("n"))), F.lit(0)).alias("matched_rows"),
        F.count_distinct("pool_id").alias("history_pools"),
        F.count("s").alias("snapshot_pools"),
    )
    return agg.select(
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("matched_rows").cast("bigint").alias("matched_rows"),
        (F.col("total_rows") - F.col("matched_rows")).cast("bigint").alias("orphan_rows"),
        F.when(F.col("total_rows") > 0, 100.0 * F.col("matched_rows") / F.col("total_rows")).alias("success_pct"),
        F.col("history_pools").cast("bigint").alias("history_pools"),
        F.col("snapshot_pools").cast("bigint").alias("snapshot_pools"),
        F.when(F.col("history_pools") > 0, F.col("total_rows") / F.col("history_pools")).alias("rows_per_pool"),
    )


DATASETS = ("pools", "tvl", "facts_daily", "scd2_dimension", "protocol_tvl")


def freshness(markers: DataFrame, as_of="2025-01-02T00:00:00Z", max_age_hours: float = 24.0, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Per requested dataset: last load instant (readable, not after ``as_of``), age in hours, fresh."""
    t = instant(as_of)
    loads = markers.select("data_type", parse_instant("loaded_at").alias("at")).where(
        F.col("at").isNotNull() & (F.col("at") <= t)
    )
    last = loads.groupBy("data_type").agg(F.max("at").alias("last_loaded"))
    wanted = markers.sparkSession.createDataFrame([(d,) for d in datasets], "data_type string")
    j = wanted.join(F.broadcast(last), "data_type", "left")
    age = (F.unix_micros(t) - F.unix_micros("last_loaded")) / F.lit(3.6e9)
    return j.select(
        "data_type",
        "last_loaded",
        age.alias("age_hours"),
        (F.col("last_loaded").isNotNull() & (age < F.lit(max_age_hours))).alias("fresh"),
    )


def key_overlap_counts(points: DataFrame, latest: DataFrame) -> DataFrame:
    from poolmart.operators.reports import key_overlap

    return key_overlap(points.select("pool_id"), latest.select("pool"))


def conform_schema(df: DataFrame, declared_ddl: str, parsers: dict | None = None, strict: bool = False) -> DataFrame:
    """Cast each declared column cell by cell; failed casts become null and are listed in ``failed``.

    A null cell is no failure. Columns outside the declared schema follow
    unchanged. Strict mode raises when any cell failed.
    """
    parsers = parsers or {}
    declared = schemas.struct_type(declared_ddl)
    casts, fails = [], []
    for f in declared.fields:
        src = F.col(f.name)
        if f.name in parsers:
            cast = parsers[f.name](src)
        else:
            cast = src.try_cast(f.dataType)
        casts.append(cast.alias(f.name))
        fails.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f.name)))
    extra = [F.col(c) for c in df.columns if c not in declared.fieldNames()]
    out = df.select(*casts, F.array_compact(F.array(*fails)).alias("failed"), *extra)
    if strict:
        bad = out.where(F.size("failed") > 0).limit(1).collect()
        if bad:
            raise QualityError(f"cells failed to cast: {bad[0]['failed']}")
    return out


LOAD_MARKER_TYPES = "marker_id bigint, data_type string, target_date date, loaded_at timestamp, row_count bigint"


def conform_load_markers(markers: DataFrame, strict: bool = False) -> DataFrame:
    """The load log under its declared types; ``loaded_at`` read with the load-log time formats."""
    return conform_schema(markers, LOAD_MARKER_TYPES, {"loaded_at": parse_instant}, strict)


def first_loads(markers: DataFrame) -> DataFrame:
    """The time of each day's first daily-facts load (one row per loaded day)."""
    return (
        markers.where(F.col("data_type") == F.lit("facts_daily"))
        .select("target_date", parse_instant("loaded_at").alias("at"))
        .where(F.col("at").isNotNull())
        .groupBy("target_date")
        .agg(F.min("at").alias("loaded_at"))
    )


def late_points(points: DataFrame, markers: DataFrame) -> DataFrame:
    """Per loaded day: points landed after the day's first daily-facts load, and their pools."""
    pts = points.select("pool_id", "fetched_at", day_of("timestamp").alias("_day"))
    late = pts.join(first_loads(markers), F.col("_day") == F.col("target_date")).where(
        F.col("fetched_at") > F.col("loaded_at")
    )
    return late.groupBy("target_date", "loaded_at").agg(
        F.count(F.lit(1)).alias("late_points"),
        F.count_distinct("pool_id").alias("late_pools"),
    )


def _negative(c: str) -> Column:
    return F.isnan(F.col(c)) | (F.col(c) < 0)


def _flags(rules: Sequence[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in rules]))


def record_reasons(pools: DataFrame, points: DataFrame, protocols: DataFrame, skipped_charts: DataFrame) -> DataFrame:
    """Every landed record with the names of the record rules it breaks; valid means none.

    NaN breaks sign rules. Reasons follow the listed rule order. ``record``
    holds the whole record as JSON text.
    """
    whole = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record")
    pool_rules = [
        ("missing_pool", _null_or_empty("pool")),
        ("missing_protocol_slug", _null_or_empty("protocol_slug")),
        ("missing_chain", _null_or_empty("chain")),
        ("negative_tvl", _negative("tvl_usd")),
        ("negative_apy", _negative("apy") | _negative("apy_base") | _negative("apy_reward")),
        (
            "null_token",
            F.exists(F.coalesce("underlying_tokens", F.array().cast("array<string>")), lambda x: x.isNull())
            | F.exists(F.coalesce("reward_tokens", F.array().cast("array<string>")), lambda x: x.isNull()),
        ),
    ]
    point_rules = [
        ("missing_timestamp", _null_or_empty("timestamp")),
        ("bad_timestamp", ~_null_or_empty("timestamp") & ~F.col("timestamp").rlike(ISO_UTC)),
        ("negative_tvl", _negative("tvl_usd")),
        ("negative_apy", _negative("apy") | _negative("apy_base") | _negative("apy_reward")),
    ]
    protocol_rules = [
        ("missing_slug", F.col("slug") == F.lit("")),
        ("negative_tvl", _negative("tvl")),
    ]
    out = (
        pools.select(F.lit("pool").alias("source"), F.col("pool").alias("key"), _flags(pool_rules).alias("reasons"), whole)
        .unionByName(points.select(F.lit("point").alias("source"), F.col("pool_id").alias("key"), _flags(point_rules).alias("reasons"), whole))
        .unionByName(protocols.select(F.lit("protocol").alias("source"), F.col("id").alias("key"), _flags(protocol_rules).alias("reasons"), whole))
        .unionByName(
            skipped_charts.select(
                F.lit("response").alias("source"),
                F.col("request_key").alias("key"),
                F.array(F.lit("failed_response")).alias("reasons"),
                whole,
            )
        )
    )
    return out.withColumn("valid", F.size("reasons") == 0)
