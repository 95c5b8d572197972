"""History points joined to pools: daily facts, enrichment, ranges, deduplication and backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.functions.addresses import decode_address
from poolmart.functions.times import as_date, day_of, day_text_range

MEASURES = list(schemas.MEASURES)
FACT_COLUMNS = schemas.names(schemas.FACTS)
POINT_COLUMNS = schemas.names(schemas.POOL_POINTS)


def historical_facts(points: DataFrame, dimension: DataFrame, day=None) -> DataFrame:
    """Daily facts: every point joined to every dimension row of its pool.

    ``timestamp`` is the point's written day, ``pool_id`` the binary address
    decoded from the dimension's ``pool_old`` (computed once per dimension row),
    ``source_pool_id`` the pool id. Unmatched points drop out; a pool repeated
    in the dimension repeats its points. With ``day``, only that day's points
    are joined.
    """
    dim = dimension.select(
        F.col("pool_id").alias("_dim_pool"),
        decode_address("pool_old").alias("_address"),
        "protocol_slug",
        "chain",
        "symbol",
    )
    if day is not None:
        points = points.where(day_text_range("timestamp", day, day))
    pts = points.select(
        day_of("timestamp").alias("timestamp"),
        F.col("pool_id").alias("source_pool_id"),
        *MEASURES,
    )
    if day is not None:
        pts = pts.where(F.col("timestamp") == F.lit(as_date(day)))
    joined = pts.join(dim, F.col("source_pool_id") == F.col("_dim_pool"))
    return joined.select(
        "timestamp",
        F.col("_address").alias("pool_id"),
        "source_pool_id",
        "protocol_slug",
        "chain",
        "symbol",
        *MEASURES,
    )


def enrich_history(points: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every point beside the snapshot row(s) of its pool; orphan points kept once with nulls."""
    snap = snapshot.select(
        F.col("pool").alias("_snap_pool"),
        *[F.col(m).alias(f"current_{m}") for m in MEASURES],
        "protocol_slug",
        "chain",
        "symbol",
        "underlying_tokens",
        "reward_tokens",
        "pool_old",
    )
    pts = points.select(
        "timestamp",
        "pool_id",
        *[F.col(m).alias(f"historical_{m}") for m in MEASURES],
    )
    joined = pts.join(snap, F.col("pool_id") == F.col("_snap_pool"), "left")
    return joined.select(
        "timestamp",
        "pool_id",
        *[f"historical_{m}" for m in MEASURES],
        *[f"current_{m}" for m in MEASURES],
        "protocol_slug",
        "chain",
        "symbol",
        "underlying_tokens",
        "reward_tokens",
        "pool_old",
    )


def pool_series(points: DataFrame, snapshot: DataFrame, address: str) -> DataFrame:
    """Enriched series of every pool whose ``pool_old`` equals ``address``, in time order.

    The address filter runs on the snapshot before the join, so only the
    chosen pools' points are joined.
    """
    chosen = snapshot.where(F.col("pool_old") == F.lit(address))
    pts = points.join(
        chosen.select(F.col("pool").alias("_chosen")).distinct(),
        F.col("pool_id") == F.col("_chosen"),
        "left_semi",
    )
    enriched = enrich_history(pts, chosen)
    return enriched.select(
        "timestamp",
        "pool_id",
        "historical_tvl_usd",
        "historical_apy",
        "protocol_slug",
        "chain",
        "symbol",
        "pool_old",
    ).orderBy(F.asc_nulls_first("timestamp"), F.asc_nulls_first("pool_id"))


def history_in_range(points: DataFrame, start, end) -> DataFrame:
    """Points whose written day lies in ``[start, end]``, both ends included; rows unchanged."""
    day = day_of("timestamp")
    pruned = points.where(day_text_range("timestamp", start, end))
    return pruned.where(day.between(F.lit(as_date(start)), F.lit(as_date(end))))


def dedupe_history(points: DataFrame) -> DataFrame:
    """One row per (pool_id, timestamp text): the latest fetched version.

    Ties on ``fetched_at`` go to the greatest ``tvl_usd`` (null lowest);
    ``versions`` counts the distinct rows that shared the key. Null and empty
    timestamps are dropped. One shuffle on the key serves both the exact
    de-duplication and the per-key pick, and a hot pool spreads over its many
    timestamps.
    """
    rest = [c for c in POINT_COLUMNS if c not in ("pool_id", "timestamp")]
    order = F.struct("fetched_at", "tvl_usd", "apy", "apy_base", "apy_reward")
    kept = points.where(F.col("timestamp").isNotNull() & (F.col("timestamp") != F.lit("")))
    distinct_rows = kept.repartition("pool_id", "timestamp").dropDuplicates()
    picked = distinct_rows.groupBy("pool_id", "timestamp").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(F.struct(*rest), order).alias("_row"),
    )
    return picked.select("pool_id", "timestamp", *[F.col(f"_row.{c}").alias(c) for c in rest], "versions")


def new_pool_history(points: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fetched history rows of pools that have no stored history.

    Keys compare null-safely, so rows of a null pool id are added once and a
    rerun on the output adds nothing.
    """
    known = points.select(F.col("pool_id").alias("_known")).distinct()
    return fetched.join(known, F.col("pool_id").eqNullSafe(F.col("_known")), "left_anti").select(*POINT_COLUMNS)


def backfill_new_pools(points: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored history plus the fetched history of new pools; known pools untouched."""
    return points.select(*POINT_COLUMNS).unionByName(new_pool_history(points, fetched))
