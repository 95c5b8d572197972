"""Where published facts come from: the stored records and API responses behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart.functions.times import day_of
from poolmart.operators.dimension import filter_protocols, latest_snapshot
from poolmart.operators.facts import POINT_COLUMNS


def trace_points(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """The latest version of every history point, with the ``response_id`` that brought it.

    ``fetched`` has the response of each point. A version that is stored already, equal in every column,
    has none; of several responses with the same version the smallest is named.
    """
    both = stored.select(*POINT_COLUMNS, F.lit(None).cast("long").alias("response_id")).unionByName(fetched.select(*POINT_COLUMNS, "response_id"))
    versions = both.where("pool_id is not null and timestamp <> ''").groupBy(*POINT_COLUMNS).agg(
        F.when(F.every(F.col("response_id").isNotNull()), F.min("response_id")).alias("response_id"))
    latest = F.max_by(F.struct("fetched_at", "tvl_usd", "response_id"), F.struct("fetched_at", "tvl_usd", "apy", "apy_base", "apy_reward"))
    return versions.groupBy("pool_id", "timestamp").agg(latest.alias("version")).select("pool_id", "timestamp", "version.*")


def trace_facts(stored_points: DataFrame, fetched_points: DataFrame, stored_snapshots: DataFrame, fetched_snapshots: DataFrame, protocols=None) -> DataFrame:
    """Every fact that a refresh from responses publishes, with the sources of its measures and of its pool's description.

    The fetched tables name the response of each row. A fetched snapshot takes the place of the stored rows of its date.
    """
    kept = stored_snapshots.join(fetched_snapshots.select("snapshot_date").distinct(), "snapshot_date", "left_anti")
    snapshots = latest_snapshot(kept.unionByName(fetched_snapshots, allowMissingColumns=True))
    pools = filter_protocols(snapshots, protocols).select(
        F.col("pool").alias("source_pool_id"), "snapshot_date", F.col("response_id").alias("snapshot_response_id"))
    points = trace_points(stored_points, fetched_points).select(
        day_of("timestamp").alias("timestamp"), F.col("pool_id").alias("source_pool_id"), "tvl_usd",
        F.col("timestamp").alias("point_timestamp"), "fetched_at", F.col("response_id").alias("point_response_id"))
    return points.join(pools, "source_pool_id").select(
        "timestamp", "source_pool_id", "tvl_usd", "point_timestamp", "fetched_at", "point_response_id", "snapshot_date", "snapshot_response_id")
