"""Pool snapshots: the newest snapshot, protocol filters, per-pool reduction and the plain dimension."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.functions.addresses import clean_address
from poolmart.functions.times import as_date
from poolmart.operators.sql import pipe

DIMENSION_COLUMNS = schemas.names(schemas.POOL_DIMENSION)
SNAPSHOT_COLUMNS = schemas.names(schemas.POOL_SNAPSHOTS)


def latest_snapshot(snapshots: DataFrame, day=None) -> DataFrame:
    """Rows of the newest ``snapshot_date``, or of ``day`` when given; rows unchanged.

    The newest date is a scalar subquery, so on a table partitioned by
    ``snapshot_date`` the scan is pruned to one partition.
    """
    if day is not None:
        return snapshots.where(F.col("snapshot_date") == F.lit(as_date(day)))
    newest = snapshots.select(F.max("snapshot_date")).scalar()
    return snapshots.where(F.col("snapshot_date") == newest)


def protocol_filter(protocols: Iterable[str] | DataFrame | None, column: str = "protocol_slug") -> Column | None:
    """Predicate for a slug set; ``None`` means every non-empty slug. Null never matches."""
    c = F.col(column)
    if protocols is None:
        return c.isNotNull() & (c != F.lit(""))
    if isinstance(protocols, DataFrame):
        return None
    return c.isin(list(protocols))


def filter_protocols(df: DataFrame, protocols: Iterable[str] | DataFrame | None = None, column: str = "protocol_slug") -> DataFrame:
    """Keep rows whose slug is in the set (exact, case-sensitive).

    A slug set held in a table is applied as a left-semi join.
    """
    if isinstance(protocols, DataFrame):
        wanted = protocols.select(F.col(protocols.columns[0]).alias("_wanted_slug")).distinct()
        return df.join(wanted, F.col(column) == F.col("_wanted_slug"), "left_semi")
    return df.where(protocol_filter(protocols, column))


def with_clean_address(snapshot: DataFrame) -> DataFrame:
    """Add the cleaned text of the legacy address."""
    return snapshot.withColumn("pool_old_clean", clean_address("pool_old"))


def largest_first(snapshot: DataFrame) -> DataFrame:
    """Sort by TVL from largest to smallest; null and NaN come first."""
    return snapshot.orderBy(F.desc_nulls_first("tvl_usd"))


def current_state(snapshots: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """The newest snapshot after a chain of table-to-table steps, each applied to the result before it.

    By default: keep pools with a protocol, add the clean legacy address, largest TVL first.
    """
    if steps is None:
        steps = (filter_protocols, with_clean_address, largest_first)
    return pipe(latest_snapshot(snapshots), *steps)


def pool_dimension(snapshots: DataFrame, protocols=None, day=None) -> DataFrame:
    """Plain dimension: newest snapshot, chosen protocols, ``pool`` renamed ``pool_id``; no deduplication."""
    latest = filter_protocols(latest_snapshot(snapshots, day), protocols)
    return latest.select(
        F.col("pool").alias("pool_id"),
        *[F.col(c) for c in DIMENSION_COLUMNS[1:]],
    )


def reduce_per_pool(df: DataFrame, key: str = "pool", group: Iterable[str] = ()) -> DataFrame:
    """One row per pool (and group): greatest ``timestamp`` text, then greatest ``tvl_usd``.

    Nulls rank lowest; exact repeats count once. Remaining columns break
    further ties so the choice is deterministic. Runs as one aggregation with
    partial aggregation before the shuffle.
    """
    group = list(group)
    value_cols = [c for c in df.columns if c != key and c not in group]
    order_cols = ["timestamp", "tvl_usd"] + [c for c in value_cols if c not in ("timestamp", "tvl_usd")]
    order = F.struct(*[F.col(c) for c in order_cols])
    picked = df.groupBy(key, *group).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_row")
    )
    out = picked.select(key, *group, "_row.*")
    return out.select(*df.columns)
