"""Totals of daily facts that merge, so that summaries need not read the facts again.

A day keeps its rows, the sum and count of each measure, and the pools that reported as bitmaps over
pool numbers. Days add up to any period: rows and sums by addition, distinct pools exactly, by the
union of their bitmaps. A bitmap covers a fixed range of pool numbers, called its part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolmart import schemas

POOL_NUMBERS = "source_pool_id string, number bigint"


def number_new_pools(facts: DataFrame, known: DataFrame) -> DataFrame:
    """Numbers for the pools of ``facts`` that ``known`` lacks, above all numbers given before.

    Numbers are unique, and close together within a partition. Write them before use: computed again, they may differ.
    """
    first = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
    pools = facts.select("source_pool_id").where("source_pool_id is not null").distinct()
    return pools.join(known, "source_pool_id", "left_anti").withColumn("number", F.monotonically_increasing_id() + F.lit(first))


def day_totals(facts: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per day and part: ``rows``, the ``pools`` as a bitmap, and sum and count of each measure.

    Facts without a pool have a null part; facts without a day have a null ``timestamp``.
    """
    measures = [f(m).alias(f"{m}_{name}") for m in schemas.MEASURES for name, f in (("sum", F.sum), ("count", F.count))]
    return facts.join(numbers, "source_pool_id", "left").groupBy("timestamp", F.bitmap_bucket_number("number").alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("pools"), *measures)


def summarize_days(totals: DataFrame, **period: Column) -> DataFrame:
    """The summary of all facts behind ``totals``, or one for each value of ``period``, a named column over the days.

    Equals ``facts_summary`` over the same facts, up to the order in which doubles are added.
    """
    sums = [c for c in totals.columns if c == "rows" or c.endswith(("_sum", "_count"))]
    parts = totals.where("rows > 0").groupBy(*[c.alias(name) for name, c in period.items()], "part").agg(
        F.min("timestamp").alias("min_date"), F.max("timestamp").alias("max_date"),
        F.bitmap_count(F.bitmap_or_agg("pools")).alias("distinct_pools"), *[F.sum(c).alias(c) for c in sums])
    whole = parts.groupBy(*period).agg(
        F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"), *[F.sum(c).alias(c) for c in ("distinct_pools", *sums)])
    means = [F.try_divide(f"{m}_sum", f"{m}_count").alias(f"mean_{m}") for m in ("apy", "apy_base", "apy_reward")]
    return whole.select(
        *period, F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("distinct_pools", F.lit(0)).alias("distinct_pools"),
        "min_date", "max_date", F.coalesce("tvl_usd_sum", F.lit(0.0)).alias("tvl_usd_sum"), *means)
