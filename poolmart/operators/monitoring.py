"""Watching the landed data over time: daily quality, anomalies, gap-free series and a second source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolmart.functions.times import as_date, day_of
from poolmart.operators.quality import first_loads
from poolmart.operators.reports import daily_values


def daily_quality(points: DataFrame, snapshot: DataFrame, markers: DataFrame) -> DataFrame:
    """One row per calendar day of the history: completeness, repeats, rule violations, orphans, late points.

    Days without points are included, and points without a readable day share a null day.
    A pool is missing on a day if it has points before and after it but none on it; that is
    the number of pools whose history spans the day, less those that report. The points are
    read once; the last window runs over calendar days only.
    """
    known = snapshot.select(F.col("pool").alias("_known")).distinct()
    loads = first_loads(markers)
    apy = F.col("apy")
    broken = {
        "null_tvl": F.col("tvl_usd").isNull(),
        "negative_tvl": F.col("tvl_usd") < 0,
        "apy_out_of_range": F.isnan(apy) | (apy < -100) | (apy > 1000),
        "late_points": F.col("fetched_at") > F.col("loaded_at"),
    }
    dated = points.withColumn("day", day_of("timestamp")).join(loads, F.col("day") == F.col("target_date"), "left")
    times = dated.groupBy("day", "pool_id", "timestamp").agg(
        F.count(F.lit(1)).alias("points"), *[F.count_if(rule).alias(name) for name, rule in broken.items()]
    )
    sums = [F.sum(name).alias(name) for name in ("points", "repeated_points", *broken)]
    pool_days = times.withColumn("repeated_points", F.col("points") - 1).groupBy("day", "pool_id").agg(*sums)
    pool = Window.partitionBy("pool_id")
    spans = pool_days.select(
        "*", (F.min("day").over(pool) == F.col("day")).alias("first"), (F.max("day").over(pool) == F.col("day")).alias("last")
    )
    named = F.col("pool_id").isNotNull()
    days = spans.join(known, F.col("pool_id") == F.col("_known"), "left").groupBy("day").agg(
        *sums,
        F.count("pool_id").alias("pools"),
        F.count_if(named & F.col("_known").isNull()).alias("orphan_pools"),
        F.count_if(named & F.col("first")).alias("begun"),
        F.count_if(named & F.col("last")).alias("ended"),
    )
    calendar = Window.orderBy("day")
    running = calendar.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.date_sub(F.lead("day").over(calendar), 1)
    spread = days.select(
        "*",
        (F.sum("begun").over(running) - F.sum("ended").over(running)).alias("spanning"),
        F.when(F.col("day").isNull(), F.array(F.col("day")))
        .otherwise(F.sequence("day", F.coalesce(until, F.col("day")))).alias("dates"),
    ).withColumn("date", F.explode("dates"))
    reported = F.col("date").eqNullSafe(F.col("day"))

    def count(name: str) -> Column:
        return F.when(reported, F.col(name)).otherwise(F.lit(0)).cast("bigint").alias(name)

    # Pools that end on a reported day still span it.
    missing = F.when(reported, F.col("spanning") + F.col("ended") - F.col("pools")).otherwise(F.col("spanning"))
    return spread.select(
        F.col("date").alias("day"),
        count("points"),
        count("pools"),
        F.when(F.col("date").isNull(), F.lit(0)).otherwise(missing).cast("bigint").alias("missing_pools"),
        *[count(name) for name in ("repeated_points", "null_tvl", "negative_tvl", "apy_out_of_range", "orphan_pools", "late_points")],
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _median(values: Column) -> Column:
    """Median of a non-empty array; of an even number of values, the mean of the middle two."""
    low, high = F.floor((F.size(values) - 1) / 2).cast("int"), F.floor(F.size(values) / 2).cast("int")
    return _once(F.sort_array(values), lambda ordered: (F.get(ordered, low) + F.get(ordered, high)) / 2)


def pool_anomalies(points: DataFrame, dimension: DataFrame, days: int = 30, least: int = 7, factor: float = 10.0) -> DataFrame:
    """Values of a pool's TVL and APY that break with the pool's own last ``days`` calendar days.

    A value is reported if it lies further from the median of at least ``least`` earlier values
    than ``factor`` times their median absolute deviation. Null and NaN values are ignored. Each
    history holds one value per day, so it stays small whatever the number of points.
    """
    before = Window.partitionBy("pool_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    measures = ["tvl_usd", "apy"]
    real = daily_values(points, dimension).select("pool_id", "day", *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in measures])
    histories = real.select("*", *[F.collect_list(m).over(before).alias(f"{m}_history") for m in measures])
    values = histories.select(
        "pool_id", "day",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"{m}_history").alias("history")) for m in measures
        ])).alias("v"),
    ).select("pool_id", "day", "v.*")
    history = F.col("history")
    usual = _once(_median(history), lambda expected: F.struct(
        expected.alias("expected"), _median(F.transform(history, lambda x: F.abs(x - expected))).alias("spread")
    ))
    judged = values.where(F.col("value").isNotNull() & (F.size("history") >= least)).select(
        "pool_id", "day", "measure", "value", usual.alias("usual")
    ).select("pool_id", "day", "measure", "value", "usual.*")
    return judged.where(F.abs(F.col("value") - F.col("expected")) > factor * F.col("spread"))


def reported_values(tvl_points: DataFrame, *series: str) -> DataFrame:
    """One value per series and date: that of the latest response, latest time and greatest amount.

    ``tvl_usd`` is null for a date that is listed without any number.
    """
    value = F.when(~F.isnan("tvl_usd"), F.col("tvl_usd"))
    order = F.struct("fetched_at", "response_id", "seconds", value.alias("value"))
    dated = tvl_points.where(F.col("date").isNotNull())
    best = dated.groupBy(*series, "date").agg(F.max(F.when(value.isNotNull(), order)).alias("best"))
    return best.select(*series, "date", F.col("best.value").alias("tvl_usd"))


def fill_protocol_tvl(tvl_points: DataFrame, cutoff="2020-01-01", today="2025-01-01") -> DataFrame:
    """Protocol TVL per chain and calendar day, the last reported value carried over days without one.

    Covers ``cutoff <= date < today``, per series from its first value to its last listed date.
    """
    series = ["protocol_slug", "protocol_version", "chain"]
    kept = tvl_points.where((F.col("date") >= F.lit(as_date(cutoff))) & (F.col("date") < F.lit(as_date(today))))
    order = Window.partitionBy(*series).orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(order), 1), F.col("date"))
    carried = reported_values(kept, *series).select(
        *series, "tvl_usd", F.col("date").alias("listed"),
        F.last("tvl_usd", ignorenulls=True).over(order).alias("total_tvl_usd"),
        F.sequence("date", until).alias("dates"),
    )
    filled = F.col("tvl_usd").isNull() | (F.col("date") != F.col("listed"))
    return carried.where(F.col("total_tvl_usd").isNotNull()).withColumn("date", F.explode("dates")).select(
        *series, "date", "total_tvl_usd", filled.alias("filled")
    )


def reconcile_protocol_tvl(points: DataFrame, dimension: DataFrame, details: DataFrame, tvl_points: DataFrame) -> DataFrame:
    """Per protocol, chain and day: the TVL of its pools beside the TVL that the protocol reports.

    ``details`` holds the readable protocol responses, which say whose pools to compare.
    """
    key = ["protocol_slug", "chain", "date"]
    asked = details.select(F.col("request_key").alias("_asked")).where(F.col("_asked").isNotNull()).distinct()
    places = dimension.join(asked, F.col("protocol_slug") == F.col("_asked"), "left_semi").select(
        "pool_id", "protocol_slug", "chain"
    ).distinct()
    ours = (
        daily_values(points, places).where(~F.isnan("tvl_usd")).join(places, "pool_id")
        .groupBy("protocol_slug", "chain", F.col("day").alias("date")).agg(F.sum("tvl_usd").alias("pools_tvl_usd"))
    )
    theirs = reported_values(tvl_points.where(F.col("request_key").isNotNull()), "request_key", "chain").select(
        F.col("request_key").alias("protocol_slug"), "chain", "date", F.col("tvl_usd").alias("reported_tvl_usd")
    )
    both = ours.unionByName(theirs, allowMissingColumns=True).groupBy(*key).agg(
        F.max("pools_tvl_usd").alias("pools_tvl_usd"), F.max("reported_tvl_usd").alias("reported_tvl_usd")
    )
    coverage = F.when(F.col("reported_tvl_usd") > 0, F.col("pools_tvl_usd") / F.col("reported_tvl_usd"))
    return both.where(F.coalesce("pools_tvl_usd", "reported_tvl_usd").isNotNull()).withColumn("coverage", coverage)
