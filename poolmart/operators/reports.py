"""Reports: summaries, protocol and chain breakdowns, rankings, ranges, histograms and profiles.

Every report is one or two aggregations with partial aggregation before the
shuffle, so a pool or protocol holding a large share of rows costs no more
than its share of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolmart import schemas
from poolmart.functions.jsoncols import parse_number_map
from poolmart.functions.measures import finite
from poolmart.functions.times import day_of
from poolmart.functions.tokens import list_length
from poolmart.operators.dimension import reduce_per_pool
from poolmart.operators.quantiles import exact_quantiles

MEASURES = list(schemas.MEASURES)


def distinct_with_null(c: str) -> Column:
    """Number of distinct values, a null counting as one value when present."""
    return F.count_distinct(F.struct(F.col(c)))


def dimension_summary(dimension: DataFrame) -> DataFrame:
    """One row: counts, distinct values, mean token-list lengths, total TVL and mean yields."""
    return dimension.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null("protocol_slug").alias("distinct_protocols"),
        distinct_with_null("chain").alias("distinct_chains"),
        distinct_with_null("symbol").alias("distinct_symbols"),
        distinct_with_null("timestamp").alias("distinct_timestamps"),
        distinct_with_null("pool_old").alias("distinct_pool_old"),
        F.avg(list_length("underlying_tokens")).alias("avg_underlying_tokens"),
        F.avg(list_length("reward_tokens")).alias("avg_reward_tokens"),
        F.coalesce(F.sum("tvl_usd"), F.lit(0.0)).alias("tvl_usd_sum"),
        F.avg("apy").alias("mean_apy"),
        F.avg("apy_base").alias("mean_apy_base"),
        F.avg("apy_reward").alias("mean_apy_reward"),
    )


def facts_summary(facts: DataFrame) -> DataFrame:
    """One row: rows, distinct pools, date range, total TVL and mean yields."""
    return facts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_pool_id").alias("distinct_pools"),
        F.min("timestamp").alias("min_date"),
        F.max("timestamp").alias("max_date"),
        F.coalesce(F.sum("tvl_usd"), F.lit(0.0)).alias("tvl_usd_sum"),
        F.avg("apy").alias("mean_apy"),
        F.avg("apy_base").alias("mean_apy_base"),
        F.avg("apy_reward").alias("mean_apy_reward"),
    )


def typed_metrics(df: DataFrame) -> list[tuple[str, str, Column]]:
    """(column, metric, aggregate) triples chosen by each column's type."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            length = F.when(c.isNotNull(), F.size(c))
            out.append((f.name, "mean_length", F.avg(length)))
            out.append((f.name, "max_length", F.max(length).cast("double")))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append((f.name, "sum", F.coalesce(F.sum(c), F.lit(0.0))))
            out.append((f.name, "mean", F.avg(c)))
        else:
            out.append((f.name, "distinct", distinct_with_null(f.name).cast("double")))
    return out


def typed_summary(df: DataFrame, table_name: str, extra: Sequence[tuple[str, str, Column]] = ()) -> DataFrame:
    """One row per (column, metric) from a single aggregation generated from the schema.

    Table-level metrics use column name ``*``: 'rows', plus any ``extra``.
    """
    metrics = [("*", "rows", F.count(F.lit(1)).cast("double"))] + typed_metrics(df) + list(extra)
    aggs = [agg.cast("double").alias(f"m{i}") for i, (_, _, agg) in enumerate(metrics)]
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.lit(metric).alias("metric"), F.col(f"m{i}").alias("value"))
            for i, (col, metric, _) in enumerate(metrics)
        ]
    )
    return one.select(F.explode(entries).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.metric", "e.value"
    )


def chain_breakdown(protocols: DataFrame) -> DataFrame:
    """One row per protocol and chain key with a positive TVL; an unreadable map contributes nothing."""
    m = parse_number_map("chain_tvls")
    rows = protocols.select(
        F.col("slug").alias("protocol_slug"),
        F.col("name").alias("protocol_name"),
        F.explode(m).alias("chain", "tvl"),
    )
    return rows.where(F.col("tvl") > 0)


def chain_totals(breakdown: DataFrame) -> DataFrame:
    """Per chain: total TVL and distinct protocols, largest first, then by chain."""
    return (
        breakdown.groupBy("chain")
        .agg(F.sum("tvl").alias("total_tvl"), F.count_distinct("protocol_slug").alias("protocols"))
        .orderBy(F.desc("total_tvl"), F.asc("chain"))
    )


def rank_chains(breakdown: DataFrame) -> DataFrame:
    """Position of each chain within its protocol by TVL (descending, then chain); no gaps or ties."""
    w = Window.partitionBy("protocol_slug").orderBy(F.desc("tvl"), F.asc("chain"))
    return breakdown.select("protocol_slug", "chain", "tvl", F.row_number().over(w).cast("int").alias("rank"))


def top_protocols(protocols: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` protocols with the largest non-null TVL (ties by slug, then id), ranked from 1."""
    top = (
        protocols.where(F.col("tvl").isNotNull())
        .orderBy(F.desc("tvl"), F.asc("slug"), F.asc("id"))
        .limit(k)
    )
    w = Window.orderBy(F.desc("tvl"), F.asc("slug"), F.asc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "slug", "name", "tvl")


def top_pools_by_tvl(latest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pools of a snapshot with the largest TVL, one row per pool, ranked from 1."""
    pools = reduce_per_pool(latest, key="pool").where(F.col("tvl_usd").isNotNull())
    top = pools.orderBy(F.desc("tvl_usd"), F.asc("pool")).limit(k)
    w = Window.orderBy(F.desc("tvl_usd"), F.asc("pool"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "pool", "protocol_slug", "chain", "symbol", "tvl_usd"
    )


def series_range(points: DataFrame, latest: DataFrame) -> DataFrame:
    """Per history pool: descriptors from its newest snapshot row, point count, and day/TVL/APY ranges."""
    per_pool = points.groupBy("pool_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.min(day_of("timestamp")).alias("min_day"),
        F.max(day_of("timestamp")).alias("max_day"),
        F.min(finite("tvl_usd")).alias("min_tvl_usd"),
        F.max(finite("tvl_usd")).alias("max_tvl_usd"),
        F.min(finite("apy")).alias("min_apy"),
        F.max(finite("apy")).alias("max_apy"),
    )
    desc = reduce_per_pool(latest, key="pool").select(
        F.col("pool").alias("_pool"), "protocol_slug", "chain", "symbol"
    )
    joined = per_pool.join(desc, F.col("pool_id") == F.col("_pool"), "left")
    return joined.select(
        "pool_id", "protocol_slug", "chain", "symbol", "points", "min_day", "max_day",
        "min_tvl_usd", "max_tvl_usd", "min_apy", "max_apy",
    )


def value_histogram(df: DataFrame, column: str = "tvl_usd", bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins over the non-null, non-NaN values, lower edge included.

    The last bin also holds the maximum; when all values are equal they all
    fall in bin 1. Every bin is reported, empty or not; no values give no
    rows. Bounds come from one aggregation; bin counts from a second, grouped
    by bin number (at most ``bins`` groups).
    """
    values = df.select(finite(column).alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = values.select(F.min("v")).scalar()
    hi = values.select(F.max("v")).scalar()
    w = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("v") - lo) / w).cast("int") + 1
    clipped = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    lower = lo + (clipped - 1) * w
    upper = lo + clipped * w
    adjusted = (
        F.when(w == 0, F.lit(1))
        .when((F.col("v") < lower) & (clipped > 1), clipped - 1)
        .when((F.col("v") >= upper) & (clipped < bins), clipped + 1)
        .otherwise(clipped)
    )
    counts = values.select(adjusted.alias("bin")).groupBy("bin").count()
    grid = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    out = grid.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


def profile_columns(df: DataFrame, max_values: int = 10) -> DataFrame:
    """Per column: type, nulls and null percentage; exact statistics for doubles; distinct text values.

    Quantiles are exact, interpolated at ``p (n - 1)``; those of all columns are
    searched together, in a few scans. Infinite values count like others. Distinct text values
    are listed only for columns with at most ``max_values`` of them: a first
    aggregation counts them, and only those columns are collected, so no
    unbounded list is built. The ``*`` row holds the number of repeated rows.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.DoubleType):
            v = finite(f.name)
            aggs += [
                F.min(v).alias(f"min{i}"),
                F.max(v).alias(f"max{i}"),
                F.avg(v).alias(f"mean{i}"),
                F.stddev_samp(v).alias(f"sd{i}"),
            ]
        elif isinstance(f.dataType, T.StringType):
            aggs.append(F.count_distinct(c).alias(f"d{i}"))
    stats = df.agg(*aggs).first()
    rows_total = stats["_rows"]
    small_text = [
        f.name for i, f in enumerate(fields)
        if isinstance(f.dataType, T.StringType) and stats[f"d{i}"] <= max_values
    ]
    values = {}
    if small_text:
        listed = df.agg(*[F.array_sort(F.collect_set(F.col(n))).alias(n) for n in small_text]).first()
        values = {n: listed[n] for n in small_text}
    distinct_rows = df.distinct().count()
    quartiles = exact_quantiles(df, [f.name for f in fields if isinstance(f.dataType, T.DoubleType)], [0.25, 0.5, 0.75])
    out = []
    for i, f in enumerate(fields):
        nulls = stats[f"n{i}"]
        row = {
            "column_name": f.name,
            "data_type": f.dataType.simpleString(),
            "nulls": nulls,
            "null_pct": (100.0 * nulls / rows_total) if rows_total else None,
            "min": None, "max": None, "mean": None, "median": None, "stddev": None,
            "q25": None, "q75": None, "distinct": None, "values": None,
        }
        if isinstance(f.dataType, T.DoubleType):
            q = quartiles[f.name]
            row.update(min=stats[f"min{i}"], max=stats[f"max{i}"], mean=stats[f"mean{i}"],
                       stddev=stats[f"sd{i}"], q25=q[0], median=q[1], q75=q[2])
        elif isinstance(f.dataType, T.StringType):
            row.update(distinct=stats[f"d{i}"], values=values.get(f.name))
        out.append(row)
    out.append({
        "column_name": "*", "data_type": None, "nulls": rows_total - distinct_rows, "null_pct": None,
        "min": None, "max": None, "mean": None, "median": None, "stddev": None,
        "q25": None, "q75": None, "distinct": None, "values": None,
    })
    schema = (
        "column_name string, data_type string, nulls bigint, null_pct double, min double, max double, "
        "mean double, median double, stddev double, q25 double, q75 double, distinct bigint, values array<string>"
    )
    return df.sparkSession.createDataFrame(out, schema)


def protocol_daily_tvl(facts: DataFrame) -> DataFrame:
    """Per day, protocol and chain: summed TVL (0 when none) and distinct pools.

    A pool has about one point a day, so collecting distinct pools before the shuffle would hold nearly
    every row of a task in memory. The rows are shuffled first, once for the sums and the distinct pools.
    """
    keys = ["timestamp", "protocol_slug", "chain"]
    rows = facts.where(F.col("timestamp").isNotNull()).select(*keys, "source_pool_id", "tvl_usd")
    return rows.repartition(*keys).groupBy(*keys).agg(
        F.coalesce(F.sum("tvl_usd"), F.lit(0.0)).alias("tvl_usd"),
        F.count_distinct("source_pool_id").alias("pools"),
    )


def protocol_share_by_chain(facts: DataFrame) -> DataFrame:
    """Each protocol's share of its chain's summed TVL on every day.

    A null chain is a chain of its own. The share is null where the chain's sum is NaN or not
    above 0; negative TVL counts as it is.
    """
    daily = protocol_daily_tvl(facts).drop("pools")
    total = F.sum("tvl_usd").over(Window.partitionBy("timestamp", "chain"))
    usable = (F.col("chain_tvl_usd") > 0) & ~F.isnan("chain_tvl_usd")
    return daily.withColumn("chain_tvl_usd", total).select(
        "timestamp", "chain", "protocol_slug", "tvl_usd", "chain_tvl_usd",
        F.when(usable, F.col("tvl_usd") / F.col("chain_tvl_usd")).alias("share"),
    )


def daily_values(points: DataFrame, dimension: DataFrame) -> DataFrame:
    """TVL and APY per pool of the dimension and day, from the day's latest point.

    Latest means greatest timestamp text, then latest fetch, then greatest TVL and APY.
    """
    known = dimension.select(F.col("pool_id").alias("_known")).distinct()
    order = F.struct("timestamp", "fetched_at", "tvl_usd", "apy")
    return (
        points.join(known, F.col("pool_id") == F.col("_known"), "left_semi")
        .withColumn("day", day_of("timestamp")).where(F.col("day").isNotNull())
        .groupBy("pool_id", "day").agg(F.max(order).alias("last"))
        .select("pool_id", "day", "last.tvl_usd", "last.apy")
    )


def pool_changes(points: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per pool and day, the change of TVL and APY against the pool's previous reported day.

    Changes are null where either value is null or NaN, and the percentage also where the
    previous TVL is not above 0.
    """
    pool = Window.partitionBy("pool_id").orderBy("day")

    def change(name: str) -> Column:
        now, before = F.col(name), F.lag(name).over(pool)
        return F.when(~F.isnan(now) & ~F.isnan(before), now - before)

    before = F.lag("tvl_usd").over(pool)
    return daily_values(points, dimension).select(
        "pool_id", "day", "tvl_usd", "apy", F.lag("day").over(pool).alias("previous_day"), change("tvl_usd").alias("tvl_change"),
        F.when(before > 0, 100 * change("tvl_usd") / before).alias("tvl_change_pct"), change("apy").alias("apy_change"),
    )


def token_yields(points: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per day and token, the pools that hold the token, their TVL, and their yield weighted by TVL.

    A pool counts in full for each of its tokens, on every day that it reports. Tokens are contract
    addresses in lower case; nulls and empty ones are left out. Sums take finite values only, and
    the yield needs a TVL above 0.
    """
    held = dimension.select("pool_id", F.explode("underlying_tokens").alias("token")).where("token <> ''").select(
        "pool_id", F.lower("token").alias("token")).distinct()

    def bounded(name: str) -> Column:
        return F.when(~F.isnan(name) & (F.abs(name) < float("inf")), F.col(name))

    tvl = bounded("tvl_usd")
    weight = F.when((tvl > 0) & bounded("apy").isNotNull(), tvl)
    return daily_values(points, dimension).join(held, "pool_id").groupBy("day", "token").agg(
        F.count("*").alias("pools"), F.coalesce(F.sum(tvl), F.lit(0.0)).alias("tvl_usd"),
        (F.sum(weight * F.col("apy")) / F.sum(weight)).alias("apy"))


def protocol_chain_report(facts: DataFrame) -> DataFrame:
    """Per protocol and chain: pools, points, first and last day, last day's TVL and mean APY.

    The facts are read once and shrink step by step: to one row per pool and day, per pool,
    per last day of pools, and per protocol and chain.
    """
    group = ["protocol_slug", "chain"]
    apy = finite("apy")
    days = facts.groupBy(*group, "source_pool_id", "timestamp").agg(
        F.count(F.lit(1)).alias("points"), F.sum("tvl_usd").alias("tvl"), F.sum(apy).alias("apy"), F.count(apy).alias("apys")
    )
    totals = [F.sum(c).alias(c) for c in ("points", "apy", "apys")]
    pools = days.groupBy(*group, "source_pool_id").agg(
        *totals, F.min("timestamp").alias("first_day"), F.max("timestamp").alias("last_day"), F.max_by("tvl", "timestamp").alias("tvl")
    )
    last_days = pools.groupBy(*group, "last_day").agg(
        *totals, F.min("first_day").alias("first_day"), F.sum("tvl").alias("tvl"), F.count("source_pool_id").alias("pools")
    )
    return last_days.groupBy(*group).agg(
        F.sum("pools").alias("pools"),
        F.sum("points").alias("points"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.coalesce(F.max_by("tvl", "last_day"), F.lit(0.0)).alias("tvl_last_day"),
        F.try_divide(F.sum("apy"), F.sum("apys")).alias("mean_apy"),
    )


def approx_profile(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per protocol: exact rows and approximate TVL and APY quartiles (rank error about 1/accuracy)."""
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    g = facts.groupBy("protocol_slug").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(finite("tvl_usd"), probs, accuracy).alias("tq"),
        F.percentile_approx(finite("apy"), probs, accuracy).alias("aq"),
    )
    return g.select(
        "protocol_slug", "rows",
        F.col("tq")[0].alias("tvl_q25"), F.col("tq")[1].alias("tvl_median"), F.col("tq")[2].alias("tvl_q75"),
        F.col("aq")[0].alias("apy_q25"), F.col("aq")[1].alias("apy_median"), F.col("aq")[2].alias("apy_q75"),
    )


def approx_distinct_pools(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per chain and day: exact rows and an approximate (HyperLogLog++) count of distinct pools."""
    return facts.where(F.col("timestamp").isNotNull()).groupBy("chain", "timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("source_pool_id", rsd).alias("pools"),
    )


def rows_per_address(facts: DataFrame) -> DataFrame:
    """Rows per binary address (null as one group), as hex text, most rows first."""
    from poolmart.functions.addresses import encode_address

    g = facts.groupBy("pool_id").agg(F.count(F.lit(1)).alias("rows"))
    return g.select(encode_address("pool_id").alias("address"), "rows").orderBy(
        F.desc("rows"), F.asc_nulls_last("address")
    )


def day_row_count(facts: DataFrame, day=None) -> DataFrame:
    """Rows loaded for one day, or per day plus a null-dated total row; ``loaded`` is rows > 0."""
    from poolmart.functions.times import as_date

    if day is not None:
        d = as_date(day)
        n = facts.where(F.col("timestamp") == F.lit(d)).agg(F.count(F.lit(1)).alias("rows"))
        return n.select(F.lit(d).alias("target_date"), "rows", (F.col("rows") > 0).alias("loaded"))
    per_day = facts.where(F.col("timestamp").isNotNull()).groupBy(F.col("timestamp").alias("target_date")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = facts.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(None).cast("date").alias("target_date"), "rows")
    both = per_day.unionByName(total)
    return both.select("target_date", "rows", (F.col("rows") > 0).alias("loaded"))


def sample_weekly(df: DataFrame, column: str = "date") -> DataFrame:
    """Rows dated on a Monday."""
    return df.where(F.dayofweek(column) == 2)


def sample_monthly(df: DataFrame, column: str = "date") -> DataFrame:
    """Rows dated on the first of a month."""
    return df.where(F.dayofmonth(column) == 1)


def search_slugs(protocols: DataFrame, pattern: str = r"-v[0-9]+$") -> DataFrame:
    """Distinct slugs containing a match of a regular expression (case-sensitive)."""
    return protocols.where(F.col("slug").rlike(pattern)).select("slug").distinct()


def missing_protocols(requested: DataFrame, protocols: DataFrame) -> DataFrame:
    """Each distinct requested slug with ``found`` when it equals some protocol slug exactly."""
    wanted = requested.select(F.col(requested.columns[0]).alias("slug")).where(F.col("slug").isNotNull()).distinct()
    known = protocols.select(F.col("slug").alias("_known")).distinct()
    return wanted.join(known, F.col("slug") == F.col("_known"), "left").select(
        "slug", F.col("_known").isNotNull().alias("found")
    )


def key_overlap(history_keys: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Counts of distinct keys in each side, in both, and in only one (one full outer join of distinct keys)."""
    h = history_keys.select(F.col(history_keys.columns[0]).alias("h")).distinct()
    s = dimension_keys.select(F.col(dimension_keys.columns[0]).alias("s")).distinct()
    j = h.join(s, F.col("h") == F.col("s"), "full_outer")
    return j.agg(
        F.count("h").alias("history_keys"),
        F.count("s").alias("dimension_keys"),
        F.count_if(F.col("h").isNotNull() & F.col("s").isNotNull()).alias("both"),
        F.count_if(F.col("h").isNotNull() & F.col("s").isNull()).alias("history_only"),
        F.count_if(F.col("s").isNotNull() & F.col("h").isNull()).alias("dimension_only"),
    )


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` the same rows on every run (top-k, no full sort)."""
    if order_by:
        return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)
    return df.limit(n)
