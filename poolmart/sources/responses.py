"""Parsers for raw API response bodies held in a DataFrame.

Each parser reads ``body`` with a declared schema (never inferred), keeps
only successful responses of its endpoint, and explodes the ``data`` array
into rows. Fields are matched by name; unknown fields are ignored. Bodies are
parsed on executors, one task per partition of responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolmart.functions.jsoncols import parse_number_map
from poolmart.functions.names import protocol_word, version_word
from poolmart.functions.times import epoch_day, utc_date

# Numbers that may arrive as JSON numbers, as text, or as a list of text are read as text.
POOL_SNAPSHOT_BODY = (
    "struct<status string, data array<struct<pool string, project string, chain string, "
    "symbol string, underlyingTokens array<string>, rewardTokens array<string>, "
    "timestamp string, tvlUsd string, apy double, apyBase double, apyReward double, "
    "pool_old string>>>"
)
POOL_CATALOG_BODY = (
    "struct<status string, data array<struct<pool string, project string, chain string, "
    "symbol string, underlyingTokens array<string>, rewardTokens array<string>, "
    "ilRisk string, stablecoin boolean, exposure string, poolMeta string>>>"
)
CHART_BODY = (
    "struct<status string, data array<struct<timestamp string, tvlUsd string, apy double, "
    "apyBase double, apyReward double>>>"
)
PROTOCOL_LIST_BODY = (
    "array<struct<id string, name string, address string, symbol string, category string, "
    "chains array<string>, slug string, tvl double, chainTvls string>>"
)
PROTOCOL_DETAIL_BODY = (
    "struct<name string, chainTvls map<string, struct<tvl array<struct<date string, "
    "totalLiquidityUSD string>>>>>"
)


def number_text(c: Column) -> Column:
    """A number given as a JSON number or as text."""
    return c.try_cast("double")


def number_or_first_text(c: Column) -> Column:
    """A number given as a JSON number, as text, or as the first element of a list of text."""
    return F.coalesce(c.try_cast("double"), F.get(F.from_json(c, "array<string>"), 0).try_cast("double"))


def _ok(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.where((F.col("endpoint") == F.lit(endpoint)) & (F.col("http_status") == 200))


def _exploded(responses: DataFrame, endpoint: str, body_schema: str) -> DataFrame:
    parsed = _ok(responses, endpoint).select(
        "response_id", "request_key", "fetched_at", F.from_json("body", body_schema).alias("j")
    )
    return parsed.where(F.col("j.status") == F.lit("success")).select(
        "response_id",
        "request_key",
        "fetched_at",
        F.posexplode("j.data").alias("_pos", "r"),
    )


def pool_snapshot_rows(responses: DataFrame, keep_source: bool = False) -> DataFrame:
    """Snapshot rows of successful ``poolsOld`` responses, dated by the UTC fetch day.

    ``project`` becomes ``protocol_slug``; camelCase fields become snake_case;
    a null token list becomes ``[]`` (null elements stay); an empty
    ``pool_old`` becomes null.
    """
    rows = _exploded(responses, "poolsOld", POOL_SNAPSHOT_BODY)
    empty = F.array().cast("array<string>")
    out = [
        F.col("r.pool").alias("pool"),
        F.col("r.project").alias("protocol_slug"),
        F.col("r.chain").alias("chain"),
        F.col("r.symbol").alias("symbol"),
        F.coalesce(F.col("r.underlyingTokens"), empty).alias("underlying_tokens"),
        F.coalesce(F.col("r.rewardTokens"), empty).alias("reward_tokens"),
        F.col("r.timestamp").alias("timestamp"),
        number_or_first_text(F.col("r.tvlUsd")).alias("tvl_usd"),
        F.col("r.apy").alias("apy"),
        F.col("r.apyBase").alias("apy_base"),
        F.col("r.apyReward").alias("apy_reward"),
        F.when(F.col("r.pool_old") != F.lit(""), F.col("r.pool_old")).alias("pool_old"),
        utc_date("fetched_at").alias("snapshot_date"),
    ]
    if keep_source:
        out += ["response_id", "_pos"]
    return rows.select(*out)


def pool_catalog_rows(responses: DataFrame, keep_source: bool = False) -> DataFrame:
    """Catalog rows of successful ``pools`` responses, stamped with the UTC fetch day.

    Null or empty ``poolMeta`` becomes 'main_pool'; other text is kept exactly.
    """
    rows = _exploded(responses, "pools", POOL_CATALOG_BODY)
    meta = F.col("r.poolMeta")
    out = [
        F.col("r.pool").alias("pool"),
        F.col("r.project").alias("protocol_slug"),
        F.col("r.chain").alias("chain"),
        F.col("r.symbol").alias("symbol"),
        F.col("r.underlyingTokens").alias("underlying_tokens"),
        F.col("r.rewardTokens").alias("reward_tokens"),
        F.col("r.ilRisk").alias("il_risk"),
        F.col("r.stablecoin").alias("is_stablecoin"),
        F.col("r.exposure").alias("exposure"),
        F.when(meta.isNull() | (meta == F.lit("")), F.lit("main_pool")).otherwise(meta).alias("pool_meta"),
        utc_date("fetched_at").alias("dt"),
    ]
    if keep_source:
        out += ["response_id", "_pos"]
    return rows.select(*out)


def response_status(responses: DataFrame, endpoint: str = "chart", body_schema: str = CHART_BODY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every response of an endpoint with the reason it is skipped, or null when it contributes rows; ``keep`` names further columns."""
    j = F.from_json("body", body_schema)
    parsed = responses.where(F.col("endpoint") == F.lit(endpoint)).select(
        "response_id", "request_key", "fetched_at", "http_status", "body", j.alias("j"), *keep
    )
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_status"))
        .when(F.col("body").isNull() | (F.col("j.status").isNull() & F.col("j.data").isNull()), F.lit("unreadable"))
        .when(F.col("j.status").isNull() | (F.col("j.status") != F.lit("success")), F.lit("status_not_success"))
        .when(F.col("j.data").isNull() | (F.size("j.data") == 0), F.lit("empty_data"))
    )
    return parsed.withColumn("skip_reason", reason)


def chart_points(responses: DataFrame, keep_source: bool = False) -> DataFrame:
    """History points of successful, non-empty ``chart`` responses, tagged with their pool.

    ``pool_id`` is the request key and ``fetched_at`` that of the response; a
    pool fetched twice contributes both responses' points.
    """
    ok = response_status(responses).where(F.col("skip_reason").isNull())
    rows = ok.select("response_id", "request_key", "fetched_at", F.posexplode("j.data").alias("_pos", "r"))
    out = [
        F.col("request_key").alias("pool_id"),
        F.col("r.timestamp").alias("timestamp"),
        number_text(F.col("r.tvlUsd")).alias("tvl_usd"),
        F.col("r.apy").alias("apy"),
        F.col("r.apyBase").alias("apy_base"),
        F.col("r.apyReward").alias("apy_reward"),
        F.col("fetched_at"),
    ]
    if keep_source:
        out += ["response_id", "_pos"]
    return rows.select(*out)


def _skipped(status: DataFrame) -> DataFrame:
    return status.where(F.col("skip_reason").isNotNull()).select(
        "response_id", "request_key", "fetched_at", "http_status", "skip_reason"
    )


def skipped_charts(responses: DataFrame) -> DataFrame:
    """``chart`` responses that contribute no points, with the reason."""
    return _skipped(response_status(responses))


def skipped_snapshots(responses: DataFrame) -> DataFrame:
    """``poolsOld`` responses that contribute no snapshot rows, with the reason."""
    return _skipped(response_status(responses, "poolsOld", POOL_SNAPSHOT_BODY))


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def protocol_lists(responses: DataFrame) -> DataFrame:
    """Successful ``protocols`` responses whose body is a JSON list."""
    return _ok(responses, "protocols").where(F.col("body").rlike(r"^\s*\["))


def protocol_rows(responses: DataFrame) -> DataFrame:
    """One typed row per protocol of successful ``protocols`` responses (JSON list bodies).

    Missing or null text becomes ''. ``chains`` is ``[]`` when null;
    ``chain_tvls`` is an empty map when null or empty and null when any value
    is not a number.
    """
    rows = protocol_lists(responses).select(F.explode(F.from_json("body", PROTOCOL_LIST_BODY)).alias("r"))
    tvls = F.col("r.chainTvls")
    return rows.select(
        _text(F.col("r.id")).alias("id"),
        _text(F.col("r.name")).alias("name"),
        _text(F.col("r.address")).alias("address"),
        _text(F.col("r.symbol")).alias("symbol"),
        _text(F.col("r.category")).alias("category"),
        F.coalesce(F.col("r.chains"), F.array().cast("array<string>")).alias("chains"),
        _text(F.col("r.slug")).alias("slug"),
        F.col("r.tvl").alias("tvl"),
        F.when(tvls.isNull(), F.create_map().cast("map<string,double>"))
        .otherwise(parse_number_map(tvls))
        .alias("chain_tvls"),
    )


def protocol_details(responses: DataFrame) -> DataFrame:
    """Successful ``protocol`` responses whose body is a whole JSON object."""
    return _ok(responses, "protocol").where(F.json_object_keys("body").isNotNull())


def protocol_tvl_points(responses: DataFrame) -> DataFrame:
    """Every TVL point of ``protocol`` responses with its source; ``tvl_usd`` is null where none is given.

    The protocol and version words come from the display name; the date is the
    UTC day of the epoch seconds.
    """
    parsed = protocol_details(responses).select(
        "request_key", "fetched_at", "response_id", F.from_json("body", PROTOCOL_DETAIL_BODY).alias("j")
    )
    source = ["request_key", "fetched_at", "response_id", "name", "chain"]
    chains = parsed.select(*source[:3], F.col("j.name").alias("name"), F.explode("j.chainTvls").alias("chain", "series"))
    return chains.select(*source, F.explode("series.tvl").alias("p")).select(
        *source[:3],
        protocol_word("name").alias("protocol_slug"),
        version_word("name").alias("protocol_version"),
        "chain",
        epoch_day(F.col("p.date")).alias("date"),
        F.col("p.date").try_cast("double").alias("seconds"),
        number_text(F.col("p.totalLiquidityUSD")).alias("tvl_usd"),
    )


def protocol_chain_history(responses: DataFrame) -> DataFrame:
    """One TVL point per protocol, version, chain key and date; missing or null liquidity counts as 0."""
    return protocol_tvl_points(responses).select(
        "protocol_slug", "protocol_version", "chain", "date", F.coalesce("tvl_usd", F.lit(0.0)).alias("total_tvl_usd")
    )
