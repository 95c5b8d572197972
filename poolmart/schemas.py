"""Declared schemas of landed, dimension, fact and versioned tables (Spark DDL)."""

from __future__ import annotations

from pyspark.sql import types as T

_ATOMIC = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
}

POOL_SNAPSHOTS = (
    "pool string, protocol_slug string, chain string, symbol string, "
    "underlying_tokens array<string>, reward_tokens array<string>, timestamp string, "
    "tvl_usd double, apy double, apy_base double, apy_reward double, pool_old string, "
    "snapshot_date date"
)
POOL_POINTS = (
    "pool_id string, timestamp string, tvl_usd double, apy double, apy_base double, "
    "apy_reward double, fetched_at timestamp"
)
API_RESPONSES = (
    "response_id bigint, endpoint string, request_key string, fetched_at timestamp, "
    "http_status int, body string"
)
PROTOCOLS = (
    "id string, name string, address string, symbol string, category string, chains string, "
    "slug string, tvl double, chain_tvls string"
)
LOAD_MARKERS = (
    "marker_id bigint, data_type string, target_date date, loaded_at string, row_count bigint"
)
POOL_DIMENSION = (
    "pool_id string, protocol_slug string, chain string, symbol string, "
    "underlying_tokens array<string>, reward_tokens array<string>, timestamp string, "
    "tvl_usd double, apy double, apy_base double, apy_reward double, pool_old string"
)
FACTS = (
    "timestamp date, pool_id binary, source_pool_id string, protocol_slug string, chain string, "
    "symbol string, tvl_usd double, apy double, apy_base double, apy_reward double"
)
VERSION_COLUMNS = "valid_from date, valid_to date, is_current boolean, attrib_hash string, is_active boolean"
VERSIONED_DIMENSION = POOL_DIMENSION + ", " + VERSION_COLUMNS
ASOF_FACTS = (
    "timestamp date, pool_old_clean string, pool_id string, protocol_slug string, chain string, "
    "symbol string, tvl_usd double, apy double, apy_base double, apy_reward double, "
    + VERSION_COLUMNS
)
POOL_CATALOG = (
    "pool string, protocol_slug string, chain string, symbol string, "
    "underlying_tokens array<string>, reward_tokens array<string>, il_risk string, "
    "is_stablecoin boolean, exposure string, pool_meta string, dt date"
)
PROTOCOL_TABLE = (
    "id string, name string, address string, symbol string, category string, "
    "chains array<string>, slug string, tvl double, chain_tvls map<string,double>"
)
PROTOCOL_CHAIN_HISTORY = (
    "protocol_slug string, protocol_version string, chain string, date date, total_tvl_usd double"
)
HISTORY_POINTS = (
    "pool_id string, timestamp string, tvl_usd double, apy double, apy_base double, "
    "apy_reward double, fetched_at timestamp"
)

MEASURES = ("tvl_usd", "apy", "apy_base", "apy_reward")


def _split_top(text: str, sep: str = ",") -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in text:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == sep and depth == 0:
            parts.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur).strip())
    return parts


def data_type(text: str) -> T.DataType:
    """Spark type of a type name such as ``array<string>`` or ``map<string,double>``."""
    text = text.strip()
    if text in _ATOMIC:
        return _ATOMIC[text]
    if text.startswith("array<") and text.endswith(">"):
        return T.ArrayType(data_type(text[6:-1]))
    if text.startswith("map<") and text.endswith(">"):
        k, v = _split_top(text[4:-1])
        return T.MapType(data_type(k), data_type(v))
    raise ValueError(f"unsupported type {text!r}")


def struct_type(ddl: str) -> T.StructType:
    """StructType of a column list such as ``a string, b array<string>`` (all nullable)."""
    fields = []
    for col in _split_top(ddl):
        name, typ = col.split(None, 1)
        fields.append(T.StructField(name, data_type(typ), True))
    return T.StructType(fields)


def names(ddl: str) -> list[str]:
    """Column names of a DDL column list."""
    return struct_type(ddl).fieldNames()
