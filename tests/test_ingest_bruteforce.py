"""Response parsers checked against a plain-Python reading of the same bodies (small tables only)."""

import datetime as dt
import json
import os

import pytest

from poolmart import tables
from poolmart.plans import entry_points as ep
from tests.compare import rows_of


def bodies(spark, root, endpoint):
    r = tables.api_responses(spark, root).where(f"endpoint = '{endpoint}'").collect()
    out = []
    for row in r:
        if row["http_status"] != 200 or row["body"] is None:
            continue
        try:
            out.append((row, json.loads(row["body"])))
        except ValueError:
            continue
    return out


def num(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def utc_day(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pool_snapshot_and_history(spark, data_dir, folder, tmp_dir):
    root = os.path.join(data_dir, folder)
    expected = []
    for row, body in bodies(spark, root, "poolsOld"):
        if not isinstance(body, dict) or body.get("status") != "success":
            continue
        for rec in body.get("data") or []:
            tvl = rec.get("tvlUsd")
            if isinstance(tvl, list):
                tvl = tvl[0] if tvl else None
            old = rec.get("pool_old")
            expected.append((
                rec.get("pool"), rec.get("project"), rec.get("chain"), rec.get("symbol"),
                rec.get("underlyingTokens") or [], rec.get("rewardTokens") or [], rec.get("timestamp"),
                num(tvl), rec.get("apy"), rec.get("apyBase"), rec.get("apyReward"), old if old != "" else None,
                utc_day(row["fetched_at"]),
            ))
    got = ep.ingest_pool_snapshot(spark, root, target=f"{tmp_dir}/snap").collect()
    assert rows_of(got) == rows_of(expected)

    points = []
    for row, body in bodies(spark, root, "chart"):
        if not isinstance(body, dict) or body.get("status") != "success" or not body.get("data"):
            continue
        for rec in body["data"]:
            points.append((row["request_key"], rec.get("timestamp"), num(rec.get("tvlUsd")) if not isinstance(rec.get("tvlUsd"), list) else None,
                           rec.get("apy"), rec.get("apyBase"), rec.get("apyReward"), row["fetched_at"]))
    got = ep.ingest_pool_history(spark, root, target=f"{tmp_dir}/hist").collect()
    assert rows_of(got) == rows_of(points)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_protocols_and_chain_history(spark, data_dir, folder, tmp_dir):
    root = os.path.join(data_dir, folder)
    expected = []
    for _, body in bodies(spark, root, "protocols"):
        if not isinstance(body, list):
            continue
        for p in body:
            tvls = p.get("chainTvls")
            if tvls is None or tvls == {}:
                m = {}
            elif isinstance(tvls, dict) and all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in tvls.values()):
                m = {k: float(v) for k, v in tvls.items()}
            else:
                m = None
            tvl = p.get("tvl")
            expected.append((
                *[(p.get(k) if p.get(k) is not None else "") for k in ("id", "name", "address", "symbol", "category")],
                p.get("chains") or [], p.get("slug") if p.get("slug") is not None else "",
                float(tvl) if isinstance(tvl, (int, float)) else None, m,
            ))
    got = ep.ingest_protocols(spark, root, target=f"{tmp_dir}/protocols").collect()
    assert rows_of(got) == rows_of(expected)

    hist = []
    for _, body in bodies(spark, root, "protocol"):
        if not isinstance(body, dict):
            continue
        words = (body.get("name") or "").strip().lower().split()
        slug = words[0] if words else ("" if body.get("name") is not None else None)
        version = words[1] if len(words) > 1 else "unknown"
        for chain, series in (body.get("chainTvls") or {}).items():
            for pt in (series or {}).get("tvl") or []:
                day = dt.datetime.fromtimestamp(pt["date"], dt.timezone.utc).date()
                hist.append((slug, version, chain, day, num(pt.get("totalLiquidityUSD")) or 0.0))
    got = ep.ingest_protocol_chain_history(spark, root).collect()
    assert rows_of(got) == rows_of(hist)


def test_catalog(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "odd")
    expected = []
    for row, body in bodies(spark, root, "pools"):
        if not isinstance(body, dict) or body.get("status") != "success":
            continue
        for rec in body.get("data") or []:
            meta = rec.get("poolMeta")
            expected.append((
                rec.get("pool"), rec.get("project"), rec.get("chain"), rec.get("symbol"),
                rec.get("underlyingTokens"), rec.get("rewardTokens"), rec.get("ilRisk"), rec.get("stablecoin"),
                rec.get("exposure"), meta if meta not in (None, "") else "main_pool", utc_day(row["fetched_at"]),
            ))
    got = ep.ingest_pool_catalog(spark, root, target=f"{tmp_dir}/cat").collect()
    assert rows_of(got) == rows_of(expected)
