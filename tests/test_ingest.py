"""Response parsers on made-up response bodies that cover the dirty shapes the API delivers."""

import datetime as dt
import json

from poolmart.sources import responses

FETCHED = dt.datetime(2024, 12, 23, 1, 0)
SCHEMA = "response_id bigint, endpoint string, request_key string, fetched_at timestamp, http_status int, body string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_pool_snapshot_rows(spark):
    # Made-up pool records; keys in varying order, TVL as number, text and list of text.
    data = [
        {"pool": "p1", "project": "alpha-v2", "chain": "Arcadia", "symbol": "A-B", "underlyingTokens": None,
         "rewardTokens": ["0xab", None], "timestamp": "2024-12-23T02:01:00.000Z", "tvlUsd": 10.5, "apy": 1.0,
         "apyBase": 1.0, "apyReward": None, "pool_old": "", "extra": 1},
        {"tvlUsd": "20.25", "pool": "p2", "project": "beta", "pool_old": "0xab12-base"},
        {"pool": "p3", "tvlUsd": ["30.5"], "project": "beta"},
        {"pool": "p3", "tvlUsd": ["30.5"], "project": "beta"},
    ]
    rows = [
        (1, "poolsOld", None, FETCHED, 200, json.dumps({"status": "success", "data": data})),
        (2, "poolsOld", None, FETCHED, 500, json.dumps({"status": "success", "data": data})),
        (3, "poolsOld", None, FETCHED, 200, '{"status": "success", "data": [{"pool": "x"'),
        (4, "poolsOld", None, FETCHED, 200, json.dumps({"status": "error", "data": None})),
        (5, "chart", "p1", FETCHED, 200, json.dumps({"status": "success", "data": data})),
    ]
    got = responses.pool_snapshot_rows(frame(spark, rows)).orderBy("pool", "tvl_usd").collect()
    assert [r["pool"] for r in got] == ["p1", "p2", "p3", "p3"]
    p1, p2, p3 = got[0], got[1], got[2]
    assert p1["protocol_slug"] == "alpha-v2" and p1["underlying_tokens"] == [] and p1["reward_tokens"] == ["0xab", None]
    assert p1["pool_old"] is None and p1["tvl_usd"] == 10.5 and p1["snapshot_date"] == dt.date(2024, 12, 23)
    assert p2["tvl_usd"] == 20.25 and p2["pool_old"] == "0xab12-base"
    assert p3["tvl_usd"] == 30.5


def test_chart_points_and_skips(spark):
    ok = {"status": "success", "data": [{"apy": 2.0, "timestamp": "2024-12-20T23:01:00.000Z", "tvlUsd": "5"},
                                        {"timestamp": "2024-12-21T23:01:00.000Z", "tvlUsd": [1]}]}
    rows = [
        (1, "chart", "p1", FETCHED, 200, json.dumps(ok)),
        (2, "chart", "p1", FETCHED + dt.timedelta(hours=1), 200, json.dumps(ok)),
        (3, "chart", "p2", FETCHED, 200, json.dumps({"status": "success", "data": []})),
        (4, "chart", "p3", FETCHED, 200, json.dumps({"status": "error", "data": None})),
        (5, "chart", "p4", FETCHED, 500, "oops"),
        (6, "chart", "p5", FETCHED, None, None),
        (7, "chart", "p6", FETCHED, 200, '{"status": "success", "data": [{"timest'),
    ]
    df = frame(spark, rows)
    pts = responses.chart_points(df).collect()
    assert len(pts) == 4
    assert sorted(r["tvl_usd"] for r in pts if r["tvl_usd"] is not None) == [5.0, 5.0]
    skipped = {r["request_key"]: r["skip_reason"] for r in responses.skipped_charts(df).collect()}
    assert skipped == {"p2": "empty_data", "p3": "status_not_success", "p4": "http_status", "p5": "http_status", "p6": "unreadable"}


def test_protocol_rows_and_chain_history(spark):
    protocols = [
        {"id": "1", "name": "Alpha V2", "address": None, "symbol": "-", "category": "Dexs", "chains": ["A"],
         "slug": "alpha-v2", "tvl": 10.0, "chainTvls": {"A": 10.0, "A-staking": 1.0}},
        {"id": "2", "name": None, "slug": "beta", "tvl": None, "chainTvls": {"B": "n/a"}, "chains": None},
        {"id": "3", "name": "Gamma", "slug": "gamma", "chainTvls": None},
    ]
    detail = {"name": "  Alpha   V2 ", "chainTvls": {
        "A": {"tvl": [{"date": 1700000000, "totalLiquidityUSD": 5.5}, {"date": 1700086400}]},
        "A-staking": {"tvl": [{"date": 1700000000, "totalLiquidityUSD": None}]}}}
    rows = [
        (1, "protocols", None, FETCHED, 200, json.dumps(protocols)),
        (2, "protocols", None, FETCHED, 200, json.dumps({"not": "a list"})),
        (3, "protocol", "alpha-v2", FETCHED, 200, json.dumps(detail)),
        (4, "protocol", "beta", FETCHED, 200, '{"name": "Beta", "chainTvls": {'),
    ]
    df = frame(spark, rows)
    got = {r["id"]: r for r in responses.protocol_rows(df).collect()}
    assert set(got) == {"1", "2", "3"}
    assert got["1"]["address"] == "" and got["1"]["chain_tvls"] == {"A": 10.0, "A-staking": 1.0}
    assert got["2"]["name"] == "" and got["2"]["chains"] == [] and got["2"]["chain_tvls"] is None
    assert got["3"]["chain_tvls"] == {}
    hist = sorted(tuple(r) for r in responses.protocol_chain_history(df).collect())
    assert hist == [
        ("alpha", "v2", "A", dt.date(2023, 11, 14), 5.5),
        ("alpha", "v2", "A", dt.date(2023, 11, 15), 0.0),
        ("alpha", "v2", "A-staking", dt.date(2023, 11, 14), 0.0),
    ]
