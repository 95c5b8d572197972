"""Column functions on small hand-built rows, odd values included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from poolmart.functions import addresses, names, times, tokens


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_address_cleaning_and_decoding(spark):
    cases = {
        "v3-0xab12-base": ("0xab12", "ab12", None),
        "0xab12-base": ("0xab12", "ab12", None),
        "0xAB12": ("0xAB12", "ab12", None),
        "0Xab12": ("0Xab12", None, "not_hex"),
        "ab12": ("ab12", "ab12", None),
        "0xabc": ("0xabc", None, "odd_length"),
        "0x": ("0x", None, "empty"),
        "": ("", None, "empty"),
        "plain-name": ("plain-name", None, "not_hex"),
        "sigorloline-0x47ae-borealis": ("0x47ae", "47ae", None),
        None: (None, None, None),
    }
    df = one_col(spark, list(cases)).select(
        "v",
        addresses.clean_address("v").alias("clean"),
        addresses.decode_address("v").alias("address"),
        addresses.address_reason("v").alias("reason"),
    )
    for row in df.collect():
        clean, hexed, reason = cases[row["v"]]
        assert row["clean"] == clean
        assert (bytes(row["address"]).hex() if row["address"] is not None else None) == hexed
        assert row["reason"] == reason


def test_encode_round_trip(spark):
    df = spark.createDataFrame([(bytes.fromhex("1234abcd"),), (None,)], "b binary")
    out = df.select(addresses.encode_address("b").alias("h")).collect()
    assert [r["h"] for r in out] == ["0x1234abcd", None]
    back = spark.createDataFrame([("0x1234abcd",)], "v string").select(addresses.decode_address("v")).first()[0]
    assert bytes(back) == bytes.fromhex("1234abcd")


def test_days_and_iso_seconds(spark):
    cases = {
        "2024-12-20T23:01:00.000Z": (dt.date(2024, 12, 20), "2024-12-20T23:01:00Z"),
        "2024-03-05T23:01:00+00:00": (dt.date(2024, 3, 5), "2024-03-05T23:01:00Z"),
        "2024-03-05": (dt.date(2024, 3, 5), None),
        "2024-03-05 10:00": (dt.date(2024, 3, 5), None),
        "2024/03/05 23:01": (None, None),
        "1688857834": (None, None),
        "": (None, None),
        "2024-02-30T00:00:00Z": (None, None),
        "2024-03-05X": (None, None),
        None: (None, None),
    }
    df = one_col(spark, list(cases)).select("v", times.day_of("v").alias("d"), times.iso_seconds("v").alias("i"))
    for row in df.collect():
        assert (row["d"], row["i"]) == cases[row["v"]], row


def test_parse_instant_reads_zone_from_text(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2024-12-01T06:00:00.123Z", "2024-12-01T06:00:00+00:00", "2024-12-01 06:00:00", "01/12/2024 06:00", None])
        got = [r[0] for r in df.select(F.unix_micros(times.parse_instant("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    base = int(dt.datetime(2024, 12, 1, 6, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == [base + 123_000, base, base, None, None]


def test_tokens(spark):
    df = spark.createDataFrame([(["0xab", None, "0xCD"],), (None,), ([],)], "t array<string>")
    got = df.select(tokens.clean_tokens("t"), tokens.tokens_json("t"), tokens.list_length("t")).collect()
    assert [tuple(r) for r in got] == [(["0xab", "0xCD"], '["0xab","0xCD"]', 3), ([], "[]", 0), ([], "[]", 0)]


def test_protocol_name_words(spark):
    df = one_col(spark, ["  Uniswap   V3 Extra ", "Curve", "", "   ", "AAVE\tAMM", None])
    got = [tuple(r) for r in df.select(names.protocol_word("v"), names.version_word("v")).collect()]
    assert got == [("uniswap", "v3"), ("curve", "unknown"), ("", "unknown"), ("", "unknown"), ("aave", "amm"), (None, "unknown")]
