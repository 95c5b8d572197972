"""Totals kept per day against summaries of all facts."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.operators import reports
from poolmart.operators.day_totals import summarize_days
from poolmart.plans import entry_points as ep
from poolmart.plans.jobs import refresh_day_totals
from poolmart.sinks.tables import publish_days, read_fact_table, read_table_version, replace_days, write_new_fact_table
from tests.compare import rows_of, same_multiset

DAYS = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)]


def fact(day, pool, tvl=1.0, apy=None):
    return (day, None, pool, "swap", "Base", None, tvl, apy, None, 2.0)


@pytest.fixture()
def table(spark, tmp_dir):
    """Build facts from rows, and a way to compare the stored totals with a summary of the whole table."""

    def facts(rows):
        return spark.createDataFrame(rows, schemas.struct_type(schemas.FACTS))

    def check():
        totals = read_table_version(spark, f"{tmp_dir}/totals/totals")
        whole = reports.facts_summary(read_fact_table(spark, f"{tmp_dir}/facts"))
        got = summarize_days(totals)
        assert got.columns == whole.columns and same_multiset(rows_of(got.collect()), rows_of(whole.collect()))

    return facts, check


def test_only_changed_days_are_read(spark, table, tmp_dir):
    facts, check = table
    path, totals = f"{tmp_dir}/facts", f"{tmp_dir}/totals"
    write_new_fact_table(facts([fact(DAYS[0], "a"), fact(DAYS[0], "a", 2.0, 4.0), fact(DAYS[0], None), fact(DAYS[1], "b", None), fact(None, "c")]), path)
    assert refresh_day_totals(spark, path, totals) == [*DAYS[:2], None]
    check()
    assert refresh_day_totals(spark, path, totals) == []

    publish_days(facts([fact(DAYS[2], "b", 3.0), fact(DAYS[2], "d", 3.0, 1.0), fact(DAYS[3], "e")]), path, DAYS[2:])
    whole = {f: f.read_bytes() for f in Path(path, f"timestamp={DAYS[0]}").iterdir()}
    # spoilt for this test, so that reading the old day would fail
    for f in whole:
        f.write_bytes(b"spoilt")
    assert refresh_day_totals(spark, path, totals) == DAYS[2:]
    for f, content in whole.items():
        f.write_bytes(content)
    check()

    replace_days(facts([fact(DAYS[1], "f", 9.0, float("nan"))]), path, DAYS[1], DAYS[2])
    assert refresh_day_totals(spark, path, totals) == DAYS[1:3]
    assert refresh_day_totals(spark, path, totals) == []
    check()
    months = summarize_days(read_table_version(spark, f"{totals}/totals"), month=F.trunc("timestamp", "month"))
    assert {r["month"]: (r["rows"], r["distinct_pools"]) for r in months.collect()} == {
        dt.date(2024, 1, 1): (4, 2), dt.date(2024, 2, 1): (1, 1), None: (1, 1)}


def test_totals_of_an_empty_table(spark, table, tmp_dir):
    facts, check = table
    write_new_fact_table(facts([]), f"{tmp_dir}/facts")
    assert refresh_day_totals(spark, f"{tmp_dir}/facts", f"{tmp_dir}/totals") == []
    check()


def test_months_equal_summaries_of_their_facts(spark, data_dir):
    root = f"{data_dir}/odd"
    # grouped facts are summed up like whole tables
    months = ep.historical_facts(spark, root).groupBy(F.trunc("timestamp", "month"))
    wanted = reports.facts_summary(months).collect()
    got = ep.monthly_summary(spark, root).collect()
    assert len(got) > 10 and same_multiset(rows_of(got), rows_of(wanted))
