"""Report the fields of API records, to notice when the API changes its format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolmart.sources import responses as parsers

#: JSON types by the first word of a variant value's schema; all others are numbers.
JSON_TYPES = {"ARRAY": "array", "BOOLEAN": "boolean", "OBJECT": "object", "STRING": "string", "VOID": "null"}


def fields_read() -> dict[str, list[str]]:
    """The record fields that each endpoint's parser declares."""

    def record(ddl: str, *path: str) -> list[str]:
        found = T.DataType.fromDDL(ddl)
        for name in path:
            found = found[name].dataType if isinstance(found, T.StructType) else getattr(found, name)
        return found.fieldNames()

    return {
        "chart": record(parsers.CHART_BODY, "data", "elementType"),
        "poolsOld": record(parsers.POOL_SNAPSHOT_BODY, "data", "elementType"),
        "pools": record(parsers.POOL_CATALOG_BODY, "data", "elementType"),
        "protocols": record(parsers.PROTOCOL_LIST_BODY, "elementType"),
        "protocol": record(parsers.PROTOCOL_DETAIL_BODY, "chainTvls", "valueType", "tvl", "elementType"),
    }


def records(responses: DataFrame) -> DataFrame:
    """Every JSON record that the parsers turn into rows, with its ``endpoint``, as a variant."""
    schemas = {"chart": parsers.CHART_BODY, "poolsOld": parsers.POOL_SNAPSHOT_BODY, "pools": parsers.POOL_CATALOG_BODY}
    lists = [parsers.response_status(responses, endpoint, ddl).where("skip_reason is null").select(
        F.lit(endpoint).alias("endpoint"), F.expr("try_variant_get(try_parse_json(body), '$.data', 'array<variant>')").alias("list"))
        for endpoint, ddl in schemas.items()]
    lists.append(parsers.protocol_lists(responses).select(
        F.lit("protocols").alias("endpoint"), F.expr("try_variant_get(try_parse_json(body), '$', 'array<variant>')").alias("list")))
    chains = parsers.protocol_details(responses).select(
        F.explode(F.expr("try_variant_get(try_parse_json(body), '$.chainTvls', 'map<string, variant>')")).alias("chain", "series"))
    lists.append(chains.select(F.lit("protocol").alias("endpoint"), F.expr("try_variant_get(series, '$.tvl', 'array<variant>')").alias("list")))
    every = reduce(DataFrame.unionByName, lists).select("endpoint", F.explode("list").alias("record"))
    return every.where("schema_of_variant(record) like 'OBJECT%'")


def response_fields(responses: DataFrame) -> DataFrame:
    """One row per endpoint and record field, found or expected.

    ``records`` have the field, null values included; ``share`` is their part of the endpoint's records,
    null if it has none. ``types`` are the JSON types of its values, and ``is_read`` tells whether the
    parser reads it. A renamed field shows up twice: read but absent, and present but unread.
    """
    spark = responses.sparkSession
    # a null name stands for the record itself, so that one aggregation counts both
    fields = F.expr("""concat(array(named_struct('key', cast(null as string), 'value', parse_json('null'))),
                              map_entries(try_variant_get(record, '$', 'map<string, variant>')))""")
    word = F.regexp_extract(F.coalesce(F.expr("schema_of_variant(value)"), F.lit("VOID")), "^[A-Z]+", 0)
    kind = F.coalesce(F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])[word], F.lit("number"))
    counts = records(responses).select("endpoint", F.inline(fields).alias("field", "value")).groupBy("endpoint", "field").agg(
        F.count("*").alias("records"), F.array_sort(F.collect_set(kind)).alias("types"))
    totals = counts.where("field is null").select("endpoint", F.col("records").alias("total"))
    read = spark.createDataFrame([(e, f, True) for e, names in fields_read().items() for f in names], "endpoint string, field string, is_read boolean")
    found = counts.where("field is not null").join(read, ["endpoint", "field"], "full").join(totals, "endpoint", "left")
    return found.select(
        "endpoint", "field", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        (F.coalesce("records", F.lit(0)) / F.col("total")).alias("share"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"), F.coalesce("is_read", F.lit(False)).alias("is_read"))
