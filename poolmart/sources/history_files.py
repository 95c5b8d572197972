"""Saved history files: JSON documents of point records, written on one line or many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.sinks.files import write_checked
from poolmart.sinks.paths import is_empty_file

HISTORY = "pool_id string, timestamp string, tvl_usd double, apy double, apy_base double, apy_reward double"
STRICT = {"mode": "FAILFAST"}


def read_json_history(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """Point records of JSON files, each an array of records or an array of such arrays (one per pool).

    A file is read by one task, since a JSON document has no place to split it. Fields match by
    name; missing ones are null, unknown ones ignored. Elements beside inner arrays are skipped.
    A missing, empty or broken file fails the job.
    """
    documents = spark.read.text(files, wholetext=True)
    # Spark's readers pass over files without bytes.
    broken = [f for f in documents.inputFiles() if is_empty_file(spark, f)]
    if broken:
        raise ValueError(f"history files without content: {broken[:10]}")
    elements = F.coalesce(
        F.from_json("value", "array<string>", STRICT), F.raise_error(F.lit("a history file holds no JSON array"))
    )
    arrays = F.filter("elements", lambda e: e.startswith("["))
    parts = documents.select(elements.alias("elements")).select(
        F.explode(F.when(F.size(arrays) > 0, arrays).otherwise(F.col("elements"))).alias("element")
    )
    records = F.when(F.col("element").startswith("["), F.from_json("element", f"array<struct<{HISTORY}>>", STRICT)).otherwise(
        F.array(F.from_json("element", f"struct<{HISTORY}>", STRICT))
    )
    return parts.select(F.inline(records))


def import_json_history(spark: SparkSession, files: str | list[str], target: str) -> DataFrame:
    """Convert saved history files to the typed history table at ``target``; returns the written table."""
    return write_checked(read_json_history(spark, files), target, schemas.struct_type(HISTORY))
