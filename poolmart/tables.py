"""Landed tables: one Parquet dataset per table under a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolmart import schemas
from poolmart.sinks import paths

LANDED = {
    "pool_points": schemas.POOL_POINTS,
    "pool_snapshots": schemas.POOL_SNAPSHOTS,
    "api_responses": schemas.API_RESPONSES,
    "protocols": schemas.PROTOCOLS,
    "load_markers": schemas.LOAD_MARKERS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table, projected to its declared columns and types."""
    df = spark.read.parquet(table_path(root, name))
    ddl = LANDED.get(name)
    if ddl is None:
        return df
    fields = schemas.struct_type(ddl).fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


def read_stored(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A stored table under its declared columns; one that does not exist yet, as on a first run, is empty."""
    declared = schemas.struct_type(ddl)
    if not paths.exists(spark, path):
        return spark.createDataFrame([], declared)
    return spark.read.schema(declared).parquet(path).select(*declared.fieldNames())


def pool_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pool_points")


def pool_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pool_snapshots")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def protocols(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "protocols")


def load_markers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_markers")
