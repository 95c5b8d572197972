"""Publish tables in Spark's catalog, under fixed names and with descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolmart.sinks.tables import replace_table

#: What a column of the dimension and fact tables means.
COLUMNS = {
    "apy": "Annual percentage yield in percent, rewards included",
    "apy_base": "Part of the yield that comes from fees and interest, in percent a year",
    "apy_reward": "Part of the yield that is paid in reward tokens, in percent a year",
    "attrib_hash": "Hash of the tracked attributes; a new value opens a new version",
    "chain": "Blockchain that the pool is on",
    "is_active": "Whether the pool is in use",
    "is_current": "Whether this is the pool's newest version",
    "pool_id": "Key of the pool",
    "pool_old": "Contract address of the pool as the API writes it",
    "pool_old_clean": "Contract address of the pool as lower-case hexadecimal text",
    "protocol_slug": "Protocol that runs the pool",
    "reward_tokens": "Contract addresses of the tokens paid as rewards",
    "source_pool_id": "Key of the pool in the API",
    "symbol": "Symbols of the pool's tokens, joined by hyphens",
    "timestamp": "Day of the measures",
    "tvl_usd": "Total value locked in the pool, in US dollars",
    "underlying_tokens": "Contract addresses of the tokens held by the pool",
    "valid_from": "First day on which this version is valid",
    "valid_to": "First day on which this version is no longer valid",
}


def _text(words: str) -> str:
    return "'" + words.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(df: DataFrame, name: str, folder: str, description: str, columns: dict[str, str], cluster_by: str | None = None) -> None:
    """Publish ``df`` as the catalog table ``name``, in place of one published before.

    The rows are written to a new version under ``folder`` first. Only then is the name pointed at
    them, so a table that can't be built leaves the published one as it was. Rows of one value of
    ``cluster_by``, or of one month if it is a date, share files, which lets queries on it skip the rest.
    """
    spark = df.sparkSession
    version = replace_table(df, folder, cluster_by)
    place = _text(f"{folder}/versions/{version}")
    declared = ", ".join(f"`{f.name}` {f.dataType.simpleString()} COMMENT {_text(columns[f.name])}" for f in df.schema.fields)
    if spark.catalog.tableExists(name):
        published = [(c.name, c.dataType, c.description) for c in spark.catalog.listColumns(name)]
        if published == [(f.name, f.dataType.simpleString(), columns[f.name]) for f in df.schema.fields]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {place}")
            spark.sql(f"COMMENT ON TABLE {name} IS {_text(description)}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # only the name; the files of such a table stay
    spark.sql(f"CREATE TABLE {name} ({declared}) USING parquet COMMENT {_text(description)} LOCATION {place}")


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """What published tables tell about themselves: one row per table and column."""
    parts = []
    for name in names:
        table = spark.catalog.getTable(name)
        rows = [(table.name, k, c.name, c.dataType, c.nullable, table.description, c.description)
                for k, c in enumerate(spark.catalog.listColumns(name), 1)]
        columns = spark.createDataFrame(rows, (
            "table_name string, position int, column_name string, data_type string, nullable boolean, "
            "table_description string, column_description string"))
        parts.append(columns.withColumn("rows", F.lit(spark.table(name).count()).cast("bigint")))
    return reduce(DataFrame.unionByName, parts)
