"""User SQL over tables exposed under fixed view names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, query: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword name and run ``query`` (Spark SQL)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args or None)


def pipe(df: DataFrame, *steps) -> DataFrame:
    """Apply table-to-table functions in order."""
    for step in steps:
        df = df.transform(step)
    return df
