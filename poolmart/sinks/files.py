"""File sinks and format conversion: Parquet snapshots, JSON Lines, CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolmart.sinks import paths

# Microseconds survive a JSON round trip only with an explicit fraction width.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "multiLine": "true",
    # text keeps its edge spaces; empty text and null are both empty fields, read back as null
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def spread_by(df: DataFrame, column: str) -> DataFrame:
    """Bring rows of one partition value together for writing, in several tasks where there are many.

    Days are brought together by month. The rows of a pool then stay next to each other on their way, so
    its repeated attributes compress to a fraction of what they take when every day goes its own way.
    """
    if dict(df.dtypes)[column] != "date":
        return df.hint("rebalance", F.col(column))
    return df.withColumn("_month", F.trunc(column, "month")).hint("rebalance", F.col("_month")).drop("_month")


def write_snapshot(df: DataFrame, path: str, partition_column: str) -> None:
    """Write Parquet partitioned by a date column, replacing only the partitions present in ``df``."""
    (
        spread_by(df, partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def write_json_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write JSON Lines with null fields written out and microsecond timestamps."""
    out = df.coalesce(1) if single_file else df
    out.write.options(**JSON_OPTIONS).mode("error").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON Lines (or a single JSON array per file) under a declared schema."""
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header; quotes doubled, null as an empty field."""
    df.repartition(1).write.options(**CSV_OPTIONS).mode("error").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def json_to_parquet(spark: SparkSession, json_path: str, parquet_path: str, schema: T.StructType | str) -> DataFrame:
    """Convert JSON records to Parquet under a declared schema, and check the written schema."""
    df = read_json_lines(spark, json_path, schema)
    return write_checked(df, parquet_path, df.schema)


def write_checked(df: DataFrame, path: str, declared: T.StructType) -> DataFrame:
    """Write Parquet, check the written columns against the declared ones, and return the written table."""
    df.write.mode("error").parquet(path, compression="zstd")
    written = df.sparkSession.read.parquet(path)
    got = [(f.name, f.dataType.simpleString()) for f in written.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise ValueError(f"converted schema differs: {got} != {want}")
    return written


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two DataFrames hold the same rows as multisets (two anti-differences, one action each)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def table_name_of(file_name: str) -> str:
    """Table name of a file: the name up to the first dot, lower-cased, spaces as underscores."""
    return file_name.split(".", 1)[0].lower().replace(" ", "_")


def load_csv_tables(spark: SparkSession, folder: str, register: bool = True) -> dict[str, DataFrame]:
    """Each CSV file of a folder as a table named after the file; optionally registered as a view."""
    tables = {}
    for path in paths.list_files(spark, folder):
        name = path.rsplit("/", 1)[-1]
        if not name.lower().endswith(".csv"):
            continue
        df = spark.read.option("header", "true").option("inferSchema", "true").option("multiLine", "true").option("escape", '"').csv(path)
        table = table_name_of(name)
        tables[table] = df
        if register:
            df.createOrReplaceTempView(table)
    return tables


def dataset_info(spark: SparkSession, datasets: dict[str, str]) -> DataFrame:
    """Per Parquet dataset (name -> path): files, bytes on disk, rows, columns, schema, and its size as JSON Lines.

    Sizes on disk come from the file system. Rows and the JSON size take one scan; no JSON is written.
    """
    frames = []
    for name, path in datasets.items():
        df = spark.read.parquet(path)
        size = paths.bytes_under(spark, path)
        line = F.octet_length(F.to_json(F.struct(*df.columns), JSON_OPTIONS)) + 1
        scanned = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(line), F.lit(0)).alias("json_bytes"))
        frames.append(
            scanned.select(
                F.lit(name).alias("dataset"),
                F.lit(len(df.inputFiles())).cast("bigint").alias("files"),
                F.lit(size).cast("bigint").alias("bytes"),
                "rows",
                F.lit(len(df.columns)).alias("columns"),
                F.lit(df.schema.simpleString()).alias("schema"),
                "json_bytes",
                (F.col("json_bytes") / F.lit(size)).alias("json_to_parquet_ratio"),
            )
        )
    return reduce(DataFrame.unionAll, frames)
