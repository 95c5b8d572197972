"""Listing and existence checks on the cluster file system (HDFS, S3, local) through Hadoop."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_empty_file(spark: SparkSession, uri: str) -> bool:
    """True when the file of an escaped URI, as a DataFrame lists its input files, has no bytes."""
    p, fs = _fs(spark, spark.sparkContext._jvm.java.net.URI(uri))
    return fs.getFileStatus(p).getLen() == 0


def bytes_under(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder and its subfolders."""
    p, fs = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly under ``path``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isFile())


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a path that does not exist yet, in one rename."""
    source_path, fs = _fs(spark, source)
    target_path, _ = _fs(spark, target)
    # a folder moved onto another would land inside it
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"{source} could not be moved to {target}")


def file_system(path: str):
    """The file system of a path or URI and the path within it, for code that runs in tasks."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
