"""Count the tokens of each document in flat token files that have no index.

Such a file is nothing but token ids of a fixed width, with an end-of-document id after each
document. Files are read in blocks, and each block is searched for that id in one array
operation. Documents that run across blocks are stitched together by a prefix scan over the
blocks' results, one short row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolmart.sinks.paths import list_files

BLOCK_TOKENS = 2 << 20


def open_path(path: str):
    """The file system of a path or URI, and the path within it; works on executors."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and path[6:7] != "/" else path)


def _sizes(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column(0).to_pylist()
        found = [(fs.get_file_info(at).size if fs else 0) // width for fs, at in map(open_path, paths)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["file", "tokens"])


def _separators(batches: Iterator[pa.RecordBatch], width: int, end_id: int, block_tokens: int) -> Iterator[pa.RecordBatch]:
    """Places of the end-of-document id in each block; the end of the file counts as one."""
    for batch in batches:
        for row in batch.to_pylist():
            fs, at = open_path(row["file"])
            begin = row["block"] * block_tokens
            count = min(block_tokens, row["tokens"] - begin)
            with fs.open_input_file(at) as file:
                ids = np.frombuffer(file.read_at(count * width, begin * width), f"<u{width}")
            ends = np.flatnonzero(ids == end_id) + begin
            if begin + count == row["tokens"] and ids[-1] != end_id:
                ends = np.append(ends, row["tokens"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["file"]]), pa.array([row["block"]]), pa.array([row["tokens"]]), pa.array([ends], pa.list_(pa.int64()))],
                ["file", "block", "tokens", "ends"])


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Length of every document in the token files of ``folder``.

    Ids are little-endian unsigned numbers of ``width`` bytes. Returns ``file``, ``document`` (its
    number in the file, from 0), ``start`` (its first token's place), ``n_tokens`` without the end
    id, and ``ended``, which is false for tokens after a file's last end id. Two end ids in a row
    are a document of 0 tokens. Empty files and folders give no rows; bytes after the last whole
    id are ignored.
    """
    files = list_files(spark, folder)
    names = spark.createDataFrame([(f,) for f in files], "file string")
    sizes = names.mapInArrow(partial(_sizes, width=width), "file string, tokens long").where("tokens > 0")
    last = F.expr(f"(tokens - 1) div {block_tokens}")
    blocks = sizes.select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    # a stated number, as the few bytes of these rows say nothing of the work behind them
    tasks = max(len(files), spark.sparkContext.defaultParallelism)
    found = blocks.repartition(tasks, "file", "block").mapInArrow(
        partial(_separators, width=width, end_id=end_id, block_tokens=block_tokens), "file string, block long, tokens long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file", "tokens", "ends",
        F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(earlier) + 1, F.lit(0)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"))
    # only the pair of a document may stand in its row: a block can hold very many
    starts = F.slice(F.concat(F.array("open"), F.transform("ends", lambda end: end + 1)), F.lit(1), F.size("ends"))
    pairs = stitched.select("file", "tokens", "before", F.arrays_zip(starts.alias("start"), F.col("ends").alias("end")).alias("pairs"))
    return pairs.select("file", "tokens", "before", F.posexplode("pairs").alias("k", "pair")).select(
        "file", (F.col("before") + F.col("k")).alias("document"), "pair.start",
        F.expr("pair.end - pair.start").alias("n_tokens"), F.expr("pair.end < tokens").alias("ended"))
