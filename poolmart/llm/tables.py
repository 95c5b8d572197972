"""Written intermediate tables, size-checked broadcasts and connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolmart.session import new_work_dir

#: Rows that a Python worker gets at once. Texts are long, and its memory holds a few batches.
BATCH_ROWS = 1000

#: A table is sent to every executor only if it is known to be no larger.
BROADCAST_BYTES = 32 << 20

#: A bitmap of hashes has 2 to the power of this many bits, which are 64 MB.
FILTER_BITS = 29


def stored(df: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps restart from files."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.parquet(path)


def map_texts(texts: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` in batches of few rows; the session keeps that setting."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return texts.mapInArrow(function, schema)


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for broadcast if its rows fit; otherwise leave it to a shuffled join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def held_rows(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose hash in the long ``column`` is one of ``keys``, a stored table of that column.

    If the keys are too many to be sent to every executor, a bitmap of fixed size is sent first. It rules
    out most other rows before the shuffle, and the join decides on the rest. Hashes must be evenly spread.
    """
    small = small_side(keys, 16)
    if small is not keys:
        return df.join(small, column, "left_semi")
    bit = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    maps = stored(keys.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")), "held-bits")
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substr("_bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    may_be = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), (at % 8 + 1).cast("int"))) != 0
    likely = df.join(F.broadcast(maps), F.bitmap_bucket_number(bit) == F.col("_bucket")).where(may_be).select(*df.columns)
    return likely.join(keys, column, "left_semi")


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has the long columns ``a`` and ``b``. Returns ``node`` and ``component`` for every
    node that is not itself the smallest of its component. Links are turned into stars by
    alternating two steps: every node hands its larger neighbours to its smallest one, then
    its smaller neighbours. Links stay distributed, and every round is written before the next.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now[0] == 0 or now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        handed = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = handed.groupBy("a").agg(F.min("b").alias("low"))
        pair = F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("low").alias("b")),
                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("pair")
        edges = stored(handed.join(low, "a").select(pair).select("pair.*").where("a <> b").distinct(), "links")
