"""Shard documents by a k-d tree over their metadata.

The tree splits all documents at the weighted median of their widest metadata dimension, then
each half in the same way, until the leaves reach the target size in bytes. A shard then
covers a compact region of the metadata, and shards are about equally large.

Medians are found by distributed counting: sizes are summed in bins of the range, and the bin
that holds the median is divided again until it has a single key. All nodes of a level are
searched together, and the driver sees one row per node and round. Only sizes and metadata are searched;
the documents themselves pass once, when each goes down the finished tree to its shard.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolmart.llm.tables import small_side, stored
from poolmart.sinks.files import spread_by

#: Bins per node and search round.
BINS = 4096
#: Equal texts are divided only if a half would otherwise be off by more than this share of a shard.
TOLERANCE = 0.002
#: Coordinates are whole steps on a scale of this length.
SCALE = (1 << 30) - 1


def _position(docs: DataFrame, name: str) -> Column:
    """A metadata column as a number that keeps its order; text counts by its first seven bytes."""
    column = F.col(name)
    if dict(docs.dtypes)[name] == "string":
        column = F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0"), 16, 10)
    column = column.cast("double")
    return F.when(F.isnan(column), None).otherwise(column)


def _weighted_medians(rows: DataFrame, wanted: dict[int, float]) -> dict[int, tuple[int, float, float]]:
    """For each node the key at which the running size reaches ``wanted``, the size before it and its own.

    ``rows`` has ``node``, ``key`` (long, not negative) and ``size``.
    """
    spark, state, done = rows.sparkSession, {n: (0, (1 << 62) // BINS + 1, 0.0) for n in wanted}, {}
    while state:
        ranges = spark.createDataFrame(
            [(n, low, low + step * BINS, step, before, float(wanted[n])) for n, (low, step, before) in state.items()],
            "node long, low long, high long, step long, before double, wanted double")
        bins = (rows.join(F.broadcast(ranges), "node").where("key >= low and key <= high")
                .groupBy("node", F.expr("(key - low) div step").alias("bin"))
                .agg(F.sum("size").cast("double").alias("size"), F.min("key").alias("least"), F.max("key").alias("most"),
                     F.first("before").alias("before"), F.first("wanted").alias("wanted")))
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        found = bins.withColumn("upto", upto).where("upto >= wanted and upto - size < wanted").collect()
        state = {}
        for r in found:
            if r["least"] == r["most"]:
                done[r["node"]] = (r["least"], r["upto"] - r["size"], r["size"])
            else:
                state[r["node"]] = (r["least"], (r["most"] - r["least"]) // BINS + 1, r["upto"] - r["size"])
    return done


def _keyed(rows: DataFrame, table: DataFrame, axes: list[str]) -> DataFrame:
    """Add what ``table`` says of each row's node, and the row's ``key`` on the node's axis."""
    coordinate = F.element_at(F.array(*axes), F.col("axis") + 1)
    # texts of equal coordinates stand together by their checksum
    return rows.join(F.broadcast(table), "node").withColumn("key", F.shiftleft(coordinate, 32) + F.col("text_crc32")).drop("axis")


def _cuts(points: DataFrame, axes: list[str], slack: float) -> DataFrame:
    """Where to divide every node: its widest axis, the last key that goes left, and the last tie of that key that does."""
    spark = points.sparkSession
    widths = [(F.max(a) - F.min(a)).alias(a) for a in axes]
    nodes = points.groupBy("node").agg(F.sum("size").alias("size"), *widths).collect()
    axis = {r["node"]: max(range(len(axes)), key=lambda k: r[axes[k]]) for r in nodes}
    half = {r["node"]: r["size"] / 2 for r in nodes}
    keyed = _keyed(points, spark.createDataFrame(list(axis.items()), "node long, axis int"), axes)
    medians, cuts, crowded = _weighted_medians(keyed, half), {}, {}
    for node, (key, before, own) in medians.items():
        left = before + own if before + own - half[node] <= half[node] - before else before
        cuts[node] = (key, -1 if left == before else 1 << 62)
        if abs(left - half[node]) > slack:
            crowded[node] = (key, before)
    if crowded:
        heavy = spark.createDataFrame([(n, key) for n, (key, _) in crowded.items()], "node long, key long")
        inside = keyed.join(F.broadcast(heavy), ["node", "key"]).select("node", F.col("tie").alias("key"), "size")
        for node, (tie, before, own) in _weighted_medians(inside, {n: half[n] - b for n, (_, b) in crowded.items()}).items():
            nearer = before + own / 2 <= half[node] - crowded[node][1]
            cuts[node] = (crowded[node][0], tie if nearer else tie - 1)
    return spark.createDataFrame([(n, axis[n], *cut) for n, cut in cuts.items()], "node long, axis int, cut long, tie_cut long")


def _descend(rows: DataFrame, cuts: DataFrame, axes: list[str]) -> DataFrame:
    """Send every row to one of its node's two children."""
    right = (F.col("key") > F.col("cut")) | ((F.col("key") == F.col("cut")) & (F.col("tie") > F.col("tie_cut")))
    return _keyed(rows, cuts, axes).withColumn("node", F.col("node") * 2 + right.cast("long")).drop("key", "cut", "tie_cut")


def shard_documents(docs: DataFrame, dimensions: tuple[str, ...] = ("lang", "n_chars"),
                    target_bytes: int | None = None, shards: int = 8) -> DataFrame:
    """All rows and columns of ``docs``, with the ``shard`` of each, from 0, of about ``target_bytes``.

    Without ``target_bytes`` the target is the whole size over ``shards``. A document's size is
    its UTF-8 bytes plus one. The number of shards is a power of two, as every split halves.
    Null texts have size 1; null metadata stands before all else; repeated rows share a shard, and
    documents of equal text and metadata do unless that would make shards uneven. An empty table
    gives no rows. Columns of ``docs`` named ``shard`` or ``slot`` give way to those of this module.
    """
    text, axes = F.coalesce(F.col("text").cast("string"), F.lit("")), [f"axis_{k}" for k in range(len(dimensions))]
    checksum = F.crc32(F.encode(text, "UTF-8"))
    position = [checksum.alias("text_crc32"), F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), checksum), 2).alias("tie"),
                F.lit(0).cast("long").alias("node"), *[_position(docs, d).alias(a) for d, a in zip(dimensions, axes)]]
    points = stored(docs.select((F.octet_length(text) + 1).cast("long").alias("size"), *position), "points")
    whole = points.agg(F.sum("size"), *[F.min(a) for a in axes], *[F.max(a) for a in axes]).first()
    total, low, high = whole[0] or 0, whole[1 : 1 + len(axes)], whole[1 + len(axes) :]

    def scaled(rows: DataFrame) -> DataFrame:
        for a, least, most in zip(axes, low, high):
            step = (F.col(a) - F.lit(least)) * F.lit(SCALE / (most - least)) if least is not None and most > least else F.lit(0)
            rows = rows.withColumn(a, F.coalesce(step, F.lit(0)).cast("long"))
        return rows

    target = target_bytes or ceil(total / shards) or 1
    points, rows = scaled(points), scaled(docs.select(F.struct("*").alias("document"), *position))
    for _ in range(ceil(log2(total / target)) if total > target else 0):
        cuts = _cuts(points, axes, target * TOLERANCE)
        points, rows = stored(_descend(points, cuts, axes), "points"), _descend(rows, cuts, axes)
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return rows.select(*kept, F.col("node").cast("int").alias("shard"))


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write documents with their ``shard`` to a new folder, one subfolder for each shard, and read them back.

    Large shards have several files. The ``slot`` of a document is its place in its shard, gapless
    from 0: files in the order of their names, and rows as they stand in them.
    """
    spread_by(sharded, "shard").write.partitionBy("shard").parquet(folder, compression="zstd")
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(folder)
    place = written.select(F.struct(*sharded.columns).alias("document"), "shard", "_metadata.file_name", "_metadata.row_index")
    files = stored(place.groupBy("shard", "file_name").count(), "shard-files")
    upto = F.sum("count").over(Window.partitionBy("shard").orderBy("file_name"))
    before = small_side(files.select("shard", "file_name", (upto - F.col("count")).alias("before")), 100)
    return place.join(before, ["shard", "file_name"]).select("document.*", (F.col("before") + F.col("row_index")).alias("slot"))
