"""Session helpers: UTC time zone, a shared work folder, and adaptive execution."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on.

    Days and instants in the data are UTC; dates derived from timestamps must
    not move with the host's zone. Adaptive execution re-plans joins from
    runtime sizes and splits skewed shuffle partitions. Shuffles start with many
    partitions, which are merged up to a fixed size, so a task needs no more
    memory when the tables are larger.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1000")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32m")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none, a fresh folder is made and registered, so
    that checkpoints and written tables have a home. On a cluster the setting is
    required, since executors do not see each other's disks.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="poolmart-")
        spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/poolmart/{name}/{uuid.uuid4().hex}"
