"""Spark session settings and the shared folders every job writes to.

Jobs never invent machine-local folders.  Tables go under the warehouse root
(``spark.regatlas.warehouse``, else ``spark.sql.warehouse.dir``) and lineage
cuts go under ``spark.checkpoint.dir``; on a cluster both name shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.regatlas.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a cluster deployment should carry; tests and the local runner apply them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about this size after coalescing; skewed ones are split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 << 20, minimum: int = 8) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    Adaptive execution only coalesces partitions, so the initial count must
    be large enough that the biggest shuffle's partitions fit in executor
    memory: about one per ``target_bytes`` of input (100 TB gives about
    400,000; a cluster deployment usually caps this near its total cores x 4).
    """
    return max(minimum, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "regatlas",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (existing sessions are reused)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which derived tables are written."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, taken from the session.

    When the session names none, a folder under the warehouse root is used, so
    that checkpoints still land on storage every executor can read.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    root = root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the checkpoint root and return it read back.

    Used by iterative jobs in place of ``checkpoint()``: the written table cuts
    the lineage and survives executor loss like a checkpoint, and its size
    estimate is the file size, whereas a checkpoint keeps the estimate of the
    plan it replaced, which grows with every round of joins.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
