"""Session helpers: where jobs write their tables, and the settings a job session should carry."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Text that one task sorts. Its rows take about three times as much memory.
SORTED_BYTES = 64 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` as the cluster names it, so that every executor and a restarted driver can read
    what a job wrote. Only a local session may leave it unset, and then uses a folder inside its SQL warehouse.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_eventlake_work"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def partitions_for(df, text_bytes: int = 0) -> int:
    """Partition count for a range-partitioned rewrite of ``df``: never fewer than its input has.

    Following the input keeps partitions near the scan's split size at any data volume, where a fixed
    shuffle-partition setting would make each partition grow with the data. Splits are measured in compressed files,
    though, which may hold many times their size: given the ``text_bytes`` of all rows, each partition's share of them
    stays near :data:`SORTED_BYTES`, so that sorting it needs no disk.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, df.rdd.getNumPartitions(), math.ceil(text_bytes / SORTED_BYTES), 1)


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/eventlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Use ``path`` as the checkpoint folder only when the session names none."""
    if spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir():
        return
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)


# Settings a job session should carry: adaptive execution re-plans joins and partition counts from
# runtime sizes and splits skewed shuffle partitions; UTC keeps key times stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
