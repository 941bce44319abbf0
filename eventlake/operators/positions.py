"""Dense 1-based positions in a global order, computed without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single task. Instead the rows are
range-partitioned on the order, sorted within each partition and checkpointed, which pins both the
partition contents and their order (a retried or lost task recomputes nothing differently). Each
partition's row counts (one small row per partition and group) give the offset at which it starts; a
row's position is that offset plus its index inside the partition, read from
``monotonically_increasing_id``. Only the per-partition counts reach the driver.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root, partitions_for


def dense_positions(df: DataFrame, order: list[str], group: list[str] | None = None,
                    name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (within ``group`` when given).

    Ties in ``order`` are broken by the range partitioning and the sort, so give a total order when
    positions must be reproducible across runs. Pass ``partitions`` when ``df`` holds a shuffle: counting
    its partitions would run it.
    """
    group = group or []
    keys = group + order
    checkpoint_root(df.sparkSession)
    n = partitions or partitions_for(df)
    pinned = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = (pinned.groupBy("_pid", *group)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
              .orderBy(*group, "_pid").collect())
    starts = []
    for gkey, rows in groupby(counts, key=lambda r: tuple(r[g] for g in group)):
        running = 0
        for r in rows:
            starts.append((r["_pid"], *gkey, running, r["_first"]))
            running += r["_n"]
    types = dict(pinned.dtypes)
    schema = ", ".join(["_pid INT"] + [f"`{g}` {types[g]}" for g in group]
                       + ["_start BIGINT", "_first BIGINT"])
    offsets = df.sparkSession.createDataFrame(starts, schema)
    # One offsets row per partition and group: its size is bounded by the partition count, not by
    # the data, so broadcasting it leaves the rows where they are.
    joined = pinned.join(F.broadcast(offsets), ["_pid", *group], "left")
    pos = F.col("_start") + (F.col("_mid") - F.col("_first")) + 1
    return joined.withColumn(name, pos).drop("_pid", "_mid", "_start", "_first")


def round_robin(df: DataFrame, key: str, n: int, name: str = "bucket",
                partitions: int | None = None) -> DataFrame:
    """Spread distinct keys over ``n`` buckets so that bucket sizes differ by at most one.

    The bucket is the key's position in key order modulo ``n``. Keys must be distinct.
    """
    if not 1 <= n <= 127:
        raise ValueError("round-robin bucket count must lie in 1..127")
    ranked = dense_positions(df, [key], None, "_rank", partitions)
    return ranked.withColumn(name, ((F.col("_rank") - 1) % n).cast("int")).drop("_rank")
