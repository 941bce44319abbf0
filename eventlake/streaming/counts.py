"""Streaming counts: per-second word counts, running totals with state, and the changelog they emit.

Running totals are streaming aggregations in ``update`` mode: each micro-batch emits the keys whose
count changed, and the state store keeps the totals across batches and restarts (the checkpoint holds
both the source offsets and the state). Emitted updates are written to ``<root>/updates/batch_id=<id>``;
a replayed batch rewrites its own folder. The RocksDB state store suits large key sets
(``spark.sql.streaming.stateStore.providerClass``); set the shuffle partition count before the first
checkpoint, since the state is partitioned by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregate as A

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to disk) for queries started afterwards.

    Suits running totals over a large, never-expiring key set such as a vocabulary.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _update_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{root}/updates/batch_id={batch_id}")
    return write


def start_updates(agg: DataFrame, root: str, trigger: dict | None = None):
    """Run a streaming aggregation in update mode, writing each batch's changed rows."""
    trigger = trigger or {"processingTime": "1 second"}
    return (agg.writeStream.outputMode("update").foreachBatch(_update_writer(root))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start())


def latest_totals(spark: SparkSession, root: str, keys: list[str], value: str = "n") -> DataFrame:
    """The final total per key: the value from the latest update that changed it."""
    ups = spark.read.parquet(f"{root}/updates")
    return ups.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every emitted update with its batch id, in emission order."""
    return spark.read.parquet(f"{root}/updates")


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming total per lower-cased single-space token of the non-null ``value`` lines."""
    toks = lines.filter(F.col("value").isNotNull()).select(
        F.explode(A.space_tokens(A.lower_full(F.col("value")))).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _second_counts_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = (batch.filter(F.col("value").isNotNull())
                  .select(F.date_trunc("second", "timestamp").alias("batch_start"),
                          F.explode(A.space_tokens(F.col("value"))).alias("word"))
                  .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n")))
        counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{root}/counts/batch_id={batch_id}")
    return write


def start_second_counts(lines: DataFrame, root: str, trigger: dict | None = None):
    """Word counts per one-second interval of the message time; no state between micro-batches.

    Each micro-batch counts its own lines; an interval that spans two micro-batches is completed by
    adding their rows (:func:`second_counts`).
    """
    trigger = trigger or {"processingTime": "1 second"}
    return (lines.writeStream.foreachBatch(_second_counts_writer(root))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start())


def second_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = spark.read.parquet(f"{root}/counts")
    return counts.groupBy("batch_start", "word").agg(F.sum("n").alias("n"))
