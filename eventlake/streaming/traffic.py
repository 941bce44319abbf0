"""Hourly traffic totals per sensor over the flow topic, each record counted once however often it is delivered.

Each batch writes what it says about every row key, the latest sensor and bytes with the messages they came from, to
``<root>/records/batch_id=<id>``. Together with earlier batches that gives what a record counted with before and what
it counts with now. A delivery that changes neither adds nothing. One that does takes the record's earlier contribution
back and adds the new one, so totals don't depend on how the stream is cut into batches, and a late record counts in
its own hour however old it is.

The totals that a batch changed go to ``<root>/totals/batch_id=<id>``, from those of earlier batches. A repeated batch
starts from the same records and the same totals, and rewrites its own folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as E
from ..operators import records as R

GROUP = ["hour", "sensor"]
WHOLE_NUMBER = r"^-?[0-9]+\z"


def record_writes(messages: DataFrame) -> DataFrame:
    """``row_key, at, sensor, bytes`` of every carried record with a dated key.

    ``at`` sorts like the order in which messages are applied: time, topic, partition, offset, place in the message.
    """
    parsed = E.parse_messages(messages, [*E.MESSAGE_KEYS, "timestamp"])
    cells = R.with_stored_fields(R.valid_records(parsed)).where(F.startswith("row_key", F.lit("20")))
    numbers = [F.lpad(F.col(c).cast("string"), 19, "0") for c in ("partition", "offset", "pos")]
    at = F.concat(F.lpad(F.unix_micros("timestamp").cast("string"), 19, "0"), "topic", F.lit("\0"), *numbers)
    return cells.select("row_key", at.alias("at"), F.col("stored")["sensor"].alias("sensor"),
                        F.col("stored")["bytes"].alias("bytes"))


def counted_bytes(text: Column) -> Column:
    """The number that a bytes cell adds: 0 unless it is a whole number of 64 bits."""
    return F.coalesce(F.when(F.regexp_like(text, F.lit(WHOLE_NUMBER)), text.try_cast("bigint")), F.lit(0).cast("bigint"))


def latest_cells(writes: DataFrame) -> DataFrame:
    """``row_key`` with its latest ``sensor`` and ``bytes``, each as ``struct<at, value>``; NULL if never written."""
    def latest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("at", F.col(name).alias("value")))).alias(name)

    return writes.groupBy("row_key").agg(latest("sensor"), latest("bytes"))


def contribution_changes(records: DataFrame, batch_id: int) -> DataFrame:
    """``hour, sensor, sign, bytes``: the contributions that a batch takes back (sign -1) and adds (sign 1).

    Of earlier batches, only the stretch of keys that the batch falls on is read, and only its own keys are grouped.
    """
    new = records.where(F.col("batch_id") == batch_id)
    first, last = new.agg(F.min("row_key"), F.max("row_key")).first()
    earlier = records.where((F.col("batch_id") < batch_id) & F.col("row_key").between(first, last)) \
        .join(new.select("row_key"), "row_key", "left_semi")

    def contribution(sign: int, counts: Column) -> Column:
        def cell(name: str) -> Column:
            return F.max(F.when(counts, F.col(name)))["value"]
        return F.struct(F.lit(sign).alias("sign"), cell("sensor").alias("sensor"), counted_bytes(cell("bytes")).alias("bytes"))

    is_old = F.col("batch_id") < batch_id
    merged = earlier.unionByName(new).groupBy("row_key").agg(
        F.bool_or(is_old).alias("known"), contribution(-1, is_old).alias("before"), contribution(1, F.lit(True)).alias("now"))
    same = F.col("before.sensor").eqNullSafe(F.col("now.sensor")) & (F.col("before.bytes") == F.col("now.bytes"))
    changes = F.when(~F.col("known"), F.array("now")).when(~same, F.array("before", "now"))
    return merged.select(F.substring("row_key", 1, 10).alias("hour"), F.inline(changes)).select(*GROUP, "sign", "bytes")


def _totals_writer(root: str):
    def write(messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        latest_cells(record_writes(messages)).sortWithinPartitions("row_key") \
            .write.mode("overwrite").parquet(f"{root}/records/batch_id={batch_id}")
        batch = contribution_changes(spark.read.parquet(f"{root}/records"), batch_id)
        amount = F.col("sign") * F.col("bytes").cast("decimal(38,0)")
        changed = batch.groupBy(*GROUP).agg(F.sum("sign").cast("bigint").alias("records"),
                                            F.sum(amount).cast("decimal(38,0)").alias("bytes"))
        try:
            earlier = _latest(spark.read.parquet(f"{root}/totals").where(F.col("batch_id") < batch_id))
            same = [F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")) for c in GROUP]
            changed = changed.alias("now").join(earlier.alias("before"), same, "left").select(
                *[f"now.{c}" for c in GROUP],
                *[(F.col(f"now.{c}") + F.coalesce(f"before.{c}", F.lit(0))).cast(t).alias(c)
                  for c, t in (("records", "bigint"), ("bytes", "decimal(38,0)"))])
        except AnalysisException:
            pass  # the first batch: there are no totals yet
        changed.write.mode("overwrite").parquet(f"{root}/totals/batch_id={batch_id}")
    return write


def _latest(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*GROUP).agg(F.max_by(F.struct("records", "bytes"), "batch_id").alias("t")) \
        .select(*GROUP, "t.*")


def start_hourly_traffic(messages: DataFrame, root: str, trigger: dict | None = None):
    """Keep the totals of a stream of flow envelopes up to date below ``root``; returns the StreamingQuery."""
    return (messages.writeStream.foreachBatch(_totals_writer(root))
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """``hour, sensor, records, bytes`` as of the last finished batch. Groups that records have left are gone."""
    return _latest(spark.read.parquet(f"{root}/totals")).where("records > 0")
