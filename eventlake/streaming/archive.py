"""Archiving a topic of flow envelopes as JSON-lines files by day, and rebuilding the keyed table from them.

Each micro-batch writes its records to ``<root>/records/day=<day>/batch_id=<id>``, where the day is the UTC date of
the message, and the messages that carry no records to ``<root>/quarantine/batch_id=<id>``. A batch that is run again
after a stop has the same messages, so it replaces its own folders: no line is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K
from ..operators import envelopes as E
from ..operators import records as R
from ..operators import table as T
from . import ingest as I

LINE_SCHEMA = "topic string, partition int, offset bigint, pos int, timestamp timestamp, line string"
ARCHIVE_COLUMNS = ["day", "topic", "partition", "offset", "pos", "timestamp", "line"]
# Message times have microseconds, which the default format cuts off.
TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        message = [*E.MESSAGE_KEYS, "timestamp"]
        parsed = E.parse_envelopes(I.spread_batch(batch)).select(*message, "value", "env_status", "elements").persist()
        try:
            day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).cast("string")
            (parsed.select(*message, F.explode("elements").alias("e")).where("e.is_object")
             .select(day.alias("day"), F.lit(batch_id).alias("batch_id"), *E.MESSAGE_KEYS, "e.pos", "timestamp",
                     F.col("e.record").alias("line"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**TIME_FORMAT)
             .partitionBy("day", "batch_id").json(f"{root}/records"))
            (parsed.where(F.col("env_status") != R.OK)
             .select(*message, "value", F.col("env_status").alias("reason"))
             .write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}"))
        finally:
            parsed.unpersist()
    return write


def start_archive(messages: DataFrame, root: str, trigger: dict):
    """Start the archiving stream over ``messages``; returns the StreamingQuery."""
    return (messages.writeStream.foreachBatch(_batch_writer(root))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start())


def archived_records(spark: SparkSession, root: str) -> DataFrame:
    """Every archived record as compact JSON, with its message's day, position and time."""
    return (spark.read.schema(f"{LINE_SCHEMA}, day string, batch_id bigint").options(**TIME_FORMAT)
            .json(f"{root}/records").select(*ARCHIVE_COLUMNS))


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that could not be unpacked, with their value and the reason."""
    return spark.read.parquet(f"{root}/quarantine").drop("batch_id")


def rebuilt_table(archive: DataFrame, family: str = "value", buckets: int = 10) -> DataFrame:
    """Rows of the keyed table that the ingest made of the archived messages."""
    keyed = R.valid_records(R.with_stored_fields(R.parse_lines(archive))) \
        .withColumn("bucket", K.hash_bucket("row_key", buckets))
    writes = R.record_cells(keyed, ["row_key", "bucket", *I.ORDER]).withColumn("family", F.lit(family))
    order = F.struct(*I.ORDER)
    return T.assemble_rows(T.merge_cells(writes, order, order, ["bucket"]), with_versions=True, carry=["bucket"])
