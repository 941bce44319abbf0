"""Jobs over the flow topic: envelopes, rejects, bounded reads, consumer positions and republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as E
from ..operators import records as R
from ..session import new_work_path
from ..sources import topics as TP
from ..sources.tables import read_table
from .flows import spread_for_parse

LOADER_GROUP = "flow-loader"
REPLAY_TOPIC = "flow-events-replay"
REPLAY_PARTITIONS = 6


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_for_parse(read_table(spark, data_dir, "flow_messages"))


def unpack_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record carried by every envelope, with its message and position."""
    return E.unpack_records(_messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and carried records that cannot be loaded, each with one reason."""
    return E.envelope_rejects(_messages(spark, data_dir))


def read_offset_ranges(spark: SparkSession, data_dir: str,
                       ranges=(("flow-events", 0, 0, 100), ("flow-events", 1, 0, 100))) -> DataFrame:
    """Messages of the given half-open offset ranges."""
    msgs = read_table(spark, data_dir, "flow_messages")
    return TP.read_offset_ranges(msgs, list(ranges)).select(*TP.MESSAGE_COLUMNS)


def resume_from_saved_offsets(spark: SparkSession, data_dir: str,
                              group_id: str = LOADER_GROUP) -> DataFrame:
    """Messages the loader group must still process after a restart from its saved positions."""
    return TP.resume(read_table(spark, data_dir, "flow_messages"),
                     read_table(spark, data_dir, "saved_offsets"), group_id)


def commit_positions(spark: SparkSession, data_dir: str, group_id: str = LOADER_GROUP) -> DataFrame:
    """Positions the loader group has committed once the ingest has written every message.

    The streaming ingest commits a batch's positions only after its puts are written; this reads
    the latest commit per topic partition after the whole topic has been ingested.
    """
    from ..sources.tables import table_path
    from ..streaming import ingest as I
    root = I.ingest_root(spark, table_path(data_dir, "flow_messages"))
    return I.committed_positions(spark, root).filter(F.col("group_id") == group_id) \
        .select("group_id", "topic", "partition", "next_offset")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every consumer group lies behind the messages of the flow and text topics."""
    messages = [read_table(spark, data_dir, t).select("topic", "partition", "offset", "timestamp")
                for t in ("flow_messages", "text_log")]
    return TP.consumer_lag(messages[0].unionByName(messages[1]), read_table(spark, data_dir, "saved_offsets"))


def publish_records(lines: DataFrame, topic: str, partitions: int,
                    existing: DataFrame | None = None) -> DataFrame:
    """Messages for every valid record line: key = id text, value = the line as read.

    The partition is a hash of the key; offsets are numbered per partition in line order, after the
    partition's current maximum in ``existing``.
    """
    recs = R.valid_records(R.parse_lines(lines)).select(
        "file_path", "line_no", F.col("id_text").alias("key"), F.col("line").alias("value"))
    msgs = recs.withColumn("topic", F.lit(topic)) \
        .withColumn("partition", TP.partition_for_key(F.col("key"), partitions)) \
        .withColumn("timestamp", F.current_timestamp())
    return TP.assign_offsets(msgs, ["file_path", "line_no"], existing)


def publish_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every valid flow record line to a new topic and read the topic back."""
    lines = spread_for_parse(read_table(spark, data_dir, "flow_lines"))
    path = new_work_path(spark, "topic-" + REPLAY_TOPIC)
    TP.write_topic(spark, publish_records(lines, REPLAY_TOPIC, REPLAY_PARTITIONS), path)
    return spark.read.parquet(path).select(*TP.MESSAGE_COLUMNS)
