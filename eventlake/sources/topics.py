"""File-backed topics: Parquet folders of ``key, value, topic, partition, offset, timestamp`` messages.

A topic here has the shape Kafka gives Spark, so the same transforms run on a Kafka source when its
connector is on the classpath (``spark.read.format("kafka")`` with ``assign`` / ``startingOffsets`` /
``endingOffsets``). This module provides the bounded reads, saved consumer positions and an appending
writer for the Parquet form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.positions import dense_positions

MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset"]
PARTITION_KEYS = ["topic", "partition"]


def read_offset_ranges(messages: DataFrame, ranges: list[tuple[str, int, int, int]]) -> DataFrame:
    """Messages in any of the half-open ranges ``(topic, partition, from, until)``.

    The ranges become one disjunction of column predicates, which Parquet receives as pushed filters.
    """
    if not ranges:
        return messages.limit(0)
    conds = [(F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") >= lo)
             & (F.col("offset") < hi) for t, p, lo, hi in ranges]
    return messages.filter(reduce(lambda a, b: a | b, conds))


def latest_positions(saved: DataFrame, group_id: str) -> DataFrame:
    """A consumer group's position per (topic, partition): its latest commit's ``next_offset``.

    The latest commit has the largest ``committed_at``; ties go to the larger offset.
    """
    mine = saved.filter(F.col("group_id") == group_id)
    return mine.groupBy(*PARTITION_KEYS).agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("start"))


def unread(messages: DataFrame, saved: DataFrame, group_id: str) -> DataFrame:
    """Messages (a table or a stream) that a restarted consumer of ``group_id`` must still process.

    Each partition starts at the group's saved position, or at its earliest offset without one. The
    positions hold one row per topic partition, so the join needs no shuffle of the messages when
    Spark broadcasts them.
    """
    starts = latest_positions(saved, group_id)
    joined = messages.join(starts, PARTITION_KEYS, "left")
    return joined.filter(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start")


def resume(messages: DataFrame, saved: DataFrame, group_id: str) -> DataFrame:
    """:func:`unread` messages without their timestamp."""
    return unread(messages, saved, group_id).select("topic", "partition", "offset", "key", "value")


def consumer_lag(messages: DataFrame, saved: DataFrame) -> DataFrame:
    """How far each consumer group lies behind in every partition of the topics that it has commits for.

    Returns ``group_id, topic, partition``, the saved ``position`` (null without a commit), ``end_offset`` (null
    without messages), ``unread`` messages and the time of the ``oldest_unread``. Offsets may have gaps, so
    messages are counted. That takes one pass for all groups: a partition's messages are counted between one
    saved position and the next, and each group adds up the counts from its own position on.
    """
    positions = saved.groupBy("group_id", *PARTITION_KEYS).agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("position"))
    marks = positions.groupBy(*PARTITION_KEYS).agg(F.collect_set("position").alias("marks"))
    after = F.array_max(F.filter("marks", lambda m: m <= F.col("offset")))
    spans = (messages.select(*PARTITION_KEYS, "offset", "timestamp").join(marks, PARTITION_KEYS, "left")
             .groupBy(*PARTITION_KEYS, after.alias("after"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("last"), F.min("timestamp").alias("oldest")))
    arrived = spans.groupBy(*PARTITION_KEYS).agg((F.max("last") + 1).alias("end_offset"),
                                                 F.collect_list(F.struct("after", "n", "oldest")).alias("spans"))
    readers = positions.select("group_id", "topic").distinct()
    both = arrived.join(readers, "topic").join(positions, ["group_id", *PARTITION_KEYS], "full")
    left = F.filter("spans", lambda s: F.col("position").isNull() | (s["after"] >= F.col("position")))
    return both.withColumn("left", F.coalesce(left, F.array())).select(
        "group_id", *PARTITION_KEYS, "position", "end_offset",
        F.aggregate("left", F.lit(0).cast("bigint"), lambda n, s: n + s["n"]).alias("unread"),
        F.array_min(F.transform("left", lambda s: s["oldest"])).alias("oldest_unread"))


def commit_positions(messages: DataFrame, group_id: str) -> DataFrame:
    """Positions to commit after every message has been processed: the largest offset plus one."""
    return messages.groupBy(*PARTITION_KEYS).agg((F.max("offset") + 1).alias("next_offset")) \
        .select(F.lit(group_id).alias("group_id"), *PARTITION_KEYS, "next_offset")


def partition_for_key(key, partitions: int):
    """Topic partition of a message key: a hash of the key modulo the partition count."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def assign_offsets(messages: DataFrame, order: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Number messages per (topic, partition) in ``order``: 0, 1, 2, ... after the current maximum."""
    ranked = dense_positions(messages, order, PARTITION_KEYS, "_n")
    base = F.lit(-1).cast("bigint")
    if existing is not None:
        tops = existing.groupBy(*PARTITION_KEYS).agg(F.max("offset").alias("_top"))
        ranked = ranked.join(tops, PARTITION_KEYS, "left")
        base = F.coalesce(F.col("_top"), base)
    out = ranked.withColumn("offset", base + F.col("_n"))
    return out.drop("_n", "_top") if existing is not None else out.drop("_n")


def write_topic(spark: SparkSession, messages: DataFrame, path: str) -> None:
    """Append messages to a file-backed topic; with Kafka, ``write.format("kafka")`` takes their place.

    Kafka writes use ``kafka.acks=all`` so that every in-sync replica acknowledges a message.
    """
    messages.select(*MESSAGE_COLUMNS, "timestamp").write.mode("append").parquet(path)


KAFKA_WRITE_OPTIONS = {"kafka.acks": "all"}


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key``/``value`` messages to Kafka, acknowledged by all in-sync replicas.

    Needs Spark's Kafka connector on the classpath.
    """
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
     .options(**KAFKA_WRITE_OPTIONS).save())


# SQL (DuckDB) stating the expected results over the raw topic tables, to check the jobs above.

# Messages of partitions 0 and 1 of flow-events with offsets in [0, 100).
FIRST_HUNDRED_OFFSETS_SQL = """
SELECT key, value, topic, "partition", "offset" FROM flow_messages
WHERE topic = 'flow-events' AND "partition" IN (0, 1) AND "offset" >= 0 AND "offset" < 100
"""

# Messages at or after the flow-loader group's latest saved position.
LOADER_BACKLOG_SQL = """
WITH pos AS (
  SELECT topic, "partition", next_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY committed_at DESC, next_offset DESC) AS rn
    FROM saved_offsets WHERE group_id = 'flow-loader') WHERE rn = 1)
SELECT m.topic, m."partition", m."offset", m.key, m.value
FROM flow_messages m LEFT JOIN pos p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE p.next_offset IS NULL OR m."offset" >= p.next_offset
"""

# The flow-loader group's positions after consuming every message.
LOADER_COMMITS_SQL = """
SELECT 'flow-loader' AS group_id, topic, "partition", max("offset") + 1 AS next_offset
FROM flow_messages GROUP BY topic, "partition"
"""

# How far each consumer group lies behind in every partition of its topics.
CONSUMER_LAG_SQL = """
WITH messages AS (
  SELECT topic, "partition", "offset", timestamp FROM flow_messages
  UNION ALL SELECT topic, "partition", "offset", timestamp FROM text_log),
pos AS (
  SELECT group_id, topic, "partition", next_offset AS position FROM saved_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, next_offset DESC) = 1),
wanted AS (
  SELECT DISTINCT p.group_id, m.topic, m."partition" FROM messages m JOIN pos p ON p.topic = m.topic
  UNION SELECT group_id, topic, "partition" FROM pos)
SELECT w.group_id, w.topic, w."partition", any_value(p.position) AS position, max(m."offset") + 1 AS end_offset,
       count(m."offset") FILTER (p.position IS NULL OR m."offset" >= p.position) AS unread,
       min(m.timestamp) FILTER (p.position IS NULL OR m."offset" >= p.position) AS oldest_unread
FROM wanted w
LEFT JOIN pos p ON p.group_id = w.group_id AND p.topic = w.topic AND p."partition" = w."partition"
LEFT JOIN messages m ON m.topic = w.topic AND m."partition" = w."partition"
GROUP BY w.group_id, w.topic, w."partition"
"""


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting: str = "earliest") -> DataFrame:
    """Subscribe to Kafka topics as a stream of messages with string key and value.

    ``starting`` is ``earliest``, ``latest`` or a JSON map of per-partition offsets (for example saved
    positions from :func:`latest_positions`). Needs Spark's Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting).load())
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                      "partition", "offset", "timestamp")


def kafka_offset_ranges(spark: SparkSession, bootstrap_servers: str,
                        ranges: list[tuple[str, int, int, int]]) -> DataFrame:
    """Bounded batch read of Kafka offset ranges ``(topic, partition, from, until)``."""
    import json
    assign = {}
    start: dict = {}
    end: dict = {}
    for t, p, lo, hi in ranges:
        assign.setdefault(t, []).append(p)
        start.setdefault(t, {})[str(p)] = lo
        end.setdefault(t, {})[str(p)] = hi
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("assign", json.dumps(assign)).option("startingOffsets", json.dumps(start))
           .option("endingOffsets", json.dumps(end)).load())
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                      "partition", "offset", "timestamp")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket server as a stream (``value`` column), for demonstrations only."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load() \
        .withColumn("timestamp", F.current_timestamp())


def starting_offsets_json(saved: DataFrame, group_id: str) -> str:
    """Kafka ``startingOffsets`` JSON that resumes ``group_id`` at its latest saved positions.

    Collects one row per topic partition of the group, which is bounded by the topics' partition count.
    """
    import json
    out: dict = {}
    for r in latest_positions(saved, group_id).collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start"])
    return json.dumps(out, sort_keys=True)
