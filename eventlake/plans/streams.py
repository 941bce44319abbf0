"""Streaming jobs over the flow topic and the text topic.

Each job reads its topic as a stream and runs until what is available has been processed
(``availableNow``), which is how a catch-up run or a scheduled job behaves; long-running deployments
pass a processing-time trigger to the ``start_*`` functions instead. Results are read back from what
the streams wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregate as A
from ..operators import envelopes as E
from ..operators import records as R
from ..operators import table as T
from ..session import new_work_path
from ..sources import topics as TP
from ..sources.tables import read_table, table_path
from ..streaming import archive as AR
from ..streaming import counts as C
from ..streaming import ingest as I
from ..streaming import traffic as TR
from . import families as FAM
from .flows import flagship_query

NOW = {"availableNow": True}
CHANGELOG_TOPIC = "word-counts"
CHANGELOG_PARTITIONS = 3
PREVIEW_MESSAGES = 100


def _topic(data_dir: str, name: str) -> str:
    return table_path(data_dir, name)


def ingest_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hash-salted table after streaming every envelope of the flow topic into it."""
    rows = I.ingested_table(spark, _topic(data_dir, "flow_messages"), "value", "hash")
    return T.cells_view(rows).select(*T.CELL_COLUMNS)


def ingest_flow_stream_modulo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second set-up: family ``v``, salted by time modulo 4."""
    rows = I.ingested_table(spark, _topic(data_dir, "flow_messages"), "v", "modulo")
    return T.cells_view(rows).select(*T.CELL_COLUMNS)


def compact_ingested_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into per-batch puts, then rewrite them as one merged, key-sorted table."""
    root = new_work_path(spark, "ingest-compact")
    I.run_ingest(spark, _topic(data_dir, "flow_messages"), root)
    I.compact(spark, root)
    return T.cells_view(I.current_table(spark, root)).select(*T.CELL_COLUMNS)


def stream_flagship_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample filtered range query over the table the streaming ingest writes."""
    return flagship_query(I.ingested_table(spark, _topic(data_dir, "flow_messages")))


def stream_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of carried records per destination city (JSON text of ``dst.city``)."""
    root = new_work_path(spark, "city-counts")
    msgs = I.topic_source(spark, _topic(data_dir, "flow_messages"))
    msgs = msgs.repartition(spark.sparkContext.defaultParallelism, "topic", "partition", "offset")
    elems = E.unpack(msgs).filter("is_object").withColumnRenamed("record", "line")
    parsed = R.parse_lines(elems).filter(F.col("status").isin(*A.OBJECT_STATUSES))
    key, exists = R.nested_json_key("dst", "city")
    counts = parsed.filter(exists).groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    C.start_updates(counts, root, NOW).awaitTermination()
    return C.latest_totals(spark, root, ["key"])


def stream_traffic_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per hour and sensor of the flow topic, each record counted once with its latest cells."""
    root = new_work_path(spark, "hourly-traffic")
    messages = I.topic_source(spark, _topic(data_dir, "flow_messages"))
    messages = messages.repartition(spark.sparkContext.defaultParallelism, "topic", "partition", "offset")
    TR.start_hourly_traffic(messages, root, NOW).awaitTermination()
    return TR.hourly_traffic(spark, root)


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per lower-cased word of the text topic, kept in streaming state."""
    root = new_work_path(spark, "running-words")
    lines = I.topic_source(spark, _topic(data_dir, "text_log"))
    C.start_updates(C.running_word_counts(lines), root, NOW).awaitTermination()
    return C.latest_totals(spark, root, ["word"])


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a running word total, published to a changelog topic and read back."""
    root = new_work_path(spark, "word-changelog")
    lines = I.topic_source(spark, _topic(data_dir, "text_log"))
    C.start_updates(C.running_word_counts(lines), root, NOW).awaitTermination()
    updates = C.changelog(spark, root)
    msgs = (updates.select(F.col("word").alias("key"), F.col("n").cast("string").alias("value"),
                           "batch_id", "word")
            .withColumn("topic", F.lit(CHANGELOG_TOPIC))
            .withColumn("partition", TP.partition_for_key(F.col("key"), CHANGELOG_PARTITIONS))
            .withColumn("timestamp", F.current_timestamp()))
    out = f"{root}/topic"
    TP.write_topic(spark, TP.assign_offsets(msgs, ["batch_id", "word"]), out)
    return spark.read.parquet(out).select(*TP.MESSAGE_COLUMNS)


def stream_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per one-second interval of the text topic's message time."""
    root = new_work_path(spark, "second-words")
    lines = I.topic_source(spark, _topic(data_dir, "text_log"))
    C.start_second_counts(lines, root, NOW).awaitTermination()
    return C.second_counts(spark, root)


def _preview_writer(root: str, n: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        first = I.spread_batch(batch.orderBy("topic", "partition", "offset").limit(n))
        elems = E.unpack(first).filter("is_object").withColumnRenamed("record", "line")
        parsed = R.parse_lines(elems).filter(F.col("status").isin(*A.OBJECT_STATUSES))
        fields = R.fields_as_json(parsed, E.MESSAGE_KEYS + ["pos"])
        fields.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{root}/preview/batch_id={batch_id}")
    return write


def stream_preview_fields(spark: SparkSession, data_dir: str, n: int = PREVIEW_MESSAGES) -> DataFrame:
    """Every field of the records in the first ``n`` messages of each micro-batch."""
    root = new_work_path(spark, "preview")
    msgs = I.topic_source(spark, _topic(data_dir, "flow_messages"))
    (msgs.writeStream.foreachBatch(_preview_writer(root, n))
     .option("checkpointLocation", f"{root}/checkpoint").trigger(**NOW).start().awaitTermination())
    return spark.read.parquet(f"{root}/preview").select(
        "batch_id", *E.MESSAGE_KEYS, "pos", "field", "json")


FIRST_SEEN = ["timestamp", *E.MESSAGE_KEYS, "pos"]


def _families_writer(root: str, declared: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = R.valid_records(E.parse_messages(I.spread_batch(batch), E.MESSAGE_KEYS + ["timestamp"]))
        names = records.select(*FIRST_SEEN, F.explode(F.map_keys("_fields")).alias("field"))
        found = names.groupBy(F.lower("field").alias("family")).agg(
            F.min("field").alias("spelling"), F.min(F.struct(*FIRST_SEEN, "field")).alias("first"))
        known = declared.select(F.lower("family").alias("family")).distinct()
        found.join(known, "family", "left_anti").write.mode("overwrite") \
            .parquet(f"{root}/seen/batch_id={batch_id}")
        seen = spark.read.parquet(f"{root}/seen")
        earlier = seen.filter(F.col("batch_id") < batch_id).select("family").distinct()
        (seen.filter(F.col("batch_id") == batch_id).join(earlier, "family", "left_anti")
         .select("family", "first.*").write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}"))
    return write


def watch_families(messages: DataFrame, declared: DataFrame, root: str, trigger: dict):
    """Start a stream that looks for record fields that no family in ``declared`` names, ignoring case.

    Each batch writes the new names it saw to ``root/seen`` and, to ``root/alerts``, those that no earlier
    batch saw. A repeated batch rewrites its own folders, so a name is alerted once across restarts.
    """
    return (messages.writeStream.foreachBatch(_families_writer(root, declared))
            .option("checkpointLocation", f"{root}/checkpoint").trigger(**trigger).start())


def first_records(spark: SparkSession, root: str) -> DataFrame:
    """Each new name with the earliest record that has it, whichever batch brought that record."""
    seen = spark.read.parquet(f"{root}/seen")
    return seen.groupBy("family").agg(F.min("first").alias("first")).select(
        "family", "first.field", *[f"first.{c}" for c in (*E.MESSAGE_KEYS, "pos", "timestamp")])


def _watched(spark: SparkSession, data_dir: str) -> str:
    root = new_work_path(spark, "new-families")
    declared = read_table(spark, data_dir, "known_families").filter(F.col("table_name") == FAM.WIDE_TABLE)
    watch_families(I.topic_source(spark, _topic(data_dir, "flow_messages")), declared, root, NOW) \
        .awaitTermination()
    return root


def stream_new_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names on the envelope topic that the per-field table has not declared, in their smallest spelling."""
    seen = spark.read.parquet(f"{_watched(spark, data_dir)}/seen")
    return seen.groupBy("family").agg(F.min("spelling").alias("spelling")).select(F.col("spelling").alias("family"))


def new_family_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared fields of the envelope topic, each with the record that first brought it."""
    return first_records(spark, _watched(spark, data_dir))


def ingest_from_saved_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new table of the flow messages that the loader group had not read when it last saved its positions.

    The saved positions are copied first, and the reached ones appended to the copy.
    """
    root = new_work_path(spark, "ingest-unread")
    read_table(spark, data_dir, "saved_offsets").write.parquet(f"{root}/positions")
    I.ingest_unread(spark, _topic(data_dir, "flow_messages"), f"{root}/positions", root)
    return T.cells_view(I.current_table(spark, root)).select(*T.CELL_COLUMNS)


def archive_flow_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the flow topic, archived as JSON-lines files by day, to rebuild the table from later."""
    root = new_work_path(spark, "flow-archive")
    AR.start_archive(I.topic_source(spark, _topic(data_dir, "flow_messages")), root, NOW).awaitTermination()
    return AR.archived_records(spark, root)
