"""Streaming ingest of topic envelopes into the keyed table, and compaction of what it wrote.

Each micro-batch unpacks envelopes, validates and keys the records, and writes their cells as *puts* to
``<root>/puts/batch_id=<id>``, overwriting that folder. Spark's checkpoint records the batch's offsets;
after a stop, a batch that did not commit is re-run with the same id and the same messages, so its
folder is rewritten with the same puts: nothing is lost or doubled. Late records are written at their
own key; there is no lateness cut-off and hence no watermark.

The table is the merge of all puts, a later write winning, where later means the larger message
(timestamp, topic, partition, offset) and then the larger position inside the envelope.
:func:`compact` merges new puts into the days of a key-sorted table that they fall on, and then points readers at them.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from ..functions import keys as K
from ..operators import envelopes as E
from ..operators import records as R
from ..operators import table as T
from ..session import new_work_path, partitions_for
from ..sources import topics as TP
from ..sources.tables import files_version, stored_files

ORDER = ["timestamp", "topic", "partition", "offset", "pos"]
# Cells that queries over the ingested table test; compaction stores them as top-level columns too.
HOT_QUALIFIERS = ("type", "threat_level", "dst", "proto", "url")


def keyed_batch(messages: DataFrame, salt: str = "hash", modulo_buckets: int = 4, hash_buckets: int = 10) -> DataFrame:
    """What an ingest needs of a batch's records: order, ``status``, ``row_key``, ``bucket`` and ``stored`` cells.

    The modulo salt rejects records without a numeric time part as ``bad_time``.
    """
    if salt not in DEFAULT_TRIGGERS:
        raise ValueError(f"unknown salt {salt!r}")
    parsed = R.with_stored_fields(E.parse_messages(messages, E.MESSAGE_KEYS + ["timestamp"]))
    salted = (R.salt_by_time(parsed, modulo_buckets) if salt == "modulo"
              else parsed.withColumn("bucket", K.hash_bucket("row_key", hash_buckets)))
    return salted.select(*ORDER, "status", "row_key", "stored", "bucket")


def spread_batch(batch: DataFrame) -> DataFrame:
    """Spread a micro-batch over all slots when its source gave fewer partitions (parsing is CPU-bound).

    Messages are hashed on (topic, partition, offset), so a replayed batch is spread the same way.
    """
    slots = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() >= slots:
        return batch
    return batch.repartition(slots, "topic", "partition", "offset")


def _batch_writer(root: str, family: str, salt: str, group_id: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Parsed once; puts, rejects and positions all come from the kept result.
        parsed = keyed_batch(spread_batch(batch), salt).persist()
        try:
            puts = R.record_cells(R.valid_records(parsed), ["row_key", "bucket", *ORDER]).withColumn("family", F.lit(family))
            puts.write.mode("overwrite").parquet(f"{root}/puts/batch_id={batch_id}")
            R.rejects(parsed, E.MESSAGE_KEYS + ["pos"]).write.mode("overwrite") \
                .parquet(f"{root}/rejects/batch_id={batch_id}")
            # Positions are committed only once the batch's puts are safely written.
            TP.commit_positions(parsed, group_id).withColumn("committed_at", F.current_timestamp()) \
                .write.mode("overwrite").parquet(f"{root}/commits/batch_id={batch_id}")
        finally:
            parsed.unpersist()
    return write


DEFAULT_TRIGGERS = {"hash": {"processingTime": "500 milliseconds"},
                    "modulo": {"processingTime": "1 second"}}
LOADER_GROUP = "flow-loader"


def start_ingest(spark: SparkSession, messages: DataFrame, root: str, family: str = "value",
                 salt: str = "hash", trigger: dict | None = None, group_id: str = LOADER_GROUP):
    """Start the ingest stream from a streaming ``messages`` DataFrame; returns the StreamingQuery.

    ``trigger`` defaults to micro-batches every 500 ms (hash salt) or 1 s (modulo salt); pass
    ``{"availableNow": True}`` to process what is available and stop. After each batch's puts are
    written, the consumer positions of ``group_id`` are appended under ``<root>/commits``.
    """
    trigger = trigger or DEFAULT_TRIGGERS[salt]
    return (messages.writeStream.foreachBatch(_batch_writer(root, family, salt, group_id))
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(**trigger).start())


def key_span(key: str = "row_key") -> Column:
    """The stretch of time that a row's key lies in, about a day, by which :func:`compact` stores rows.

    That is the date, or the first five digits of a time counted in seconds or milliseconds. Keys that start with
    neither share one span.
    """
    digits = F.regexp_extract(key, f"^({K.SCALAR_TS_PREFIX}[0-9]{{5}}|[0-9]{{8}})", 0)
    return F.when(digits == "", F.lit("other")).otherwise(digits)


def merged_rows(writes: DataFrame, base: DataFrame | None, ranges: int) -> DataFrame:
    """Rows of the table from cell ``writes``, the latest one winning, dealt into ``ranges`` ranges of their keys.

    The cells of ``base``, rows stored earlier, compete with the order they won with, kept as each cell's version.
    """
    cell = ["row_key", "bucket", "family", "qualifier", "value"]
    writes = writes.select(*cell, F.struct(*ORDER).alias("version"))
    if base is not None:
        writes = T.cells_view(base).select(*cell, "version").unionByName(writes)
    merged = T.merge_cells(writes, F.col("version"), keep_version=F.col("version"), carry=["bucket"])
    return T.assemble_rows(merged.repartitionByRange(ranges, "row_key"), with_versions=True, carry=["bucket"])


def _latest_pointer(spark: SparkSession, root: str):
    try:
        rows = (spark.read.parquet(f"{root}/current").orderBy(F.col("created_ms").desc(), "compaction")
                .limit(1).collect())
    except AnalysisException:
        return None
    return rows[0] if rows else None


def _stored_rows(spark: SparkSession, root: str, schema: str, spans: dict[str, str]) -> DataFrame:
    """The rows of some ``spans``, each given with the compaction that wrote it last."""
    kind = StructType.fromJson(json.loads(schema))
    if not spans:
        return spark.createDataFrame([], kind)
    folders = [f"{root}/tables/compaction={c}/span={s}" for s, c in sorted(spans.items())]
    return spark.read.schema(kind).option("basePath", f"{root}/tables").parquet(*folders).select(*kind.names)


def compact(spark: SparkSession, root: str) -> str:
    """Merge the puts written since the last compaction into the key-sorted table; returns the compaction's name.

    Rows are stored by :func:`key_span`. Only spans with new puts are read, merged and written again, to a fresh
    folder; all others keep their files. So the work grows with the new puts and the days they fall on, not with
    the table. The list that names each span's folder is appended once the write has committed, so readers never
    see half of a compaction. Folders that no span needs any more stay until an operator removes them.
    """
    puts = spark.read.parquet(f"{root}/puts")
    last_batch = puts.agg(F.max("batch_id")).collect()[0][0]
    pointer = _latest_pointer(spark, root)
    if pointer is not None:
        if pointer["last_batch"] == last_batch:
            return pointer["compaction"]
        if pointer["last_batch"] is not None:  # null if no batch had a record
            puts = puts.filter(F.col("batch_id") > pointer["last_batch"])
    puts = puts.filter(F.col("value").isNotNull())
    spans = pointer["spans"] if pointer is not None else {}
    written = {r["span"]: r["family"] for r in puts.groupBy(key_span().alias("span")).agg(
        F.first("family").alias("family")).collect()}
    old = {s: c for s, c in spans.items() if s in written}
    base = _stored_rows(spark, root, pointer["schema"], old) if old else None
    ranges = max(partitions_for(df) for df in (puts, base) if df is not None)
    rows = merged_rows(puts, base, ranges)
    if written:
        rows = T.with_hot_cells(rows, [(min(written.values()), q) for q in HOT_QUALIFIERS])
    created = int(time.time() * 1000)
    name = f"{created}-{uuid.uuid4().hex[:8]}"
    if written:
        (rows.withColumn("span", key_span()).sortWithinPartitions("span", "bucket", "row_key")
         .write.partitionBy("span").parquet(f"{root}/tables/compaction={name}"))
    schema = rows.schema.json() if written or pointer is None else pointer["schema"]
    spark.createDataFrame([(name, created, last_batch, schema, spans | dict.fromkeys(written, name))],
                          "compaction string, created_ms bigint, last_batch bigint, schema string, spans map<string,string>") \
        .write.mode("append").parquet(f"{root}/current")
    return name


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The table under ``root`` as the latest compaction left it."""
    pointer = _latest_pointer(spark, root)
    if pointer is None:
        raise FileNotFoundError(f"no compacted table under {root}")
    return _stored_rows(spark, root, pointer["schema"], pointer["spans"])


def committed_positions(spark: SparkSession, root: str) -> DataFrame:
    """The furthest committed position per (group, topic, partition) of an ingest.

    Files can hold a partition's messages out of order, so a later batch may end at a smaller offset.
    """
    commits = spark.read.parquet(f"{root}/commits")
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max("next_offset").alias("next_offset"))


def ingest_root(spark: SparkSession, topic_path: str, family: str = "value",
                salt: str = "hash") -> str:
    """Folder of the session's ingest of ``topic_path`` (running it once if needed)."""
    ingested_table(spark, topic_path, family, salt)
    return _BUILT[_ingest_key(spark, topic_path, family, salt)]


def stream_source(spark: SparkSession, folder: str, files: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """A file-backed topic read as a stream: the Parquet files of ``folder`` (matching ``files``)."""
    glob = {"pathGlobFilter": files} if files else {}
    schema = spark.read.options(**glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).options(**glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def topic_source(spark: SparkSession, topic_path: str) -> DataFrame:
    """Stream a topic given as a folder of Parquet files or as one file.

    It is a file if the only file listed there has the topic's own path.
    """
    files = [r["path"] for r in stored_files(spark, topic_path).select("path").take(2)]
    own = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", topic_path.rstrip("/"))
    if len(files) == 1 and files[0].endswith(own):
        folder, _, name = topic_path.rstrip("/").rpartition("/")
        return stream_source(spark, folder or ".", name)
    return stream_source(spark, topic_path)


def run_ingest(spark: SparkSession, topic_path: str, root: str, family: str = "value",
               salt: str = "hash") -> None:
    """Ingest everything available on the topic and stop (used for catch-up runs and tests)."""
    q = start_ingest(spark, topic_source(spark, topic_path), root, family, salt,
                     {"availableNow": True})
    q.awaitTermination()


def ingest_unread(spark: SparkSession, topic_path: str, positions_path: str, root: str, family: str = "value",
                  salt: str = "hash", group_id: str = LOADER_GROUP) -> None:
    """Ingest the messages that ``group_id`` has not read yet, and save how far it got.

    ``positions_path`` is a table of saved positions. The reached ones are appended to it once the table is
    written, so a run that fails before is repeated from the same start, and the next one goes on from there.
    """
    saved = spark.read.parquet(positions_path)
    unread = TP.unread(topic_source(spark, topic_path), saved, group_id)
    start_ingest(spark, unread, root, family, salt, {"availableNow": True}, group_id).awaitTermination()
    compact(spark, root)
    committed_positions(spark, root).withColumn("committed_at", F.current_timestamp()) \
        .write.mode("append").parquet(positions_path)


_BUILT: dict[tuple, str] = {}


def _ingest_key(spark: SparkSession, topic_path: str, family: str, salt: str) -> tuple:
    return spark.sparkContext.applicationId, files_version(spark, topic_path), family, salt


def ingested_table(spark: SparkSession, topic_path: str, family: str = "value",
                   salt: str = "hash") -> DataFrame:
    """Ingest the topic and return the compacted table; done again whenever the topic's files change."""
    key = _ingest_key(spark, topic_path, family, salt)
    if key not in _BUILT:
        root = new_work_path(spark, f"ingest-{salt}")
        run_ingest(spark, topic_path, root, family, salt)
        compact(spark, root)
        _BUILT[key] = root
    return current_table(spark, _BUILT[key])
