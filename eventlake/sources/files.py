"""File sources: text lines with their file and line number, and whole files as bytes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_path


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per text line: ``file_path``, ``line_no`` (1-based) and ``line``.

    Reads a file, a folder or (with ``recursive``) a whole tree. Large files are read in splits by several
    tasks. The lines are first written to the shared folder, each with its split and its place there: numbers
    follow from the lines in the splits before, and a retried task can't cut the files differently. Lines end
    at ``\\n`` or ``\\r\\n``; a final one does not make an extra empty line, and an empty file has no lines.
    """
    work = new_work_path(spark, "lines")
    (spark.read.text(path, lineSep="\n", recursiveFileLookup=recursive)
     .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", r"\r\z", "").alias("line"))
     .write.parquet(f"{work}/lines"))
    lines = spark.read.parquet(f"{work}/lines")
    before = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # Written too, so that Spark knows its size and needn't move the lines while it is small.
    (lines.groupBy("file_path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
     .select("file_path", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
     .write.parquet(f"{work}/splits"))
    return (lines.join(spark.read.parquet(f"{work}/splits"), ["file_path", "split"])
            .select("file_path", (F.col("at") + F.col("shift")).alias("line_no"), "line"))


def read_whole_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """One row per file: ``path``, ``modification_time``, ``length`` and ``content``, never split.

    Spark's binary-file reader skips empty files and names starting with ``_`` or ``.``; :func:`read_every_file`
    keeps them.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
            .load(path).select("path", "modificationTime", "length", "content")
            .withColumnRenamed("modificationTime", "modification_time"))


def read_every_file(spark: SparkSession, path: str, recursive: bool = True,
                    filesystem: fs.FileSystem | None = None) -> DataFrame:
    """As :func:`read_whole_files`, but with empty files and those whose names start with ``_`` or ``.``.

    Tasks list the entries of the folder and then read the files, each whole. ``path`` is a local path or a URI that
    pyarrow knows (``hdfs://``, ``s3://``, ``gs://``). For other stores pass their ``filesystem``, and ``path`` as it
    names it. All executors must reach the folder.
    """
    prefix, root = "", path
    if filesystem is None and re.match(r"(?!file:)[A-Za-z][\w+.-]*://", path):
        filesystem, root = fs.FileSystem.from_uri(path)
        prefix = path.rstrip("/").removesuffix(root.rstrip("/"))
    elif filesystem is None:
        filesystem, prefix, root = fs.LocalFileSystem(), "file:", re.sub("^file:(//)?", "", path)

    def below(folder: str, recursive: bool) -> list[fs.FileInfo]:
        return filesystem.get_file_info(fs.FileSelector(folder, recursive=recursive))

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in filesystem.get_file_info(batch.column(0).to_pylist()):
                found = [entry] if entry.is_file else below(entry.path, True) if recursive else []
                yield pa.RecordBatch.from_pydict({"name": pa.array([f.path for f in found if f.is_file], pa.string())})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in filesystem.get_file_info(batch.column(0).to_pylist()):
                with filesystem.open_input_stream(file.path) as stream:
                    content = stream.read()
                yield pa.RecordBatch.from_pydict({
                    "path": [prefix + file.path], "modification_time": pa.array([file.mtime], pa.timestamp("us", "UTC")),
                    "length": pa.array([len(content)], pa.int64()), "content": pa.array([content], pa.binary())})

    top = filesystem.get_file_info(root)
    if top.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    entries = [(e.path,) for e in ([top] if top.is_file else below(root, False))]
    slots = spark.sparkContext.defaultParallelism
    files = spark.createDataFrame(entries, "name string").repartition(slots, "name").mapInArrow(list_files, "name string")
    return files.repartition(max(slots, int(spark.conf.get("spark.sql.shuffle.partitions"))), "name").mapInArrow(
        read_files, "path string, modification_time timestamp, length bigint, content binary")


def read_json_view(spark: SparkSession, path: str, name: str) -> DataFrame:
    """JSON-lines files with a schema inferred by Spark's JSON reader, registered as SQL view ``name``.

    Inference reads the input once more; pass the schema through ``spark.read.schema`` for large data.
    """
    df = spark.read.json(path)
    df.createOrReplaceTempView(name)
    return df
